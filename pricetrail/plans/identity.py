"""Entity resolution for model ids, both within a provider over time and across providers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    lower,
    mode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from pricetrail.functions.keys import normalize_text, extract_provider
from pricetrail.functions.prices import paid, paid_offer, percent_change
from pricetrail.operators.components import connected_components
from pricetrail.operators.snapshots import newest_day
from pricetrail.plans.marts import unpack_cheapest, with_blended_price
from pricetrail.schemas import BLENDED_PRICE
from pricetrail.session import checkpoint

# Stop words that describe how a model is marketed but do not identify it.
MARKETING_WORDS = ("free", "preview", "beta", "latest", "experimental")

# Alphanumeric sequences. A dot between digits, as in 3.5, does not split the word.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:(?<=\d)\.\d[\p{L}\p{N}]*+)*+"

# Versions and sizes, such as 3, v2.5, 20240715, 70b or 8x7b.
_VERSION_OR_SIZE_PATTERN = r"\Av?(?:\d+x)?\d+(?:\.\d+)*[kmbt]?\z"

# Build tags: five or more characters without a vowel, a commit hash, or a numbered build.
_BUILD_TAG_PATTERN = (
    r"\A(?:[b-df-hj-np-tv-z\d]{5,}|(?=[a-f]*\d)[a-f\d]{7,}|(?:build|rev|tag)\d+)\z"
)


def build_identity_groups(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Group each provider's model ids into connected components linked by shared names.

    Each id is linked only to the smallest id with the same name, so a name shared by n ids produces
    n edges rather than n squared.
    """
    is_listed = col("snapshot_date") == newest_day(staged, "snapshot_date")
    name_records = staged.select(
        "model_id", "model_name", is_listed.alias("is_listed")
    ).unionByName(
        history.select("model_id", "model_name", lit(False).alias("is_listed"))
    )
    names = checkpoint(
        name_records.groupBy("model_id", "model_name")
        .agg(bool_or("is_listed").alias("is_listed"))
        .withColumns(
            {
                "model_name": normalize_text("model_name"),
                "provider": extract_provider("model_id"),
            }
        )
    )

    join_keys = ["provider", "model_name"]
    min_ids = names.groupBy(*join_keys).agg(F.min("model_id").alias("first_holder"))
    components = connected_components(
        names.join(min_ids, join_keys), "model_id", "first_holder"
    )
    members = (
        names.groupBy("model_id")
        .agg(bool_or("is_listed").alias("is_listed"))
        .join(components, col("model_id") == col("node"), "left")
        .withColumn("group_id", coalesce("root", "model_id"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        F.min(when(col("is_listed"), col("model_id"))).alias("current_model_id"),
    )
    return members.join(groups, "group_id").select("model_id", *groups.columns)


def match_cross_provider_offers(listed: DataFrame) -> DataFrame:
    """Match offers of the same model across providers and compare each with the cheapest.

    Two offers match if their ids (or, as a fallback, their names) normalize to the same signature
    and their tokenizers agree. Signatures are computed per offer, independently of the rest of the
    catalog. Grouping by signature avoids pairwise comparisons.
    `premium_pct` is an offer's percentage markup over the cheapest paid offer.
    """
    offers = checkpoint(
        with_blended_price(listed).select(
            "model_id", "provider", "model_name", "tokenizer", BLENDED_PRICE
        )
    )
    signatures = _compute_signatures(offers)
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(
            (F.min("provider") != F.max("provider")).alias("is_shared"),
            mode("spelling", deterministic=True).alias("underlying_model"),
            mode("tokenizer", deterministic=True).alias("usual_tokenizer"),
        )
        .where("is_shared")
    )
    # A null tokenizer defaults to the most common one for the signature.
    # Id matches take precedence because "id" sorts before "name".
    tokenizer = coalesce("tokenizer", "usual_tokenizer").alias("tokenizer")
    best_matches = (
        signatures.join(shared_signatures, "signature")
        .groupBy("model_id")
        .agg(F.min(struct("matched_on", "underlying_model", tokenizer)).alias("match"))
    )
    matched = checkpoint(
        offers.drop("tokenizer")
        .join(best_matches, "model_id")
        .withColumn("model", struct("match.underlying_model", "match.tokenizer"))
    )
    markets = matched.groupBy("model").agg(
        count_distinct("provider").alias("provider_count"),
        F.min(paid_offer(BLENDED_PRICE)).alias("cheapest"),
    )
    premium = percent_change(col("cheapest_paid_blended_price"), paid(BLENDED_PRICE))
    return matched.join(
        unpack_cheapest(markets).where("provider_count > 1"), "model"
    ).select(
        "model.underlying_model",
        "model.tokenizer",
        "model_id",
        "provider",
        "model_name",
        "match.matched_on",
        BLENDED_PRICE,
        "provider_count",
        "cheapest_paid_model_id",
        "cheapest_paid_blended_price",
        premium.alias("premium_pct"),
    )


def _compute_signatures(offers: DataFrame) -> DataFrame:
    """Build a `spelling` and `signature` from the significant words of each offer's id and name.

    The signature sorts words without digits and preserves the order of words with digits. Names
    often omit the version, so a name is used only if it has multiple words and its first word (the
    model family) is missing from the id.
    """
    id_words = _extract_significant_words(substring_index("model_id", "/", -1))
    parsed = offers.withColumns(
        {"id_words": id_words, "name_words": _extract_significant_words("model_name")}
    )
    should_use_name = (
        "size(name_words) > 1 AND NOT array_contains(id_words, get(name_words, 0))"
    )
    candidates = parsed.selectExpr(
        "model_id",
        "provider",
        "tokenizer",
        f"stack(2, 'id', id_words, 'name', if({should_use_name}, name_words, NULL))"
        " AS (matched_on, words)",
    )
    words_without_digits = sort_array(
        F.filter("words", lambda word: ~word.rlike(r"\d"))
    )
    words_with_digits = F.filter("words", lambda word: word.rlike(r"\d"))
    signature_columns = {
        "spelling": array_join("words", " "),
        "signature": array_join(concat(words_without_digits, words_with_digits), " "),
    }
    return (
        candidates.where(size("words") > 0).withColumns(signature_columns).drop("words")
    )


def _extract_significant_words(text: Column | str) -> Column:
    """Split text into lowercase words, dropping marketing words and build tags.

    The first word is never treated as a build tag.
    """

    def is_significant(word: Column, index: Column) -> Column:
        is_tag = (
            (index > 0)
            & word.rlike(_BUILD_TAG_PATTERN)
            & ~word.rlike(_VERSION_OR_SIZE_PATTERN)
        )
        return ~is_tag & ~word.isin(*MARKETING_WORDS)

    return F.filter(
        regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), is_significant
    )

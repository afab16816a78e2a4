"""URL filtering with a manual allow/block list and association rules mined from labels.

The list takes precedence. Remaining URLs are classified by rules over host, path and query tokens,
mined from labelled URLs with FP-growth. It all runs in the JVM, and classification needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from pricetrail.llm.association import MinedRule, matching_rules, mine_minimal_rules
from pricetrail.llm.literals import nested_literal
from pricetrail.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if absent."""
    return translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`. Empty if there is no `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Return the distinct host, path and query tokens, prefixed by URL part, e.g. `path:en`."""

    def tokenize(part: str, group: int) -> Column:
        text = lower(_extract_url_part(url, group))
        words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_rules(examples: DataFrame, **limits: float) -> list[MinedRule]:
    """Mine rules that predict `blocked` from `url`, passing `limits` to `mine_minimal_rules`.

    URLs are never truncated. Rows with a null URL or label are skipped, duplicate rows each count,
    other columns are ignored, and ties between rules are broken by their tokens.
    Returns no rules if there are no blocked examples.
    """
    labelled = examples.select("url", col("blocked").cast("boolean")).dropna()
    tokenized = materialize(
        labelled.select(url_tokens("url").alias("tokens"), "blocked"), "urls"
    )
    return mine_minimal_rules(tokenized, **limits)


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule] = (),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` for each row's `url`.

    The longest matching listed rule sets the verdict and is named in `rule`; block rules win ties.
    If none matches, the highest-confidence matching mined rule blocks the URL. All other URLs are
    allowed, including null or empty URLs and those without `://`, whose host and path are empty.
    Rows are classified independently on the full URL, so duplicates are preserved and empty input
    gives empty output. Existing columns with these names are replaced, and all others are kept.
    """
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    with_rule = parsed.withColumn(
        "rule", _longest_matching_rule(col("host"), col("path"), listed_rules)
    )
    best_mined_rule = array_max(matching_rules(url_tokens("url"), mined_rules))
    with_mined_rule = with_rule.withColumn(
        "mined_rule", when(isnull("rule"), best_mined_rule)
    )
    mined_verdict = when(isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    return with_mined_rule.withColumns(
        {
            "rule": col("rule.name"),
            "verdict": coalesce("rule.verdict", mined_verdict),
            "mined_rule": array_join(array_sort("mined_rule.tokens"), " "),
            "confidence": col("mined_rule.confidence"),
        }
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _longest_matching_rule(
    host: Column, path: Column, listed_rules: Sequence[ListedRule]
) -> Column:
    ranked = sorted(
        listed_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
    )
    rules = nested_literal(
        [asdict(rule) | {"name": rule.host + rule.path} for rule in ranked],
        "array<struct<verdict: string, host: string, path: string, name: string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            concat(lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    return get(F.filter(rules, matches_url), 0)

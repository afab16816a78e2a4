"""Dashboard queries: market KPIs, market shares, saved searches and an aggregate cube.

`listed` always has one row per model in the latest snapshot. Pass either the active rows of the
model dimension or the latest-models view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    when,
)

from pricetrail.functions.keys import normalize_text
from pricetrail.functions.labels import (
    CONTEXT_TIERS,
    PRICING_CLASSES,
    context_tier,
    pricing_class,
)
from pricetrail.functions.prices import mean_price, paid, paid_offer
from pricetrail.operators.joins import broadcast_if_small
from pricetrail.operators.quantiles import MEDIAN, compute_exact_quantiles
from pricetrail.operators.windows import get_top_n
from pricetrail.plans.marts import unpack_cheapest, with_blended_price
from pricetrail.schemas import BLENDED_PRICE, INPUT_PRICE, OUTPUT_PRICE
from pricetrail.session import checkpoint

# Columns needed to evaluate a saved filter, in addition to `model_id`.
SEARCH_COLUMNS = (
    "provider",
    "model_name",
    "context_length",
    "is_variable_pricing",
    "is_free",
)

# The grouping column for each panel's model counts.
_PANELS = {
    "pricing_mix": "pricing_class",
    "provider_share": "provider",
    "context_tiers": "context_tier",
}


def market_kpis(listed: DataFrame) -> DataFrame:
    """Return one row of model, free model and provider counts and the exact median paid input price."""
    return _aggregate_kpis(listed.withColumn("pricing_class", pricing_class()), [])


def filtered_kpis(listed: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the KPIs for each saved filter, including filters with no matches."""
    kpis = _aggregate_kpis(catalog_search(listed, filters), ["filter_id"])
    return (
        filters.select("filter_id")
        .join(kpis, "filter_id", "left")
        .fillna(0, ["models_listed", "free_models", "providers"])
    )


def _aggregate_kpis(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_free = (col("pricing_class") == "free").alias("is_free")
    price = paid(INPUT_PRICE).alias("price")
    counts = checkpoint(
        models.groupBy(*keys, "provider", is_free, price).agg(
            count("*").alias("models")
        )
    )
    free_models = F.sum(when(col("is_free"), col("models")))
    medians = compute_exact_quantiles(
        counts, keys, col("price"), {"median": MEDIAN}, weight="models"
    )
    return (
        counts.unionByName(medians, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            coalesce(F.sum("models"), lit(0)).alias("models_listed"),
            coalesce(free_models, lit(0)).alias("free_models"),
            count_distinct("provider").alias("providers"),
            F.max("median").alias("median_input_price"),
        )
    )


def top_providers(listed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top providers by model count, with their free model counts."""
    providers = listed.groupBy("provider").agg(
        count("*").alias("model_count"), count_if("is_free").alias("free_model_count")
    )
    ranked = get_top_n(providers, [desc("model_count"), "provider"], limit)
    return ranked.select("position", *providers.columns)


def pricing_mix(listed: DataFrame) -> DataFrame:
    """Compute the count and share of paid, free and variably priced models."""
    return _compute_shares(listed, pricing_class().alias("pricing_class"))


def provider_share(listed: DataFrame) -> DataFrame:
    """Compute each provider's model count and market share."""
    return _compute_shares(listed, col("provider"))


def _compute_shares(listed: DataFrame, group_key: Column) -> DataFrame:
    counts = listed.groupBy(group_key).agg(count("*").alias("model_count"))
    return counts.withColumn(
        "share", col("model_count") / listed.agg(count("*")).scalar()
    )


def context_tiers(listed: DataFrame) -> DataFrame:
    """Count the models in each context length tier."""
    tier = context_tier().alias("context_tier")
    return listed.groupBy(tier).agg(count("*").alias("model_count"))


def filtered_panels(listed: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the pricing mix, provider shares and context tiers for each saved filter."""
    base_counts = (
        join_matching_filters(listed, filters)
        .groupBy("filter_id", *_PANELS.values())
        .count()
    )
    base_counts = checkpoint(
        base_counts.withColumnsRenamed(
            {column: panel for panel, column in _PANELS.items()}
        )
    )
    totals = base_counts.groupBy("filter_id").agg(F.sum("count").alias("total"))
    counts = (
        base_counts.unpivot(["filter_id", "count"], list(_PANELS), "panel", "label")
        .groupBy("filter_id", "panel", "label")
        .agg(F.sum("count").alias("model_count"))
    )
    share = (col("model_count") / col("total")).alias("share")
    return counts.join(totals, "filter_id").select(*counts.columns, share)


def catalog_search(listed: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the models matching each saved filter. An empty list or search text matches all models."""
    return join_matching_filters(listed, filters).select(
        "filter_id",
        "model_id",
        "provider",
        "model_name",
        "pricing_class",
        "context_tier",
        "context_length",
        INPUT_PRICE,
        OUTPUT_PRICE,
    )


def join_matching_filters(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each row to every `filter_id` that matches its `model_id` and `SEARCH_COLUMNS`.

    Each filter is exploded into its allowed (provider, class, tier) combinations, with a null
    provider as a wildcard. This allows an equi-join, so the text search only runs on rows whose
    join keys match.
    """

    def explode_or_default(column: str, default_values: Column) -> Column:
        values = array_distinct(array_compact(column))
        return explode(when(array_size(values) > 0, values).otherwise(default_values))

    any_provider = lit(None).cast("string")
    exploded_filters = (
        filters.withColumn(
            "wanted_provider", explode_or_default("providers", array(any_provider))
        )
        .withColumn(
            "wanted_class",
            explode_or_default("pricing_classes", lit(list(PRICING_CLASSES))),
        )
        .withColumn(
            "wanted_tier", explode_or_default("context_tiers", lit(list(CONTEXT_TIERS)))
        )
        .withColumn("text", normalize_text("search_text"))
        .select("filter_id", "wanted_provider", "wanted_class", "wanted_tier", "text")
    )
    models = df.withColumns(
        {
            "pricing_class": pricing_class(),
            "context_tier": context_tier(),
            "lower_id": lower("model_id"),
            "lower_name": lower("model_name"),
        }
    ).withColumn("offered_as", explode(array("provider", any_provider)))
    join_condition = expr(
        "offered_as <=> wanted_provider AND pricing_class = wanted_class"
        " AND context_tier = wanted_tier"
        " AND (text IS NULL OR contains(lower_id, text) OR contains(lower_name, text))"
    )
    matched = models.join(broadcast_if_small(exploded_filters), join_condition)
    return matched.select("filter_id", *df.columns, "pricing_class", "context_tier")


def market_cube(daily: DataFrame) -> DataFrame:
    """Build a cube of daily counts and paid prices by provider, pricing class and context tier.

    Rolled-up dimensions are set to `*`. The fact table is pre-aggregated to the cube's finest grain
    before rows are expanded. Providers are rolled up last to avoid a distinct count.
    """
    price = paid(BLENDED_PRICE)
    pre_aggregated = daily.groupBy(
        "snapshot_date",
        "provider",
        pricing_class().alias("pricing_class"),
        context_tier().alias("context_tier"),
    ).agg(
        count("*").alias("model_count"),
        count(price).alias("paid_count"),
        F.sum(price).alias("paid_total"),
        F.min(price).alias("min_paid_blended_price"),
    )
    aggregations = [
        *[
            F.sum(name).alias(name)
            for name in ("model_count", "paid_count", "paid_total")
        ],
        F.min("min_paid_blended_price").alias("min_paid_blended_price"),
    ]

    def add_rollup_rows(df: DataFrame, column: str, level: int) -> DataFrame:
        stacked = expr(f"stack(2, {column}, rollup_level, '*', rollup_level + {level})")
        other_columns = [
            name for name in df.columns if name not in (column, "rollup_level")
        ]
        return df.select(*other_columns, stacked.alias(column, "rollup_level"))

    grain = [
        "snapshot_date",
        "rollup_level",
        "provider",
        "pricing_class",
        "context_tier",
    ]
    per_provider = (
        pre_aggregated.withColumn("rollup_level", lit(0))
        .transform(add_rollup_rows, "context_tier", 1)
        .transform(add_rollup_rows, "pricing_class", 2)
        .groupBy(*grain)
        .agg(*aggregations)
    )
    return (
        add_rollup_rows(per_provider, "provider", 4)
        .groupBy(*grain)
        .agg(*aggregations, count("*").alias("provider_count"))
        .select(
            *grain,
            "model_count",
            "provider_count",
            "min_paid_blended_price",
            mean_price(col("paid_total"), col("paid_count")).alias(
                "avg_paid_blended_price"
            ),
        )
    )


def modality_coverage(listed: DataFrame) -> DataFrame:
    """Summarize offers by input and output modality. `listed` must include both modality arrays."""
    offers = (
        with_blended_price(listed)
        .withColumn("input_modality", explode(array_distinct("input_modalities")))
        .withColumn("output_modality", explode(array_distinct("output_modalities")))
        .dropna(subset=["input_modality", "output_modality"])
    )
    return unpack_cheapest(
        offers.groupBy("input_modality", "output_modality").agg(
            count("*").alias("model_count"),
            count_if("is_free").alias("free_model_count"),
            count_distinct("provider").alias("provider_count"),
            F.min(paid_offer(BLENDED_PRICE)).alias("cheapest"),
        )
    )

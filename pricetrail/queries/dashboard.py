"""Queries for dashboard panels and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans import dashboard, identity, value
from pricetrail.queries.inputs import open_inputs


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed model, free model and provider counts, and the median paid input price.

    The median is exact. For an even number of prices, it is the lower of the two middle values.
    """
    return dashboard.market_kpis(open_inputs(spark, data_dir).listed())


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market KPIs for each saved filter.

    A filter with no matches still returns a row, with zero counts.
    """
    inputs = open_inputs(spark, data_dir)
    return dashboard.filtered_kpis(inputs.listed(), inputs.filters)


def filtered_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pricing mix, provider shares and context tiers for each saved filter.

    Shares sum to 1 within each filter and panel. A filter with no matches returns no rows.
    """
    inputs = open_inputs(spark, data_dir)
    return dashboard.filtered_panels(inputs.listed(), inputs.filters)


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed models that match each saved filter.

    An empty list matches all values. Text search on IDs and names is literal and case-insensitive.
    """
    inputs = open_inputs(spark, data_dir)
    return dashboard.catalog_search(inputs.listed(), inputs.filters)


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten providers with the most listed models."""
    return dashboard.top_providers(open_inputs(spark, data_dir).listed())


def pricing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down listed models by pricing class: paid, free or variable.

    Models with an unknown price count as paid.
    """
    return dashboard.pricing_mix(open_inputs(spark, data_dir).listed())


def provider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's share of listed models."""
    return dashboard.provider_share(open_inputs(spark, data_dir).listed())


def context_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed models by context length tier.

    Tier lower bounds are 32,000, 200,000 and 1,000,000 tokens.
    """
    return dashboard.context_tiers(open_inputs(spark, data_dir).listed())


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of daily counts and prices by provider, pricing class and context tier.

    Each combination of these filters maps to one pre-aggregated row. `*` denotes all values.
    """
    return dashboard.market_cube(open_inputs(spark, data_dir).daily())


def modality_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed models and find the cheapest for each input/output modality pair."""
    listed_df = open_inputs(spark, data_dir).listed(
        "input_modalities", "output_modalities"
    )
    return dashboard.modality_coverage(listed_df)


def price_context_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily Pareto frontier of paid models by price and context length.

    Models that tie on both do not dominate each other.
    """
    return value.price_context_frontier(open_inputs(spark, data_dir).daily())


def cheapest_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest alternative to each listed paid model.

    An alternative must have the same modality and at least the same context length.
    `alternative_count` is the number of such models that are strictly cheaper.
    """
    return value.cheapest_alternatives(open_inputs(spark, data_dir).listed("modality"))


def cross_provider_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match models across providers and compute each offer's premium over the cheapest.

    Offers match if their IDs or names share family, version, size and variant, ignoring case,
    build tags and word order. Numbers must appear in the same order.
    """
    return identity.match_cross_provider_offers(
        open_inputs(spark, data_dir).listed("tokenizer")
    )

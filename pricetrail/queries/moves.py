"""Queries for price cuts and increases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators.snapshots import newest_day
from pricetrail.plans import competition, identity, moves
from pricetrail.plans.dashboard import SEARCH_COLUMNS
from pricetrail.plans.history import price_history
from pricetrail.plans.marts import price_changes
from pricetrail.queries.inputs import open_inputs
from pricetrail.session import checkpoint


def weekly_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price cuts from the last seven days and their sizes, using only the raw snapshots.

    The largest input price cut comes first. Cuts that were later reverted are included.
    """
    inputs = open_inputs(spark, data_dir)
    changes_df = price_changes(price_history(inputs.raw), hot=())
    return moves.recent_price_cuts(changes_df, newest_day(inputs.raw, "snapshot_date"))


def latest_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent price cuts and increases."""
    return moves.latest_price_moves(open_inputs(spark, data_dir).changes())


def filtered_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent price cuts and increases for each saved filter.

    Filters apply to each model's latest attributes, whether or not it is still listed.
    """
    inputs = open_inputs(spark, data_dir)
    models_df = checkpoint(inputs.as_last_seen(*SEARCH_COLUMNS))
    return moves.filtered_price_moves(
        inputs.changes(), models_df, inputs.history, inputs.filters
    )


def biggest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest percentage increases and decreases in input and in output prices."""
    return moves.biggest_moves(open_inputs(spark, data_dir).changes())


def price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price changes of more than 50%.

    If the previous price was zero or unknown, the percentage is undefined and no alert is raised.
    """
    return moves.price_change_alerts(open_inputs(spark, data_dir).changes())


def price_changes_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with the model's latest name, status and price.

    Changes with no matching dimension row are kept, with `in_dimension` set to false.
    """
    inputs = open_inputs(spark, data_dir)
    return moves.enrich_changes(inputs.changes(), inputs.dimension())


def price_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price cuts that were reverted.

    A cut counts as reverted if the next version restores both previous prices.
    """
    return moves.price_reversals(open_inputs(spark, data_dir).history)


def price_follow_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price cut's lag in days behind a competitor's cut for the same model."""
    inputs = open_inputs(spark, data_dir)
    offers_df = identity.match_cross_provider_offers(inputs.listed("tokenizer"))
    return competition.match_competitor_cuts(offers_df, inputs.history)


def weekly_market_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize launches, removals, relistings, price cuts and increases per provider and week.

    Weeks begin on Monday.
    """
    return moves.weekly_digest(open_inputs(spark, data_dir).history)

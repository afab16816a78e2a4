"""Price move reports built from the price change fact table and the version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from pricetrail.functions.dates import utc_day, week_start
from pricetrail.operators.joins import join_dimension
from pricetrail.operators.windows import next_row, get_top_n, with_global_row_number
from pricetrail.plans.dashboard import SEARCH_COLUMNS, join_matching_filters
from pricetrail.plans.history import with_change_type
from pricetrail.plans.marts import PRICE_COLUMN_BY_SIDE
from pricetrail.schemas import INPUT_PRICE, OUTPUT_PRICE
from pricetrail.session import checkpoint

# A price change larger than this percentage raises an alert.
ALERT_THRESHOLD_PERCENT = 50

_MODEL_DAY_COLUMNS = ("model_id", "provider", "model_name", "changed_on")
_PRICE_COMPARISON_COLUMNS = (
    "old_input_price",
    "new_input_price",
    "input_price_change_pct",
    "old_output_price",
    "new_output_price",
    "output_price_change_pct",
)
_MOVE_COLUMNS = (
    "price_change_id",
    *_MODEL_DAY_COLUMNS,
    "change_type",
    *_PRICE_COMPARISON_COLUMNS,
)


def recent_price_cuts(changes: DataFrame, end_date: Column, days: int = 7) -> DataFrame:
    """Rank price cuts in the `days` ending on `end_date`, largest percentage input cut first."""
    in_period = datediff(end_date, "changed_on").between(0, days - 1)
    cuts = changes.where(in_period & (col("change_type") == "price_cut"))
    order_by = [asc_nulls_last("input_price_change_pct"), "price_change_id"]
    output_columns = [*_MODEL_DAY_COLUMNS, *_PRICE_COMPARISON_COLUMNS]
    # Row numbering samples its input first, so checkpoint this small result to avoid recomputation.
    ranked = with_global_row_number(
        checkpoint(cuts.select("price_change_id", *output_columns)), order_by
    )
    return ranked.select("price_change_id", "position", *output_columns)


def latest_price_moves(changes: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest price cuts and increases."""
    return _get_latest_moves(_filter_cuts_and_increases(changes), limit, per=[])


def filtered_price_moves(
    changes: DataFrame,
    models: DataFrame,
    history: DataFrame,
    filters: DataFrame,
    limit: int = 100,
) -> DataFrame:
    """Return the latest price cuts and increases matching each saved filter.

    Model attributes come from the `models` dimension, falling back to the latest history version.
    Filters are matched without shuffling the moves, and each task keeps only its latest matches.
    """
    details = struct(*SEARCH_COLUMNS)
    unmatched_history = history.join(models, "model_id", "left_anti").groupBy(
        "model_id"
    )
    model_details = models.select("model_id", details.alias("details")).union(
        unmatched_history.agg(max_by(details, "valid_from"))
    )
    moves = _filter_cuts_and_increases(changes).select(
        "model_id", struct(*_MOVE_COLUMNS).alias("move")
    )
    enriched = moves.join(model_details, "model_id").select(
        "model_id", "details.*", "move"
    )
    matched = join_matching_filters(enriched, filters).select("filter_id", "move.*")
    return _get_latest_moves(matched, limit, per=["filter_id"])


def _filter_cuts_and_increases(changes: DataFrame) -> DataFrame:
    return changes.where(col("change_type").isin("price_cut", "price_increase"))


def _get_latest_moves(moves: DataFrame, limit: int, per: Sequence[str]) -> DataFrame:
    latest = get_top_n(moves, [desc("changed_on"), "price_change_id"], limit, per)
    return latest.select(*per, "position", *_MOVE_COLUMNS)


def biggest_moves(changes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the largest percentage increases and decreases per side (input or output)."""
    moves = _unpivot_by_side(changes, ["price_change_id", "model_id", "changed_on"])
    moves = moves.where("change_pct != 0").withColumn(
        "direction", when(col("change_pct") > 0, "rise").otherwise("fall")
    )
    order_by = [F.abs("change_pct").desc(), "price_change_id"]
    return get_top_n(moves, order_by, limit, per=["side", "direction"]).select(
        "side",
        "direction",
        "position",
        "price_change_id",
        "model_id",
        "changed_on",
        "old_price",
        "new_price",
        "change_pct",
    )


def price_change_alerts(
    changes: DataFrame, threshold_pct: int = ALERT_THRESHOLD_PERCENT
) -> DataFrame:
    """Return each input or output price change that exceeds `threshold_pct` in either direction."""
    context_columns = ["model_id", "provider", "changed_on"]
    moves = _unpivot_by_side(
        changes, ["price_change_id", *context_columns, "is_current_version"]
    )
    return moves.where(F.abs("change_pct") > threshold_pct).select(
        "price_change_id",
        "side",
        *context_columns,
        "old_price",
        "new_price",
        "change_pct",
        "is_current_version",
    )


def _unpivot_by_side(changes: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(f"old_{side}_price").alias("old_price"),
            col(f"new_{side}_price").alias("new_price"),
            col(f"{side}_price_change_pct").alias("change_pct"),
        )
        for side in PRICE_COLUMN_BY_SIDE
    ]
    return changes.select(*id_columns, inline(array(*side_structs)))


def enrich_changes(changes: DataFrame, models: DataFrame) -> DataFrame:
    """Enrich each price change with current attributes from the model dimension."""
    attributes = {
        "name_now": "model_name",
        "modality": "modality",
        "tokenizer": "tokenizer",
        "is_active": "is_active",
        "latest_input_price": INPUT_PRICE,
    }
    return (
        join_dimension(changes, models, "model_id", attributes)
        .fillna({"is_active": False})
        .select(
            "price_change_id",
            "model_id",
            "changed_on",
            "change_type",
            "new_input_price",
            col("model_name").alias("name_then"),
            "in_dimension",
            *attributes,
        )
    )


def price_reversals(history: DataFrame) -> DataFrame:
    """Find price cuts that were reverted by the next version."""
    versions = with_change_type(
        history, following=next_row("valid_from", *PRICE_COLUMN_BY_SIDE.values())
    )
    is_restored = " AND ".join(
        f"following.{column} <=> previous.{column}"
        for column in PRICE_COLUMN_BY_SIDE.values()
    )
    restored_at = col("following.valid_from")
    return versions.where(f"change_type = 'price_cut' AND {is_restored}").select(
        "model_id",
        col("valid_from").alias("cut_at"),
        restored_at.alias("restored_at"),
        datediff(utc_day(restored_at), utc_day("valid_from")).alias("days_lasted"),
        col("previous")[INPUT_PRICE].alias("regular_input_price"),
        col(INPUT_PRICE).alias("cut_input_price"),
        col("previous")[OUTPUT_PRICE].alias("regular_output_price"),
        col(OUTPUT_PRICE).alias("cut_output_price"),
    )


def weekly_digest(history: DataFrame) -> DataFrame:
    """Count launches, removals, relistings, price cuts and increases per provider and week."""
    versions = with_change_type(history, following=next_row("valid_from"))
    # Timestamp of each event type, or null if the version does not produce that event.
    event_exprs = {
        "launches": "if(previous IS NULL, valid_from, NULL)",
        "removals": "if(following IS NULL OR following.valid_from > valid_to, valid_to, NULL)",
        "relistings": "if(previous.valid_to < valid_from, valid_from, NULL)",
        "price_cuts": "if(change_type = 'price_cut', valid_from, NULL)",
        "price_increases": "if(change_type = 'price_increase', valid_from, NULL)",
    }
    return (
        versions.selectExpr(
            "provider",
            *[f"{expr} AS {event_type}" for event_type, expr in event_exprs.items()],
        )
        .unpivot("provider", list(event_exprs), "kind", "instant")
        .where("instant IS NOT NULL")
        .groupBy("provider", week_start(utc_day("instant")).alias("week_start"))
        .agg(
            *[
                count_if(col("kind") == event_type).alias(event_type)
                for event_type in event_exprs
            ]
        )
    )

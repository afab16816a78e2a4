"""Validate and apply load batches. Each batch uses the raw schema and overwrites one full day."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from pricetrail.schemas import RAW


def validate_batches(pending: DataFrame) -> DataFrame:
    """Return one row per batch, with a `status` of `accepted` or the first failed validation rule."""
    is_incomplete = expr(" OR ".join(f"{column} IS NULL" for column in RAW.required))
    status = (
        when(col("incomplete_rows") > 0, "missing_required")
        .when(col("day_count") > 1, "mixed_days")
        .when(col("duplicate_ids") > 0, "duplicate_ids")
        .otherwise("accepted")
    )
    return (
        pending.groupBy("batch_id")
        .agg(
            F.min("snapshot_date").alias("snapshot_date"),
            count("*").alias("row_count"),
            count_if(is_incomplete).alias("incomplete_rows"),
            count_distinct("snapshot_date").alias("day_count"),
            (count("model_id") - count_distinct("model_id")).alias("duplicate_ids"),
        )
        .withColumn("status", status)
    )


def get_latest_accepted_batches(validated: DataFrame) -> dict[date, int]:
    """Map each snapshot date to the id of its most recently submitted accepted batch."""
    accepted = validated.where("status = 'accepted'")
    return dict(accepted.groupBy("snapshot_date").max("batch_id").collect())


def select_batch_rows(
    pending: DataFrame, batch_id_by_date: Mapping[date, int]
) -> DataFrame:
    """Return the rows of the selected batches in the raw schema."""
    return pending.where(col("batch_id").isin(*batch_id_by_date.values())).select(
        RAW.names
    )


def apply_batches_to_raw(
    raw: DataFrame, pending: DataFrame, batch_id_by_date: Mapping[date, int]
) -> DataFrame:
    """Return the raw table with each selected batch replacing the rows for its snapshot date."""
    unchanged = raw.where(~col("snapshot_date").isin(*batch_id_by_date))
    return unchanged.unionByName(select_batch_rows(pending, batch_id_by_date))

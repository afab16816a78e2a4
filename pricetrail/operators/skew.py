"""Detect and handle the hot keys that cause data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from pricetrail.session import checkpoint

HOT_KEY_SETTING = "spark.pricetrail.hotKeyRows"
HOT_KEY_ROWS = 50_000

# A list of keys, or a single-column DataFrame if there are more than `MAX_LISTED_KEYS`.
HotKeys = Sequence | DataFrame
MAX_LISTED_KEYS = 1_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_HOT_DUPLICATE_THRESHOLD = 100


def detect_hot_keys(rows: DataFrame, key: str, threshold: int | None = None) -> HotKeys:
    """Return the keys whose row count, estimated from a sample, exceeds `threshold`.

    `threshold` defaults to `spark.pricetrail.hotKeyRows`. The estimate only selects between two
    exact plans, so sampling error never affects results.
    """
    threshold = threshold or int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys_df = counts_df.where(col("count") > threshold * fraction).select(key)
    hot_keys = [row[key] for row in hot_keys_df.take(MAX_LISTED_KEYS + 1)]
    return hot_keys if len(hot_keys) <= MAX_LISTED_KEYS else checkpoint(hot_keys_df)


def split_by_hot_keys(
    rows: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into hot-key rows and all other rows. `hot` may include null."""
    if isinstance(hot, DataFrame):
        hot_keys_df = hot.toDF("_hot_key")
        join_condition = col(key).eqNullSafe(col("_hot_key"))
        return rows.join(hot_keys_df, join_condition, "left_semi"), rows.join(
            hot_keys_df, join_condition, "left_anti"
        )
    non_null_keys = [value for value in hot if value is not None]
    is_hot = when(isnull(key), None in hot).otherwise(col(key).isin(non_null_keys))
    return rows.where(is_hot), rows.where(~is_hot)


def drop_hot_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate heavily repeated rows before expensive per-row processing.

    Rows with the same key must be identical. Rows with few duplicates are all kept and are not
    shuffled, so apply `distinct` once processing has narrowed the rows.
    """
    hot_keys = detect_hot_keys(rows, key, _HOT_DUPLICATE_THRESHOLD)
    if not hot_keys:
        return rows
    hot_df, remaining_df = split_by_hot_keys(rows, key, hot_keys)
    return remaining_df.union(hot_df.distinct())

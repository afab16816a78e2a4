"""Window functions over partitions that may be too large for one task.

A large window partition is split into slices that are contiguous in sort order. Each function is
evaluated twice, within each slice and across per-slice aggregates, and the results are combined.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    max_by,
    min_by,
    row_number,
    signum,
    spark_partition_id,
    struct,
)

from pricetrail.operators.skew import HotKeys, detect_hot_keys, split_by_hot_keys
from pricetrail.session import checkpoint

_BANDS_PER_DOUBLING = 16
_SLICE = "_slice"


@dataclass(frozen=True)
class SliceableFunction:
    """A window function over `value` that can be computed from per-slice partial results."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Sequence[Column | str]], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> SliceableFunction:
    """Build a running sum over all preceding rows, which is 0 for the first row."""
    return SliceableFunction(
        value,
        lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows_frame(window)), lit(0)
        ),
        lambda column, order_by: F.sum(column),
        operator.add,
    )


def min_before(value: Column) -> SliceableFunction:
    return SliceableFunction(
        value,
        lambda column, window: F.min(column).over(_preceding_rows_frame(window)),
        lambda column, order_by: F.min(column),
        least,
    )


def max_before(value: Column) -> SliceableFunction:
    return SliceableFunction(
        value,
        lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        lambda column, order_by: F.max(column),
        greatest,
    )


def max_overall(value: Column) -> SliceableFunction:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SliceableFunction(
        value,
        lambda column, window: F.max(column).over(window.rowsBetween(*unbounded_frame)),
        lambda column, order_by: F.max(column),
        greatest,
    )


def previous_row(*columns: str) -> SliceableFunction:
    """Build a `lag` of `columns` as a struct, null for the first row. Requires ascending order."""
    return SliceableFunction(
        struct(*columns),
        lambda column, window: lag(column).over(window),
        lambda column, order_by: max_by(column, struct(*order_by)),
        coalesce,
    )


def next_row(*columns: str) -> SliceableFunction:
    """Build a `lead` of `columns` as a struct, null for the last row. Requires ascending order."""
    return SliceableFunction(
        struct(*columns),
        lambda column, window: lead(column).over(window),
        lambda column, order_by: min_by(column, struct(*order_by)),
        coalesce,
    )


def log_bucket(value: Column) -> Column:
    """Return a logarithmic bucket ID that is non-decreasing in `value`. Buckets span about 4 percent.

    Any 64-bit or 18-digit column maps to fewer than 3,000 buckets. Null shares a bucket with zero.
    """
    double_value = value.cast("double")
    magnitude = floor(log2(F.abs(double_value) * 1e6 + 1) * _BANDS_PER_DOUBLING)
    return coalesce(signum(double_value).cast("bigint") * magnitude, lit(0))


def apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_id: Column,
    functions: Mapping[str, SliceableFunction],
) -> DataFrame:
    """Apply window functions partitioned by `keys`, with each task holding one slice at a time.

    `slice_id` must be non-decreasing when sorted by `order_by`. `df` is read twice.
    """
    # A single struct join key matches null keys and lets the window reuse the join's shuffle.
    sliced_df = df.withColumn("_cell", struct(*keys, slice_id.alias(_SLICE)))
    slice_key = col("_cell")
    cross_slice_window = Window.partitionBy(*[slice_key[key] for key in keys]).orderBy(
        slice_key[_SLICE]
    )
    slice_window = Window.partitionBy(slice_key).orderBy(*order_by)

    summaries_df = sliced_df.groupBy(slice_key).agg(
        *[
            func.summarize(func.value, order_by).alias(name)
            for name, func in functions.items()
        ]
    )
    cross_slice_cols = [
        func.over(col(name), cross_slice_window).alias(name)
        for name, func in functions.items()
    ]
    cross_slice_df = summaries_df.select(
        slice_key, struct(*cross_slice_cols).alias("_outside")
    )
    return sliced_df.join(cross_slice_df, "_cell").select(
        *[name for name in df.columns if name != _SLICE],
        *[
            func.combine(
                func.over(func.value, slice_window), col("_outside")[name]
            ).alias(name)
            for name, func in functions.items()
        ],
    )


def apply_skew_aware_window(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    functions: Mapping[str, SliceableFunction],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply window functions per key, slicing `hot` keys and using a regular window for the rest.

    If `hot` is omitted, hot keys are detected in one pass over the key column. Pass `()` when
    partitions are known to be small.
    """
    hot = detect_hot_keys(df, key) if hot is None else hot
    window = Window.partitionBy(key).orderBy(*order_by)
    window_cols = [
        func.over(func.value, window).alias(name) for name, func in functions.items()
    ]
    if not hot:
        return df.select("*", *window_cols)
    hot_df, remaining_df = split_by_hot_keys(df, key, hot)
    sliced_df = apply_range_sliced_window(hot_df, [key], order_by, functions)
    return remaining_df.select("*", *window_cols).unionByName(sliced_df)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based global row number, `position`, without moving all rows to one partition."""
    numbered_df = apply_range_sliced_window(
        df, [], order_by, {"position": sum_before(lit(1))}
    )
    return numbered_df.withColumn("position", col("position") + 1)


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows, overall or per group, with a 1-based rank in `position`.

    Each task keeps only its local top rows before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    candidates_df = df if per else df.orderBy(*order_by).limit(n)
    top_df = candidates_df.withColumn("position", position).where(col("position") <= n)
    return top_df.withColumn("position", col("position").cast("bigint"))


def apply_range_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    functions: Mapping[str, SliceableFunction],
) -> DataFrame:
    """Apply window functions per `keys`, using range partitions as slices. Rows are read twice."""
    # Range bounds are sampled, so checkpoint to keep the slices consistent across both reads.
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    return apply_sliced_window(
        checkpoint(partitioned_df), keys, order_by, col(_SLICE), functions
    )

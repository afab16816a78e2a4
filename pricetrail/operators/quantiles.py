"""Exact quantiles for groups of any size."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from pricetrail.operators.windows import log_bucket

MEDIAN = Fraction(1, 2)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Compute `value_count` and each quantile q, the value at rank ceil(q * count), per group.

    Nulls are not counted, but an all-null group still gets a row. `weight` is an optional frequency
    column. To avoid sorting a whole group, per-bucket counts locate the buckets containing the
    target ranks, and only the distinct values in those buckets are ranked.
    """
    row_weight = when(value.isNotNull(), col(weight) if weight else 1).otherwise(0)
    counts_df = (
        df.groupBy(*keys, value.alias("_value"))
        .agg(F.sum(row_weight).alias("_count"))
        .withColumn("_cell", struct(*keys, log_bucket(col("_value")).alias("_band")))
    )

    def reaches_quantile(rank_col: str, quantile: Fraction) -> Column:
        return (
            col(rank_col) * quantile.denominator >= col("_total") * quantile.numerator
        )

    group_window = Window.partitionBy(*[col("_cell")[key] for key in keys])
    buckets_df = counts_df.groupBy("_cell").agg(F.sum("_count").alias("_size"))
    buckets_df = buckets_df.withColumns(
        {
            "_total": F.sum("_size").over(group_window),
            "_through": F.sum("_size").over(group_window.orderBy("_cell._band")),
        }
    ).withColumn("_before", col("_through") - col("_size"))
    contains_quantile = [
        reaches_quantile("_through", q) & ~reaches_quantile("_before", q)
        for q in quantiles.values()
    ]
    target_buckets_df = buckets_df.where(
        reduce(operator.or_, contains_quantile, col("_total") == 0)
    )

    rank_in_bucket = F.sum("_count").over(Window.partitionBy("_cell").orderBy("_value"))
    ranked_df = counts_df.join(target_buckets_df, "_cell").withColumn(
        "_position", col("_before") + rank_in_bucket
    )
    return ranked_df.groupBy(*keys).agg(
        coalesce(F.max("_total"), lit(0)).alias("value_count"),
        *[
            F.min(when(reaches_quantile("_position", quantile), col("_value"))).alias(
                name
            )
            for name, quantile in quantiles.items()
        ],
    )

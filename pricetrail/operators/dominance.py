"""Dominance queries over a cost and a benefit column, without a pairwise self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit, struct, when

from pricetrail.operators.windows import (
    log_bucket,
    min_before,
    apply_sliced_window,
    sum_before,
)
from pricetrail.session import checkpoint


def compute_pareto_front(
    df: DataFrame, keys: Sequence[str], cost: str, benefit: str
) -> DataFrame:
    """Return the non-dominated rows of each group, minimizing `cost` and maximizing `benefit`.

    These are the cheapest rows at each benefit, provided every higher benefit costs more. `df` is
    read twice.
    """
    min_costs_df = df.groupBy(*keys, benefit).agg(F.min(cost).alias(cost))
    window_functions = {"_rival_cost": min_before(col(cost))}
    min_costs_df = apply_sliced_window(
        min_costs_df, keys, [desc(benefit)], -log_bucket(col(benefit)), window_functions
    )
    front_df = min_costs_df.where(
        isnull("_rival_cost") | (col(cost) < col("_rival_cost"))
    )
    return df.join(front_df, [*keys, benefit, cost], "left_semi").select(df.columns)


def with_better_offers(
    df: DataFrame, keys: Sequence[str], cost: str, benefit: str, label: str
) -> DataFrame:
    """For each row, aggregate the rows in its group with lower cost and at least the same benefit.

    Adds `better_count`, the number of such rows, and `best_offer`, their minimum (cost, label) or
    null. Distinct benefits are ranked in descending order, and the prefix of ranks up to a point's
    own is decomposed into aligned power-of-two blocks, as in a Fenwick tree. Within a block only
    cost needs comparing, so a running aggregate suffices. Each distinct point expands to at most
    2 log2(distinct benefits) + 2 rows. `df` is read twice.
    """
    point_cols = [*keys, benefit, cost]
    points_df = df.groupBy(*point_cols).agg(
        count("*").alias("_size"), F.min(label).alias(label)
    )
    ranks_df = apply_sliced_window(
        points_df.select(*keys, benefit).distinct(),
        keys,
        [desc(benefit)],
        -log_bucket(col(benefit)),
        {"_rank": sum_before(lit(1))},
    )
    points_df = checkpoint(points_df.join(ranks_df, [*keys, benefit]))
    num_levels = ((points_df.agg(F.max("_rank")).first()[0] or 0) + 1).bit_length()

    # Each point emits an update row (`_offers`) per block containing its rank, and a query row per
    # block in its prefix decomposition. Prefixes consist of even-numbered blocks only.
    block_entries_df = (
        points_df.selectExpr("*", f"explode(sequence(0, {num_levels - 1})) AS _level")
        .selectExpr(
            "*",
            "stack(2, true, shiftright(_rank, _level), false, shiftright(_rank + 1, _level) ^ 1)"
            " AS (_offers, _block)",
        )
        .where("(_block & 1) = 0")
    )

    # At equal cost, query rows sort before update rows, so only strictly cheaper offers count.
    window_functions = {
        "better_count": sum_before(when(col("_offers"), col("_size"))),
        "best_offer": min_before(when(col("_offers"), struct(cost, label))),
    }
    block_cols = [*keys, "_level", "_block"]
    better_offers_df = (
        apply_sliced_window(
            block_entries_df,
            block_cols,
            [cost, "_offers"],
            log_bucket(col(cost)),
            window_functions,
        )
        .where("NOT _offers")
        .groupBy(*point_cols)
        .agg(
            F.sum("better_count").alias("better_count"),
            F.min("best_offer").alias("best_offer"),
        )
    )
    return df.join(better_offers_df, point_cols).select(*df.columns, *window_functions)

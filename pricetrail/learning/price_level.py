"""A like-for-like market price index from a two-way fixed effects regression.

The log price is fitted as a model effect plus a day effect. Subtracting each model's mean removes
the model effects exactly and leaves one linear equation per day. Spark aggregates those equations
and collects only them, so the system solved on the driver grows only with the number of days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    sort_array,
    struct,
)

from pricetrail.plans.trends import filter_paid_rows
from pricetrail.schemas import BLENDED_PRICE
from pricetrail.session import cached
from pricetrail.sources.table import Table

PRICE_LEVEL = Table(
    "price_level",
    {"day_number": "int", "observations": "bigint", "price_index": "double"},
)


def like_for_like_index(daily: DataFrame) -> DataFrame:
    """Return the daily index: 100 on the first day, null if no chain of shared models links to it."""
    # A model has at most one price per day, so the array size is bounded by the number of days.
    sorted_prices = sort_array(collect_list(struct("day", "level")))
    series = (
        filter_paid_rows(daily)
        .selectExpr(
            "model_id",
            "unix_date(snapshot_date) AS day",
            f"ln({BLENDED_PRICE}) AS level",
        )
        .groupBy("model_id")
        .agg(sorted_prices.alias("prices"), avg("level").alias("mean"))
        .drop("model_id")
    )
    with cached(series) as series:
        daily_stats = sorted(
            series.select(inline("prices"), "mean")
            .groupBy("day")
            .agg(count("*"), F.sum(col("level") - col("mean")))
            .collect()
        )
        days, observations, deviations = (
            zip(*daily_stats) if daily_stats else ((), (), ())
        )
        price_index = (
            _solve_price_levels(
                _compute_overlap_matrix(series, days), observations, deviations
            )
            if days
            else []
        )

    levels = PRICE_LEVEL.from_rows(
        daily.sparkSession, zip(days, observations, price_index)
    )
    day = date_from_unix_date("day_number").alias("snapshot_date")
    return levels.select(day, "observations", "price_index")


def _compute_overlap_matrix(series: DataFrame, days: tuple[int, ...]) -> np.ndarray:
    """Count the models shared by each pair of days, weighting each model by 1 / days observed."""
    day_numbers = np.array(days)

    def sum_partition_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(day_numbers), len(day_numbers)))
        for batch in batches:
            day_counts = batch["days"].value_lengths().to_numpy()
            indicators = np.zeros((len(batch), len(day_numbers)))
            day_indices = np.searchsorted(
                day_numbers, batch["days"].flatten().to_numpy()
            )
            indicators[np.repeat(np.arange(len(batch)), day_counts), day_indices] = 1
            total += (
                indicators.T * (batch["count"].to_numpy() / day_counts)
            ) @ indicators
        row_idx, col_idx = np.nonzero(np.triu(total))
        yield pa.record_batch(
            [row_idx, col_idx, total[row_idx, col_idx]], ["first", "second", "weight"]
        )

    # Group models observed on the same days so that each pattern is processed once.
    patterns = series.groupBy(col("prices.day").alias("days")).count()
    entries = (
        patterns.mapInArrow(
            sum_partition_overlaps, "first bigint, second bigint, weight double"
        )
        .groupBy("first", "second")
        .agg(F.sum("weight"))
        .toArrow()
    )
    row_idx, col_idx, weights = (column.to_numpy() for column in entries.columns)
    overlaps = np.zeros((len(day_numbers), len(day_numbers)))
    overlaps[row_idx, col_idx] = overlaps[col_idx, row_idx] = weights
    return overlaps


def _solve_price_levels(
    overlaps: np.ndarray, observations: tuple, deviations: tuple
) -> list[float | None]:
    visited = frontier = np.arange(len(overlaps)) == 0
    while frontier.any():
        frontier = overlaps[frontier].any(axis=0) & ~visited
        visited = visited | frontier

    # The first day's effect is fixed at zero, which leaves the other connected days to solve for.
    free_indices = np.flatnonzero(visited)[1:]
    equations = (np.diag(observations) - overlaps)[np.ix_(free_indices, free_indices)]
    effects = np.zeros(len(overlaps))
    effects[free_indices] = np.linalg.solve(
        equations, np.array(deviations)[free_indices]
    )
    levels = (100 * np.exp(effects)).tolist()
    return [level if connected else None for level, connected in zip(levels, visited)]

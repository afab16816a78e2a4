"""Market segmentation using k-means on log prices and log context length.

Centroids are initialized from equal-sized buckets ordered by input price, not randomly as in
Spark ML, so the result is deterministic and never fits worse than that initial split.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    expr,
    from_json,
    lit,
    log,
    struct,
    transform,
)

from pricetrail.operators.json_fields import filter_without_pushdown
from pricetrail.operators.windows import with_global_row_number
from pricetrail.schemas import INPUT_PRICE, OUTPUT_PRICE
from pricetrail.session import checkpoint

Centroid = Sequence[float]

_MEASURES = (INPUT_PRICE, OUTPUT_PRICE, "context_length")
_FEATURE_COLUMNS = ("log_input", "log_output", "log_context")

# K-means stops once an iteration reassigns no more than this fraction of the models.
_CONVERGENCE_TOLERANCE = 0.005


def market_segments(listed_models: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each paid model with a known context length a `segment`, numbered from the cheapest."""
    has_positive_measures = expr(
        " AND ".join(f"{measure} > 0" for measure in _MEASURES)
    )
    features = [
        log(measure).alias(name) for measure, name in zip(_MEASURES, _FEATURE_COLUMNS)
    ]
    models = checkpoint(
        filter_without_pushdown(listed_models, has_positive_measures).select(
            "model_id", *_MEASURES, *features
        )
    )

    segment = lit(1)
    if centroids := _init_centroids(models, num_segments):
        points = checkpoint(
            models.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("weight"))
        )
        centroids, means = _run_kmeans(points, centroids, num_segments)
        segment_ids = {
            index: rank + 1 for rank, index in enumerate(sorted(means, key=means.get))
        }
        segment = lit([segment_ids.get(index, 0) for index in range(len(centroids))])[
            _nearest_centroid(centroids)
        ]
    return models.select("model_id", *_MEASURES, segment.alias("segment"))


def _init_centroids(models: DataFrame, k: int) -> list[Centroid]:
    bucket_size, remainder = divmod(models.count(), k)
    boundaries = [
        bucket_size * bucket + min(bucket, remainder) for bucket in range(1, k)
    ]
    bucket = sum(
        [(col("position") > boundary).cast("int") for boundary in boundaries], lit(0)
    )
    ranked = with_global_row_number(models, [INPUT_PRICE, "model_id"]).withColumn(
        "weight", lit(1)
    )
    return sorted(
        row.mean
        for row in ranked.groupBy(bucket.alias("group")).agg(_mean_vector()).collect()
    )


def _run_kmeans(
    points: DataFrame, centroids: list[Centroid], k: int
) -> tuple[list[Centroid], dict[int, Centroid]]:
    """Run Lloyd's algorithm, one aggregation per step. Return centroids and non-empty cluster means."""
    previous: tuple[list[Centroid], dict[int, Centroid]] | None = None
    while True:
        is_reassigned = (
            col("nearest") != _nearest_centroid(previous[0]) if previous else lit(True)
        )
        reassigned_count = F.sum(is_reassigned.cast("int") * col("weight"))
        clusters = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest")
            .agg(
                _mean_vector(),
                F.sum("weight").alias("size"),
                reassigned_count.alias("moved"),
            )
            .collect()
        )
        if sum(row.moved for row in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            row.size for row in clusters
        ):
            return previous

        means = {row.nearest: row.mean for row in clusters}
        previous = (centroids, means)
        centroids = [means[index] for index in sorted(means)]
        if len(centroids) < k:
            outlier = _farthest_point(points, centroids)
            if outlier is None:
                return previous
            previous, centroids = None, [*centroids, outlier]


def _farthest_point(points: DataFrame, centroids: list[Centroid]) -> Centroid | None:
    """Return the point farthest from its centroid to reseed an empty cluster; None if all fit exactly."""
    distance = array_min(_squared_distances(centroids))
    distance, *point = points.agg(F.max(struct(distance, *_FEATURE_COLUMNS))).first()[0]
    return point if distance > 1e-20 else None


def _mean_vector() -> Column:
    means = ", ".join(
        f"sum({name} * weight) / sum(weight)" for name in _FEATURE_COLUMNS
    )
    return expr(f"array({means}) AS mean")


def _squared_distances(centroids: list[Centroid]) -> Column:
    # Pass centroids as data, not inlined constants, so Spark compiles one class for all iterations.
    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return transform(
        centroid_array,
        lambda centroid: sum(
            (centroid[i] - col(name)) ** 2 for i, name in enumerate(_FEATURE_COLUMNS)
        ),
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    indexed_distances = transform(
        _squared_distances(centroids),
        lambda distance, i: struct(distance, i.alias("index")),
    )
    return array_min(indexed_distances)["index"]

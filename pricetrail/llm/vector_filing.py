"""Assignment of vectors to the leaves of a k-means tree that grows deeper in dense regions.

A tree fitted on a sample has a fixed number of leaves, so leaf size and search time would grow
linearly with the table. Oversized leaves are therefore split on the cluster.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    row_number,
    xxhash64,
)

from pricetrail.llm.kmeans_tree import KMeansTree, k_means
from pricetrail.llm.literals import nested_literal
from pricetrail.llm.tasks import Batches, map_partitions
from pricetrail.operators.joins import broadcast_if_small
from pricetrail.session import materialize

_MAX_SPLIT_LEVELS = 3
_SAMPLES_PER_CENTROID = 64


class LeafAssignment(NamedTuple):
    """Materialized `entries`, the tree, and per-leaf row and approximate distinct vector counts.

    Each entry has `vec_id`, `vector`, `leaf` and `content`, a hash of the vector.
    """

    entries: DataFrame
    tree: Broadcast[KMeansTree]
    leaf_sizes: np.ndarray
    different: np.ndarray


def partition_vectors(
    vectors: DataFrame,
    tree: KMeansTree,
    branching: int,
    max_leaf_size: int,
    max_nodes: int,
) -> LeafAssignment:
    """Assign (`vec_id`, `vector`) rows to leaves, splitting oversized leaves.

    Leaves with more than `max_leaf_size` distinct vectors are split largest first, for a few levels
    and while the tree stays within `max_nodes`. A leaf that remains oversized keeps all its rows.
    """
    assignment = _assign_to_leaves(vectors, tree)
    for _ in range(_MAX_SPLIT_LEVELS):
        child_counts = _parts(
            assignment.different,
            branching,
            max_leaf_size,
            max_nodes - len(tree.centres),
        )
        if not child_counts.any() or not (
            centroids := _split_leaves(assignment, child_counts)
        ):
            break
        tree = tree.with_children(centroids)
        assignment = _assign_to_leaves(assignment.entries.select(vectors.columns), tree)
    return assignment


def limit_duplicate_vectors(entries: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most `max_copies` entries per distinct vector, preferring the smallest ids.

    Vectors over the limit are identified by hash, so no other vectors are shuffled.
    """
    counts = entries.groupBy("content").count()
    frequent = materialize(
        counts.where(col("count") > max_copies).select("content"), "frequent"
    )
    if frequent.isEmpty():
        return entries
    frequent = broadcast_if_small(frequent)
    row_num = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ranked = (
        entries.join(frequent, "content", "left_semi")
        .distinct()
        .withColumn("place", row_num)
    )
    capped = materialize(
        ranked.where(col("place") <= max_copies).drop("place"), "copies"
    )
    return entries.join(frequent, "content", "left_anti").unionByName(capped)


def vector_schema(vectors: DataFrame, extra_fields: str) -> str:
    """Build a DDL schema of `vec_id`, `vector` (typed as in `vectors`) and `extra_fields`."""
    return f"vec_id bigint, vector {dict(vectors.dtypes)['vector']}, {extra_fields}"


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two to avoid overflow when squared."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def lookup_by_leaf(values: np.ndarray, data_type: str = "bigint") -> Column:
    """Return a column that indexes `values` by each row's `leaf`."""
    return nested_literal(values.tolist(), f"array<{data_type}>")[col("leaf")]


def _assign_to_leaves(vectors: DataFrame, tree: KMeansTree) -> LeafAssignment:
    broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tree)
    num_nodes, dim = tree.centres.shape

    def add_leaf_column(batches: Batches) -> Batches:
        for batch in batches:
            leaves = broadcast_tree.value.leaves_of(
                l2_normalize(as_matrix(batch["vector"], dim))
            )
            yield batch.append_column("leaf", pa.array(leaves))

    assigned = map_partitions(
        vectors, add_leaf_column, vector_schema(vectors, "leaf int")
    )
    entries = materialize(assigned.withColumn("content", xxhash64("vector")), "vectors")
    distinct_count = approx_count_distinct("content")
    counts = np.zeros((2, num_nodes), np.int64)
    for leaf, *leaf_counts in (
        entries.groupBy("leaf").agg(count("*"), distinct_count).collect()
    ):
        counts[:, leaf] = leaf_counts
    return LeafAssignment(entries, broadcast_tree, *counts)


def _parts(
    sizes: np.ndarray, branching: int, max_leaf_size: int, node_budget: int
) -> np.ndarray:
    """Return the number of children per leaf, aiming for half-full children. Most get none."""
    child_counts = np.minimum(-(-2 * sizes // max_leaf_size), branching) * (
        sizes > max_leaf_size
    )
    largest_first = np.argsort(-sizes, kind="stable")
    child_counts[
        largest_first[np.cumsum(child_counts[largest_first]) > node_budget]
    ] = 0
    return child_counts


def _split_leaves(
    assignment: LeafAssignment, child_counts: np.ndarray
) -> dict[int, np.ndarray]:
    """Fit each leaf's child centroids in a single task, using a small sample of the leaf."""
    dim = assignment.tree.value.centres.shape[1]

    def fit_centroids(sample: pa.Table) -> pa.Table:
        leaf = sample["leaf"][0].as_py()
        points = l2_normalize(as_matrix(sample.sort_by("draw")["vector"], dim))
        centroids = k_means(points, child_counts[leaf], np.random.default_rng(leaf))
        return pa.table({"leaf": np.int32([leaf]), "means": [centroids.ravel()]})

    fraction = lookup_by_leaf(
        _SAMPLES_PER_CENTROID * child_counts / np.maximum(assignment.different, 1),
        "double",
    )
    candidates = assignment.entries.select(
        "leaf", "vector", col("content").alias("draw")
    )
    samples = (
        candidates.where(col("draw") / 2.0**64 + 0.5 < fraction)
        .distinct()
        .groupBy("leaf")
    )
    fitted = (
        samples.applyInArrow(fit_centroids, "leaf int, means array<double>")
        .toArrow()
        .sort_by("leaf")
    )
    return {
        leaf.as_py(): np.asarray(centroids.values).reshape(-1, dim)
        for leaf, centroids in zip(fitted["leaf"], fitted["means"])
        if len(centroids) > dim
    }

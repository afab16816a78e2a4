"""Verify near-duplicate edges within candidate buckets without enumerating all pairs.

Bucket DataFrames have `bucket`, `node`, `size` and the bucket's `pivot`. Text DataFrames have
`node` and `text`. Comparing each member with its pivot resolves a bucket of near-duplicates in
linear time. Members left outside their bucket's largest component (strays) are then compared with
the rest of the bucket in blocks. Every edge is verified on full shingle sets, and the two steps
together yield exactly the same connected components as comparing all pairs within each bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from pricetrail.llm.similarity import SimilarityConfig
from pricetrail.llm.tasks import (
    Batches,
    chunk_slices,
    map_partitions,
    sum_over_partitions,
    text_chunks,
)
from pricetrail.llm.text import RaggedArray, as_signed
from pricetrail.session import materialize

_COUNTERS = 2**20
_MIN_TEXTS_PER_BLOCK = 64
_EDGE_SCHEMA = "node bigint, other bigint"


def group_by_rare_shingles(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket texts by their rarest shingles, so that every similar pair shares a bucket.

    This is prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). Texts that only share boilerplate have rarer shingles of their own, so they
    never become candidates. Frequencies are approximated with a fixed number of hashed counters,
    because the filter is exact under any ordering as long as all texts use the same one.
    """

    def get_counter_indices(shingle_sets: RaggedArray) -> np.ndarray:
        return as_signed(shingle_sets.values % np.uint64(_COUNTERS))

    def count_shingles(batches: Batches) -> np.ndarray:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in text_chunks(batches):
            np.add.at(counts, get_counter_indices(similarity.sets(batch["text"])), 1)
        return counts

    sc = texts_df.sparkSession.sparkContext
    frequencies = sc.broadcast(sum_over_partitions(texts_df, count_shingles, _COUNTERS))

    def extract_prefix_shingles(batches: Batches) -> Batches:
        for batch in text_chunks(batches):
            sets = similarity.sets(batch["text"])
            by_rarity = sets.values[
                np.lexsort((frequencies.value[get_counter_indices(sets)], sets.owners))
            ]
            positions = RaggedArray.ranges(0, similarity.prefix_sizes(sets.sizes))
            yield pa.record_batch(
                {
                    "bucket": as_signed(
                        by_rarity[sets.bounds[positions.owners] + positions.values]
                    ),
                    "node": batch["node"].take(positions.owners),
                    "size": sets.sizes[positions.owners],
                    "place": positions.values,
                }
            )

    schema = "bucket bigint, node bigint, size bigint, place bigint"
    members = materialize(
        map_partitions(texts_df, extract_prefix_shingles, schema), "prefixes"
    )
    # The member with the fewest rarer shingles is the most representative, so use it as the pivot.
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.min(struct("place", "size", "node"))["node"].alias("pivot"),
    )
    # Positional filter: a pair only needs its first common shingle's bucket, with no overlap before it.
    size = col("size")
    can_match = similarity.reached(size - col("place"), size, col("smallest"))
    joined = members.join(bucket_stats.where("members > 1"), "bucket")
    return joined.where(can_match).select("bucket", "node", "size", "pivot")


def find_pivot_edges(
    buckets: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each `node` to its matching pivots (`other`), comparing each pair once."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in text_chunks(batches):
            for pairs in (
                batch[row_slice] for row_slice in chunk_slices(batch["pivot_text"])
            ):
                node_sets, pivot_sets = similarity.sets(pairs["text"]), similarity.sets(
                    pairs["pivot_text"]
                )
                overlaps = [
                    len(np.intersect1d(node_sets[i], pivot_sets[i], assume_unique=True))
                    for i in range(len(pairs))
                ]
                is_match = similarity.reached(
                    np.array(overlaps), node_sets.sizes, pivot_sets.sizes
                )
                yield pairs.select(["node", "other"]).filter(is_match)

    pivots = texts_df.selectExpr("node AS other", "text AS pivot_text")
    pairs = (
        buckets.selectExpr("node", "pivot AS other").where("node != other").distinct()
    )
    return map_partitions(
        pairs.join(pivots, "other").join(texts_df, "node"), verify_pairs, _EDGE_SCHEMA
    )


def find_cross_component_edges(
    buckets: DataFrame,
    roots: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find the remaining edges between components in each bucket, given each node's current `root`.

    Each edge connects two roots. A block has about `block_shingles` shingles on each side.
    """

    def find_block_edges(block: pa.Table) -> pa.Table:
        return _find_spanning_edges(block, similarity)

    with_roots = buckets.where("node != pivot").join(roots, "node", "left")
    members = with_roots.select(
        "bucket", "node", "size", coalesce("root", "node").alias("root")
    )
    blocks = _stray_blocks(materialize(members, "members"), block_shingles).join(
        texts_df, "node"
    )
    return blocks.groupBy("bucket", "row", "column").applyInArrow(
        find_block_edges, _EDGE_SCHEMA
    )


def _stray_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Partition each bucket into a grid of blocks, with strays as rows and all members as columns.

    Each axis is split enough to fit in memory, and further if tasks would otherwise be idle.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def get_num_splits(num_shingles: Column, num_texts: Column) -> Column:
        min_splits = least(
            ceil(num_texts / _MIN_TEXTS_PER_BLOCK), lit(math.isqrt(num_partitions))
        )
        return greatest(ceil(num_shingles / block_shingles), min_splits)

    components = members.groupBy("bucket", "root").agg(
        F.sum("size").alias("shingles"), count("*").alias("texts")
    )
    main = F.max(struct("shingles", "texts", "root"))
    grids = components.groupBy("bucket").agg(
        main["root"].alias("main"),
        get_num_splits(
            F.sum("shingles") - main["shingles"], F.sum("texts") - main["texts"]
        ).alias("rows"),
        get_num_splits(F.sum("shingles"), F.sum("texts")).alias("columns"),
    )
    is_stray = col("root") != col("main")
    node_row = when(is_stray, pmod(xxhash64("node"), col("rows")))
    node_column = pmod(xxhash64("node"), col("columns"))
    column_cells = transform(
        expr("sequence(0, rows - 1)"), lambda row: array(row, node_column)
    )
    row_cells = transform(
        expr("sequence(0, columns - 1)"), lambda column: array(node_row, column)
    )
    cell = explode(
        when(is_stray, array_union(column_cells, row_cells)).otherwise(column_cells)
    )
    replicated = members.join(grids.where("rows > 0"), "bucket").withColumn(
        "cell", cell
    )
    return replicated.select(
        "bucket",
        col("cell")[0].alias("row"),
        col("cell")[1].alias("column"),
        "node",
        "root",
        node_row.eqNullSafe(col("cell")[0]).alias("asks"),
    )


def _find_spanning_edges(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each probe text (`asks`) with the block and emit one edge per component merge."""
    sets = similarity.sets(block["text"].combine_chunks())
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets, sizes = RaggedArray(shingle_ids, sets.bounds), sets.sizes
    roots = block["root"].to_numpy().copy()
    edges = []
    for probe_idx in np.flatnonzero(block["asks"].to_numpy()):
        in_probe = np.zeros(len(vocabulary), bool)
        in_probe[sets[probe_idx]] = True
        is_match = similarity.reached(
            sets.sums(in_probe[shingle_ids]), sizes, sizes[probe_idx]
        )
        matched_roots = np.unique(roots[is_match & (roots != roots[probe_idx])])
        if len(matched_roots):
            edges += [(roots[probe_idx], other) for other in matched_roots]
            roots[np.isin(roots, matched_roots)] = roots[probe_idx]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})

"""Approximate nearest neighbour search by cosine, using a k-means tree with calibrated recall.

The top levels of the tree are fitted on a bounded sample, and the tree grows as vectors are
assigned to leaves. Leaves are grouped into blocks of bounded size; an oversized leaf spans several.
Each query traverses the tree in best-bin-first order and is routed to the blocks of the leaves it
probes. A task loads one block at a time and streams the queries against it, so a search shuffles
each vector once, in its input precision, and calibration shuffles none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from pricetrail.llm.kmeans_tree import KMeansTree
from pricetrail.llm.rows import hash_sample
from pricetrail.llm.tasks import Batches, map_partitions
from pricetrail.llm.text import RaggedArray
from pricetrail.llm.vector_filing import (
    as_matrix,
    lookup_by_leaf,
    partition_vectors,
    l2_normalize,
    vector_schema,
    limit_duplicate_vectors,
)

_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"
_QUERY_BATCH_SIZE = 128
_PROBES_PER_BATCH = 4096
_PROBE_GROWTH_FACTOR = 1.1

# Matrix products round differently per row, so they only select candidates, within this margin.
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query (`visits`) and its `recall` against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """An index of stored `entries` (`vec_id`, `vector`, `leaf`) with its tree and leaf sizes."""

    entries: DataFrame
    tree: Broadcast[KMeansTree]
    leaf_sizes: np.ndarray
    block_rows: int
    _thinned: dict[int, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_rows: int = 50_000,
        branching: int = 32,
        leaf_size: int = 32,
        block_rows: int = 4096,
        max_tree_bytes: int = 64 * 1024**2,
    ) -> VectorIndex:
        """Index each `embedding` by its integer `vec_id`, fitting the tree on `sample_rows` rows.

        Leaves with more than `block_rows` vectors are split further, as long as the broadcast tree
        stays within `max_tree_bytes`.

        A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null
        or non-finite value, or does not have the most common dimension. Other columns are ignored.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_counts = valid_df.groupBy(size("vector").alias("length")).count()
        most_common = dim_counts.orderBy(desc("count"), "length").first()
        dim = most_common.length if most_common else 1
        valid_df = valid_df.where(size("vector") == dim)
        sample = l2_normalize(
            as_matrix(_sample(valid_df, sample_rows).toArrow()["vector"], dim)
        )
        initial_tree = KMeansTree.fit(sample, branching, leaf_size)
        max_nodes = max_tree_bytes // initial_tree.centres[0].nbytes
        partitioned = partition_vectors(
            valid_df, initial_tree, branching, block_rows, max_nodes
        )
        return cls(
            partitioned.entries, partitioned.tree, partitioned.leaf_sizes, block_rows
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> Calibration:
        """Increase the probe count until sample recall minus two standard errors reaches `recall`.

        Ground truth comes from a brute-force search that broadcasts up to `sample_queries` queries.
        """
        sample = _sample(self._fitting(queries), sample_queries).toArrow()
        exact_df = self._brute_force(sample, k)
        true_leaves = dict(
            exact_df.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        probe_ranks = []
        for query_id, query in zip(sample["vec_id"].to_pylist(), self._points(sample)):
            if query_id in true_leaves:
                traversal = _traverse_leaves(self.tree.value, self.leaf_sizes, query)
                probe_ranks.append(_get_probe_ranks(traversal, true_leaves[query_id]))
        visits = 1
        while probe_ranks:
            recalls = np.array([(ranks <= visits).mean() for ranks in probe_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1.0
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)
        return Calibration(visits, 1.0)

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return the top `k` in `visits` leaves as `query_id`, `rank`, `vec_id` and `score`.

        A query never matches its own id, and probes enough leaves to find `k` neighbours if that
        many exist. The score is double-precision cosine similarity, and ties go to the smaller id.
        Duplicate rows count once. An id with several vectors can match once per vector, and as a
        query gets a single merged result list.
        """
        return self._search(self._fitting(queries), k, max(visits, k + 1)).drop("leaf")

    def layout(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's first block and block count for a top-`k` search.

        Small adjacent leaves share a block. Duplicates that cannot be in the top `k` are excluded,
        so a heavily duplicated vector does not increase query fan-out.
        """
        sizes = np.zeros_like(self.leaf_sizes)
        for leaf, row_count in self._contenders(k).groupBy("leaf").count().collect():
            sizes[leaf] = row_count
        first_block = (np.cumsum(sizes) - sizes) // self.block_rows
        return first_block, np.maximum(sizes // self.block_rows, 1)

    @property
    def _width(self) -> int:
        return self.tree.value.centres.shape[1]

    def _points(self, rows: pa.Table) -> np.ndarray:
        return l2_normalize(as_matrix(rows["vector"], self._width))

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(size("vector") == self._width)

    def _contenders(self, k: int) -> DataFrame:
        """Limit duplicate vectors to the smallest ids, which win ties: `k` plus the query's own."""
        if k not in self._thinned:
            self._thinned[k] = limit_duplicate_vectors(self.entries, k + 1)
        return self._thinned[k]

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        dim = self._width
        queries_bc = self.entries.sparkSession.sparkContext.broadcast(
            queries.combine_chunks()
        )

        def scan_batches(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                block = _VectorBlock(pa.table(batch), dim)
                for query_batch in queries_bc.value.to_batches(_QUERY_BATCH_SIZE):
                    yield block.nearest(query_batch, k)

        candidates = self._contenders(k) if len(queries) else self.entries.limit(0)
        return _top_k_per_query(
            map_partitions(candidates, scan_batches, _SEARCH_RESULT_SCHEMA), k
        )

    def _search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        tree = self.tree
        sizes = self.leaf_sizes
        dim = self._width
        first_block, block_counts = self.layout(k)

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                for row, query in enumerate(
                    l2_normalize(as_matrix(batch["vector"], dim))
                ):
                    leaves = np.int32(
                        sorted(
                            islice(_traverse_leaves(tree.value, sizes, query), visits)
                        )
                    )
                    probes = RaggedArray.ranges(
                        first_block[leaves], block_counts[leaves]
                    )
                    yield from _build_probe_batches(
                        batch[row : row + 1], leaves[probes.owners], probes.values
                    )

        def scan_blocks(batches: Batches) -> Batches:
            for _, runs in groupby(
                _split_sorted_batches(batches), key=lambda run: run["block"][0].as_py()
            ):
                yield from _scan_block(runs, dim, k)

        schema = vector_schema(queries, "leaves array<int>, block bigint")
        probes_df = map_partitions(queries, route_queries, schema).withColumn(
            "is_query", lit(True)
        )
        salt = pmod(xxhash64("vec_id"), lookup_by_leaf(block_counts))
        candidates = self._contenders(k).withColumns(
            {"block": lookup_by_leaf(first_block) + salt, "is_query": lit(False)}
        )
        union_df = candidates.unionByName(probes_df, allowMissingColumns=True)
        sorted_df = union_df.repartition("block").sortWithinPartitions(
            "block", "is_query", "leaf"
        )
        return _top_k_per_query(
            map_partitions(sorted_df, scan_blocks, _SEARCH_RESULT_SCHEMA), k
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    **options: int,
) -> DataFrame:
    """Index `vectors`, calibrate for `recall` and find each query's top `k`. See `VectorIndex`.

    Adds the measured recall as `calibrated_recall`. Returns no rows if there are no valid vectors.
    """
    index = VectorIndex.build(vectors, **options)
    calibration = index.calibrate(queries, k, recall)
    neighbours = index.search(queries, k, calibration.visits)
    return neighbours.withColumn("calibrated_recall", lit(calibration.recall))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    precision = (
        "float" if dict(vectors.dtypes).get("embedding") == "array<float>" else "double"
    )
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"cast(embedding AS array<{precision}>) AS vector"
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return typed_df.where(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )


def _sample(vectors: DataFrame, limit: int) -> DataFrame:
    return hash_sample(vectors, xxhash64("vec_id"), limit)


def _traverse_leaves(
    tree: KMeansTree, leaf_sizes: np.ndarray, query: np.ndarray
) -> Iterator[int]:
    """Yield the non-empty leaves in best-bin-first order."""
    return (leaf for leaf in tree.best_bins(query) if leaf_sizes[leaf])


def _get_probe_ranks(traversal: Iterator[int], leaves: list[int]) -> np.ndarray:
    """Return the 1-based positions of `leaves` in `traversal`, stopping once all are found."""
    ranks = (
        rank
        for rank, leaf in enumerate(traversal, 1)
        for _ in range(leaves.count(leaf))
    )
    return np.fromiter(ranks, np.int64, len(leaves))


def _build_probe_batches(
    query: pa.RecordBatch, leaves: np.ndarray, blocks: np.ndarray
) -> Batches:
    """Replicate a query once per block, with the `leaves` to probe. `blocks` must be sorted."""
    block_ids, starts = np.unique(blocks, return_index=True)
    block_leaves = RaggedArray(leaves, np.append(starts, len(blocks))).to_arrow()
    for probes in pa.table({"leaves": block_leaves, "block": block_ids}).to_batches(
        _PROBES_PER_BATCH
    ):
        copies = query.take(np.zeros(len(probes), np.int64))
        yield copies.append_column("leaves", probes["leaves"]).append_column(
            "block", probes["block"]
        )


def _split_sorted_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever `block` or `is_query` changes."""
    for batch in batches:
        keys = 2 * batch["block"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        boundaries = [*np.unique(keys, return_index=True)[1].tolist(), len(batch)]
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def _scan_block(batches: Batches, dim: int, k: int) -> Batches:
    entry_batches, block = [], None
    for batch in batches:
        if not batch["is_query"][0].as_py():
            entry_batches.append(batch)
        elif entry_batches:
            block = block or _VectorBlock(pa.Table.from_batches(entry_batches), dim)
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch[start : start + _QUERY_BATCH_SIZE]
                yield block.nearest(query_batch, k, query_batch["leaves"])


class _VectorBlock:
    """A block of deduplicated index entries. Probing by leaf requires rows sorted by leaf."""

    def __init__(self, rows: pa.Table, dim: int):
        dedup_keys = np.column_stack(
            [rows["vec_id"].to_numpy(), rows["content"].to_numpy()]
        )
        rows = rows.take(np.sort(np.unique(dedup_keys, axis=0, return_index=True)[1]))
        self.ids = rows["vec_id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.vectors = as_matrix(rows["vector"], dim)
        self.units = l2_normalize(self.vectors)

    def nearest(
        self,
        query_batch: pa.RecordBatch,
        k: int,
        probe_leaves: pa.ListArray | None = None,
    ) -> pa.RecordBatch:
        """Return each query's top `k` rows in its `probe_leaves`, or in all leaves if omitted."""
        query_ids = query_batch["vec_id"].to_numpy()
        queries = as_matrix(query_batch["vector"], self.vectors.shape[1])
        approx_scores = self._visited_cosines(l2_normalize(queries), probe_leaves)
        approx_scores[query_ids[:, None] == self.ids] = -np.inf
        kth = min(k, len(self.ids))
        cutoffs = (
            np.maximum(np.partition(approx_scores, -kth, axis=1)[:, -kth], -1)
            - _ROUNDING_MARGIN
        )

        top_rows, scores = [], []
        for query, is_candidate in zip(queries, approx_scores >= cutoffs[:, None]):
            rows = np.flatnonzero(is_candidate)
            vectors = self.vectors[rows]
            norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt(
                (query * query).sum()
            )
            exact_scores = (vectors * query).sum(axis=1) / norms
            top_k = np.lexsort((self.ids[rows], -exact_scores))[:k]
            top_rows.append(rows[top_k])
            scores.append(exact_scores[top_k])
        rows = np.concatenate(top_rows)
        return pa.record_batch(
            {
                "query_id": np.repeat(
                    query_ids, [len(matches) for matches in top_rows]
                ),
                "vec_id": self.ids[rows],
                "leaf": self.leaves[rows],
                "score": np.concatenate(scores),
            }
        )

    def _visited_cosines(
        self, queries: np.ndarray, probe_leaves: pa.ListArray | None
    ) -> np.ndarray:
        """Return query-by-row cosine similarities, with -inf for rows outside the probed leaves."""
        if probe_leaves is None:
            return queries @ self.units.T
        cosines = np.full((len(queries), len(self.ids)), -np.inf)
        probes = RaggedArray.of_sizes(
            probe_leaves.flatten().to_numpy(), probe_leaves.value_lengths().to_numpy()
        )
        query_indices = probes.owners
        for leaf in np.unique(probes.values):
            rows = slice(*np.searchsorted(self.leaves, [leaf, leaf + 1]))
            leaf_queries = query_indices[probes.values == leaf]
            cosines[leaf_queries, rows] = queries[leaf_queries] @ self.units[rows].T
        return cosines


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    # Rank before deduplicating so each task can prune to its local top k before the shuffle.
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k_df = matches.withColumn("rank", dense_rank().over(window)).where(
        col("rank") <= k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score", "leaf").distinct()

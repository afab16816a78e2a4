"""Pack tokenized documents into fixed-capacity sequences, with a lower bound on their count.

Each task packs the documents it tokenized using best-fit decreasing, in pools of bounded size, and
compares each pool's sequence count with a lower bound. Pools above the bound shuffle and repack
their partially filled sequences. Repacking shuffles lengths, not tokens, and skips full sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pricetrail.llm.bins import best_fit_decreasing, bin_count_lower_bound
from pricetrail.llm.tasks import (
    BATCH_BYTES,
    Batches,
    sanitize_text,
    map_partitions,
    text_chunks,
)
from pricetrail.llm.text import RaggedArray
from pricetrail.llm.tokenizing import Encoder, encoder_for, pack_token_ids
from pricetrail.session import materialize

PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "token_ids",
    "sequence_id",
    "offset",
)

_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint, offered boolean"
_SEQUENCES_PER_TASK = 2**36
_PIECES_PER_REPACK = 20_000

# An optimal pool cannot improve alone, but other pools' pieces may fit in this much free capacity.
_REPACK_MIN_FREE_FRACTION = 1 / 32


@dataclass(frozen=True)
class PackingResult:
    """The packed `pieces`, the number of `sequences`, and a `lower_bound` on that number.

    Each piece has a `doc_id`, an index (`piece`) and `start` within the document, a `length`,
    `token_ids` as little-endian unsigned 32-bit integers, and a `sequence_id` and `offset`.
    """

    pieces: DataFrame
    sequences: int
    lower_bound: int

    def assembled(self) -> DataFrame:
        """Return one row per sequence, with `token_ids` and its pieces' `doc_ids` and `offsets`."""
        parts = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
        grouped_df = self.pieces.groupBy("sequence_id").agg(parts.alias("parts"))
        token_ids = aggregate(
            "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        )
        return grouped_df.select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    pool_tokens: int = 6_000_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Tokenize `text`, append `end_id` to each document, and pack to minimize the sequence count.

    Only documents longer than `capacity` are split, into full pieces and a remainder. A task
    buffers about `pool_tokens` tokens at a time. Repacking stops when the sequence count reaches
    the lower bound or a round does not reduce it.

    A null or empty text yields only `end_id`. Every row is packed, including duplicates and rows
    whose integer `doc_id` is null. Equal-length pieces are packed in input order. Other columns
    are ignored. Empty input produces no pieces.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_and_pack(batches: Batches) -> Batches:
        pieces = _tokenize_and_split(
            batches, encoder_for(tokenizer_bc.value), capacity, end_id
        )
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in _group_into_pools(pieces, pool_tokens):
            bins, offsets = best_fit_decreasing(pool["length"].to_numpy(), capacity)
            yield from _with_placements(
                pool, next_id + bins, offsets, capacity
            ).to_batches()
            next_id += bins.max() + 1

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    schema = f"doc_id bigint, piece int, start bigint, length bigint, token_ids binary, {_PLACEMENT_SCHEMA}"
    pieces = materialize(map_partitions(texts, tokenize_and_pack, schema), "pieces")

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    return _repack_toward_lower_bound(
        pieces, bin_count_lower_bound(histogram), capacity, max_exchanges
    )


def _tokenize_and_split(
    batches: Batches, encoder: Encoder, capacity: int, end_id: int
) -> Batches:
    for batch in text_chunks(batches, BATCH_BYTES):
        ids = encoder.encode(batch["text"])
        terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
        sizes = ids.sizes + 1
        piece_indices = RaggedArray.ranges(0, -(-sizes // capacity))
        starts = piece_indices.values * capacity
        lengths = np.minimum(sizes[piece_indices.owners] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(piece_indices.owners),
                "piece": piece_indices.values.astype(np.int32),
                "start": starts,
                "length": lengths,
                "token_ids": pack_token_ids(
                    RaggedArray.of_sizes(terminated_ids, lengths)
                ),
            }
        )


def _group_into_pools(pieces: Batches, pool_tokens: int) -> Iterator[pa.Table]:
    buffer, token_count = [], 0
    for batch in pieces:
        buffer.append(batch)
        token_count += batch["length"].to_numpy().sum()
        if token_count >= pool_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _with_placements(
    pool: pa.Table, sequence_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.Table:
    """Add `sequence_id` and `offset`, and flag sequences eligible for repacking as `offered`."""
    lengths = pool["length"].to_numpy()
    used_ids, bins = np.unique(sequence_ids, return_inverse=True)
    free_capacity = capacity - np.bincount(bins, lengths)
    is_optimal = len(used_ids) == bin_count_lower_bound(
        np.bincount(lengths, minlength=capacity + 1)
    )
    is_candidate = free_capacity > (
        capacity * _REPACK_MIN_FREE_FRACTION if is_optimal else 0
    )
    placements = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "offered": is_candidate[bins],
    }
    return pa.table(dict(zip(pool.column_names, pool.columns)) | placements)


def _repack_toward_lower_bound(
    pieces: DataFrame, lower_bound: int, capacity: int, max_exchanges: int
) -> PackingResult:
    join_key = struct("sequence_id", "offset").alias("home")
    candidates = pieces.where("offered").select(
        join_key, "length", "sequence_id", "offset", "offered"
    )
    finalized = candidates.limit(0)
    num_sequences = initial_count = _count_sequences(pieces)
    for iteration in range(max_exchanges):
        num_pools = (
            math.ceil(candidates.count() / _PIECES_PER_REPACK)
            if num_sequences > lower_bound
            else 0
        )
        if not num_pools:
            break
        repacked = materialize(
            _repack_sequences(candidates, num_pools, iteration, capacity), "exchange"
        )
        num_saved = _count_sequences(candidates) - _count_sequences(repacked)
        num_sequences -= num_saved
        finalized = finalized.union(repacked.where("NOT offered"))
        candidates = repacked.where("offered")
        if not num_saved or num_pools == 1:
            break
    if num_sequences < initial_count:
        payloads = pieces.where("offered").select(
            join_key, "doc_id", "piece", "start", "token_ids"
        )
        reassigned = payloads.join(finalized.union(candidates), "home").drop("home")
        pieces = pieces.where("NOT offered").unionByName(reassigned)
    return PackingResult(pieces.select(*PIECE_COLUMNS), num_sequences, lower_bound)


def _count_sequences(pieces: DataFrame) -> int:
    return pieces.where(col("offset") == 0).count()


def _repack_sequences(
    candidates: DataFrame, num_pools: int, seed: int, capacity: int
) -> DataFrame:
    """Hash-partition sequences into pools, and repack each pool if that uses fewer sequences."""

    def repack(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_ids = pool["sequence_id"].to_numpy()
        offsets = pool["offset"].to_numpy()
        free_ids = np.unique(sequence_ids)
        bins, new_offsets = best_fit_decreasing(pool["length"].to_numpy(), capacity)
        if bins.max() + 1 < len(free_ids):
            sequence_ids = free_ids[bins]
            offsets = new_offsets
        return _with_placements(pool, sequence_ids, offsets, capacity)

    pool_id = pmod(xxhash64("sequence_id", lit(seed)), lit(num_pools))
    return candidates.groupBy(pool_id).applyInArrow(repack, candidates.schema)

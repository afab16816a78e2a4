"""Running NumPy code inside Spark tasks in bounded memory, and combining what the tasks find."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, make_valid_utf8

Batches = Iterable[pa.RecordBatch]

# Work on this much text makes arrays that fit a core's cache.
CHUNK_BYTES = 512 * 1024

# Spark's default is eight times this, and each task holds several copies outside its heap.
BATCH_BYTES = 8 * 1024**2
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHARD_VALUES = 8192
_TASKS_PER_SUM = 1024
_MAX_HELD_KEYS = 1_500_000


def _prepare_workers() -> None:
    """Bound the batches that Python gets, unless the session has a bound of its own.

    A local session's workers are also shown where the library is. On a cluster, install it or ship
    it with `--py-files`.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def sanitize_text(text: Column | str) -> Column:
    """Null becomes the empty text, and bytes that are not UTF-8 the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of about `size` bytes. A longer text stays whole."""
    lengths = np.asarray(pc.binary_length(texts))
    cuts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def text_chunks(batches: Batches, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column `text` has about `size` bytes."""
    return (
        batch[rows]
        for batch in batches
        if len(batch)
        for rows in chunk_slices(batch["text"], size)
    )


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, text: Column | str
) -> Column:
    """A column that `compute` makes from whole texts, a chunk at a time."""

    def by_chunk(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[rows]) for rows in chunk_slices(texts)])

    _prepare_workers()
    by_chunk.__name__ = compute.__name__
    return arrow_udf(by_chunk, returns)(sanitize_text(text))


def map_partitions(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """The rows that `compute` makes from the batches of each partition."""
    _prepare_workers()
    return rows.mapInArrow(compute, schema)


def sum_over_partitions(
    rows: DataFrame, compute: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Add up the arrays of `size` floats that `compute` makes from each partition.

    They are added in shards and on two levels, so nothing ever holds one array per task.
    """
    schema = "task int, shard int, amounts binary"

    def shards(batches: Batches) -> Batches:
        task = TaskContext.get().partitionId()
        amounts = compute(batches).astype(np.float32)
        for start in range(0, size, _SHARD_VALUES):
            if (part := amounts[start : start + _SHARD_VALUES]).any():
                yield _shard_row(task, start, part)

    def add(group: pa.Table) -> pa.Table:
        parts = group.sort_by("task")["amounts"]
        total = sum(np.frombuffer(part.as_buffer(), np.float32) for part in parts)
        return pa.table(
            _shard_row(pc.min(group["task"]).as_py(), group["shard"][0].as_py(), total)
        )

    nearby = map_partitions(rows, shards, schema).groupBy(
        "shard", expr(f"task div {_TASKS_PER_SUM}")
    )
    totals = nearby.applyInArrow(add, schema).groupBy("shard").applyInArrow(add, schema)
    result = np.zeros(size, np.float32)
    for row in totals.collect():
        result[row.shard : row.shard + _SHARD_VALUES] = np.frombuffer(
            row.amounts, np.float32
        )
    return result


def _shard_row(task: int, shard: int, amounts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "task": np.int32([task]),
            "shard": np.int32([shard]),
            "amounts": [amounts.tobytes()],
        }
    )


def partial_counts(keys: Iterable[tuple[str, np.ndarray]]) -> Batches:
    """Count arrays of 64-bit keys by label, as rows of `label`, `key` and `count`.

    Counts are handed on whenever memory fills, so Spark has to add up the rows of a key.
    """
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0
    for label, values in keys:
        counted = np.unique(values.view(np.int64), return_counts=True)
        held.setdefault(label, []).append(counted)
        size += len(counted[0])
        if size > _MAX_HELD_KEYS:
            held = {name: [_merge_counts(parts)] for name, parts in held.items()}
            size = sum(len(parts[0][0]) for parts in held.values())
            if size > _MAX_HELD_KEYS // 2:
                yield from _counts_to_batches(held)
                held, size = {}, 0
    yield from _counts_to_batches(held)


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(counts[order], starts)


def _counts_to_batches(held: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Batches:
    for label, parts in held.items():
        keys, counts = _merge_counts(parts)
        yield pa.record_batch(
            {"label": pa.repeat(label, len(keys)), "key": keys, "count": counts}
        )

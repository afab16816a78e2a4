"""Table-backed state for streaming jobs.

Late rows must never be dropped, so a watermark could never evict anything from a state store. The
jobs keep state in tables instead, which other consumers can read and which make replays idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from pricetrail.operators.joins import filter_by_keys
from pricetrail.operators.windows import get_top_n
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.releases import ReleaseStore
from pricetrail.sources.table import Table


class BatchLog:
    """A log partitioned by date and batch ID, so a replayed batch overwrites its own partitions."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self._days = DatePartitionedTable(spark, path, _with_batch_id(table))

    def append(self, df: DataFrame, batch_id: int) -> list[date]:
        """Write a batch's rows and return the affected partition dates."""
        table = self._days.table
        writer = table.writer(df.withColumn("batch_id", lit(batch_id)))
        self._days.save(
            writer.partitionBy(table.day_column, "batch_id").format("parquet")
        )
        return self._days.days_with(f"batch_id={batch_id}")

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return self.by_batch(days).drop("batch_id")

    def by_batch(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the logged rows, including the `batch_id` that wrote each one."""
        return self._days.read(days)


class KeyedTable:
    """A merge-on-read table with one row per key that supports batch upserts.

    Parquet cannot be updated in place, and a full rewrite for every small batch would not scale.
    Instead, each batch appends its rows as a new part, reads take the latest row per key, and the
    table is compacted once it has `max_parts` parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        key: str,
        max_parts: int = 16,
    ):
        self._spark = spark
        self._table = _with_batch_id(table)
        self._key = key
        self._max_parts = max_parts
        self._releases = ReleaseStore(spark, path)

    def includes(self, batch_id: int) -> bool:
        """Return whether a batch has been upserted. Its ID is committed together with its rows."""
        release = self._releases.current()
        return release is not None and release.notes["batch_id"] >= batch_id

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally filtered to the keys in `matching`."""
        release = self._releases.current()
        if release is None:
            return self._table.empty(self._spark).drop("batch_id")
        df = release.read(self._table)
        if matching is not None:
            df = filter_by_keys(df, matching.select(self._key).distinct())
        if len(release.parts(self._table)) > 1:
            df = self._newest(df)
        return df.select(self._table.names).drop("batch_id")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows for new keys and replace rows for existing keys."""
        df = df.withColumn("batch_id", lit(batch_id))
        base_release = self._releases.current()
        if base_release and len(base_release.parts(self._table)) >= self._max_parts:
            df = self._newest(
                self._table.conform(df).union(base_release.read(self._table))
            )
            base_release = None
        release = self._releases.begin()
        release.write(self._table, df, onto=base_release)
        release.publish(batch_id=batch_id)

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_top_n(df, [desc("batch_id")], 1, per=[self._key])


def _with_batch_id(table: Table) -> Table:
    return replace(table, columns={**table.columns, "batch_id": "bigint"})

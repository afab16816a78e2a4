"""Date-partitioned tables written with dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from pricetrail.sources.folder import Folder
from pricetrail.sources.table import Table

_TOMBSTONE_MARKER = "_WITHDRAWN"
_MAX_CONCURRENT_LISTINGS = 16


class DatePartitionedTable:
    """A table stored under `path/<day column>=YYYY-MM-DD/`. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        if table.day_column is None:
            raise ValueError(
                f"{table.name} has no day column, so its days cannot be replaced."
            )
        self.spark = spark
        self.table = table
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self.folder.create()

    def days(self) -> list[date]:
        """Return sorted, non-tombstoned dates from directory names, without running a Spark job."""
        return sorted(set(self.days_with()) - set(self.days_with(_TOMBSTONE_MARKER)))

    def days_with(self, *path_parts: str) -> list[date]:
        """Return the dates of partitions containing the given path, or all if it is omitted."""
        matches = self.folder.find(
            "/".join([f"{self.table.day_column}=*", *path_parts])
        )
        return [
            date.fromisoformat(path.split("/")[0].partition("=")[2]) for path in matches
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions' files are not listed."""
        return self.scan(self.spark.read.format("parquet"), days).selectExpr(
            self.table.names
        )

    def scan(
        self, reader: DataFrameReader, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read partitions in the reader's format, adding each row's source file as `file_path`."""
        partition_dates = (
            self.days() if days is None else sorted(set(days).intersection(self.days()))
        )
        if not partition_dates:
            return self.table.empty(self.spark).selectExpr("*", "'' AS file_path")
        paths = [f"{self.path}/{self._folder_of(day)}" for day in partition_dates]
        df = reader.schema(self.table.schema).option("basePath", self.path).load(paths)
        return df.select("*", "_metadata.file_path")

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. The table is unchanged if a task fails."""
        self.save(self.table.writer(df).format("parquet"))

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        self.table.writer(df).parquet(self.path, mode="append")

    def save(self, writer: DataFrameWriter) -> None:
        """Run a partitioned writer, overwriting only the partitions it has rows for."""
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )

    def withdraw(self, days: Iterable[date]) -> None:
        """Soft-delete partitions until they are next overwritten. Files are kept for inspection."""
        for day in set(days).intersection(self.days()):
            self.folder.write_text(f"{self._folder_of(day)}/{_TOMBSTONE_MARKER}", "")

    def stamps(self) -> dict[str, str]:
        """Map each partition date (YYYY-MM-DD, sorted) to a fingerprint that changes on overwrite.

        Spark includes a write ID in each file name, so one name identifies the write. Partitions
        are listed concurrently, because even a single glob would list them sequentially.
        """

        def get_fingerprint(day: date) -> tuple[str, str]:
            return day.isoformat(), next(
                self.folder.find(f"{self._folder_of(day)}/[^_.]*"), ""
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
            return dict(pool.map(get_fingerprint, self.days()))

    def _folder_of(self, day: date) -> str:
        return f"{self.table.day_column}={day.isoformat()}"

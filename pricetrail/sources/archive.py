"""Raw archive of fetched catalogue documents, retained so that tables can be rebuilt.

`documents/snapshot_date=YYYY-MM-DD/` contains JSON Lines files with one response body per line,
which keeps files large and splittable regardless of shard count. `responses/` logs every response
with its validation result, fetch time, source and, if it was archived, file path.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    expr,
    isnull,
    json_tuple,
    lit,
    replace,
    when,
    xxhash64,
)

from pricetrail.operators.joins import filter_by_keys
from pricetrail.schemas import RESPONSES
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.table import Table

VERDICTS = Table(
    "verdicts",
    {
        **{
            name: data_type
            for name, data_type in RESPONSES.columns.items()
            if name != "body"
        },
        "verdict": "string",
        "record_count": "bigint",
        "bad_records": "bigint",
        "digest": "bigint",
    },
    day_column="snapshot_date",
)

RESPONSE_LOG = Table(
    "response_log",
    {**VERDICTS.columns, "is_archived": "boolean", "path": "string"},
    day_column="snapshot_date",
)

_DOCUMENT_KEY = ["snapshot_date", "digest"]


def document_digest(body: Column | str) -> Column:
    """Return the content hash used to join a logged response to its archived document."""
    return xxhash64(_replace_line_breaks(body))


def _replace_line_breaks(body: Column | str) -> Column:
    # Valid JSON has line breaks only between tokens, so values are unaffected.
    return replace(replace(body, lit("\n"), lit(" ")), lit("\r"), lit(" "))


class Archive:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.documents_path = f"{path}/documents"
        self.log = DatePartitionedTable(spark, f"{path}/responses", RESPONSE_LOG)
        self._lines = self._documents_as("value", "string")

    def days(self) -> list[date]:
        """Return the dates with at least one archived document."""
        return self._lines.days()

    def replace_days(
        self, days: Collection[date], documents_df: DataFrame, log_df: DataFrame
    ) -> None:
        """Write each document's `body`, then write the log with each document's file path."""
        lines_df = documents_df.select(
            "snapshot_date", _replace_line_breaks("body").alias("value")
        )
        self._lines.save(lines_df.write.partitionBy("snapshot_date").format("text"))
        paths_df = (
            self._stored(days)
            .groupBy(_DOCUMENT_KEY)
            .agg(F.min("file_path").alias("path"))
        )
        joined_df = log_df.join(paths_df, _DOCUMENT_KEY, "left")
        self.log.replace_days(
            joined_df.withColumn("path", expr("if(is_archived, path, NULL)"))
        )

    def bodies(self, days: Collection[date], entries_df: DataFrame) -> DataFrame:
        """Join log entries for the given dates to their archived `body`."""
        matched_df = filter_by_keys(
            self._stored(days), entries_df.select(_DOCUMENT_KEY)
        )
        return entries_df.join(
            matched_df.select(*_DOCUMENT_KEY, "body").distinct(), _DOCUMENT_KEY
        )

    def records(self, days: Collection[date], multi_line: bool = False) -> DataFrame:
        """Explode each document's `data` array into rows with a model ID, raw JSON and source file.

        A malformed or empty document produces one row with a null ID. Set `multi_line` for dates
        that another tool archived as one pretty-printed document per file.
        """
        reader = self.spark.read.format("json").option("multiLine", multi_line)
        records_df = (
            self._documents_as("data", "array<string>")
            .scan(reader, days)
            .select(
                "snapshot_date",
                explode_outer("data").alias("raw_json"),
                col("file_path").alias("source_file"),
            )
        )
        return records_df.select("*", json_tuple("raw_json", "id").alias("model_id"))

    def manifest(self, days: Collection[date] | None = None) -> DataFrame:
        """Return one row per archived document, with its file path. Reads only the log."""
        archived_df = self.log.read(days).where("is_archived")
        return archived_df.select(
            "snapshot_date",
            "shard_id",
            "response_id",
            col("fetched_at").alias("ingested_at"),
            "source",
            "record_count",
            "path",
        )

    def rejected_responses(self) -> DataFrame:
        """Return the responses that failed validation, with the reason in `verdict`."""
        return (
            self.log.read()
            .where("verdict != 'ok'")
            .drop("is_archived", "digest", "path")
        )

    def coverage(self, days: Collection[date] | None = None) -> DataFrame:
        """Count archived records and shards with no archived document, per logged date."""
        archived_records = F.max(when(col("is_archived"), col("record_count")))
        return (
            self.log.read(days)
            .groupBy("snapshot_date", "shard_id")
            .agg(archived_records.alias("records"))
            .groupBy("snapshot_date")
            .agg(
                count_if(isnull("records")).alias("missing_shards"),
                F.sum("records").alias("archived_records"),
            )
        )

    def _stored(self, days: Collection[date]) -> DataFrame:
        lines_df = self._lines.scan(self.spark.read.format("text"), days)
        return lines_df.withColumnRenamed("value", "body").withColumn(
            "digest", xxhash64("body")
        )

    def _documents_as(self, column: str, data_type: str) -> DatePartitionedTable:
        columns = {"snapshot_date": "date", column: data_type}
        table = Table("documents", columns, day_column="snapshot_date")
        return DatePartitionedTable(self.spark, self.documents_path, table)

"""Streaming ingestion of fetched responses into the raw table and price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, every, isnotnull, struct, when, xxhash64

from pricetrail.jobs.extract import archive_validated_responses, validate_responses
from pricetrail.jobs.load import LOAD_REPORT, DayLoadResult, load_days
from pricetrail.plans.history import repair_days
from pricetrail.schemas import HISTORY, RAW, RESPONSES
from pricetrail.session import checkpoint
from pricetrail.sources.archive import VERDICTS, Archive
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.releases import VersionedTable
from pricetrail.streaming.job import StreamJob
from pricetrail.streaming.state import BatchLog


class IncrementalIngest(StreamJob):
    """Validates incoming responses, loads complete days, and updates the price history.

    Each response is validated once. Every day in a batch is re-evaluated from all its verdicts so
    far, so the tables do not depend on arrival order. A day may be loaded, corrected, or retracted
    if a new shard has only failed responses. Response bodies are re-read only if the day's selected
    responses have changed, and the history is rewritten only if a raw partition has changed.
    """

    source = RESPONSES

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.verdicts = BatchLog(spark, f"{path}/verdicts", VERDICTS)
        self.archive = Archive(spark, f"{path}/archive")
        self.raw = DatePartitionedTable(spark, f"{path}/raw", RAW)
        self.load_report = DatePartitionedTable(
            spark, f"{path}/load_report", LOAD_REPORT
        )
        self.history = VersionedTable(spark, f"{path}/history", HISTORY)
        self._inbox = BatchLog(spark, f"{path}/inbox", RESPONSES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = self._inbox.append(batch_df, batch_id)
        self.verdicts.append(validate_responses(batch_df), batch_id)
        checksums = self._choices(affected_days)

        # Checksums are committed with the history, so an interrupted batch is fully reprocessed.
        old_checksums = self.history.notes().get("choices", {})
        days_to_load = [
            day
            for day, checksum in checksums.items()
            if checksum not in (None, old_checksums.get(str(day)))
        ]
        load_results = [
            DayLoadResult(day, "incomplete")
            for day, checksum in checksums.items()
            if checksum is None
        ]
        if days_to_load:
            verdicts_df = checkpoint(self.verdicts.read(days_to_load).distinct())
            archive_validated_responses(
                self.archive, self._inbox.read(days_to_load), verdicts_df
            )
            load_results += load_days(self.archive, self.raw, days_to_load)
        self.raw.withdraw(
            result.snapshot_date for result in load_results if not result.is_loaded
        )
        self.load_report.replace_days(LOAD_REPORT.from_rows(self.spark, load_results))

        loaded_days = self.raw.days()
        new_checksums = {
            str(day): checksums.get(day, old_checksums.get(str(day)))
            for day in loaded_days
        }
        if changed_days := [
            day
            for day in affected_days
            if new_checksums.get(str(day)) != old_checksums.get(str(day))
        ]:
            repaired_df = repair_days(
                self.history.read(), self.raw.read(), changed_days, loaded_days
            )
            self.history.replace(repaired_df, choices=new_checksums)

    def result(self) -> DataFrame:
        return self.history.read()

    def _choices(self, days: list[date]) -> dict[date, int | None]:
        """Return a checksum of each day's selected responses, or None if a shard has no valid one."""
        valid_response = when(
            col("verdict") == "ok", struct("fetched_at", "response_id")
        )
        by_shard = self.verdicts.read(days).groupBy("snapshot_date", "shard_id")
        checksum = when(every(isnotnull("last")), bit_xor(xxhash64("last")))
        latest_valid_df = by_shard.agg(F.max(valid_response).alias("last"))
        return dict(latest_valid_df.groupBy("snapshot_date").agg(checksum).collect())

"""Base class that sets up the file source, trigger and checkpoint for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetrail.session import configure
from pricetrail.sources.folder import Folder
from pricetrail.sources.table import Table


class StreamJob(ABC):
    """Streams from a Parquet directory and stores its tables and checkpoint under `path`."""

    source: Table

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Replaying the latest batch is idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output table."""

    def start(
        self,
        landing_path: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without an `interval` (e.g. "5 minutes"), stop once caught up."""
        if Folder(self.spark, landing_path).is_file():
            # The file source requires a directory or glob, so express a single file as a glob.
            parent, separator, file_name = landing_path.rpartition("/")
            landing_path = f"{parent}{separator}{{{file_name}}}"
        reader = self.spark.readStream.schema(self.source.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            reader.parquet(landing_path)
            .selectExpr(self.source.names)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, landing_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all currently available files and return the result."""
        self.start(landing_path, files_per_batch).awaitTermination()
        return self.result()

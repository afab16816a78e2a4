"""Streaming aggregation of price lookups into hourly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from pricetrail.functions.dates import hour_start, utc_day
from pricetrail.functions.prices import to_dollars
from pricetrail.operators.joins import filter_by_keys
from pricetrail.plans.lookups import price_as_of, token_cost
from pricetrail.schemas import LOOKUPS
from pricetrail.session import checkpoint
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.table import Table
from pricetrail.streaming.job import StreamJob
from pricetrail.streaming.state import BatchLog

PRICED_LOOKUPS = Table(
    "priced_lookups",
    {
        "asked_on": "date",
        "hour_start": "timestamp",
        "lookup_id": "bigint",
        "is_listed": "boolean",
        "microdollars": "decimal(38,6)",
    },
    day_column="asked_on",
)

HOURLY_TOTALS = Table(
    "hourly_totals",
    {
        "asked_on": "date",
        "hour_start": "timestamp",
        "lookups": "bigint",
        "listed_lookups": "bigint",
        "priced_lookups": "bigint",
        "total_cost": "decimal(38,2)",
    },
    day_column="asked_on",
)


class LookupPricing(StreamJob):
    """Prices lookups against a static history, deduplicates them, and aggregates them by hour.

    Duplicates share a timestamp, so they land in the same date partition of the log and only the
    days in a batch are re-aggregated. Only history versions for the batch's models are shuffled.
    """

    source = LOOKUPS

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        super().__init__(spark, path)
        self._history = history
        self._priced = BatchLog(spark, f"{path}/priced", PRICED_LOOKUPS)
        self._totals = DatePartitionedTable(spark, f"{path}/totals", HOURLY_TOTALS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        versions_df = checkpoint(
            filter_by_keys(self._history, batch_df.select("model_id").distinct())
        )
        priced_df = price_as_of(batch_df, versions_df).select(
            utc_day("asked_at").alias("asked_on"),
            hour_start("asked_at").alias("hour_start"),
            "lookup_id",
            (col("status") == "listed").alias("is_listed"),
            token_cost().alias("microdollars"),
        )
        affected_days = self._priced.append(priced_df, batch_id)
        self._totals.replace_days(
            self._priced.read(affected_days)
            .distinct()
            .groupBy("asked_on", "hour_start")
            .agg(
                count("*").alias("lookups"),
                count_if("is_listed").alias("listed_lookups"),
                count("microdollars").alias("priced_lookups"),
                coalesce(to_dollars(F.sum("microdollars")), lit(0)).alias("total_cost"),
            )
        )

    def result(self) -> DataFrame:
        return self._totals.read().drop("asked_on")

"""A daily fact table, refreshed incrementally, that serves chart queries without a full scan."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricetrail.functions.keys import extract_provider
from pricetrail.plans.marts import DAILY_SOURCE_COLUMNS, daily_prices
from pricetrail.plans.staging import stage
from pricetrail.schemas import BLENDED_PRICE, DAILY_PRICES, INPUT_PRICE, OUTPUT_PRICE
from pricetrail.session import cached
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.releases import ReleaseStore

# Maximum number of providers to push down to the scan as a filter for file skipping.
MAX_PUSHED_PROVIDERS = 1_000


class DailyFact:
    """The daily fact table, tracking which write of each raw partition it was built from."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatePartitionedTable(spark, f"{path}/days", DAILY_PRICES)
        self._progress = ReleaseStore(spark, f"{path}/progress")

    def replace_days(self, raw_rows: DataFrame) -> None:
        """Recompute and overwrite the partitions for the dates in `raw_rows`."""
        with cached(daily_prices(stage(raw_rows, DAILY_SOURCE_COLUMNS))) as daily:
            self.table.replace_days(daily)

    def refresh(self, raw: DatePartitionedTable) -> list[date]:
        """Recompute partitions that were added or overwritten in `raw`, and return their dates.

        Progress is committed last, so an interrupted refresh can safely be rerun.
        """
        last_release = self._progress.current()
        processed_stamps = last_release.notes["raw_days"] if last_release else {}
        stamps = raw.stamps()
        changed_days = [
            date.fromisoformat(day)
            for day in stamps
            if processed_stamps.get(day) != stamps[day]
        ]
        removed_days = set(self.table.days()) - set(raw.days())
        if changed_days or removed_days:
            self.replace_days(raw.read(changed_days))
            self.table.withdraw(removed_days)
            self._progress.begin().publish(raw_days=stamps)
        return changed_days

    def last_days(self, count: int) -> list[date]:
        """Return the `count` calendar days ending on the latest stored date, newest first."""
        stored_days = self.table.days()
        return (
            [stored_days[-1] - timedelta(days=offset) for offset in range(count)]
            if stored_days
            else []
        )

    def price_series(self, days: Iterable[date], providers: DataFrame) -> DataFrame:
        """Return prices on `days`, filtered by the `provider` column of `providers`."""
        prices = self.table.read(days).select(
            "snapshot_date",
            "model_id",
            "provider",
            INPUT_PRICE,
            OUTPUT_PRICE,
            BLENDED_PRICE,
        )
        distinct_providers = providers.select("provider").dropna().distinct()
        provider_names = [
            row.provider for row in distinct_providers.take(MAX_PUSHED_PROVIDERS + 1)
        ]
        if len(provider_names) > MAX_PUSHED_PROVIDERS:
            return prices.join(distinct_providers, "provider", "left_semi").select(
                prices.columns
            )
        return prices.where(col("provider").isin(provider_names))

    def model_series(
        self, model_id: str | None, raw: DatePartitionedTable
    ) -> DataFrame:
        """Return one model's daily rows, with `source_file` and `loaded_at` from the raw table.

        Also filters on provider, because it is the leading sort key of the fact table's files.
        """
        model_filter = col("model_id") == lit(model_id).cast("string")
        provider = extract_provider(lit(model_id).cast("string"))
        prices = self.table.read().where(model_filter & (col("provider") == provider))
        lineage = (
            raw.read()
            .where(model_filter)
            .select("snapshot_date", "source_file", "loaded_at")
        )
        return prices.join(lineage, "snapshot_date", "left").select(
            "model_id",
            "snapshot_date",
            "provider",
            "context_length",
            "max_completion_tokens",
            INPUT_PRICE,
            OUTPUT_PRICE,
            BLENDED_PRICE,
            "is_variable_pricing",
            "is_free",
            "source_file",
            "loaded_at",
        )

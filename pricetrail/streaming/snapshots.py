"""Streaming jobs that incrementally update tables from raw snapshot rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from pricetrail.functions.prices import paid_offer
from pricetrail.operators.joins import filter_by_keys
from pricetrail.operators.snapshots import get_latest_per_key
from pricetrail.operators.windows import get_top_n
from pricetrail.plans.marts import (
    DAILY_SOURCE_COLUMNS,
    PRICE_COLUMN_BY_SIDE,
    daily_prices,
    provider_totals,
    unpack_cheapest,
)
from pricetrail.plans.moves import ALERT_THRESHOLD_PERCENT
from pricetrail.plans.staging import stage
from pricetrail.schemas import (
    INPUT_PRICE,
    OUTPUT_PRICE,
    PRICE_TYPE,
    PROVIDER_SUMMARY,
    RAW,
    STAGED,
)
from pricetrail.session import cached, checkpoint
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.table import Table
from pricetrail.streaming.job import StreamJob
from pricetrail.streaming.state import BatchLog, KeyedTable

LAST_PRICES = Table(
    "last_prices",
    STAGED.pick("model_id", "snapshot_date", "provider", INPUT_PRICE, OUTPUT_PRICE),
)
SEEN_PRICES = Table("seen_prices", LAST_PRICES.columns, day_column="snapshot_date")

PRICE_ALERTS = Table(
    "price_alerts",
    {
        **STAGED.pick("model_id", "snapshot_date"),
        "side": "string",
        "previous_date": "date",
        "provider": "string",
        "old_price": PRICE_TYPE,
        "new_price": PRICE_TYPE,
        "is_withdrawn": "boolean",
    },
    day_column="snapshot_date",
)

_DETAIL_COLUMNS = STAGED.pick(
    "provider",
    "model_name",
    "context_length",
    INPUT_PRICE,
    OUTPUT_PRICE,
    "is_variable_pricing",
    "is_free",
)

MODEL_DETAILS = Table(
    "model_details",
    {
        "model_id": "string",
        **_DETAIL_COLUMNS,
        "first_seen_date": "date",
        "last_seen_date": "date",
        "days_listed": "bigint",
    },
)

PROVIDER_TOTALS = Table(
    "provider_totals",
    PROVIDER_SUMMARY.pick(
        "provider",
        "snapshot_date",
        "model_count",
        "free_model_count",
        "max_context_length",
        "cheapest_paid_model_id",
        "cheapest_paid_blended_price",
    ),
    day_column="snapshot_date",
)


class PriceAlerts(StreamJob):
    """Raises an alert when a price changes by more than 50% from the model's previous row.

    Rows may arrive out of order. An in-order row only needs its model's latest prices. A late row
    is merged into the model's logged prices and the following row is re-evaluated, which may
    raise, update or withdraw an alert.
    """

    source = RAW

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._seen = BatchLog(spark, f"{path}/prices", SEEN_PRICES)
        self._last_prices = KeyedTable(
            spark, f"{path}/last_prices", LAST_PRICES, "model_id"
        )
        self._alerts = BatchLog(spark, f"{path}/alerts", PRICE_ALERTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._last_prices.includes(batch_id):
            return
        affected_days = self._seen.append(stage(batch_df, SEEN_PRICES.names), batch_id)
        incoming_df = self._seen.by_batch(affected_days).where(
            col("batch_id") == batch_id
        )
        df = incoming_df.unionByName(
            self._known_rows(incoming_df, batch_id), allowMissingColumns=True
        )

        is_new = isnotnull("batch_id")
        prices = struct("snapshot_date", *PRICE_COLUMN_BY_SIDE.values())
        model_window = Window.partitionBy("model_id").orderBy(
            "snapshot_date", "batch_id"
        )
        preceding_window = model_window.rowsBetween(Window.unboundedPreceding, -1)
        previous_baseline = last(when(~is_new, prices), ignorenulls=True).over(
            preceding_window
        )
        df = df.select(
            *LAST_PRICES.names,
            lag(prices).over(model_window).alias("before"),
            when(~is_new, previous_baseline).alias("judged_against"),
            lead("snapshot_date").over(model_window).isNull().alias("is_last"),
        )
        baseline_changed = ~col("before").eqNullSafe(col("judged_against"))
        df = df.withColumn("notices", when(baseline_changed, self._notices_of_row()))

        # Write alerts first: until the prices are committed, a replay produces the same alerts.
        with cached(df.where("is_last OR size(notices) > 0")) as updates_df:
            self._alerts.append(updates_df.select("*", inline("notices")), batch_id)
            self._last_prices.upsert(updates_df.where("is_last"), batch_id)

    def notices(self) -> DataFrame:
        """Return every alert event (raised, updated or withdrawn) with its `batch_id`."""
        return self._alerts.by_batch()

    def result(self) -> DataFrame:
        alert_key = ["model_id", "snapshot_date", "side"]
        latest_df = get_top_n(self.notices(), [desc("batch_id")], 1, per=alert_key)
        return (
            latest_df.where("NOT is_withdrawn")
            .select(PRICE_ALERTS.names)
            .drop("is_withdrawn")
        )

    def _known_rows(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each incoming model's latest stored row, or all stored rows if it has late data."""
        latest_df = checkpoint(self._last_prices.read(matching=incoming_df))
        latest_dates_df = latest_df.selectExpr("model_id", "snapshot_date AS newest")
        late_rows_df = incoming_df.join(latest_dates_df, "model_id").where(
            "snapshot_date < newest"
        )
        late_keys_df = checkpoint(late_rows_df.select("model_id").distinct())
        if late_keys_df.isEmpty():
            return latest_df
        logged_df = (
            self._seen.by_batch().where(col("batch_id") < batch_id).drop("batch_id")
        )
        return latest_df.join(late_keys_df, "model_id", "left_anti").unionByName(
            filter_by_keys(logged_df, late_keys_df)
        )

    @staticmethod
    def _notices_of_row() -> Column:
        def exceeds_threshold(old: Column, new: Column) -> Column:
            return (
                (old > 0) & (F.abs(new - old) * 100 > old * ALERT_THRESHOLD_PERCENT)
            ).eqNullSafe(True)

        events = []
        for side, price_column in PRICE_COLUMN_BY_SIDE.items():
            old, new = col("before")[price_column], col(price_column)
            event = struct(
                lit(side).alias("side"),
                col("before.snapshot_date").alias("previous_date"),
                old.alias("old_price"),
                new.alias("new_price"),
                (~exceeds_threshold(old, new)).alias("is_withdrawn"),
            )
            was_raised = exceeds_threshold(col("judged_against")[price_column], new)
            events.append(when(exceeds_threshold(old, new) | was_raised, event))
        return array_compact(array(*events))


class ModelUpsert(StreamJob):
    """Upserts each model's latest details and listing period. Rows may arrive out of order."""

    source = RAW

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._models = KeyedTable(spark, f"{path}/models", MODEL_DETAILS, "model_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._models.includes(batch_id):
            return
        detail_columns = list(_DETAIL_COLUMNS)
        existing_df = self._models.read(matching=batch_df)
        staged_df = stage(batch_df, ["model_id", "snapshot_date", *detail_columns])
        merged_df = get_latest_per_key(
            staged_df, "model_id", "snapshot_date", detail_columns, existing_df
        )
        self._models.upsert(merged_df, batch_id)

    def result(self) -> DataFrame:
        return self._models.read()


class ProviderSummary(StreamJob):
    """Maintains each provider's daily counts and cheapest paid model. Rows may arrive out of order.

    Each batch logs its partial aggregates, and only the affected days are re-aggregated.
    """

    source = RAW

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._parts = BatchLog(spark, f"{path}/parts", PROVIDER_TOTALS)
        self._summary = DatePartitionedTable(spark, f"{path}/summary", PROVIDER_TOTALS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        grain = ["provider", "snapshot_date"]
        batch_totals_df = (
            daily_prices(stage(batch_df, DAILY_SOURCE_COLUMNS))
            .groupBy(*grain)
            .agg(*provider_totals())
        )
        affected_days = self._parts.append(unpack_cheapest(batch_totals_df), batch_id)

        offer = paid_offer("cheapest_paid_blended_price", "cheapest_paid_model_id")
        merged_df = (
            self._parts.read(affected_days)
            .groupBy(*grain)
            .agg(
                F.sum("model_count").alias("model_count"),
                F.sum("free_model_count").alias("free_model_count"),
                F.max("max_context_length").alias("max_context_length"),
                F.min(offer).alias("cheapest"),
            )
        )
        self._summary.replace_days(unpack_cheapest(merged_df))

    def result(self) -> DataFrame:
        return self._summary.read()

"""Input readers for the built-in queries, backed by a directory of tables or a warehouse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricetrail import schemas
from pricetrail.operators.snapshots import get_latest_snapshot
from pricetrail.plans import marts
from pricetrail.plans.staging import stage, stage_last_seen
from pricetrail.session import configure, new_scratch_path
from pricetrail.sources.releases import Release, VersionedTable
from pricetrail.sources.table import Table
from pricetrail.sources.warehouse import Warehouse


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Return a reader for `data_dir`, using stored marts if it is a warehouse with a release."""
    warehouse = Warehouse(spark, str(data_dir))
    release = warehouse.releases.current()
    return PublishedInputs(warehouse, release) if release else Inputs(spark, data_dir)


class Inputs:
    """Reads `<data_dir>/<table name>.parquet` and recomputes marts without persisting them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.folder = str(data_dir).rstrip("/")

    def path_of(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return table.read(self.spark, self.path_of(table))

    @cached_property
    def raw(self) -> DataFrame:
        return self.read(schemas.RAW)

    @cached_property
    def responses(self) -> DataFrame:
        return self.read(schemas.RESPONSES)

    @cached_property
    def pending(self) -> DataFrame:
        return self.read(schemas.PENDING)

    @cached_property
    def history(self) -> DataFrame:
        return self.read(schemas.HISTORY)

    @cached_property
    def lookups(self) -> DataFrame:
        return self.read(schemas.LOOKUPS)

    @cached_property
    def filters(self) -> DataFrame:
        return self.read(schemas.FILTERS)

    def staged(self, *columns: str) -> DataFrame:
        """Stage the snapshot date, model ID and requested columns without parsing other fields."""
        return stage(
            self.raw, list(dict.fromkeys(["snapshot_date", "model_id", *columns]))
        )

    def listed(self, *extra_columns: str) -> DataFrame:
        """Return the latest snapshot's models with names, limits, prices and `extra_columns`."""
        return get_latest_snapshot(
            self.staged(*schemas.LATEST.names, *extra_columns), "snapshot_date"
        )

    def as_last_seen(self, *columns: str) -> DataFrame:
        """Return the requested columns from the latest record of every model ever listed."""
        return stage_last_seen(self.raw, columns)

    def daily(self) -> DataFrame:
        return marts.daily_prices(self.staged(*marts.DAILY_SOURCE_COLUMNS))

    def changes(self) -> DataFrame:
        return marts.price_changes(self.history)

    def dimension(self) -> DataFrame:
        return marts.model_dimension_from_raw(self.raw, self.history)

    def new_table(
        self, table: Table, initial_df: DataFrame | None = None
    ) -> VersionedTable:
        """Create a versioned table in the shared scratch directory, separate from the inputs."""
        return VersionedTable(
            self.spark, new_scratch_path(self.spark, table.name), table, initial_df
        )

    def new_warehouse(
        self, initial_history_df: DataFrame | None = None, database: str | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for running full jobs."""
        root = new_scratch_path(self.spark, "warehouse")
        return Warehouse(self.spark, root, initial_history_df, database)


class PublishedInputs(Inputs):
    """Reads a warehouse release, parsing JSON only for data not available in its marts."""

    def __init__(self, warehouse: Warehouse, release: Release):
        super().__init__(warehouse.spark, warehouse.root)
        self._release = release
        self._by_day = {
            store.table.name: store for store in (warehouse.raw, warehouse.responses)
        }

    def path_of(self, table: Table) -> str:
        store = self._by_day.get(table.name)
        return store.path if store else super().path_of(table)

    def read(self, table: Table) -> DataFrame:
        if table is schemas.HISTORY:
            return self._release.read(table)
        store = self._by_day.get(table.name)
        return store.read() if store else super().read(table)

    def listed(self, *extra_columns: str) -> DataFrame:
        if set(extra_columns) <= set(schemas.MODEL_DIMENSION.names):
            return self.dimension().where("is_active")
        return super().listed(*extra_columns)

    def as_last_seen(self, *columns: str) -> DataFrame:
        if set(columns) <= set(schemas.MODEL_DIMENSION.names):
            return self.dimension()
        return super().as_last_seen(*columns)

    def daily(self) -> DataFrame:
        return self._release.read(schemas.DAILY_PRICES)

    def changes(self) -> DataFrame:
        return self._release.read(schemas.PRICE_CHANGES)

    def dimension(self) -> DataFrame:
        return self._release.read(schemas.MODEL_DIMENSION)

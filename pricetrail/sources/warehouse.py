"""Access to all of the daily job's tables under a single root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.schemas import BATCH_REPORT, HISTORY, MARTS, RAW, RESPONSES
from pricetrail.session import configure
from pricetrail.sources.archive import Archive
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.releases import Release, ReleaseStore, VersionedTable
from pricetrail.sources.table import Table


class Warehouse:
    """Storage for fetched responses, the archive, the raw table, and history and mart releases.

    `starting_history` is an external history that seeds the first release. If `database` is set,
    each published build also registers the marts under stable names in that catalog database.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        starting_history: DataFrame | None = None,
        database: str | None = None,
    ):
        self.spark = configure(spark)
        self.root = root
        self.database = database
        self.responses = DatePartitionedTable(spark, f"{root}/responses", RESPONSES)
        self.archive = Archive(spark, f"{root}/archive")
        self.raw = DatePartitionedTable(spark, f"{root}/raw", RAW)
        self.batch_reports = VersionedTable(
            spark, f"{root}/batch_reports", BATCH_REPORT
        )
        self.releases = ReleaseStore(spark, f"{root}/releases")
        self._starting_history = starting_history

    def published(self, table: Table) -> DataFrame:
        """Read a table from the current release. Before the first, it is empty unless seeded."""
        return self._read(self.releases.current(), table)

    def published_tables(self) -> dict[str, DataFrame]:
        """Return the history and marts keyed by table name, all read from the same release."""
        release = self.releases.current()
        return {table.name: self._read(release, table) for table in (HISTORY, *MARTS)}

    def _read(self, release: Release | None, table: Table) -> DataFrame:
        if release:
            return release.read(table)
        if table is HISTORY and self._starting_history is not None:
            return self._starting_history
        return table.empty(self.spark)

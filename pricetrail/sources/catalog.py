"""Register published tables under stable names in the Spark catalog, for SQL-only readers.

Each name is a view that selects the current release from an external table, `NAME_releases`,
partitioned by release and date. Replacing the view switches readers over atomically, without
copying any data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pricetrail.sources.folder import Folder
from pricetrail.sources.releases import Release
from pricetrail.sources.table import Table


def register_tables(release: Release, tables: Sequence[Table], database: str) -> None:
    """Point each table's `database.NAME` view at a published release. Idempotent."""
    sql = release.root.spark.sql
    root = release.root.path
    database = "`" + database.replace("`", "``") + "`"
    sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(f'{root}/_catalog')}"
    )
    for table in tables:
        external_table = f"{database}.{table.name}_releases"
        partition_columns = ", ".join(filter(None, ["release", table.day_column]))
        sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({table.schema}, release int) USING parquet"
            f" PARTITIONED BY ({partition_columns}) LOCATION {_quote_sql_string(root)}"
        )
        if partitions := " ".join(_partition_clauses(release, table)):
            sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partitions}")
    for table in tables:
        sql(
            f"CREATE OR REPLACE VIEW {database}.{table.name} AS SELECT {', '.join(table.names)}"
            f" FROM {database}.{table.name}_releases"
            f" WHERE release IN ({', '.join(map(str, release.parts(table)))})"
        )


def _partition_clauses(release: Release, table: Table) -> Iterator[str]:
    for release_number in release.parts(table):
        path = release.path_of(table, release_number)
        if table.day_column is None:
            yield f"PARTITION (release = {release_number}) LOCATION {_quote_sql_string(path)}"
            continue
        for partition_dir in Folder(release.root.spark, path).find(
            f"{table.day_column}=*"
        ):
            date_spec = f"{table.day_column} = {_quote_sql_string(partition_dir.partition('=')[2])}"
            yield f"PARTITION (release = {release_number}, {date_spec}) LOCATION {_quote_sql_string(f'{path}/{partition_dir}')}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

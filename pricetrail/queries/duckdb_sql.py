"""DuckDB reference SQL used by the tests to verify query results.

The statements favour readability over performance and never run on Spark. A file in `sql/` can
declare dependencies on other files in `-- uses:` lines, where `name = file` substitutes that file's
query for the named table in all subsequent SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pricetrail import schemas

_SQL_FOLDER = files(__package__) / "sql"
_TIMESTAMPED_INPUTS = (
    schemas.RAW,
    schemas.RESPONSES,
    schemas.PENDING,
    schemas.HISTORY,
    schemas.LOOKUPS,
)


def has_statement(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a single SELECT over views named after the input tables, using naive UTC timestamps."""
    body = _resolve_dependencies(name)
    utc_ctes = {}
    for table in _TIMESTAMPED_INPUTS:
        if table.name in body:
            timestamp_cols = [
                column
                for column, dtype in table.columns.items()
                if dtype == "timestamp"
            ]
            replacements = ", ".join(
                f"make_timestamp(epoch_us({c})) AS {c}" for c in timestamp_cols
            )
            utc_ctes[table.name] = (
                f"SELECT * REPLACE ({replacements}) FROM {table.name}"
            )
    return _build_cte_query(utc_ctes, body)


def _resolve_dependencies(name: str) -> str:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE):
        for dependency in line.split(","):
            names = [part.strip() for part in dependency.split("=")]
            ctes[names[0]] = _resolve_dependencies(names[-1])
    return _build_cte_query(ctes, sql)


def _build_cte_query(ctes: dict[str, str], body: str) -> str:
    if not ctes:
        return body
    definitions = ",\n".join(f"{name} AS (\n{query}\n)" for name, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body}\n)"

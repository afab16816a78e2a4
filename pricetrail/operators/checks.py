"""Data quality checks, and a runner that counts violations and reports each check's status."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from pricetrail.operators.joins import bloom_filter_by_keys

Tables = Mapping[str, DataFrame]


def union_tables(tables: Tables, source_col: str, columns: Sequence[str]) -> DataFrame:
    """Union the given columns of several tables, recording each row's table name in `source_col`."""
    dfs = [
        df.select(lit(name).alias(source_col), *columns) for name, df in tables.items()
    ]
    return reduce(DataFrame.union, dfs)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], content: str | None = None
) -> DataFrame:
    """Return duplicate keys with their `occurrences`, ignoring keys that contain nulls.

    If `content` names a string column, `distinct_records` counts its distinct values. Only their
    SHA-256 digests are shuffled.
    """
    aggregations = [count("*").alias("occurrences")]
    if content:
        aggregations.append(
            count_distinct(unhex(sha2(content, 256))).alias("distinct_records")
        )
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*aggregations)
        .where("occurrences > 1")
    )


def find_null_values(
    df: DataFrame, severities: Mapping[str, str], context_cols: Sequence[str]
) -> DataFrame:
    """Return one row per null in a checked column, with `context_cols`, `column_name` and `severity`."""
    violations = [
        when(
            isnull(column),
            struct(lit(column).alias("column_name"), lit(severity).alias("severity")),
        )
        for column, severity in severities.items()
    ]
    return df.select(*context_cols, inline(array(*violations))).where(
        "column_name IS NOT NULL"
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return non-null child keys missing from the parent, with their row counts in `orphan_rows`."""
    counts_df = (
        child_df.where(isnotnull(key))
        .groupBy(*by, key)
        .agg(count("*").alias("orphan_rows"))
    )
    return counts_df.join(parent_df.select(key).distinct(), key, "left_anti").select(
        counts_df.columns
    )


def find_unexpected_values(
    df: DataFrame, allowed: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each disallowed `bad_value` in string or string array columns, with its `row_count`."""
    violations = []
    for column, values in allowed.items():
        is_array = isinstance(df.schema[column].dataType, ArrayType)
        unexpected = array_except(
            column if is_array else array(column), lit(list(values))
        )
        violations.append(
            struct(lit(column).alias("column_name"), unexpected.alias("values"))
        )
    return (
        df.select(inline(array(*violations)))
        .select("column_name", explode("values").alias("bad_value"))
        .where("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


@dataclass(frozen=True)
class Check:
    """A data quality check on one table.

    Set either `bad_row`, a SQL predicate that matches invalid rows, or `findings`, a query that
    returns the invalid values of `column` with a `failures` count for each.
    """

    table: str
    column: str
    name: str
    severity: str = "error"
    bad_row: str | None = None
    findings: Callable[[Tables], DataFrame] | None = None

    def offending_rows(self, tables: Tables) -> DataFrame:
        if self.bad_row:
            return tables[self.table].where(self.bad_row)
        return tables[self.table].join(self.findings(tables), self.column, "left_semi")


class CheckResult(NamedTuple):
    """The result of one check. `status` is `pass`, `skipped` or the check's severity."""

    table_name: str
    column_name: str
    check_name: str
    severity: str
    failures: int | None
    status: str

    @classmethod
    def of(cls, check: Check, failures: int | None) -> CheckResult:
        """Build a result from a failure count. `None` means the check was `skipped`."""
        status = (
            "skipped" if failures is None else check.severity if failures else "pass"
        )
        return cls(
            check.table, check.column, check.name, check.severity, failures, status
        )


def not_null(table: str, column: str, severity: str = "error") -> Check:
    """Build a check that counts one failure per row where the column is null."""
    return Check(table, column, "not_null", severity, bad_row=f"{column} IS NULL")


def non_negative(table: str, label: str, columns: Sequence[str]) -> Check:
    """Build a check that counts one failure per row where any of the columns is negative."""
    any_negative = " OR ".join(f"{column} < 0" for column in columns)
    return Check(table, label, "non_negative", bad_row=any_negative)


def unique(table: str, column: str) -> Check:
    """Build a check that counts one failure per duplicated value.

    For most rows only a 64-bit hash is shuffled. Rows with duplicate hashes are compared by value.
    """

    def find_violations(tables: Tables) -> DataFrame:
        hashed_df = (
            tables[table]
            .select(column)
            .dropna()
            .withColumn("_digest", xxhash64(column))
        )
        candidates_df = bloom_filter_by_keys(
            hashed_df, find_duplicate_keys(hashed_df, ["_digest"]).select("_digest")
        )
        return find_duplicate_keys(candidates_df, [column]).selectExpr(
            column, "1 AS failures"
        )

    return Check(table, column, "unique", findings=find_violations)


def accepted_values(table: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct value not in `values`."""

    def find_violations(tables: Tables) -> DataFrame:
        unexpected_df = find_unexpected_values(tables[table], {column: values})
        return unexpected_df.selectExpr(f"bad_value AS {column}", "1 AS failures")

    return Check(table, column, "accepted_values", findings=find_violations)


def relationships(table: str, column: str, parent_table: str) -> Check:
    """Build a referential integrity check that counts one failure per orphan row."""

    def find_violations(tables: Tables) -> DataFrame:
        orphans_df = find_orphan_keys(tables[table], tables[parent_table], column)
        return orphans_df.selectExpr(column, "orphan_rows AS failures")

    return Check(table, column, "relationships", findings=find_violations)


def run_checks(tables: Tables, checks: Sequence[Check]) -> list[CheckResult]:
    """Run all checks in a single query.

    A table's row predicates share one filtered scan, so Parquet statistics can skip files with no
    violations.
    """
    predicates_by_table = defaultdict(dict)
    failure_dfs = []
    for index, check in enumerate(checks):
        if check.bad_row:
            predicates_by_table[check.table][index] = f"({check.bad_row})"
        else:
            failure_dfs.append(
                check.findings(tables).selectExpr(f"{index} AS number", "failures")
            )
    for table, predicates in predicates_by_table.items():
        failed_checks_sql = ", ".join(
            f"if({predicate}, {index}, NULL)" for index, predicate in predicates.items()
        )
        invalid_df = tables[table].where(" OR ".join(predicates.values()))
        failure_dfs.append(
            invalid_df.selectExpr(
                f"explode(array({failed_checks_sql})) AS number", "1 AS failures"
            )
        )

    failure_counts = dict(
        reduce(DataFrame.union, failure_dfs).groupBy("number").sum("failures").collect()
    )
    return [
        CheckResult.of(check, failure_counts.get(index, 0))
        for index, check in enumerate(checks)
    ]


def count_status(results: Sequence[CheckResult], status: str) -> int:
    return sum(result.status == status for result in results)


def row_counts(dfs: Sequence[DataFrame]) -> list[int]:
    """Return the row count of each DataFrame using a single query."""
    indexed_dfs = [df.selectExpr(f"{index} AS number") for index, df in enumerate(dfs)]
    counts = dict(
        reduce(DataFrame.union, indexed_dfs).groupBy("number").count().collect()
    )
    return [counts.get(index, 0) for index in range(len(dfs))]

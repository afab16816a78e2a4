"""Test each type of data quality check against failing rows."""

from collections import Counter

from pricetrail.jobs.build import dry_run
from pricetrail.operators import checks
from pricetrail.queries.quality import quality_report
from pricetrail.schemas import HISTORY, RAW
from tests.builders import make_df, make_raw_row, make_record
from tests.compare import run_duckdb_query, collect_rows


def test_each_check_reports_failure_count_and_status(spark):
    rows = [
        ("a", "red", 1, -1),
        ("a", "Red", -1, -1),
        ("a", "Red", 0, None),
        (None, None, 1, 1),
    ]
    rows += [
        (None, "", 1, 1),
        ("b", "red", 1, 1),
        ("c", "red", 1, 1),
        ("c", "red", 1, 1),
    ]
    tables = {
        "child": make_df(spark, "key string; colour string; x int; y int", rows),
        "parent": make_df(spark, "key string", [("b",), ("b",), (None,)]),
    }
    suite = [
        checks.unique("child", "key"),
        checks.not_null("child", "key"),
        checks.not_null("child", "colour", "warn"),
        checks.not_null("child", "x"),
        checks.non_negative("child", "both", ["x", "y"]),
        checks.accepted_values("child", "colour", ["red"]),
        checks.relationships("child", "key", "parent"),
    ]
    assert [result[-2:] for result in checks.run_checks(tables, suite)] == [
        (2, "error"),
        (2, "error"),
        (1, "warn"),
        (0, "pass"),
        (2, "error"),
        (2, "error"),
        (5, "error"),
    ]


def test_exact_duplicates_are_distinguished_from_conflicts(spark):
    rows = [
        ("copy", "x"),
        ("copy", "x"),
        ("clash", "x"),
        ("clash", "y"),
        ("clash", None),
    ]
    records_df = make_df(spark, "key string; body string", [*rows, ("once", "x")])
    duplicates_df = checks.find_duplicate_keys(records_df, ["key"], content="body")
    assert collect_rows(duplicates_df) == [("clash", 3, 2), ("copy", 2, 1)]


def test_unexpected_value_is_counted_once_per_array(spark):
    rows = [(["x", "x", "ok", None],), (["x"],), ([],), (None,)]
    tags_df = make_df(spark, "tags array<string>", rows)
    assert collect_rows(checks.find_unexpected_values(tags_df, {"tags": ["ok"]})) == [
        ("tags", "x", 2)
    ]


def count_check_statuses(spark, records):
    raw_df = RAW.from_rows(spark, [make_raw_row(1, record) for record in records])
    return Counter(result.status for result in dry_run(raw_df, HISTORY.empty(spark)))


def test_missing_names_and_limits_only_warn(spark):
    assert count_check_statuses(spark, [make_record("a"), {"id": "b"}]) == {
        "pass": 21,
        "warn": 2,
    }


def test_staging_error_skips_downstream_checks(spark):
    assert count_check_statuses(spark, [make_record("a"), make_record("a")]) == {
        "pass": 7,
        "error": 1,
        "skipped": 15,
    }


def test_report_failure_counts_match_row_level_queries(spark, awkward):
    report = quality_report(spark, awkward).collect()
    failed = [row for row in report if row.failures]
    failures = {
        (row.raw_input, row.column_name, row.check_name): row.failures for row in failed
    }

    staged = run_duckdb_query(awkward, "staged_models")
    null_counts = Counter(
        row[3] for row in run_duckdb_query(awkward, "check_not_null").fetchall()
    )
    pending = run_duckdb_query(awkward, "pending_snapshots").fetchall()
    key_counts = Counter(row[1:3] for row in pending if None not in row[1:3])
    assert len(report) == 46
    assert failures == {
        **{
            ("loaded", column, "not_null"): len(
                staged.filter(f"{column} IS NULL").fetchall()
            )
            for column in ("model_name", "context_length")
        },
        **{
            ("pending", column, "not_null"): count
            for column, count in null_counts.items()
        },
        ("pending", "model_snapshot_id", "unique"): sum(
            count > 1 for count in key_counts.values()
        ),
    }

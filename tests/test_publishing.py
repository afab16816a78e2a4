"""Incremental builds, restatements, quality failures, catalog tables and the archive audit."""

from unittest.mock import patch

import pytest

from pricetrail.functions.json_values import canonical_json_hash
from pricetrail.jobs import build as build_jobs
from pricetrail.jobs.build import build_incremental, build_in_full, build_new_days
from pricetrail.plans import marts
from pricetrail.plans.quality import QUALITY_FAILURES, QUALITY_REPORT
from pricetrail.queries.ingest import archive_audit
from pricetrail.queries.quality import quality_failures, quality_report
from pricetrail.queries.warehouse import named_marts, warehouse_update
from pricetrail.schemas import DAILY_PRICES, HISTORY, MARTS, PENDING, RAW, RESPONSES
from pricetrail.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.builders import (
    make_catalogue,
    day,
    make_df,
    make_raw_row,
    make_raw_rows,
    make_raw_df,
    make_record,
    make_response,
)
from tests.compare import collect_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_incremental_build_parses_one_day_and_matches_full_build(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(build_jobs, "ADDITIONS_PER_PART", 2)

    def load_day(day_number, **overrides):
        rows = [
            make_raw_row(day_number, make_record("a/x", day_number, **overrides)),
            make_raw_row(day_number, make_record("a/y")),
        ]
        warehouse.raw.replace_days(RAW.from_rows(spark, rows))

    load_day(1, name=None, context_length=None)
    build_in_full(warehouse)
    load_day(2)
    second_build = build_new_days(warehouse)
    load_day(3, name=None)
    with patch.object(build_jobs, "stage", wraps=build_jobs.stage) as stage_spy:
        incremental_build = build_incremental(warehouse, second_build.release, [day(3)])
    assert all(
        "2026-10-03" in path for path in stage_spy.call_args.args[0].inputFiles()
    )

    full_build = build_in_full(warehouse)
    assert [
        build.release.parts(DAILY_PRICES) for build in (second_build, incremental_build)
    ] == [[1, 2], [1, 3]]
    for table in (QUALITY_REPORT, QUALITY_FAILURES, *MARTS):
        assert collect_rows(incremental_build.release.read(table)) == collect_rows(
            full_build.release.read(table)
        )
    failure_counts = [
        (outcome.column_name, outcome.failures)
        for outcome in incremental_build.outcomes
    ]
    assert [entry for entry in failure_counts if entry[1]] == [
        ("model_name", 2),
        ("context_length", 1),
    ]
    with pytest.raises(ValueError, match="Only days after"):
        build_incremental(warehouse, incremental_build.release, [day(2)])


def test_warehouse_update_merges_last_two_days_into_history(spark, tmp_path):
    rows = [make_raw_row(n, make_record("a/x", 2**n, name=None)) for n in (1, 2, 3)]
    totals = collect_rows(
        warehouse_update(spark, awkward_tables.write(tmp_path, {RAW.name: rows}))
    )
    assert totals[:5] == [
        ("daily_prices", "a", 3, 14, day(1), day(3), None),
        ("history", "a", 2, 12, day(2), day(3), 1),
        ("model_dimension", "a", 1, 8, day(1), day(3), 1),
        ("price_changes", "a", 1, 8, day(3), day(3), 1),
        ("provider_daily_summary", "a", 3, 14, day(1), day(3), None),
    ]
    assert len(totals) == 5 + 23
    assert [row[1:3] for row in totals[5:] if row[2]] == [
        ("staged_models|model_name|not_null", 3)
    ]


def test_blocked_build_stores_failing_keys(spark, warehouse, monkeypatch):
    raw_df = make_raw_df(spark, {1: {"a/x": 1, "a/y": 1}})
    duplicate_key_build = build_in_full(
        warehouse, raw_df.union(raw_df.where("model_id = 'a/y'"))
    )
    original_model_dimension = marts.model_dimension
    monkeypatch.setattr(
        marts,
        "model_dimension",
        lambda *args: original_model_dimension(*args).where("model_id = 'a/y'"),
    )
    orphan_key_build = build_in_full(warehouse, raw_df)

    columns = [
        "table_name",
        "check_name",
        "row_key",
        "model_id",
        "snapshot_date",
        "row_count",
    ]
    failures = [
        collect_rows(build.release.read(QUALITY_FAILURES), *columns)
        for build in (duplicate_key_build, orphan_key_build)
    ]
    assert warehouse.releases.current() is None
    assert failures == [
        [("staged_models", "unique", "a/y|2026-10-01", "a/y", day(1), 2)],
        [("daily_prices", "relationships", "a/x|2026-10-01", "a/x", day(1), 1)],
    ]


def test_quality_failures_reconcile_with_report(spark, awkward):
    check_columns = ["raw_input", "table_name", "column_name", "check_name"]
    failure_counts = {}
    for *check_key, row_count in collect_rows(
        quality_failures(spark, awkward), *check_columns, "row_count"
    ):
        failure_counts[tuple(check_key)] = failure_counts.get(tuple(check_key), 0) + (
            1 if check_key[3] == "unique" else row_count
        )
    report = collect_rows(
        quality_report(spark, awkward).where("failures > 0"), *check_columns, "failures"
    )
    assert len(failure_counts) > 5 and failure_counts == {
        row[:4]: row[4] for row in report
    }


def test_catalog_table_reflects_each_update(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), database="prices")
    for day_number in (1, 2):
        warehouse.raw.replace_days(
            make_raw_df(spark, {day_number: {"a/x": day_number}})
        )
        build_new_days(warehouse)
        catalog_df = spark.newSession().sql("SELECT * FROM prices.daily_prices")
        assert catalog_df.count() == day_number
        assert collect_rows(catalog_df) == collect_rows(
            warehouse.published(DAILY_PRICES)
        )


def test_catalog_tables_keep_last_published_data_after_blocked_build(spark, tmp_path):
    rows = make_raw_rows({1: {"a/x": 1, "b/y": 2}})
    folder = awkward_tables.write(
        tmp_path, {RAW.name: rows, PENDING.name: [(1, *rows[0])]}
    )
    report = collect_rows(named_marts(spark, folder))
    columns = ",".join(sorted(DAILY_PRICES.names))
    assert [row[2:] for row in report if row[1] == "daily_prices"] == [
        (False, 0, None, None, None),
        (True, 2, 3, day(1), columns),
        (False, 2, 3, day(1), columns),
    ]


def test_canonical_hashes_match_iff_json_values_are_equal(spark):
    equivalent_groups = [
        ['{"a": 1, "b": [2]}', '{"b":[ 2.0 ],\n"a":0,"\\u0061":10e-1}'],
        ["100", "1e2", "1.00E+2", "0.1e3"],
        ["0", "-0", "0.0e99"],
        ['"1 \\" 2.0"', '"1 \\u0022 2.0"'],
        *[
            [text]
            for text in ('"1 \\" 2"', '"100"', "-100", "10", "1e-400", "1e-401", "{}")
        ],
        *[
            [text]
            for text in ("0.1" + "0" * 50 + "1", "0.1", "[1,2]", "[2,1]", '{"a":null}')
        ],
    ]
    invalid = ["{1: 2}", "01", "1.", "1 2", '{"a": 1', '"a', "1],[2", ""]
    json_df = make_df(
        spark,
        "text string",
        [(text,) for group in [*equivalent_groups, invalid] for text in group],
    )
    hashes = dict(collect_rows(json_df.select("text", canonical_json_hash("text"))))
    assert [hashes[text] for text in invalid] == [None] * len(invalid)
    hashes_by_group = [{hashes[text] for text in group} for group in equivalent_groups]
    assert all(len(group_hashes) == 1 for group_hashes in hashes_by_group)
    assert len(set.union(*hashes_by_group) - {None}) == len(equivalent_groups)


def test_archive_audit_counts_each_id_in_one_category(spark, tmp_path):
    models = make_catalogue(0)
    reordered_rows = [
        make_raw_row(1, dict(reversed(model.items()))) for model in models
    ]
    modified_model = {**models[47], "new": None}
    drifted_rows = [
        make_raw_row(2, model)
        for model in (*models[:47], modified_model, make_record("z"))
    ]
    bodies_by_day = {1: models, 2: [*models, models[0]], 3: models}
    tables = {
        RAW.name: [*reordered_rows, *drifted_rows, make_raw_row(4, make_record("z"))],
        RESPONSES.name: [
            make_response(day_number, day_number, 0, body)
            for day_number, body in bodies_by_day.items()
        ],
    }
    assert collect_rows(
        archive_audit(spark, awkward_tables.write(tmp_path, tables))
    ) == [
        (day(1), 0, 0, 0, 50, 0, "in_sync"),
        (day(2), 1, 2, 1, 46, 1, "out_of_sync"),
        (day(3), 0, 50, 0, 0, 0, "not_loaded"),
        (day(4), 0, 0, 1, 0, 0, "not_archived"),
    ]

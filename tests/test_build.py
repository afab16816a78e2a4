"""Test builds, publishing, incremental fact table refreshes and the end-to-end daily job."""

import pytest

from pricetrail.jobs import daily_fact
from pricetrail.jobs.build import build_in_full, build_new_days
from pricetrail.jobs.daily import build_if_fresh, run_day
from pricetrail.jobs.daily_fact import DailyFact
from pricetrail.plans import marts
from pricetrail.plans.quality import QUALITY_REPORT
from pricetrail.plans.staging import stage
from pricetrail.queries.ingest import daily_run
from pricetrail.queries.warehouse import gated_publish
from pricetrail.schemas import DAILY_PRICES, HISTORY, PENDING, RAW, RESPONSES
from pricetrail.sources.releases import Release
from pricetrail.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.builders import (
    at,
    make_catalogue,
    day,
    make_df,
    make_raw_rows,
    make_raw_df,
    make_response,
    make_version,
)
from tests.compare import collect_rows
from tests.stops import stopped_before

FIRST_DAYS = {1: {"a/x": 1, "a/y": 2, "b/z": 0}, 2: {"a/x": 3, "a/y": 2}}
NULL_DATE_ROW = (None, "a/x", None, None, None)


@pytest.fixture
def warehouse(spark, tmp_path):
    history_df = HISTORY.from_rows(spark, [make_version("a/x", 9, at(-5))])
    warehouse = Warehouse(spark, str(tmp_path), history_df)
    warehouse.raw.replace_days(make_raw_df(spark, FIRST_DAYS))
    return warehouse


def collect_published_tables(warehouse):
    return {name: collect_rows(df) for name, df in warehouse.published_tables().items()}


def assert_marts_match_full_rebuild(warehouse):
    staged_df = stage(warehouse.raw.read())
    history_df = warehouse.published(HISTORY)
    daily_df = marts.daily_prices(staged_df)
    assert collect_published_tables(warehouse) == {
        "pricing_history": collect_rows(history_df),
        "model_dimension": collect_rows(marts.model_dimension(staged_df, history_df)),
        "daily_prices": collect_rows(daily_df),
        "price_changes": collect_rows(marts.price_changes(history_df)),
        "provider_daily_summary": collect_rows(marts.provider_daily_summary(daily_df)),
    }


def test_incremental_build_writes_only_affected_days_and_matches_full_rebuild(
    spark, warehouse
):
    def build_and_get_written_days(prices_by_day):
        warehouse.raw.replace_days(make_raw_df(spark, prices_by_day))
        release = build_new_days(warehouse).release
        assert_marts_match_full_rebuild(warehouse)
        assert spark.table("staged_models").count() == warehouse.raw.read().count()
        files = release.read(DAILY_PRICES).inputFiles()
        written_files = [path for path in files if f"release={release.number}/" in path]
        return {int(path.split("/")[-2][-2:]) for path in written_files}

    assert build_and_get_written_days({}) == {1, 2}
    assert build_and_get_written_days({4: {"a/x": 4, "b/z": 1}}) == {4}
    assert build_and_get_written_days({3: {"late/model": 7}, 5: {"a/y": None}}) == {
        3,
        4,
        5,
    }
    assert build_and_get_written_days({1: {"a/x": 2}}) == {1, 2, 3, 4, 5}


def test_blocked_or_interrupted_build_leaves_published_tables_unchanged(
    spark, warehouse, monkeypatch
):
    build_in_full(warehouse)
    before = collect_published_tables(warehouse)
    warehouse.raw.replace_days(make_raw_df(spark, {3: {"a/x": 5}}))

    bad_staging_build = build_in_full(
        warehouse, warehouse.raw.read().union(warehouse.raw.read([day(3)]))
    )
    with stopped_before(Release, "publish"):
        build_new_days(warehouse)
    original_fn = marts.price_changes
    monkeypatch.setattr(
        marts, "price_changes", lambda df: original_fn(df).union(original_fn(df))
    )
    bad_mart_build = build_new_days(warehouse)

    assert collect_published_tables(warehouse) == before
    for build, table in [
        (bad_staging_build, "staged_models"),
        (bad_mart_build, "price_changes"),
    ]:
        errors_df = build.release.read(QUALITY_REPORT).where("status = 'error'")
        assert not build.is_published
        assert collect_rows(errors_df, "table_name", "check_name") == [
            (table, "unique")
        ]


def test_build_is_skipped_when_last_load_is_over_four_days_old(warehouse):
    assert build_if_fresh(warehouse, at(6, 13.001)) == "stale"
    assert warehouse.releases.current() is None
    assert build_if_fresh(warehouse, at(6, 13)) == "published"


def test_run_day_is_idempotent_after_interruption(spark, warehouse):
    responses_df = RESPONSES.from_rows(
        spark, [make_response(1, 3, 0, make_catalogue(0))]
    )
    with stopped_before(Release, "publish"):
        run_day(warehouse, responses_df, day(3), at(3, 14))
    assert run_day(warehouse, responses_df, day(3), at(3, 14)) == "published"
    first_published = collect_published_tables(warehouse)
    assert run_day(warehouse, responses_df, day(3), at(3, 14)) == "published"
    assert collect_published_tables(warehouse) == first_published
    assert [len(rows) for rows in first_published.values()] == [51, 53, 55, 0, 4]


def test_failed_day_leaves_tables_unchanged_and_does_not_block_later_days(
    spark, tmp_path
):
    responses = [
        make_response(1, 2, 0, make_catalogue(0)),
        make_response(2, 3, 0, make_catalogue(0)),
        make_response(3, 3, 1, None, status=None),
        make_response(4, 4, 0, make_catalogue(0)),
        make_response(5, 5, 0, make_catalogue(0) * 2),
        make_response(6, 7, 0, make_catalogue(0, price=2, size=60)),
    ]
    tables = {
        RAW.name: make_raw_rows(FIRST_DAYS),
        HISTORY.name: [make_version("a/x", 9, at(-5))],
        RESPONSES.name: responses + responses[3:],
    }
    assert collect_rows(daily_run(spark, awkward_tables.write(tmp_path, tables))) == [
        (day(3), "extract_failed", 5, 1, 1, 0, 0, 0, 0),
        (day(4), "published", 55, 51, 50, 53, 55, 0, 4),
        (day(5), "load_failed", 55, 51, 50, 53, 55, 0, 4),
        (day(7), "published", 115, 111, 60, 63, 115, 50, 5),
    ]


@pytest.mark.parametrize(
    "pending, verdict, sizes",
    [
        (make_raw_rows({3: {"a/x": 4}}), (0, 0, True, 2), [6, 3, 1, 4]),
        (
            [*make_raw_rows({2: {"a/x": 4}}), NULL_DATE_ROW],
            (3, 2, False, 1),
            [5, 3, 0, 3],
        ),
    ],
)
def test_pending_rows_are_published_only_if_checks_pass(
    spark, tmp_path, pending, verdict, sizes
):
    tables = {
        RAW.name: make_raw_rows(FIRST_DAYS),
        PENDING.name: [(1, *row) for row in pending],
    }
    report = collect_rows(gated_publish(spark, awkward_tables.write(tmp_path, tables)))
    assert [row[2:] for row in report[:4]] == [
        (0, 0, True, 1, size) for size in (5, 3, 0, 3)
    ]
    assert [row[2:] for row in report[4:]] == [(*verdict, size) for size in sizes]


def test_refresh_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, warehouse, tmp_path
):
    fact = DailyFact(spark, str(tmp_path / "fact"))
    raw = warehouse.raw
    assert fact.refresh(raw) == [day(1), day(2)]
    original_files = fact.table.read([day(1)]).inputFiles()

    raw.replace_days(make_raw_df(spark, {0: {"a/x": 8}, 2: {"a/y": 7}}))
    with stopped_before(Release, "publish"):
        fact.refresh(raw)
    assert [fact.refresh(raw), fact.refresh(raw)] == [[day(0), day(2)], []]
    assert fact.table.read([day(1)]).inputFiles() == original_files

    raw.withdraw([day(0)])
    fact.refresh(raw)
    assert collect_rows(fact.table.read()) == collect_rows(
        marts.daily_prices(stage(raw.read()))
    )


@pytest.mark.parametrize("pushed", [0, 10])
def test_price_series_prunes_date_partitions(
    spark, warehouse, tmp_path, monkeypatch, pushed
):
    monkeypatch.setattr(daily_fact, "MAX_PUSHED_PROVIDERS", pushed)
    fact = DailyFact(spark, str(tmp_path / "fact"))
    fact.refresh(warehouse.raw)
    providers_df = make_df(spark, "provider string", [("a",), ("a",), ("A",), (None,)])
    series_df = fact.price_series(fact.last_days(1), providers_df)
    assert collect_rows(series_df, "snapshot_date", "model_id") == [
        (day(2), "a/x"),
        (day(2), "a/y"),
    ]
    assert all("snapshot_date=2026-10-02" in path for path in series_df.inputFiles())

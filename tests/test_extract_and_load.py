"""Test archiving responses and loading them into the raw table. Malformed bodies are synthetic."""

import json
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from pricetrail.jobs.extract import archive_responses, select_response_bodies
from pricetrail.jobs.load import apply_batches, backfill, load_days
from pricetrail.plans.responses import grade_responses
from pricetrail.queries import ingest
from pricetrail.schemas import PENDING, RESPONSES
from pricetrail.sources.warehouse import Warehouse
from tests.builders import (
    at,
    make_catalogue,
    day,
    make_df,
    make_raw_rows,
    make_raw_df,
    make_response,
)
from tests.compare import assert_same_rows, run_duckdb_query, collect_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def archive(warehouse, *responses):
    archive_responses(
        warehouse.archive, RESPONSES.from_rows(warehouse.spark, responses)
    )


def test_response_verdict_reports_first_failed_check(spark):
    valid = make_catalogue(0)
    text = json.dumps({"data": valid})
    invalid = [{"id": "x"}, {"id": "", "pricing": {}}, {"id": 7, "pricing": {}}, None]
    unpriced = {"id": " ", "pricing": None}
    cases = [
        (valid, 200, "ok", 50, 0),
        ([*valid, valid[0], unpriced], 200, "ok", 52, 0),
        (valid, 500, "http_error", None, None),
        (None, None, "http_error", None, None),
        (valid[1:], 200, "too_few_records", 49, 0),
        ([], 200, "too_few_records", 0, 0),
        (valid + invalid, 200, "missing_fields", 54, 4),
        ([*invalid, "", [valid[0]], unpriced, *valid], 200, "missing_fields", 57, 6),
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        text[:-1],
        text + "}",
        f"[{text}]",
        "{}",
        '{"data": "[]"}',
    ]
    cases += [(body, 200, "no_data_list", None, None) for body in malformed_bodies]
    responses = [
        make_response(response_id, 1, 0, *case[:2])
        for response_id, case in enumerate(cases)
    ]
    graded_df = grade_responses(RESPONSES.from_rows(spark, responses * 2))
    assert collect_rows(
        graded_df, "response_id", "verdict", "record_count", "bad_records"
    ) == [(response_id, *case[2:]) for response_id, case in enumerate(cases)]


def test_archive_preserves_latest_valid_response_body(warehouse):
    document = {"note": "two\nlines   é", "data": make_catalogue(0, 3)}
    archive(
        warehouse,
        make_response(9, 1, 0, make_catalogue(0, 1), hours=10),
        make_response(2, 1, 0, make_catalogue(0, 2), hours=11),
        make_response(
            3, 1, 0, json.dumps(document, indent="\r\t", ensure_ascii=False), hours=11
        ),
        make_response(4, 1, 0, make_catalogue(0, size=3), hours=12),
    )
    (entry,) = warehouse.archive.manifest().collect()
    assert entry.response_id == 3 and "snapshot_date=2026-10-01" in entry.path
    assert json.loads(Path(unquote(urlparse(entry.path).path)).read_bytes()) == document
    rejected_df = warehouse.archive.rejected_responses()
    assert collect_rows(rejected_df, "response_id", "verdict") == [
        (4, "too_few_records")
    ]


def test_rerun_overwrites_only_its_date_partition(warehouse):
    archive(
        warehouse,
        make_response(1, 1, 0, make_catalogue(0)),
        make_response(2, 2, 0, make_catalogue(0)),
    )
    archive(warehouse, make_response(3, 2, 0, make_catalogue(0, size=60)))
    manifest_df = warehouse.archive.manifest()
    assert collect_rows(manifest_df, "response_id", "record_count") == [
        (1, 50),
        (3, 60),
    ]
    assert warehouse.archive.records([day(1), day(2)]).count() == 110


@pytest.mark.parametrize(
    "passing", [[], [make_response(4, 1, 1, make_catalogue(1, size=60))]]
)
def test_failed_rerun_leaves_day_loadable(warehouse, passing):
    archive(
        warehouse,
        make_response(1, 1, 0, make_catalogue(0)),
        make_response(2, 1, 1, make_catalogue(1)),
    )
    archive(warehouse, make_response(3, 1, 0, None, status=503, hours=20), *passing)
    manifest = collect_rows(warehouse.archive.manifest(), "response_id", "path")
    assert [entry[0] for entry in manifest] == [1, 4 if passing else 2]
    assert all(Path(unquote(urlparse(path).path)).is_file() for _, path in manifest)
    (load,) = load_days(warehouse.archive, warehouse.raw, [day(1)])
    assert (load.status, load.records) == ("loaded", 110 if passing else 100)
    assert collect_rows(warehouse.archive.rejected_responses(), "response_id") == [(3,)]


def test_bodies_marked_as_single_copy_skip_deduplication(spark):
    responses_df = RESPONSES.from_rows(
        spark, [make_response(1, 1, 0, "a"), make_response(2, 1, 1, "b")] * 2
    )
    selected_df = make_df(spark, "response_id bigint; copies bigint", [(1, 1), (2, 2)])
    assert collect_rows(select_response_bodies(responses_df, selected_df), "body") == [
        ("a",),
        ("a",),
        ("b",),
    ]


def test_raw_load_is_lossless_and_idempotent(warehouse):
    edge_case_record = {
        "id": "É/ x",
        "pricing": None,
        "new": {"deep": [1, 0.1, None, 10**30]},
    }
    records = [*make_catalogue(0), edge_case_record]
    archive(warehouse, make_response(1, 1, 0, records))
    for hours in (14, 15):
        load_days(warehouse.archive, warehouse.raw, [day(1)], at(1, hours))

    rows = collect_rows(warehouse.raw.read())
    assert [(row[1], json.loads(row[2])) for row in rows] == sorted(
        (r["id"], r) for r in records
    )
    assert all(
        "snapshot_date=2026-10-01" in row[3] and row[4] == at(1, 15) for row in rows
    )


def test_load_is_atomic_per_day(spark, warehouse):
    existing_prices = {"maker0/model-0": 1, "dropped": 1}
    warehouse.raw.replace_days(
        make_raw_df(spark, {1: existing_prices, 2: existing_prices})
    )
    archive(
        warehouse,
        *[make_response(n, n, 0, make_catalogue(0)) for n in (1, 2, 3, 5)],
        make_response(12, 2, 1, None, status=503),
        make_response(13, 3, 1, make_catalogue(1) + make_catalogue(0, size=1)),
    )
    assert collect_rows(
        backfill(warehouse.archive, warehouse.raw, map(day, [1, 2, 3, 4]))
    ) == [
        (day(1), "loaded", 2, 50, 49, 1),
        (day(2), "incomplete", 2, 2, 0, 0),
        (day(3), "duplicate_ids", 0, 0, 0, 0),
        (day(4), "missing", 0, 0, 0, 0),
    ]
    assert warehouse.raw.days() == [day(1), day(2)]


def test_backfill_defaults_to_current_utc_date(warehouse):
    before = datetime.now(timezone.utc).date()
    (report,) = backfill(warehouse.archive, warehouse.raw).collect()
    assert before <= report.snapshot_date <= datetime.now(timezone.utc).date()


def test_loads_externally_archived_documents(warehouse, tmp_path):
    text = json.dumps({"data": make_catalogue(0)}, indent=2)
    for day_number, document in {1: text, 2: text[:-40]}.items():
        partition_dir = (
            tmp_path / "archive" / "documents" / f"snapshot_date={day(day_number)}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "catalogue.json").write_text(document)
    loads = load_days(
        warehouse.archive, warehouse.raw, [day(1), day(2)], multi_line=True
    )
    assert [(load.status, load.records) for load in loads] == [
        ("loaded", 50),
        ("incomplete", 0),
    ]


def test_only_latest_accepted_batch_per_day_is_written(spark, warehouse):
    warehouse.raw.replace_days(make_raw_df(spark, {1: {"a": 1}, 2: {"a": 1, "b": 1}}))
    batches = [
        make_raw_rows({2: {"a": 2}}),
        make_raw_rows({2: {"a": 3, "c": 3}}),
        make_raw_rows({2: {"a": 4}}) * 2,
        make_raw_rows({1: {"a": 5}, 3: {"b": 5}}),
        [(day(1), "a", None, None, None)],
    ]
    pending = [
        (batch_id, *row) for batch_id, rows in enumerate(batches) for row in rows
    ]
    for _ in range(2):
        report_df = apply_batches(warehouse, PENDING.from_rows(spark, pending))
        assert collect_rows(warehouse.raw.read()) == make_raw_rows(
            {1: {"a": 1}, 2: {"a": 3, "c": 3}}
        )
    assert collect_rows(report_df, "batch_id", "status", "rows_written") == [
        (0, "accepted", 0),
        (1, "accepted", 2),
        (2, "duplicate_ids", 0),
        (3, "mixed_days", 0),
        (4, "missing_required", 0),
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_manifest_and_loaded_table_match_duckdb(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    manifest_df = ingest.snapshot_archive(spark, data_dir).drop("path")
    assert_same_rows(
        collect_rows(manifest_df),
        run_duckdb_query(data_dir, "archived_responses").fetchall(),
    )

    loaded = collect_rows(ingest.raw_load(spark, data_dir))
    expected = sorted(run_duckdb_query(data_dir, "loadable_records").fetchall())
    assert [(*row[:2], json.loads(row[2]), row[-1]) for row in loaded] == [
        (*row[:2], json.loads(row[2]), len(json.loads(row[2]))) for row in expected
    ]

"""Check that streaming jobs match batch results regardless of batching, row order and replays."""

import os
from random import Random
from unittest.mock import patch

import pytest

from pricetrail.queries.inputs import Inputs
from pricetrail.schemas import LOOKUPS, RAW, RESPONSES
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.releases import Release
from pricetrail.sources.table import Table
from pricetrail.streaming import lookups
from pricetrail.streaming.ingest import IncrementalIngest
from pricetrail.streaming.lookups import LookupPricing
from pricetrail.streaming.snapshots import ModelUpsert, PriceAlerts, ProviderSummary
from pricetrail.streaming.state import KeyedTable
from tests import awkward_tables
from tests.builders import at, make_catalogue, day, make_raw_df, make_response
from tests.compare import assert_same_rows, run_duckdb_query, collect_rows
from tests.stops import stopped_before


def shuffle_rows(table):
    rows = awkward_tables.generate_tables()[table.name]
    Random(1).shuffle(rows)
    return rows


def write_batch_file(folder, table, batch_id, rows):
    """Write a Parquet input file whose modification time sets its order in the stream."""
    path = folder / f"part-{batch_id}.parquet"
    awkward_tables.write_parquet(path, table, rows)
    os.utime(path, (1_000 + batch_id, 1_000 + batch_id))
    return path


def run_stream_with_failure_and_replay(job_factory, folder, rows, last_write):
    """Stream rows in three micro-batches, failing once in the second and replaying the third."""
    job, batch_size = job_factory(), len(rows) // 3
    write_batch_file(folder, job.source, 0, rows[:batch_size])
    job.catch_up(str(folder))

    write_batch_file(folder, job.source, 1, rows[batch_size:-batch_size])
    last_batch_path = write_batch_file(folder, job.source, 2, rows[-batch_size:])
    with stopped_before(*last_write):
        job_factory().catch_up(str(folder), files_per_batch=1)
    job_factory().catch_up(str(folder), files_per_batch=1)

    job.apply(job.source.read(job.spark, str(last_batch_path)), batch_id=2)
    return collect_rows(job.result())


@pytest.mark.parametrize(
    "job_class, statement, last_write",
    [
        (ModelUpsert, "stream_model_upsert", (Release, "publish")),
        (
            ProviderSummary,
            "stream_provider_summary",
            (DatePartitionedTable, "replace_days"),
        ),
        (IncrementalIngest, "incremental_ingest", (Release, "publish")),
    ],
)
def test_handles_out_of_order_rows(
    spark, tmp_path, awkward, job_class, statement, last_write
):
    result = run_stream_with_failure_and_replay(
        lambda: job_class(spark, str(tmp_path / "job")),
        tmp_path / "landing",
        shuffle_rows(job_class.source),
        last_write,
    )
    assert_same_rows(result, run_duckdb_query(awkward, statement).fetchall())


@pytest.mark.parametrize("in_order", [True, False])
def test_alerts_are_emitted_exactly_once(spark, tmp_path, awkward, in_order):
    result = run_stream_with_failure_and_replay(
        lambda: PriceAlerts(spark, str(tmp_path / "job")),
        tmp_path / "landing",
        (
            sorted(shuffle_rows(RAW), key=lambda row: row[0])
            if in_order
            else shuffle_rows(RAW)
        ),
        (Release, "publish"),
    )
    assert_same_rows(
        result, run_duckdb_query(awkward, "stream_price_alerts").fetchall()
    )


@pytest.mark.parametrize("files_per_batch", [1, 8, None])
def test_alerts_do_not_depend_on_batch_size(spark, tmp_path, awkward, files_per_batch):
    raw_table = DatePartitionedTable(spark, str(tmp_path / "raw"), RAW)
    for is_late in (False, True):
        raw_table.replace_days(
            Inputs(spark, awkward).raw.where(
                f"(day(snapshot_date) % 2 = 1) = {is_late}"
            )
        )
    result_df = PriceAlerts(spark, str(tmp_path / "job")).catch_up(
        raw_table.path, files_per_batch
    )
    assert_same_rows(
        collect_rows(result_df),
        run_duckdb_query(awkward, "stream_price_alerts").fetchall(),
    )


def test_late_row_retracts_invalidated_alert(spark, tmp_path):
    job = PriceAlerts(spark, str(tmp_path))
    job.apply(make_raw_df(spark, {1: {"a": 10}, 3: {"a": 18}}), 0)
    job.apply(make_raw_df(spark, {2: {"a": 14}}), 1)
    notices_df = (
        job.notices()
        .where("side = 'input'")
        .select("batch_id", "old_price", "is_withdrawn")
    )
    assert collect_rows(notices_df) == [(0, 10, False), (1, 14, True)]
    assert job.result().isEmpty()


def test_lookup_pricing_filters_history_to_models_in_batch(spark, tmp_path, awkward):
    job = LookupPricing(spark, str(tmp_path), Inputs(spark, awkward).history)
    with patch.object(
        lookups, "price_as_of", wraps=lookups.price_as_of
    ) as price_as_of_spy:
        job.apply(LOOKUPS.from_rows(spark, [(1, at(1), "gone/model", at(1), 1, 1)]), 0)
    assert set(collect_rows(price_as_of_spy.call_args.args[1], "model_id")) == {
        ("gone/model",)
    }


def test_batch_without_raw_changes_skips_rewrites(spark, tmp_path):
    job = IncrementalIngest(spark, str(tmp_path))
    valid_response = make_response(1, 1, 0, make_catalogue(0))
    job.apply(RESPONSES.from_rows(spark, [valid_response]), 0)
    stamps_before = job.raw.stamps()
    failed_responses = [
        make_response(2, 1, 0, None, status=500, hours=20),
        make_response(3, 2, 0, "<html>"),
    ]
    job.apply(RESPONSES.from_rows(spark, [valid_response, *failed_responses]), 1)
    assert (
        job.raw.stamps() == stamps_before and job.history.releases.current().number == 1
    )


def test_deduplicates_redelivered_lookups(spark, tmp_path, awkward):
    result = run_stream_with_failure_and_replay(
        lambda: LookupPricing(
            spark, str(tmp_path / "job"), Inputs(spark, awkward).history
        ),
        tmp_path / "landing",
        shuffle_rows(LOOKUPS),
        (DatePartitionedTable, "replace_days"),
    )
    assert_same_rows(
        result, run_duckdb_query(awkward, "stream_lookup_pricing").fetchall()
    )


def test_partition_is_withdrawn_until_failed_shard_succeeds(spark, tmp_path):
    job = IncrementalIngest(spark, str(tmp_path))

    def apply_batch(batch_id, *responses):
        job.apply(RESPONSES.from_rows(spark, responses), batch_id)
        (report_row,) = job.load_report.read([day(2)]).collect()
        versions_df = job.result().where("model_id = 'maker0/model-0'")
        return report_row.status, collect_rows(versions_df, "valid_from", "valid_to")

    loaded_state = ("loaded", [(at(1), at(2)), (at(2), None)])
    assert (
        apply_batch(
            0,
            make_response(1, 1, 0, make_catalogue(0)),
            make_response(2, 2, 0, make_catalogue(0, 5)),
        )
        == loaded_state
    )
    assert apply_batch(1, make_response(3, 2, 1, None, status=500)) == (
        "incomplete",
        [(at(1), None)],
    )
    assert apply_batch(2, make_response(4, 2, 1, make_catalogue(1))) == loaded_state


def test_upsert_writes_only_incoming_rows_until_compaction(spark, tmp_path):
    table = Table("counts", {"key": "string", "value": "int"})
    state = KeyedTable(spark, str(tmp_path), table, "key", max_parts=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1}, {"b": None}, {"a": 3, "c": 3}, {"d": 4}]
    ):
        assert not state.includes(batch_id)
        state.upsert(table.from_rows(spark, updates.items()), batch_id)
        expected |= updates
        assert state.includes(batch_id) and collect_rows(state.read()) == sorted(
            expected.items()
        )

    row_counts_df = spark.read.parquet(str(tmp_path)).groupBy("release").count()
    assert collect_rows(row_counts_df) == [(1, 2), (2, 1), (3, 3), (4, 1)]
    assert collect_rows(
        state.read(matching=table.from_rows(spark, [("a", 0), ("z", 0)]))
    ) == [("a", 3)]

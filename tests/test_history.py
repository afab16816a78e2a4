"""Test SCD Type 2 history against a day-by-day reference implementation in plain Python."""

from random import Random

import pytest
from pyspark.sql.functions import explode, expr, lit, spark_partition_id

from pricetrail.jobs import history as jobs
from pricetrail.operators.scd2 import RepairScope
from pricetrail.plans.history import (
    PRICE_HISTORY,
    price_history,
    replay_days,
    snapshot_changes,
)
from pricetrail.plans.history_audit import (
    find_integrity_issues,
    reconcile,
    fix_integrity_issues,
)
from pricetrail.plans.lookups import price_as_of
from pricetrail.plans.staging import stage
from pricetrail.queries.inputs import Inputs
from pricetrail.schemas import HISTORY, LATEST, RAW
from pricetrail.sources.releases import VersionedTable
from tests.builders import at, day, make_raw_row, make_raw_df, make_record, make_version
from tests.compare import assert_same_rows, collect_rows


def generate_daily_snapshots(seed, day_numbers):
    rng = Random(seed)
    model_ids = [f"maker/model-{i}" for i in range(25)]
    return {
        day_number: {
            m: rng.choice([1, 1, 1, 2, None]) for m in model_ids if rng.random() < 0.8
        }
        for day_number in day_numbers
    }


def build_expected_history(snapshots):
    """Build history rows by merging {day number: {model id: price}} one day at a time."""
    closed_versions, open_versions = [], {}
    for day_number, prices in sorted(snapshots.items()):
        for model_id, (price, valid_from) in list(open_versions.items()):
            if model_id not in prices or prices[model_id] != price:
                closed_versions.append(
                    make_version(model_id, price, valid_from, at(day_number))
                )
                del open_versions[model_id]
        for model_id, price in prices.items():
            open_versions.setdefault(model_id, (price, at(day_number)))
    return closed_versions + [
        make_version(model_id, *version) for model_id, version in open_versions.items()
    ]


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), HISTORY)


def test_full_rebuild_matches_reference(spark):
    snapshots = generate_daily_snapshots(1, [1, 2, 3, 6, 7, 8, 20])
    assert_same_rows(
        collect_rows(price_history(make_raw_df(spark, snapshots))),
        build_expected_history(snapshots),
    )


def test_incremental_merge_matches_reference(spark, stored):
    snapshots = generate_daily_snapshots(2, [1, 2, 5])
    for day_number in snapshots:
        jobs.merge_latest_snapshot(
            stored, make_raw_df(spark, {day_number: snapshots[day_number]})
        )
    assert_same_rows(collect_rows(stored.read()), build_expected_history(snapshots))


def test_batched_catch_up_matches_reference(spark, stored):
    snapshots = generate_daily_snapshots(3, [1, 2, 3, 5, 6, 9])
    for end_date in (day(2), day(2), day(5), None):
        jobs.catch_up(stored, make_raw_df(spark, snapshots), end_date)
    assert_same_rows(collect_rows(stored.read()), build_expected_history(snapshots))
    assert stored.releases.current().number == 3


@pytest.mark.parametrize("job", [jobs.catch_up, jobs.merge_latest_snapshot])
def test_catch_up_does_not_reprocess_days_before_delete_only_snapshot(
    spark, stored, job
):
    raw_df = make_raw_df(spark, {1: {"a": 1, "b": 1}, 2: {"a": 1, "b": 1}, 3: {"a": 1}})
    jobs.catch_up(stored, raw_df, through=day(1))
    job(stored, raw_df)
    expected = [make_version("a", 1, at(1)), make_version("b", 1, at(1), at(3))]
    assert collect_rows(jobs.catch_up(stored, raw_df)) == expected


@pytest.mark.parametrize(
    "replaced, withdrawn",
    [([4], []), ([1, 20], []), ([5, 6, 2], []), ([], [6]), ([8], [2, 12])],
)
def test_repair_matches_reference_for_corrected_snapshots(
    spark, stored, replaced, withdrawn
):
    snapshots = generate_daily_snapshots(4, [2, 3, 5, 6, 7, 10, 11, 12])
    stored.replace(HISTORY.from_rows(spark, build_expected_history(snapshots)))
    snapshots.update(generate_daily_snapshots(5, replaced))
    for day_number in withdrawn:
        del snapshots[day_number]
    jobs.repair(
        stored,
        make_raw_df(spark, snapshots),
        [day(day_number) for day_number in replaced + withdrawn],
    )
    assert_same_rows(collect_rows(stored.read()), build_expected_history(snapshots))


def test_replay_merges_late_snapshots_and_preserves_versions_without_raw_data(spark):
    snapshots = generate_daily_snapshots(6, [1, 2, 4, 5, 7])
    history_df = HISTORY.from_rows(
        spark, build_expected_history({n: snapshots[n] for n in (1, 2, 5, 7)})
    )
    recent_df = make_raw_df(spark, {n: snapshots[n] for n in (4, 5, 7)})
    assert_same_rows(
        collect_rows(replay_days(history_df, recent_df)),
        build_expected_history(snapshots),
    )


def test_repair_scope_needs_only_changed_and_adjacent_snapshots():
    scope = RepairScope.around(
        [day(10)], [day(day_number) for day_number in range(2, 30, 2)]
    )
    assert scope.needed == {day(8), day(10), day(12)}


def test_merge_skips_empty_or_already_merged_snapshot(spark, stored):
    stored.replace(HISTORY.from_rows(spark, [make_version("a", 1, at(5, 13))]))
    for snapshots in ({}, {4: {"b": 1}}, {5: {"b": 1}}):
        jobs.merge_latest_snapshot(stored, make_raw_df(spark, snapshots))
    assert stored.releases.current().number == 1


def test_untracked_changes_do_not_create_versions(spark):
    renamed = make_record("a", name="Renamed", description="new")
    reformatted = {**renamed, "pricing": {"prompt": "1e-6", "completion": 0.000001}}
    raw_df = RAW.from_rows(
        spark,
        [
            make_raw_row(1, make_record("a")),
            make_raw_row(2, renamed),
            make_raw_row(3, reformatted),
        ],
    )
    assert collect_rows(price_history(raw_df)) == [make_version("a", 1, at(1))]
    assert collect_rows(snapshot_changes(raw_df)) == [
        (day(2), "a", day(1), "a", "changed", "model_name")
    ]


@pytest.mark.parametrize("close_removed, end", [(True, at(3, 9)), (False, None)])
def test_merge_evaluates_each_open_version_independently(spark, close_removed, end):
    history = [
        make_version("a", 1, at(1)),
        make_version("a", 2, at(2)),
        make_version("gone", 1, at(1)),
    ]
    snapshot_df = stage(make_raw_df(spark, {3: {"a": 1}}), LATEST.names)
    merged_df = PRICE_HISTORY.merge(
        HISTORY.from_rows(spark, history), snapshot_df, lit(at(3, 9)), close_removed
    )
    expected = [
        history[0],
        make_version("a", 2, at(2), at(3, 9)),
        make_version("gone", 1, at(1), end),
    ]
    assert_same_rows(collect_rows(merged_df), expected)


def test_merge_distributes_skewed_open_versions_across_partitions(spark, setting):
    setting("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    history_df = (
        HISTORY.from_rows(spark, [make_version("a", 1, at(1))])
        .withColumn(
            "valid_from", explode(expr("sequence(1, 8000)").cast("array<timestamp>"))
        )
        .repartition(8)
    )
    snapshot_df = stage(make_raw_df(spark, {3: {"a": 1}}), LATEST.names)
    merged_df = PRICE_HISTORY.merge(history_df, snapshot_df, lit(at(3)))
    partition_sizes = [
        size for _, size in merged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) <= 2_000
    assert merged_df.where("valid_to IS NOT NULL").isEmpty()


INVALID_HISTORY_ROWS = [
    make_version("a", 1, at(1), at(9)),
    make_version("a", 2, at(3)),
    make_version("a", 3, at(10), at(10)),
    make_version("a", 4, at(11), at(12)),
    make_version("a", 4, at(12), at(13)),
    make_version("a", -1, at(15)),
]


def test_audit_reports_each_integrity_issue(spark):
    assert collect_rows(
        find_integrity_issues(HISTORY.from_rows(spark, INVALID_HISTORY_ROWS)),
        "valid_from",
        "issue",
    ) == [
        (at(3), "overlap"),
        (at(3), "stale_open"),
        (at(10), "empty_interval"),
        (at(12), "no_change"),
        (at(15), "negative_price"),
    ]


def test_repair_history_fixes_integrity_issues_and_preserves_watermark(spark, stored):
    stored.replace(
        HISTORY.from_rows(spark, INVALID_HISTORY_ROWS), merged_through="2026-10-20"
    )
    assert collect_rows(jobs.repair_history(stored)) == [
        make_version("a", 1, at(1), at(3)),
        make_version("a", 2, at(3), at(10)),
        make_version("a", 4, at(11), at(13)),
        make_version("a", None, at(15), is_variable=True),
    ]
    assert stored.notes() == {"merged_through": "2026-10-20"}


def test_repaired_history_is_valid_and_preserves_point_in_time_listings(spark, awkward):
    inputs = Inputs(spark, awkward)
    repaired_df = fix_integrity_issues(inputs.history)
    assert find_integrity_issues(repaired_df).isEmpty()
    before, after = (
        collect_rows(
            price_as_of(inputs.lookups, history_df).where("status = 'listed'"),
            "lookup_id",
        )
        for history_df in (inputs.history, repaired_df)
    )
    assert before and before == after


def test_reconcile_detects_unmerged_snapshot(spark):
    snapshots = {1: {"a": 1, "b": 1}, 3: {"a": 2, "c": 1}, 4: {"a": 1, "b": 1}}
    history_df = HISTORY.from_rows(
        spark, build_expected_history({1: snapshots[1], 4: snapshots[4]})
    )
    assert collect_rows(
        reconcile(history_df, stage(make_raw_df(spark, snapshots)))
    ) == [
        (day(1), 2, 0, 0, 0),
        (day(3), 0, 1, 1, 1),
        (day(4), 2, 0, 0, 0),
    ]

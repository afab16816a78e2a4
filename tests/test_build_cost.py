"""Test that builds avoid unnecessary parsing and shuffling."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from pricetrail.jobs import build as build_jobs
from pricetrail.jobs import extract
from pricetrail.jobs.build import ParsedDayCache
from pricetrail.operators import joins
from pricetrail.operators.checks import unique
from pricetrail.plans import history, marts
from pricetrail.plans.staging import stage, stage_first_and_last
from pricetrail.queries import warehouse as queries
from pricetrail.queries.inputs import open_inputs
from pricetrail.schemas import (
    INPUT_PRICE,
    LATEST,
    MODEL_DIMENSION,
    PENDING,
    RAW,
    RESPONSES,
    STAGED,
)
from pricetrail.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.builders import (
    make_catalogue,
    day,
    make_df,
    make_raw_rows,
    make_raw_df,
    make_response,
)
from tests.compare import collect_rows

DAYS = {1: {"a/x": 4, "b/y": 1}, 2: {"a/x": 4, "b/y": 1}, 3: {"a/x": 2}}

# The JVM never JIT-compiles a method whose bytecode exceeds this many bytes, however hot it is.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def parsed_rows(monkeypatch):
    """Record the input row count of each `stage` call made by the build and history modules."""
    counts = []

    def stage_spy(raw, columns):
        counts.append(raw.count())
        return stage(raw, columns)

    for module in (build_jobs, history):
        monkeypatch.setattr(module, "stage", stage_spy)
    return counts


@pytest.fixture
def corrected(tmp_path):
    """Write five raw rows and a one-row pending batch that replaces the second day."""
    batch = [(1, *row) for row in make_raw_rows({2: {"a/x": 4}})]
    return awkward_tables.write(
        tmp_path, {RAW.name: make_raw_rows(DAYS), PENDING.name: batch}
    )


def test_restatement_stages_each_stored_row_once(spark, corrected, parsed_rows):
    differences = collect_rows(queries.warehouse_restatement(spark, corrected))
    assert ("daily_prices", "b/y|2026-10-02", "deleted", None) in differences
    assert ("model_dimension", "b/y", "updated", "last_seen_date") in differences
    assert parsed_rows == [5, 1]


def test_parsed_day_cache_invalidates_replaced_and_withdrawn_days(spark, tmp_path):
    raw = Warehouse(spark, str(tmp_path)).raw
    cache = ParsedDayCache(raw)
    assert cache.read().staged.isEmpty()
    raw.replace_days(make_raw_df(spark, DAYS))
    assert cache.read([day(1), day(2)]).staged.count() == 4
    raw.replace_days(make_raw_df(spark, {2: {"a/x": 7}}))
    raw.withdraw([day(1)])
    assert collect_rows(cache.read().staged, "snapshot_date", INPUT_PRICE) == [
        (day(2), 7),
        (day(3), 2),
    ]


@pytest.mark.parametrize(
    "table", [LATEST, MODEL_DIMENSION, STAGED], ids=lambda table: table.name
)
def test_staging_codegen_stays_within_jit_method_size_limit(
    spark, corrected, capsys, table
):
    raw_df = RAW.read(spark, f"{corrected}/{RAW.name}.parquet")
    stage(raw_df, [name for name in table.names if name in STAGED.names]).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_named_marts_reuses_staged_rows_across_attempts(spark, corrected, parsed_rows):
    report_df = queries.named_marts(spark, corrected).where(
        "table_name = 'daily_prices'"
    )
    actual = collect_rows(report_df, "attempt", "published", "row_count")
    assert actual == [(1, True, 4), (2, True, 5), (3, False, 5)]
    assert parsed_rows == [5, 1]


def test_single_partition_input_is_repartitioned_for_validation(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    responses_df = RESPONSES.from_rows(
        spark, [make_response(n, 1, n, make_catalogue(n)) for n in range(16)]
    )
    archive = Warehouse(spark, str(tmp_path)).archive
    with patch.object(
        extract, "grade_responses", wraps=extract.grade_responses
    ) as grade_spy:
        assert extract.extract_day(archive, responses_df, day(1))
    assert (
        grade_spy.call_args.args[0]
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    assert archive.manifest().count() == 16


def test_dimension_from_first_and_last_rows_matches_full_input(spark, awkward):
    inputs = open_inputs(spark, awkward)
    first_last_df = stage_first_and_last(inputs.raw, marts.DIMENSION_ATTRIBUTES)
    assert first_last_df.count() < inputs.raw.count()
    expected = collect_rows(marts.model_dimension(stage(inputs.raw), inputs.history))
    assert (
        collect_rows(marts.model_dimension(first_last_df, inputs.history)) == expected
    )


@pytest.mark.parametrize("words, most_kept", [(1, 5_000), (2**19, 510)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    candidates = collect_rows(
        joins.bloom_filter_by_keys(spark.range(5_000), spark.range(0, 5_000, 10))
    )
    assert [key for (key,) in candidates if key % 10 == 0] == list(range(0, 5_000, 10))
    assert len(candidates) <= most_kept


def test_gated_publish_reuses_staged_rows_across_attempts(
    spark, corrected, parsed_rows
):
    report_df = queries.gated_publish(spark, corrected).where(
        "table_name = 'daily_prices'"
    )
    actual = collect_rows(
        report_df, "attempt", "staging_errors", "published", "visible_rows"
    )
    assert actual == [(1, 0, True, 5), (2, 1, False, 5)]
    assert parsed_rows == [5, 1]


def test_unique_keys_are_shuffled_only_as_hashes(spark, capsys):
    keys_df = spark.range(1_000).selectExpr("sha2(string(id), 256) AS name")
    findings_df = unique("keys", "name").findings({"keys": keys_df})
    assert findings_df.collect() == []
    findings_df.explain()
    executed_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        "Final Plan" in executed_plan and "hashpartitioning(name" not in executed_plan
    )


def test_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: length(column).cast("bigint"))
    keys_df = make_df(
        spark, "name string", [("a",), ("b",), ("b",), ("cc",), (None,), (None,)]
    )
    assert collect_rows(unique("keys", "name").findings({"keys": keys_df})) == [
        ("b", 1)
    ]

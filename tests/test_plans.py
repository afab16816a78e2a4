"""Test the physical plan properties that let queries scale to very large tables."""

import re

import pytest

from pricetrail.plans.history import price_history, snapshot_changes
from pricetrail.plans.marts import daily_prices, price_changes, provider_daily_summary
from pricetrail.plans.staging import latest_models, stage
from pricetrail.queries.catalog import QUERIES
from pricetrail.queries.inputs import Inputs
from pricetrail.schemas import RAW
from pricetrail.sources.day_table import DatePartitionedTable
from tests.builders import make_raw_df


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a DataFrame's physical plan as text."""
    setting("spark.sql.debug.maxToStringFields", 1_000)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def test_staging_and_daily_prices_avoid_shuffles_and_python_udfs(
    spark, sample, plan_of
):
    plan = plan_of(daily_prices(stage(Inputs(spark, sample).raw)))
    assert "Exchange" not in plan and "Python" not in plan


def test_history_and_price_changes_share_one_shuffle_excluding_calendar(
    spark, sample, plan_of
):
    changes_df = price_changes(price_history(Inputs(spark, sample).raw), hot=())
    assert extract_shuffle_keys(plan_of(changes_df)) == ["model_id", "snapshot_date"]


@pytest.mark.parametrize("derive", [price_history, snapshot_changes])
def test_raw_json_is_parsed_before_shuffle(spark, sample, capsys, derive):
    derive(Inputs(spark, sample).raw).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "raw_json" in columns for columns in shuffle_inputs
    )


def test_model_id_filter_is_pushed_down_to_both_table_scans(
    spark, sample, plan_of, setting
):
    setting("spark.sql.maxMetadataStringLength", 1_000)
    plan = plan_of(QUERIES["model_price_series"](spark, sample))
    assert plan.count("EqualTo(model_id,") == plan.count("FileScan") >= 2
    assert "EqualTo(provider," in plan


def test_query_does_not_disable_session_auto_broadcast(spark, sample):
    session = spark.newSession()
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    QUERIES["pricing_mix"](session, sample)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"


def test_summary_uses_partial_aggregation_before_single_shuffle(spark, sample, plan_of):
    plan = plan_of(provider_daily_summary(Inputs(spark, sample).daily()))
    assert extract_shuffle_keys(plan) == ["snapshot_date, provider"]
    assert "partial_percentile_approx" in plan and "Window" not in plan


def test_get_latest_models_prunes_older_partitions(spark, tmp_path, plan_of):
    raw_table = DatePartitionedTable(spark, str(tmp_path), RAW)
    raw_table.replace_days(make_raw_df(spark, {1: {"a": 1}, 2: {"a": 1}}))
    plan = plan_of(latest_models(stage(raw_table.read())))
    assert re.search(r"PartitionFilters: \[[^\]]*snapshot_date#\d+ = Subquery", plan)


def test_daily_fact_is_not_broadcast_despite_small_file_size(spark, sample, plan_of):
    assert "SortMergeJoin [model_id" in plan_of(QUERIES["price_on_day"](spark, sample))


def test_point_in_time_lookups_avoid_joins(spark, sample, plan_of):
    assert "Join" not in plan_of(QUERIES["price_as_of"](spark, sample))


@pytest.mark.parametrize(
    "name",
    [
        "listing_spells",
        "load_calendar_audit",
        "source_freshness",
        "check_relationship",
        "provider_share",
    ],
)
def test_id_and_date_queries_prune_raw_json_column(spark, sample, plan_of, name):
    assert "raw_json" not in plan_of(QUERIES[name](spark, sample))


@pytest.mark.parametrize(
    "name",
    [
        "staged_models",
        "latest_models",
        "snapshot_diff",
        "check_responses",
        "check_required_fields",
        "check_not_null",
        "check_accepted_values",
        "check_non_negative",
        "parse_failure_report",
        "catalog_search",
        "market_cube",
        "modality_coverage",
        "price_changes_enriched",
        "price_on_day",
        "lookup_cost_by_provider",
        "capability_price_trend",
        "daily_prices_gap_filled",
        "price_spike_days",
        "provider_price_index",
        "approx_price_quantiles",
        "provider_price_forecast",
    ],
)
def test_json_is_parsed_once_and_all_joins_are_equi_joins(spark, sample, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample))
    assert plan.count("from_json(") == 1
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan

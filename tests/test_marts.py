"""Test the marts on datasets small enough to verify by hand."""

from collections import defaultdict
from decimal import Decimal

from pricetrail.plans import marts
from pricetrail.plans.staging import stage
from pricetrail.queries.warehouse import provider_daily_summary
from pricetrail.schemas import HISTORY, INPUT_PRICE
from tests.builders import at, day, make_raw_df, make_version
from tests.compare import (
    assert_near_rank,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
)


def test_change_type_uses_first_matching_rule(spark):
    history = [
        make_version("a/x", 2, at(1), at(2)),
        make_version("a/x", 1, at(2), at(3), output=2),
        make_version("a/x", 3, at(3), at(4), output=1),
        make_version("a/x", None, at(4), at(5), is_variable=True),
        make_version("a/x", 0, at(5), at(6)),
        make_version("a/x", 4, at(6), at(7)),
        make_version("a/x", 4, at(9), context=None),
        make_version("a/never-changed", 1, at(1), at(2)),
    ]
    changes_df = marts.price_changes(HISTORY.from_rows(spark, history))
    columns = (
        "price_change_id",
        "change_type",
        "input_price_change_pct",
        "is_current_version",
    )
    assert collect_rows(changes_df, *columns) == [
        ("a/x|2", "price_cut", -50, False),
        ("a/x|3", "mixed_price_change", 200, False),
        ("a/x|4", "pricing_type_change", None, False),
        ("a/x|5", "pricing_type_change", None, False),
        ("a/x|6", "price_increase", None, False),
        ("a/x|7", "limits_change", 0, True),
    ]


def test_model_dimension_retains_last_seen_values_for_removed_models(spark):
    raw_df = make_raw_df(
        spark, {1: {"a/x": 1, "a/y": 5}, 2: {"a/y": 6}, 4: {"a/x": None}}
    )
    versions = [
        make_version("a/y", 5, at(1), at(2)),
        make_version("a/y", 6, at(2)),
        make_version("old", 1, at(0)),
    ]
    history_df = HISTORY.from_rows(spark, versions)
    dimension_df = marts.model_dimension(stage(raw_df), history_df)
    assert collect_rows(
        dimension_df, "model_id", INPUT_PRICE, *dimension_df.columns[-4:]
    ) == [
        ("a/x", None, day(1), day(4), True, 0),
        ("a/y", 6, day(1), day(2), False, 2),
    ]
    assert collect_rows(
        marts.model_dimension_from_raw(raw_df, history_df)
    ) == collect_rows(dimension_df)


def test_summary_price_statistics_use_only_paid_models(spark):
    prices = {
        "a/z": "0.5",
        "a/y": "0.5",
        "a/x": 3,
        "a/w": 9,
        "a/v": 10,
        "a/free": 0,
        "b/any": -1,
    }
    daily_df = marts.daily_prices(stage(make_raw_df(spark, {1: prices})))
    assert collect_rows(marts.provider_daily_summary(daily_df)) == [
        ("a|2026-10-01", day(1), "a", 6, 1, 8000, 3, "a/y", Decimal("0.5")),
        ("b|2026-10-01", day(1), "b", 1, 0, 8000, None, None, None),
    ]


def test_median_rank_error_is_within_one_percent_for_large_provider(spark):
    daily_df = spark.range(1, 200_001, numPartitions=16).selectExpr(
        "DATE '2026-10-01' AS snapshot_date",
        "'big' AS provider",
        "CAST(id AS string) AS model_id",
        "id AS context_length",
        "false AS is_free",
        "CAST(id AS decimal(18,6)) AS blended_price_per_1m_tokens",
    )
    (summary,) = marts.provider_daily_summary(daily_df).collect()
    assert abs(summary.median_paid_blended_price - 100_000) <= 2_000


def test_stored_summary_is_consistent_with_daily_prices(spark, awkward):
    summary_df = provider_daily_summary(spark, awkward)
    expected = run_duckdb_query(awkward, "stream_provider_summary")
    assert_same_rows(collect_rows(summary_df, *expected.columns), expected.fetchall())

    paid_prices = defaultdict(list)
    for _, snapshot_date, _, provider, *_, price in run_duckdb_query(
        awkward, "daily_prices"
    ).fetchall():
        paid_prices[snapshot_date, provider] += [price] if price else []
    for row in summary_df.collect():
        if prices := paid_prices[row.snapshot_date, row.provider]:
            assert_near_rank(
                row.median_paid_blended_price, prices, (len(prices) + 1) / 2, 0.5
            )
        else:
            assert row.median_paid_blended_price is None

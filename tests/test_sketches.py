"""Compare estimates with exact counts, on inputs large enough to trigger sketch compaction."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pricetrail.plans import sketches
from pricetrail.plans.trends import tier_price_quantiles
from pricetrail.queries.lookups import frequent_lookup_models
from pricetrail.queries.trends import approx_distinct_models, approx_price_quantiles
from pricetrail.schemas import LOOKUPS, RAW
from tests import awkward_tables
from tests.compare import assert_near_rank, run_duckdb_query, collect_rows

QUANTILES = (0.25, 0.5, 0.75, 0.95)


def test_approx_distinct_counts_are_exact_for_edge_case_ids(spark, awkward):
    rows = awkward_tables.generate_tables()[RAW.name]
    for day, listed_count, *estimates in collect_rows(
        approx_distinct_models(spark, awkward)
    ):
        exact_counts = []
        for window_days in (7, 1_000):
            ids = {row[1] for row in rows if 0 <= (day - row[0]).days < window_days}
            exact_counts += [
                len(ids),
                len({model_id.split("/")[0] for model_id in ids}),
            ]
        assert (listed_count, estimates) == (
            sum(row[0] == day for row in rows),
            exact_counts,
        )


def test_approx_distinct_counts_are_within_tolerance_for_large_changing_catalogue(
    spark,
):
    # Each day lists 50,000 models, of which 10,000 are new.
    raw_df = spark.range(500_000).selectExpr(
        "date_add('2026-10-01', int(id div 50000)) AS snapshot_date",
        "concat(id % 100, '/', id % 50000 + id div 50000 * 10000) AS model_id",
    )
    last_day = collect_rows(
        sketches.estimate_distinct_over_time(sketches.build_daily_sketches(raw_df))
    )[-1]
    assert last_day[1:] == pytest.approx((50_000, 110_000, 100, 140_000, 100), rel=0.03)


def test_frequent_models_match_exact_counts_for_edge_case_lookups(spark, awkward):
    counts_by_week = defaultdict(Counter)
    for _, asked_at, model_id, *_ in set(
        awkward_tables.generate_tables()[LOOKUPS.name]
    ):
        if model_id is not None:
            counts_by_week[asked_at.date() - timedelta(days=asked_at.weekday())][
                model_id
            ] += 1
    assert collect_rows(frequent_lookup_models(spark, awkward)) == sorted(
        (week, model_id, count, counts.total())
        for week, counts in counts_by_week.items()
        for model_id, count in counts.items()
        if count >= 0.009 * counts.total()
    )


def test_detects_frequent_models_in_long_tail_distribution(spark):
    lookups_df = spark.range(300_000).selectExpr(
        "id AS lookup_id",
        "TIMESTAMP '2026-10-06' AS asked_at",
        "CASE WHEN id < 100000 THEN 'hot' WHEN id < 103000 THEN 'just frequent'"
        " WHEN id < 105300 THEN 'too rare' ELSE string(id) END AS model_id",
    )
    estimates = dict(
        collect_rows(
            sketches.estimate_frequent_models(lookups_df),
            "model_id",
            "estimated_lookups",
        )
    )
    assert estimates == pytest.approx({"hot": 100_000, "just frequent": 3_000}, abs=600)


def test_small_group_quantiles_are_observed_prices_near_target_rank(spark, awkward):
    prices_by_group = defaultdict(list)
    paid_models = run_duckdb_query(awkward, "labelled_models").filter(
        "blended_price_per_1m_tokens > 0"
    )
    for *key, price in paid_models.project(
        "snapshot_date, context_tier, paid_price"
    ).fetchall():
        prices_by_group[tuple(key)].append(price)

    result = collect_rows(approx_price_quantiles(spark, awkward))
    assert {row[:2]: row[2] for row in result} == {
        key: len(group) for key, group in prices_by_group.items()
    }
    for day, tier, count, *prices in result:
        for quantile, price in zip(QUANTILES, prices):
            assert_near_rank(
                price, prices_by_group[day, tier], quantile * count, slack=1
            )


def test_large_group_quantile_rank_error_is_within_one_percent(spark):
    daily_prices_df = spark.range(1, 200_001, numPartitions=16).selectExpr(
        "DATE '2026-10-01' AS snapshot_date",
        "1 AS context_length",
        "CAST(id AS decimal(18,6)) AS blended_price_per_1m_tokens",
    )
    ((_, _, count, *prices),) = collect_rows(tier_price_quantiles(daily_prices_df))
    assert [float(price) / count for price in prices] == pytest.approx(
        QUANTILES, abs=0.01
    )

"""Test the skew-aware operators against brute-force reference implementations."""

from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from pricetrail.operators import skew, windows
from pricetrail.operators.components import connected_components
from pricetrail.operators.dominance import compute_pareto_front, with_better_offers
from pricetrail.operators.joins import (
    BROADCAST_SETTING,
    as_of_join,
    fits_broadcast,
    join_dimension,
)
from pricetrail.operators.quantiles import compute_exact_quantiles
from pricetrail.operators.snapshots import find_presence_intervals
from tests.builders import at, day, make_df, make_raw_df
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def keep_slices_apart(setting):
    """Disable AQE coalescing, which would merge the small test partitions back into one."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def generate_skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"key-{rng.randrange(20)}"])


@pytest.mark.parametrize("hot", [(), ["hot"], ["hot", None, "absent"]])
def test_splitting_hot_keys_preserves_window_results(spark, hot):
    rng = Random(1)
    rows = [
        (generate_skewed_key(rng), step, rng.choice([None, *range(50)]))
        for step in range(300)
    ]
    value_col = col("value")
    window_functions = {
        "sum": windows.sum_before(value_col),
        "min": windows.min_before(value_col),
        "max": windows.max_before(value_col),
        "overall": windows.max_overall(value_col),
        "previous": windows.previous_row("value"),
        "next": windows.next_row("value"),
    }

    expected = []
    for key, step, current in rows:
        preceding = [row[2] for row in rows[:step] if row[0] == key]
        following = [row[2] for row in rows[step + 1 :] if row[0] == key]
        non_null = [n for n in preceding if n is not None]
        overall_max = max(
            (n for n in [*preceding, current, *following] if n is not None),
            default=None,
        )
        aggregates = (
            sum(non_null),
            min(non_null, default=None),
            max(non_null, default=None),
            overall_max,
        )
        expected.append(
            (
                key,
                step,
                current,
                *aggregates,
                preceding[-1:] or None,
                following[:1] or None,
            )
        )

    source_df = make_df(spark, "key string; step int; value bigint", rows)
    result_df = windows.apply_skew_aware_window(
        source_df, "key", ["step"], window_functions, hot
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_hot_keys_are_detected_from_sample(spark, setting):
    setting(skew.HOT_KEY_SETTING, 10_000)
    df = spark.range(150_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert set(skew.detect_hot_keys(df, "key")) == {-1, None}


def test_only_high_frequency_rows_are_deduplicated(spark):
    df = make_df(
        spark, "key int; body string", [(1, "often")] * 500 + [(2, "twice")] * 2
    )
    assert collect_rows(skew.drop_hot_duplicates(df, "key")) == [
        (1, "often"),
        (2, "twice"),
        (2, "twice"),
    ]


def test_hot_key_is_distributed_across_partitions(spark, setting):
    setting(skew.HOT_KEY_SETTING, 1_000)
    df = spark.range(8_000).withColumn("key", lit("hot"))
    result_df = windows.apply_skew_aware_window(
        df, "key", ["id"], {"before": windows.previous_row("id")}
    )
    partition_sizes_df = result_df.groupBy(spark_partition_id()).agg(
        count("before").alias("size")
    )
    assert max(row.size for row in partition_sizes_df.collect()) < 4_000


def test_hot_keys_are_split_when_max_listed_keys_is_exceeded(
    spark, setting, monkeypatch
):
    setting(skew.HOT_KEY_SETTING, 50)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    df = spark.range(410).selectExpr("id", "if(id < 400, nullif(id % 4, 0), id) AS key")
    hot_df, cold_df = skew.split_by_hot_keys(df, "key", skew.detect_hot_keys(df, "key"))
    assert (hot_df.count(), cold_df.count()) == (400, 10)
    result_df = windows.apply_skew_aware_window(
        df, "key", ["id"], {"before": windows.sum_before(lit(1))}
    )
    assert collect_rows(result_df, "id", "before") == [
        (n, n // 4 if n < 400 else 0) for n in range(410)
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = windows.with_global_row_number(
        spark.range(500).repartition(5), [desc("id")]
    )
    assert collect_rows(numbered_df) == [(i, 500 - i) for i in range(500)]


def test_top_n_overall_and_per_group(spark):
    df = spark.range(10).selectExpr("id % 2 AS parity", "id")
    assert collect_rows(windows.get_top_n(df, [desc("id")], 2)) == [
        (0, 8, 2),
        (1, 9, 1),
    ]
    assert collect_rows(windows.get_top_n(df, ["id"], 1, per=["parity"])) == [
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_exact_quantiles_match_weighted_nearest_rank(spark):
    rng = Random(2)
    values = [None, 0, -3, 7, 7, 7, *range(1_000, 1_030), 10**15]
    rows = [
        (generate_skewed_key(rng), rng.choice(values), rng.randint(1, 4))
        for _ in range(600)
    ]
    rows += [("nulls only", None, 1), ("single", 5, 1)]
    quantiles = {"low": Fraction(1, 10), "middle": Fraction(1, 2), "top": Fraction(1)}

    expected = []
    for key in {row[0] for row in rows}:
        weighted_values = [
            row[1:] for row in rows if row[0] == key and row[1] is not None
        ]
        group = sorted(
            value for value, weight in weighted_values for _ in range(weight)
        )
        quantile_values = [
            group[ceil(q * len(group)) - 1] if group else None
            for q in quantiles.values()
        ]
        expected.append((key, len(group), *quantile_values))

    source_df = make_df(spark, "key string; value bigint; copies bigint", rows)
    result_df = compute_exact_quantiles(
        source_df, ["key"], col("value"), quantiles, weight="copies"
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.fixture
def offers():
    rng = Random(3)
    benefits = [-4, 0, *range(100, 125), 10**12]
    rows = [tuple(map(rng.choice, ("aab", range(1, 31), benefits))) for _ in range(250)]
    return [(*row, f"offer-{i}") for i, row in enumerate(rows + [rows[0]] * 100)]


OFFERS_SCHEMA = "kind string; cost bigint; benefit bigint; label string"


def test_pareto_front_contains_exactly_the_non_dominated_rows(spark, offers):
    def dominates(left, right):
        no_worse = left[0] == right[0] and left[1] <= right[1] and left[2] >= right[2]
        return no_worse and left[:3] != right[:3]

    front_df = compute_pareto_front(
        make_df(spark, OFFERS_SCHEMA, offers), ["kind"], "cost", "benefit"
    )
    assert_same_rows(
        collect_rows(front_df),
        [o for o in offers if not any(dominates(r, o) for r in offers)],
    )


def test_better_offers_match_pairwise_comparison(spark, offers):
    expected = []
    for kind, cost, benefit, label in offers:
        better_offers = [
            (c, name)
            for k, c, b, name in offers
            if k == kind and c < cost and b >= benefit
        ]
        expected.append(
            (
                kind,
                cost,
                benefit,
                label,
                len(better_offers),
                min(better_offers, default=None),
            )
        )
    result_df = with_better_offers(
        make_df(spark, OFFERS_SCHEMA, offers), ["kind"], "cost", "benefit", "label"
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_nodes = Random(4).sample(range(100, 160), 60)
    star_edges = [(500, leaf) for leaf in range(400, 480)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, (7, 7), (8, 9), (9, 8)]
    expected = [(node, 100) for node in range(101, 160)] + [(9, 8)]
    expected += [(node, 400) for node in [*range(401, 480), 500]]
    components_df = connected_components(
        make_df(spark, "a int; b int", edges), "a", "b"
    )
    assert_same_rows(collect_rows(components_df), expected)


@pytest.mark.parametrize("hot", [(), ["hot", None]])
def test_as_of_join_returns_latest_version_at_or_before_lookup_time(spark, hot):
    rng = Random(5)
    version_starts = {
        (generate_skewed_key(rng), at(rng.randrange(10, 60))) for _ in range(80)
    }
    history = [(key, valid_from, valid_from.day) for key, valid_from in version_starts]
    timestamps = [None, *map(at, range(70))]
    lookups = [
        (lookup_id, generate_skewed_key(rng), rng.choice(timestamps))
        for lookup_id in range(300)
    ]

    expected = []
    for lookup_id, key, timestamp in lookups:
        versions = [row[1:] for row in history if key is not None and row[0] == key]
        candidates = [row for row in versions if timestamp and row[0] <= timestamp]
        expected.append(
            (lookup_id, key, timestamp, max(candidates, default=None), bool(versions))
        )

    lookups_df = make_df(spark, "number int; key string; moment timestamp", lookups)
    history_df = make_df(spark, "key string; valid_from timestamp; value int", history)
    assert_same_rows(
        collect_rows(
            as_of_join(lookups_df, history_df, "key", "moment", ["value"], hot)
        ),
        expected,
    )


def test_dimension_join_preserves_unmatched_facts(spark):
    facts_df = make_df(spark, "key string", [("a",), ("a",), ("b",)])
    dimension_df = make_df(
        spark, "key string; name string", [("a", "Alpha"), ("c", "Gamma")]
    )
    joined_df = join_dimension(facts_df, dimension_df, "key", {"label": "name"})
    assert collect_rows(joined_df) == [
        ("a", True, "Alpha"),
        ("a", True, "Alpha"),
        ("b", False, None),
    ]


def test_broadcast_threshold_uses_bytes_not_row_count(spark, setting):
    setting(BROADCAST_SETTING, 1_000)
    assert fits_broadcast(make_df(spark, "key string", [("short",)] * 5))
    assert not fits_broadcast(make_df(spark, "key string", [("long" * 500,)]))


def test_presence_intervals_split_on_absent_key_but_not_on_missing_snapshot(spark):
    raw_df = make_raw_df(
        spark, {1: {"a": 1}, 3: {"a": 1}, 4: {"b": 1}, 9: {"a": 1, "b": 1}}
    )
    assert collect_rows(
        find_presence_intervals(raw_df, "model_id", "snapshot_date")
    ) == [
        ("a", 1, day(1), day(3), 2, day(4), None),
        ("a", 2, day(9), day(9), 1, None, 5),
        ("b", 1, day(4), day(9), 2, None, None),
    ]

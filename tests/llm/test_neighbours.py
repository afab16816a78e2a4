"""Test nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from pricetrail.llm.kmeans_tree import KMeansTree
from pricetrail.llm.neighbours import VectorIndex, nearest_neighbours
from pricetrail.operators.joins import BROADCAST_SETTING
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows


def vectors(spark, rows):
    schema = "vec_id bigint; embedding array<double>; leaf string; score string"
    return make_df(spark, schema, [(*row, "mine", "mine") for row in rows])


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(40, 16))
    return centroids[rng.integers(40, size=count)] + rng.normal(0, 0.35, (count, 16))


def brute_force_neighbours(points, query_ids, k):
    norms = np.linalg.norm(points, axis=1)
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked_ids[:k], 1)
        )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = make_clustered_vectors(1_000)
    tree = KMeansTree.fit(points, branching=4, leaf_size=10)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 10
    for point, leaf in zip(points[:20], leaves):
        visited = list(tree.best_bins(point))
        assert visited[0] == leaf and sorted(visited) == sorted(set(leaves))


def test_calibrated_recall_generalizes_to_held_out_queries_with_few_leaf_visits(spark):
    points = make_clustered_vectors(4_000)
    df = vectors(spark, enumerate(points.tolist()))
    index = VectorIndex.build(df, sample_rows=1_500, leaf_size=12, block_rows=300)
    calibration = index.calibrate(
        df.where("vec_id % 20 = 1"), 5, recall=0.95, sample_queries=100
    )
    actual = collect_rows(
        index.search(df.where("vec_id % 20 = 0"), 5, calibration.visits)
    )

    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(points, range(0, 4_000, 20), 5)
    }
    assert index.entries.count() == 4_000 and len(actual) == len(expected)
    assert calibration.recall >= 0.95
    assert calibration.visits < np.count_nonzero(index.leaf_sizes) / 5
    assert len(expected & {(row[0], row[2]) for row in actual}) >= 0.93 * len(expected)


def test_tree_grows_beyond_initial_sample_within_byte_limit(spark):
    points = make_clustered_vectors(3_000, seed=2)
    df = vectors(spark, enumerate(points.tolist()))
    deep_index = VectorIndex.build(df, sample_rows=50, block_rows=100)
    bounded_index = VectorIndex.build(
        df, sample_rows=50, block_rows=100, max_tree_bytes=5_000
    )
    assert deep_index.leaf_sizes.max() <= 120 < bounded_index.leaf_sizes.max()
    assert bounded_index.tree.value.centres.nbytes <= 5_000

    expected = list(brute_force_neighbours(points, range(0, 3_000, 100), 5))
    for index in (deep_index, bounded_index):
        result_df = index.search(
            df.where("vec_id % 100 = 0"), 5, visits=len(index.leaf_sizes)
        )
        assert index.leaf_sizes.sum() == 3_000
        assert_same_rows(collect_rows(result_df), expected)


def test_full_recall_is_exact_with_many_duplicate_vectors(spark):
    points = make_clustered_vectors(600, seed=1)
    points[::3] = points[0]
    df = vectors(spark, enumerate(points.tolist()))
    result_df = nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), 5, recall=1.0, block_rows=40
    )
    expected = brute_force_neighbours(points, range(0, 600, 10), 5)
    assert_same_rows(collect_rows(result_df.drop("calibrated_recall")), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_frequent_vector_uses_one_block_and_duplicate_rows_do_not_displace_neighbours(
    spark, setting, broadcast_bytes
):
    setting(BROADCAST_SETTING, broadcast_bytes)
    points = make_clustered_vectors(900, seed=3)
    points[30:] = points[0]
    unique_rows = list(enumerate(points.tolist()))
    df = vectors(spark, unique_rows + unique_rows[:30] * 3)
    index = VectorIndex.build(df, block_rows=100)
    assert index.leaf_sizes.max() > 800 and index.layout(5)[1].max() == 1

    result_df = index.search(df.where("vec_id < 40"), 5, visits=len(index.leaf_sizes))
    assert_same_rows(
        collect_rows(result_df), brute_force_neighbours(points, range(40), 5)
    )


def test_float_vectors_are_stored_as_float_and_scored_as_double(spark):
    points = make_clustered_vectors(300, seed=4).astype(np.float32).astype(np.float64)
    double_df = vectors(spark, enumerate(points.tolist()))
    float_df = double_df.withColumn(
        "embedding", double_df["embedding"].cast("array<float>")
    )
    index = VectorIndex.build(float_df)
    assert dict(index.entries.dtypes)["vector"] == "array<float>"

    expected = sorted(brute_force_neighbours(points, range(10), 5))
    for queries_df in (float_df, double_df):
        actual = sorted(
            index.search(queries_df.where("vec_id < 10"), 5, visits=300).collect()
        )
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        assert [row[3] for row in actual] == pytest.approx(
            [row[3] for row in expected], abs=1e-14
        )


def test_empty_queries_return_no_neighbours(spark):
    df = vectors(spark, enumerate(make_clustered_vectors(20).tolist()))
    assert nearest_neighbours(df, df.where("vec_id < 0"), 5).isEmpty()


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
    )
    result_df = nearest_neighbours(df, df.where("vec_id != 1"), 5).drop(
        "calibrated_recall"
    )
    cos_45 = math.sqrt(0.5)
    expected = [(0, 1, 1, cos_45), (0, 2, 2, -1.0), (2, 1, 1, -cos_45), (2, 2, 0, -1.0)]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert nearest_neighbours(vectors(spark, rows), vectors(spark, rows), 5).isEmpty()

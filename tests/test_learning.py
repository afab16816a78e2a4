"""Test the statistical models against NumPy and on held-out data."""

from decimal import Decimal
from math import exp, log
from random import Random

import numpy as np
import pytest

from pricetrail.learning.cut_likelihood import backtest_price_cuts
from pricetrail.learning.fair_price import estimate_fair_prices
from pricetrail.learning.price_level import like_for_like_index
from pricetrail.learning.regression import fit_price_regression
from pricetrail.learning.segments import market_segments
from pricetrail.plans.marts import daily_prices
from pricetrail.plans.staging import stage
from pricetrail.queries import learning
from pricetrail.schemas import HISTORY, INPUT_PRICE, RAW
from tests.builders import at, day, make_raw_row, make_raw_df, make_record, make_version
from tests.compare import run_duckdb_query, collect_rows


def staged(spark, records):
    return stage(RAW.from_rows(spark, [make_raw_row(1, record) for record in records]))


def fit_least_squares(design_matrix, target):
    """Fit ordinary least squares and return the coefficients and residuals."""
    design_matrix = np.array(design_matrix, dtype=float)
    target = np.array(target, dtype=float)
    coefficients = np.linalg.lstsq(design_matrix, target, rcond=None)[0]
    return coefficients, target - design_matrix @ coefficients


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def test_price_index_matches_model_and_day_fixed_effects_regression(spark, awkward):
    facts = [
        row for row in run_duckdb_query(awkward, "daily_prices").fetchall() if row[-1]
    ]
    days, models = (sorted({row[column] for row in facts}) for column in (1, 2))
    design_matrix = [
        [row[1] == d for d in days[1:]] + [row[2] == m for m in models] for row in facts
    ]
    effects, _ = fit_least_squares(design_matrix, [log(row[-1]) for row in facts])

    price_index = [
        row[-1]
        for row in collect_rows(learning.like_for_like_price_index(spark, awkward))
    ]
    assert price_index == pytest.approx(
        [100, *(100 * np.exp(effects[: len(days) - 1]))], rel=1e-9
    )


def test_price_index_is_null_for_day_not_connected_by_shared_models(spark):
    snapshots = {
        1: {"a": 2},
        2: {"lone": 9, "a": 0},
        3: {"b": 30},
        4: {"a": 1, "b": 10},
    }
    daily_df = daily_prices(stage(make_raw_df(spark, snapshots)))
    assert collect_rows(like_for_like_index(daily_df)) == [
        (day(1), 1, 100),
        (day(2), 1, None),
        (day(3), 1, pytest.approx(150)),
        (day(4), 2, pytest.approx(50)),
    ]


def test_price_regression_matches_numpy(spark, sample):
    models = run_duckdb_query(sample, "model_dimension")
    training_rows = (
        models.filter(f"{INPUT_PRICE} > 0 AND context_length > 0")
        .project(f"{INPUT_PRICE}, context_length, modality, is_moderated")
        .fetchall()
    )
    design_matrix = [
        (1, log(c), m not in (None, "text->text"), bool(flag))
        for _, c, m, flag in training_rows
    ]
    target = [log(row[0]) for row in training_rows]
    coefficients, residuals = fit_least_squares(design_matrix, target)

    terms = {
        row.term: row
        for row in learning.price_factor_regression(spark, sample).collect()
    }
    for term, expected in zip(
        ["intercept", "log_context", "multimodal", "moderated"], coefficients
    ):
        r_squared = 1 - residuals.var() / np.var(target)
        assert terms[term][1:] == pytest.approx(
            (expected, len(training_rows), r_squared)
        )


def test_price_regression_returns_nulls_for_collinear_features(spark):
    def make_collinear_features(index):
        modality = "text+image->text" if index % 2 else "text->text"
        moderation = {"is_moderated": index % 2 == 1}
        return {"architecture": {"modality": modality}, "top_provider": moderation}

    models = [
        make_record(
            f"m{n}", n, context_length=1000 * n**2, **make_collinear_features(n)
        )
        for n in range(1, 9)
    ]
    terms_df = fit_price_regression(staged(spark, models))
    assert (
        collect_rows(terms_df, "coefficient", "model_count", "r_squared")
        == [(None, 8, None)] * 4
    )


def generate_market_data(count):
    """Yield models whose log price depends on context length and provider, plus noise (std 0.2)."""
    rng = Random(1)
    for i in range(count):
        context_length = rng.choice([4, 32, 128, 1000]) * 1000
        provider_index = i % 6
        price = exp(
            0.5 * log(context_length) - 6 + provider_index / 3 + rng.gauss(0, 0.2)
        )
        yield make_record(
            f"maker{provider_index}/model-{i}",
            f"{price:.6f}",
            context_length=context_length,
        )


def test_fair_prices_outperform_context_only_baseline_without_target_leakage(spark):
    unpriced = [
        make_record("new/variable", -1),
        make_record("new/free", 0),
        {"id": "bare"},
    ]
    first, *others = [*generate_market_data(600), *unpriced]
    estimates = collect_rows(estimate_fair_prices(staged(spark, [first, *others])))
    assert len(estimates) == 603 and all(0 < row[2] < 1e3 for row in estimates)

    context_by_id = {
        record["id"]: record.get("context_length") for record in [first, *others]
    }
    priced = [row for row in estimates if row[1]]
    _, baseline_errors = fit_least_squares(
        [(1, log(context_by_id[r[0]])) for r in priced], [log(r[1]) for r in priced]
    )
    errors = [log(estimate) - log(actual) for _, actual, estimate in priced]
    assert root_mean_square(errors) < 0.25 < 0.5 < root_mean_square(baseline_errors)

    repriced = {**first, "pricing": {"prompt": "0.5"}}
    repriced_estimates = collect_rows(
        estimate_fair_prices(staged(spark, [repriced, *others]))
    )
    before, after = (
        row for row in estimates + repriced_estimates if row[0] == first["id"]
    )
    assert after[1:] == (500_000, pytest.approx(before[2], rel=1e-9))


@pytest.mark.parametrize("count", [1, 12])
def test_fair_prices_of_identical_models_are_finite(spark, count):
    estimates_df = estimate_fair_prices(
        staged(spark, [make_record(f"a/{i}", 3) for i in range(count)])
    )
    assert all(1 <= row[2] < 3.001 for row in collect_rows(estimates_df))


def within_cluster_sum_of_squares(points, labels):
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def test_segments_converge_and_are_no_worse_than_price_quartiles(spark, sample):
    rows = collect_rows(learning.market_segments(spark, sample))
    rows.sort(key=lambda row: row[1])
    points = np.log(np.array([row[1:4] for row in rows], dtype=float))
    segments = np.array([row[4] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(0) for segment in (1, 2, 3, 4)]
    )
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(2).argmin(1) + 1
    quartiles = np.repeat(range(4), [len(part) for part in np.array_split(points, 4)])

    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (nearest_segments == segments).mean() >= 0.99
    assert within_cluster_sum_of_squares(
        points, segments
    ) <= within_cluster_sum_of_squares(points, quartiles)


@pytest.mark.parametrize("prices", [[7], [1, 1, 1, 50], [1] * 40 + ["1.000001", 5, 90]])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, prices):
    models = [make_record(f"m{i}", price) for i, price in enumerate(prices + [0, None])]
    actual = set(
        collect_rows(market_segments(staged(spark, models)), INPUT_PRICE, "segment")
    )
    assert actual == {
        (p, rank) for rank, p in enumerate(sorted(set(map(Decimal, prices))), 1)
    }


def generate_price_cut_history():
    """Generate a year of history in which every third model has a much higher price cut rate."""
    rng = Random(2)
    rows = [make_version("last/launch", 1, at(0))]
    for i in range(450):
        cut_probability = 0.25 if i % 3 == 0 else 0.02
        start_days = [-360] + [
            start for start in range(-355, 0, 10) if rng.random() < cut_probability
        ]
        end_times = [*map(at, start_days[1:]), None]
        rows += [
            make_version(f"a/{i}", 100 - n, at(s), end_times[n])
            for n, s in enumerate(start_days)
        ]
    return rows


def test_backtest_predicts_price_cuts_without_lookahead_bias(spark):
    history = generate_price_cut_history()
    predictions = collect_rows(backtest_price_cuts(HISTORY.from_rows(spark, history)))
    positives, negatives = (
        np.array([row[3] for row in predictions if row[2] == label])
        for label in (True, False)
    )
    assert len(predictions) == 450
    assert (positives[:, None] > negatives).mean() > 0.75
    assert np.mean([row[3] for row in predictions]) == pytest.approx(
        len(positives) / 450, abs=0.1
    )

    known_at_cutoff = [row for row in history[1:] if row[-2] <= at(-60)]
    truncated_history = [
        (*row[:-1], row[-1] if row[-1] and row[-1] <= at(-60) else None)
        for row in known_at_cutoff
    ]
    cutoff_predictions = collect_rows(
        backtest_price_cuts(HISTORY.from_rows(spark, [history[0], *truncated_history]))
    )
    assert [row[3] for row in cutoff_predictions] == pytest.approx(
        [row[3] for row in predictions], abs=1e-6
    )


def test_training_data_includes_oldest_outcomes(spark):
    def predict_cut_probability(*old_versions):
        history = [
            make_version("a", 1, at(-100)),
            make_version("last", 1, at(0)),
            *old_versions,
        ]
        return (
            backtest_price_cuts(HISTORY.from_rows(spark, history))
            .first()
            .cut_probability
        )

    assert predict_cut_probability() == 1 / 2
    assert (
        predict_cut_probability(
            make_version("b", 2, at(-601), at(-590)),
            make_version("b", 1, at(-590), at(-580)),
        )
        == 2 / 3
    )


def test_backtest_counts_price_cuts_in_history_with_integrity_issues(spark, awkward):
    history = collect_rows(HISTORY.read(spark, f"{awkward}/{HISTORY.name}.parquet"))
    cutoff = max(row[-2] for row in history) - (at(60) - at(0))
    changes = run_duckdb_query(awkward, "price_changes").filter(
        "change_type = 'price_cut'"
    )
    cuts = set(changes.project("model_id, version_number").fetchall())

    expected = []
    for model_id in {row[0] for row in history}:
        intervals = sorted(row[-2:] for row in history if row[0] == model_id)
        end_times = [end for start, end in intervals if start <= cutoff]
        if end_times and (end_times[-1] is None or end_times[-1] > cutoff):
            is_cut = [(model_id, i + 1) in cuts for i in range(len(intervals))]
            expected.append(
                (model_id, sum(is_cut[: len(end_times)]), any(is_cut[len(end_times) :]))
            )

    actual = collect_rows(learning.price_cut_likelihood(spark, awkward))
    assert [row[:3] for row in actual] == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in actual)


@pytest.mark.parametrize(
    "query, rows",
    [
        (learning.like_for_like_price_index, 0),
        (learning.price_factor_regression, 4),
        (learning.fair_price_estimate, 0),
        (learning.market_segments, 0),
        (learning.price_cut_likelihood, 0),
    ],
)
def test_queries_handle_empty_tables(spark, empty, query, rows):
    assert query(spark, empty).count() == rows

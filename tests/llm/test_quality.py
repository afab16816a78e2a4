"""Test the quality classifier's held-out accuracy and the effect of site-level priors."""

from dataclasses import astuple
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from pricetrail.llm import quality
from pricetrail.llm.linear import fit_logistic, sigmoid
from pricetrail.llm.quality import classify_quality, with_site_posteriors
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpus import LABELS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text

TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(text.split()[:2] * 40),
]


def classify(spark, rows, labels, **options):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, label, None) for doc_id, label in labels]
    )
    site_cols = col("source"), col("lang")
    return classify_quality(documents(spark, rows), labels_df, *site_cols, **options)


def compute_posteriors(spark, rows):
    scored_df = make_df(
        spark, "name string; site string; section string; odds double", rows
    )
    return with_site_posteriors(
        scored_df, col("odds"), 0.0, col("site"), col("section")
    )


def test_logistic_regression_recovers_weights_from_soft_targets():
    features = np.random.default_rng(0).normal(size=(5_000, 3))
    weights, intercept = fit_logistic(
        features, sigmoid(features @ [2, 0, -1] + 0.5), ridge=0.01
    )
    assert [*weights, intercept] == pytest.approx([2, 0, -1, 0.5], abs=0.01)


def test_classifies_held_out_documents_and_edge_cases(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(400)]
    rows = [
        (n, t if n % 4 else TEXT_CORRUPTIONS[n % 3](t), "ka", f"s{n % 7}")
        for n, t in enumerate(texts)
    ]
    rows += [(1_000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, texts[1]),
        rows[1],
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9_999, 0),
    ]
    classified_df = classify(spark, rows, labels, max_examples=150)

    actual = collect_rows(classified_df, "doc_id", "keep", "score", "host", "row")
    assert len(actual) == len(rows) and {row[3:] for row in actual} == {
        ("mine", "mine")
    }
    predictions = {doc_id: (keep, score) for doc_id, keep, score, _, _ in actual}
    assert [predictions[n][0] for n in range(200, 400)] == [
        n % 4 > 0 for n in range(200, 400)
    ]
    assert [predictions[n] for n in (1_000, 1_001, 1_002)] == [(False, 0.0)] * 3
    assert predictions[None][0] and all(
        0 <= score <= 1 for _, score in predictions.values()
    )


def test_site_prior_effect_on_borderline_text_grows_with_sample_size(spark):
    rng = Random(2)

    def make_site_rows(host, path, size, positive_rate):
        log_odds = [3.0 if rng.random() < positive_rate else -3.0 for _ in range(size)]
        return [(None, host, path, value) for value in log_odds]

    site_rows = [
        row
        for n in range(30)
        for p in "ab"
        for row in make_site_rows(f"h{n}", p, 40, n % 3 / 4 + 0.25)
    ]
    site_rows += make_site_rows("good", "news", 300, 0.95) + make_site_rows(
        "good", "ads", 100, 0.1
    )
    site_rows += make_site_rows("bad", "all", 300, 0.05) + make_site_rows(
        "sparse", "all", 2, 0
    )
    site_keys = [
        ("good", "news"),
        ("good", "new"),
        (None, None),
        ("sparse", "all"),
        ("good", "ads"),
    ]
    borderline_rows = [
        (str(n), *key, 0.0) for n, key in enumerate([*site_keys, ("bad", "all")])
    ]
    posteriors_df = compute_posteriors(spark, site_rows + borderline_rows).where(
        "name IS NOT NULL"
    )
    scores = [score for _, score in collect_rows(posteriors_df, "name", "score")]
    assert scores == sorted(scores, reverse=True)
    assert scores[0] > 0.85 and scores[-1] < 0.1
    assert scores[2] == pytest.approx(0.5, abs=0.03)


def test_priors_match_leave_one_out_posterior_means_of_hierarchical_model(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality, "estimate_shrinkage", lambda paths_df: quality.Shrinkage(0.6, 4, 7)
    )
    rng = Random(4)
    site_keys = [("big", rng.choice("aabc")) for _ in range(40)]
    site_keys += [("pair", "a")] * 2 + [("one", "b")]
    rows = [(f"{n:02}", *key, rng.uniform(-3, 3)) for n, key in enumerate(site_keys)]
    covariance = np.array(
        [[(a[0] == b[0]) / 4 + (a == b) / 7 for b in site_keys] for a in site_keys]
    )
    residuals = sigmoid(np.array([row[3] for row in rows])) - 0.6

    expected = []
    for mask, cov_row in zip(~np.eye(len(rows), dtype=bool), covariance):
        observed_cov = (covariance + np.eye(len(rows)))[mask][:, mask]
        expected.append(
            0.6 + cov_row[mask] @ np.linalg.solve(observed_cov, residuals[mask])
        )
    actual = collect_rows(compute_posteriors(spark, rows), "name", "path_prior")
    assert [prior for _, prior in actual] == pytest.approx(expected)


def test_estimate_shrinkage_recovers_prior_strengths_from_variance(spark):
    rng, rows = np.random.default_rng(5), []
    for host in range(800):
        host_mean = rng.normal(0.5, 0.1)
        for _ in range(rng.integers(1, 6)):
            scores = rng.normal(rng.normal(host_mean, 0.05), 0.2, rng.integers(1, 40))
            rows.append((str(host), len(scores), scores.sum(), scores @ scores))
    paths_df = make_df(
        spark, "host string; path_count bigint; path_sum double; squares double", rows
    )
    assert astuple(quality.estimate_shrinkage(paths_df)) == pytest.approx(
        (0.5, 4, 16), rel=0.15
    )


def test_priors_shrink_to_global_rate_when_site_differences_are_noise(spark):
    rng = Random(3)
    rows = [
        (None, f"h{n % 200}", f"p{n % 3}", rng.choice([-3.0, 3.0]))
        for n in range(3_000)
    ]
    priors = [
        prior
        for (prior,) in collect_rows(compute_posteriors(spark, rows), "path_prior")
    ]
    assert 0.4 < min(priors) <= max(priors) < 0.6


def test_rejects_only_blank_texts_without_labels_and_handles_empty_input(spark):
    classified_df = classify(spark, [(1, "some words"), (2, " ")], [])
    assert collect_rows(classified_df, "doc_id", "keep", "score") == [
        (1, True, 0.5),
        (2, False, 0.0),
    ]
    assert classify(spark, [], [(1, 1)]).isEmpty()

"""A document quality classifier that combines text features with a site-level prior.

A logistic model of text statistics gives each document a likelihood ratio. Its prior comes from the
other documents under the same path, shrunk toward the host's other paths, which are shrunk toward
the corpus. Shrinkage at each level is estimated from the variance between sites (empirical Bayes),
so a sparse site, or a corpus whose sites do not differ, falls back on the global rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, struct, tanh, xxhash64

from pricetrail.llm.linear import fit_logistic
from pricetrail.llm.rows import average_labels, sample_labelled_texts
from pricetrail.llm.tasks import apply_text_udf
from pricetrail.llm.text import matrix_to_arrow, raw_bytes, shingle_hashes, word_hashes
from pricetrail.operators.joins import broadcast_if_small
from pricetrail.session import materialize

# Character classes whose relative frequencies are used as features.
_CHARACTER_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+=@^_~",
    b"|/\\<>[]{}",
)
_KIND_OF_BYTE = bytes(
    next((index for index, chars in enumerate(_CHARACTER_KINDS) if byte in chars), 255)
    for byte in range(256)
)
_STATISTICS = len(_CHARACTER_KINDS) + 4

# Each statistic is modelled as a linear spline with knots at these fractions of its range.
_SPLINE_KNOTS = np.array([0.0, 0.05, 0.15, 0.3, 0.5, 0.75])

# Prior strength is a pseudo-count of documents: at least one, and this cap if sites do not differ.
_MAX_PRIOR_STRENGTH = 1e9


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute character class ratios, three repetition ratios and log word count for each text."""
    text_bytes = raw_bytes(texts)
    words = word_hashes(texts)
    kinds = np.frombuffer(
        text_bytes.values.tobytes().translate(_KIND_OF_BYTE), np.uint8
    )
    trigrams = shingle_hashes(words, 3)
    counts = [
        (text_bytes.sums(kinds == kind), text_bytes)
        for kind in range(len(_CHARACTER_KINDS))
    ]
    counts += [
        (words.sums(words.repeats()), words),
        (words.sizes - words.distinct().sizes, words),
        (trigrams.sizes - trigrams.distinct().sizes, trigrams),
    ]
    ratios = [count / np.maximum(items.sizes, 1) for count, items in counts]
    return np.column_stack([*ratios, np.log1p(words.sizes)])


@dataclass(frozen=True)
class TextClassifier:
    """A logistic model of `text_statistics`. `prior_log_odds` comes from the training labels."""

    largest: np.ndarray
    weights: np.ndarray
    intercept: float
    prior_log_odds: float

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int) -> TextClassifier:
        """Fit the model on at most `max_examples` distinct rows of `text` and `label`."""

        def compute_statistics(texts: pa.Array) -> pa.Array:
            return matrix_to_arrow(text_statistics(texts))

        stats_col = apply_text_udf(compute_statistics, "array<double>", "text").alias(
            "x"
        )
        distinct_df = examples.select(stats_col, "label").distinct()
        sample = (
            distinct_df.orderBy(xxhash64("x"), "label").limit(max_examples).toArrow()
        )
        stats = np.asarray(sample["x"].combine_chunks().flatten()).reshape(
            -1, _STATISTICS
        )
        labels = sample["label"].to_numpy()
        max_values = stats.max(axis=0, initial=1e-3)
        weights, intercept = fit_logistic(
            _spline_features(stats, max_values), labels, ridge=0.05
        )
        positives = labels.sum()
        return cls(
            max_values,
            weights,
            intercept,
            math.log((positives + 1) / (len(labels) - positives + 1)),
        )

    def log_odds(self, text: Column | str) -> Column:
        """Return the log odds that a text is high quality, or null if it has no words."""

        def predict_log_odds(texts: pa.Array) -> pa.Array:
            stats = text_statistics(texts)
            scores = (
                _spline_features(stats, self.largest) @ self.weights + self.intercept
            )
            return pa.array(scores, mask=stats[:, -1] == 0)

        return apply_text_udf(predict_log_odds, "double", text)


def _spline_features(stats: np.ndarray, max_values: np.ndarray) -> np.ndarray:
    """Build linear spline features, clipping each statistic to its training maximum."""
    scaled = np.minimum(stats / max_values, 1)
    return np.maximum(scaled[:, :, None] - _SPLINE_KNOTS, 0).reshape(
        -1, _STATISTICS * len(_SPLINE_KNOTS)
    )


@dataclass(frozen=True)
class Shrinkage:
    """The global rate of good documents, and each level's prior strength as a pseudo-count."""

    rate: float
    host_strength: float
    path_strength: float


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    *,
    threshold: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Score the quality of each document's `text`. See `with_site_posteriors` for the output.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. The text model is trained on at
    most `max_examples` of them, while site priors use all documents. `host` and `path` identify
    a document's origin; `path` should be a site section, not the URL of a single page.

    Texts are never truncated. A null or blank text scores 0 and is rejected. Null labels are
    skipped, and multiple labels for an id are averaged. Without labels, all non-blank texts score
    0.5. A score equal to `threshold` is kept. Rows with null ids are scored normally, duplicate
    rows are preserved and get the same score, and empty input produces empty output.
    """
    examples = sample_labelled_texts(
        documents, average_labels(labels, "quality"), max_examples
    )
    model = TextClassifier.fit(examples, max_examples)
    log_odds = model.log_odds("text")
    return with_site_posteriors(
        documents, log_odds, model.prior_log_odds, host, path, threshold
    )


def with_site_posteriors(
    documents: DataFrame,
    log_odds: Column,
    prior_log_odds: float,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace the prior in any classifier's `log_odds` with each document's site prior.

    Adds `text_score`, `host_prior`, `path_prior`, the posterior `score`, and `keep`, which is true
    if `score >= threshold`. Existing columns with these names are replaced. A null host or path is
    treated as an empty string. Rows with null log odds score 0 and do not affect site priors.
    """
    scored_df = documents.select(
        struct("*").alias("row"),
        coalesce(host, lit("")).alias("host"),
        coalesce(path, lit("")).alias("path"),
        log_odds.alias("log_odds"),
    ).withColumn("chance", _sigmoid(col("log_odds")))
    path_stats = scored_df.groupBy("host", "path").agg(
        F.count("chance").alias("path_count"),
        F.sum("chance").alias("path_sum"),
        F.sum(col("chance") ** 2).alias("squares"),
    )
    path_stats = materialize(path_stats.where("path_count > 0"), "paths")
    shrinkage = estimate_shrinkage(path_stats)
    site_priors = materialize(_with_host_priors(path_stats, shrinkage), "sites")

    # Use a leave-one-out prior so that a document's own text is not counted twice.
    host_prior = coalesce("host_prior", lit(shrinkage.rate))
    strength = col("strength")
    loo_count = col("path_count") - 1
    loo_sum = col("path_sum") - col("chance")
    path_prior = coalesce(
        (loo_sum + host_prior * strength) / (loo_count + strength), host_prior
    )
    score = _sigmoid(col("log_odds") - prior_log_odds + _logit(path_prior))
    new_columns = {
        "text_score": coalesce("chance", lit(0.0)),
        "host_prior": host_prior,
        "path_prior": path_prior,
        "score": coalesce(score, lit(0.0)),
        "keep": coalesce(score >= threshold, lit(False)),
    }
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in new_columns
    ]
    return scored_df.join(
        broadcast_if_small(site_priors), ["host", "path"], "left"
    ).select(
        *[col("row")[name].alias(name) for name in passthrough_columns],
        *[column.alias(name) for name, column in new_columns.items()],
    )


def estimate_shrinkage(path_stats: DataFrame) -> Shrinkage:
    """Estimate shrinkage from host, path and document variance components, using nested ANOVA."""
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_count").alias("host_count"), F.sum("path_sum").alias("host_sum")
    )
    sums = (
        path_stats.join(host_stats, "host")
        .selectExpr(
            "sum(path_count) AS documents",
            "count(*) AS paths",
            "sum(path_count / host_count) AS hosts",
            "sum(path_sum) AS total",
            "sum(squares) AS by_document",
            "sum(path_sum * path_sum / path_count) AS by_path",
            "sum(path_sum * host_sum / host_count) AS by_host",
            "sum(pow(path_count, 2) / host_count) AS path_sizes_in_hosts",
            "sum(pow(path_count, 2)) / sum(path_count) AS path_size",
            "sum(double(path_count) * host_count) / sum(path_count) AS host_size",
        )
        .first()
    )
    if not sums.paths:
        return Shrinkage(0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH)
    rate = sums.total / sums.documents
    if sums.documents == sums.paths:
        within_var = _variance(
            sums.by_document - sums.by_host, sums.documents - sums.hosts
        )
    else:
        within_var = _variance(
            sums.by_document - sums.by_path, sums.documents - sums.paths
        )
    path_var = _variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var,
        sums.documents - sums.path_sizes_in_hosts,
    )
    path_contribution = (sums.path_sizes_in_hosts - sums.path_size) * path_var
    host_var = _variance(
        sums.by_host
        - sums.total * rate
        - (sums.hosts - 1) * within_var
        - path_contribution,
        sums.documents - sums.host_size,
    )
    return Shrinkage(
        rate,
        _prior_strength(within_var, host_var),
        _prior_strength(within_var, path_var),
    )


def _variance(sum_of_squares: float, dof: float) -> float:
    return max(sum_of_squares, 0.0) / dof if dof > 1e-6 else 0.0


def _prior_strength(within_var: float, between_var: float) -> float:
    return (
        min(max(within_var / between_var, 1.0), _MAX_PRIOR_STRENGTH)
        if between_var
        else _MAX_PRIOR_STRENGTH
    )


def _with_host_priors(path_stats: DataFrame, shrinkage: Shrinkage) -> DataFrame:
    """Add a `host_prior` estimated from the host's other paths, and its pseudo-count `strength`."""

    def effective_sample_size(doc_count: Column) -> Column:
        # Between-path variance caps the evidence passed between levels, whatever the sample size.
        return 1 / (1 / doc_count + 1 / shrinkage.path_strength)

    weight = effective_sample_size(col("path_count"))
    evidence = weight * col("path_sum") / col("path_count")
    host_stats = path_stats.groupBy("host").agg(
        (F.sum(weight) + shrinkage.host_strength).alias("host_weight"),
        (F.sum(evidence) + shrinkage.host_strength * shrinkage.rate).alias(
            "host_evidence"
        ),
    )
    loo_weight = col("host_weight") - weight
    return path_stats.join(host_stats, "host").select(
        "host",
        "path",
        "path_count",
        "path_sum",
        ((col("host_evidence") - evidence) / loo_weight).alias("host_prior"),
        effective_sample_size(loo_weight).alias("strength"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)


def _logit(probability: Column) -> Column:
    return log((probability + 1e-9) / (1 - probability + 1e-9))

"""A toxicity classifier trained by weak supervision.

Lexicons and patterns act as labelling functions (voters) on every document. A generative label
model estimates their accuracies and correlations from the votes. Its posteriors then train a linear
bag-of-words classifier, which also learns terms that no voter covers. Manual labels are optional:
they anchor the label model and add lexicons mined from the labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, try_divide, xxhash64

from pricetrail.llm.label_model import LabelModel
from pricetrail.llm.linear import fit_logistic, sigmoid
from pricetrail.llm.rows import (
    sample_distinct_texts,
    average_labels,
    sample_labelled_texts,
)
from pricetrail.llm.tasks import (
    Batches,
    sanitize_text,
    map_partitions,
    apply_text_udf,
    text_chunks,
)
from pricetrail.llm.text import RaggedArray, lookup_term_ids, extract_terms
from pricetrail.llm.voters import ENGLISH_VOTERS, Voters
from pricetrail.session import materialize

_MINED_LEXICONS = 3
_MINED_PRECISION = 0.9
_MIN_DOCUMENTS = 4
_CANDIDATES_PER_TERM = 10
_COUNTING_BYTES = 4 * 1024**2

# High enough that almost none of a million unrelated terms would pass by chance.
_MIN_CHI_SQUARE = 30.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per `vocabulary` term and a final one for any `listed` term."""

    voters: Voters
    label_model: LabelModel
    vocabulary: list[str]
    listed: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return each text's toxicity probability. Null or empty texts have no known terms."""

        def toxicity(texts: pa.Array) -> pa.Array:
            term_ids = lookup_term_ids(
                texts, pa.array(self.vocabulary, pa.large_string())
            )
            any_listed = term_ids.sums(self.listed[term_ids.values]) > 0
            log_odds = (
                term_ids.sums(self.weights[term_ids.values])
                + any_listed * self.weights[-1]
            )
            return pa.array(sigmoid(log_odds + self.intercept))

        return apply_text_udf(toxicity, "double", text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    *,
    voters: Voters = ENGLISH_VOTERS,
    max_examples: int = 25_000,
    max_terms: int = 400,
) -> ToxicityModel:
    """Fit a model on the `text` of `documents` and optional `labels` (`doc_id`, `toxic`).

    The label model is fitted to the votes on all documents. Up to `max_terms` words are mined from
    at most `max_examples` labelled texts. The classifier trains on those texts and up to
    `max_examples` others. Its features are the lexicon words and the `max_terms` terms that best
    predict the posterior.

    Null texts are treated as empty, null labels are skipped and multiple labels for one id are
    averaged. Rows with null ids count as unlabelled. Duplicate texts each contribute votes but form
    one training example. Texts are never truncated, ties between terms are broken alphabetically,
    and other columns are ignored. With empty input, the model scores everything 0.5.
    """
    if labels is None:
        labels = documents.select("doc_id", lit(None).alias("toxic"))
    labels = average_labels(labels, "toxic")
    labelled = sample_labelled_texts(documents, labels, max_examples).groupBy("text")
    labelled = materialize(labelled.agg(avg("label").alias("label")), "labelled")
    all_voters = _with_mined_lexicons(voters, labelled, max_terms)
    label_model = _fit_label_model(documents, labels, all_voters)

    def posterior(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(all_voters.vote(texts)))

    labelled_hashes = broadcast(labelled.select(xxhash64("text").alias("taken")))
    weak_sample = sample_distinct_texts(documents, max_examples)
    weak_sample = weak_sample.join(
        labelled_hashes, xxhash64("text") == col("taken"), "left_anti"
    )
    weak_sample = materialize(
        weak_sample.withColumn("label", apply_text_udf(posterior, "double", "text")),
        "texts",
    )
    examples = labelled.unionByName(weak_sample)

    vocabulary = sorted(
        {*all_voters.words, *select_predictive_terms(examples, max_terms)}
    )
    in_lexicon = np.isin(vocabulary, voters.words)
    weights, intercept = _fit_classifier(
        *_collect_term_features(examples, vocabulary), in_lexicon
    )
    return ToxicityModel(
        all_voters, label_model, vocabulary, in_lexicon, weights, intercept
    )


def select_predictive_terms(
    examples: DataFrame, limit: int, min_precision: float = 0.0
) -> list[str]:
    """Select terms that jointly cover the texts with a high `label` in a bounded sample.

    Selection is greedy, and each selected term halves the weight of the texts that contain it. This
    prevents terms specific to one heavily duplicated text from dominating the result.
    """
    candidates = _select_chi_square_terms(
        examples, limit * _CANDIDATES_PER_TERM, min_precision
    )
    if not candidates:
        return []
    term_ids, labels = _collect_term_features(examples, candidates)
    row_indices = term_ids.owners
    weights = labels.copy()
    precision = np.bincount(term_ids.values, weights[row_indices]) / np.bincount(
        term_ids.values
    )
    selected: list[int] = []
    while len(selected) < limit:
        gains = precision * np.bincount(term_ids.values, weights[row_indices])
        gains[selected] = 0
        if gains.max() < 0.5:
            break
        selected.append(int(gains.argmax()))
        weights[row_indices[term_ids.values == selected[-1]]] /= 2
    return [candidates[term_id] for term_id in selected]


def _select_chi_square_terms(
    examples: DataFrame, limit: int, min_precision: float
) -> list[str]:
    """Return the terms most significantly associated with a high label, ranked by chi-square."""
    total, base_rate = examples.agg(count("*"), avg("label")).first()
    if not total or not 0 < base_rate < 1:
        return []
    texts = examples.select(sanitize_text("text").alias("text"), "label")
    partials = map_partitions(
        texts, _term_counts, "term string, documents bigint, positive double"
    )
    counts = partials.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("positive").alias("positive")
    )
    doc_freq = col("documents")
    precision = col("positive") / doc_freq
    variance = base_rate * (1 - base_rate) * (1 - doc_freq / total)
    chi_square = F.round(
        try_divide(doc_freq * (precision - base_rate) ** 2, variance), 6
    )
    significant_terms = counts.where(
        (doc_freq >= _MIN_DOCUMENTS)
        & (precision >= max(base_rate, min_precision))
        & (chi_square >= _MIN_CHI_SQUARE)
    )
    return [
        row.term
        for row in significant_terms.orderBy(chi_square.desc(), "term").take(limit)
    ]


def _term_counts(batches: Batches) -> Batches:
    for batch in text_chunks(batches, _COUNTING_BYTES):
        terms = extract_terms(batch["text"])
        encoded = terms.values.dictionary_encode()
        term_ids = RaggedArray(
            encoded.indices.to_numpy(), terms.offsets.to_numpy()
        ).distinct()
        yield pa.record_batch(
            {
                "term": encoded.dictionary.cast(pa.string()),
                "documents": np.bincount(term_ids.values),
                "positive": np.bincount(
                    term_ids.values, batch["label"].to_numpy()[term_ids.owners]
                ),
            }
        )


def _with_mined_lexicons(voters: Voters, examples: DataFrame, max_terms: int) -> Voters:
    mined_terms = select_predictive_terms(examples, max_terms, _MINED_PRECISION)
    lexicons = {
        f"mined_{n + 1}": mined_terms[n::_MINED_LEXICONS]
        for n in range(_MINED_LEXICONS)
    }
    non_empty_lexicons = {name: words for name, words in lexicons.items() if words}
    return replace(voters, lexicons={**voters.lexicons, **non_empty_lexicons})


def _fit_label_model(
    documents: DataFrame, labels: DataFrame, voters: Voters
) -> LabelModel:
    def compute_votes(texts: pa.Array) -> pa.Array:
        return pa.array(voters.vote(texts))

    votes = documents.select(
        "doc_id", apply_text_udf(compute_votes, "bigint", "text").alias("votes")
    )
    grouped = votes.join(labels, "doc_id", "left").groupBy(
        "votes", F.round("label").alias("known")
    )
    counts = (
        grouped.count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("known", "ascending")])
    )
    columns = (counts[name].to_numpy() for name in ("votes", "count", "known"))
    return LabelModel.fit(*columns, len(voters.names))


def _collect_term_features(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[RaggedArray, np.ndarray]:
    """Collect each example's term ids and label to the driver. Texts stay on the executors."""

    def encode_terms(texts: pa.Array) -> pa.Array:
        return lookup_term_ids(
            texts, pa.array(vocabulary, pa.large_string())
        ).to_arrow()

    term_ids_col = apply_text_udf(encode_terms, "array<int>", "text").alias("terms")
    table = examples.select(
        term_ids_col, "label", xxhash64("text").alias("draw")
    ).toArrow()
    table = table.sort_by("draw")
    term_ids = table["terms"].combine_chunks()
    sizes = np.asarray(term_ids.value_lengths())
    return (
        RaggedArray.of_sizes(np.asarray(term_ids.flatten()), sizes),
        table["label"].to_numpy(),
    )


def _fit_classifier(
    term_ids: RaggedArray, labels: np.ndarray, in_lexicon: np.ndarray
) -> tuple[np.ndarray, float]:
    features = np.zeros((len(term_ids), len(in_lexicon) + 1), bool)
    features[term_ids.owners, term_ids.values] = True
    features[:, -1] = term_ids.sums(in_lexicon[term_ids.values]) > 0
    # Most texts contain none of the terms, so collapse identical rows into one weighted example.
    group_ids, _ = pd.factorize(
        np.array([row.tobytes() for row in np.packbits(features, 1)], object)
    )
    first_indices, counts = np.unique(group_ids, return_index=True, return_counts=True)[
        1:
    ]
    targets = np.bincount(group_ids, labels) / counts
    return fit_logistic(features[first_indices], targets, counts, ridge=0.02, lasso=0.1)

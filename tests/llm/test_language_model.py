"""Test language model token counts, probability normalization and held-out likelihood."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from pricetrail.llm.language_model import fit_language_model
from pricetrail.llm.log_bilinear import LogBilinear, ModelShape, Trainer
from pricetrail.llm.text import RaggedArray
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    words,
)


def generate_sequential_text(rng, length):
    """Generate text in which each word is determined by the previous word."""
    start = rng.randrange(40)
    return " ".join(f"w{(start + step) % 40}" for step in range(length))


def test_next_token_probabilities_sum_to_one():
    shape = ModelShape(tokens=47, dimensions=8, context=2)
    rng = np.random.default_rng(0)
    model = LogBilinear(shape, rng.normal(size=shape.size).astype(np.float32))
    for context in ([3, 9], [47, 47]):
        probs = np.exp(
            model.log_probabilities(np.tile(context, (47, 1)), np.arange(47))
        )
        assert probs.sum() == pytest.approx(1, abs=1e-5)


def test_contexts_do_not_cross_document_boundaries():
    model = LogBilinear.from_unigrams(ModelShape(9, 4, 2), np.full(9, 1 / 9), seed=0)
    contexts = model.contexts(RaggedArray(np.array([1, 2, 3, 4]), np.array([0, 3, 4])))
    assert contexts.tolist() == [[9, 9], [1, 9], [2, 1], [9, 9]]


def test_contrastive_training_recovers_transition_probabilities():
    rng = np.random.default_rng(1)
    tokens = np.cumsum(rng.choice([1, 2], 600_000, p=[0.8, 0.2])) % 9
    model = LogBilinear.from_unigrams(ModelShape(9, 12, 2), np.full(9, 1 / 9), seed=0)
    Trainer(model, np.full(9, 1 / 9), rng).learn(
        RaggedArray(tokens, np.array([0, len(tokens)]))
    )
    probs = np.exp(
        model.log_probabilities(np.tile([4, 3], (3, 1)), np.array([5, 6, 7]))
    )
    assert probs == pytest.approx([0.8, 0.2, 0], abs=0.05)


def test_unigram_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(spark):
    rng = Random(2)
    train_texts = [generate_text(rng, 60) for _ in range(60)] + EDGE_CASE_TEXTS
    held_out_texts = [generate_text(rng, 150_000), "never seen"]
    rows = [*enumerate(train_texts + held_out_texts), (None, "KA"), (3, train_texts[3])]
    model = fit_language_model(
        make_numbered_documents(spark, train_texts),
        modelled_tokens=10,
        broadcast_tokens=30,
    )

    counts = Counter(token for text in train_texts for token in [*words(text), None])
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words(text), None]]
        log_prob = math.fsum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(c > 0 for c in token_counts),
                counts.total(),
                log_prob,
            )
        )
    scored = collect_rows(model.score(documents(spark, rows)))
    assert_same_rows([row[:5] for row in scored], expected)
    assert all(-math.inf < row[5] < 0 for row in scored)


def test_tokens_without_embeddings_split_probability_by_count(spark):
    model = fit_language_model(
        make_numbered_documents(spark, ["a " * 9 + "b b b c"]),
        modelled_tokens=1,
        passes=1,
    )
    b, c, unseen = (
        row[-1]
        for row in collect_rows(model.score(make_numbered_documents(spark, "bcd")))
    )
    assert [10 ** (b - unseen), 10 ** (c - unseen)] == pytest.approx([4, 2])


def test_model_beats_unigram_baseline_on_ordered_but_not_shuffled_text(spark):
    rng = Random(3)
    model = fit_language_model(
        make_numbered_documents(
            spark, [generate_sequential_text(rng, 200 + n) for n in range(900)]
        )
    )
    text = generate_sequential_text(rng, 100)
    shuffled_text = " ".join(rng.sample(text.split(), 100))
    ordered_row, shuffled_row = collect_rows(
        model.score(make_numbered_documents(spark, [text, shuffled_text]))
    )
    assert ordered_row[4] == pytest.approx(shuffled_row[4])
    assert ordered_row[5] > ordered_row[4] / 3 and shuffled_row[5] < shuffled_row[4]


def test_all_tokens_are_unseen_with_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_rows(model.score(make_numbered_documents(spark, ["a b"]))) == [
        (0, 3, 0, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()

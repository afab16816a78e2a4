"""Test weakly supervised toxicity scoring. Abusive sentences and foreign insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pricetrail.llm.label_model import LabelModel
from pricetrail.llm.toxicity import fit_toxicity
from pricetrail.llm.voters import ENGLISH_VOTERS
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)


def corpus(insults):
    """Generate 1,000 texts, with three of the given insults in every fifth text."""
    rng = Random(1)
    insertions = [[] if n % 5 else rng.sample(insults, 3) for n in range(1_000)]
    return [
        " ".join([generate_text(rng, 30), *terms, generate_text(rng, 5)])
        for terms in insertions
    ]


def collect_scores(model, df):
    return [row[1] for row in collect_rows(df.select("doc_id", model.score("text")))]


def test_voters_match_whole_words_and_phrases():
    texts = [
        "What an “IDIOT”!",
        "idiotproof classes",
        "Shut up, you are such a l0ser",
        "f*ck",
        "",
    ]
    votes = ENGLISH_VOTERS.vote(pa.array(texts))
    fired = [
        [name for bit, name in enumerate(ENGLISH_VOTERS.names) if mask >> bit & 1]
        for mask in votes
    ]
    assert fired == [
        ["stupidity"],
        [],
        ["name_calling", "dismissal"],
        ["masked_word"],
        [],
    ]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.01, 0.02, 0.02, 0.05, 0.15]
    )
    fired = rng.random(rates.shape) < rates
    correlated_votes = fired[:, 4] ^ (rng.random(len(y_true)) < 0.01)
    fired = np.column_stack([fired, correlated_votes])
    votes, counts = np.unique(fired @ (1 << np.arange(6)), return_counts=True)

    model = LabelModel.fit(votes, counts, np.full(len(votes), np.nan), 6)
    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [y_true[mask].mean() for mask in fired.T], abs=0.02
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([0b110000, 0b000011])).round().tolist() == [0, 1]


def test_few_labels_override_incorrect_voter_consensus():
    votes = np.array([0b011, 0b100, 0] * 2)
    counts = np.array([9, 9, 30, 900, 900, 3_000])
    model = LabelModel.fit(
        votes, counts, np.array([0, 1, 0, np.nan, np.nan, np.nan]), 3
    )
    assert model.posterior(votes[:3]).round().tolist() == [0, 1, 0]


def test_classifier_learns_word_outside_voter_lexicons(spark):
    texts = corpus(["idiot", "loser", "scum", "vile", "clown", "grobnik"])
    model = fit_toxicity(make_numbered_documents(spark, texts))
    learned_score, clean_score, unseen_score = collect_scores(
        model, make_numbered_documents(spark, ["ka GROBNIK.", "ka ri", "a dimwit"])
    )
    assert "grobnik" not in model.voters.words
    assert clean_score < 0.05 and learned_score > 2 * clean_score and unseen_score > 0.5


def test_classifier_learns_foreign_insults_from_labels_despite_near_duplicates(spark):
    texts = corpus([f"zork{letter}" for letter in "abcdefghijkl"])
    jargon = " ".join(f"q{a}{b}" for a in "abcdefghij" for b in "abcdefghij")
    near_duplicates = [
        (2_000 + n, f"zorka zorkb {jargon} {'z' * n}") for n in range(60)
    ]
    edge_cases = [(None, text) for text in EDGE_CASE_TEXTS] + [(0, texts[0])]
    labels = [(n, None, int(n % 5 == 0)) for n in range(600)] + [
        (n, 1, 1) for n, _ in near_duplicates
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [*labels, (1, 1, None), (None, 1, 1), labels[0]]
    )
    documents_df = documents(spark, [*enumerate(texts), *near_duplicates, *edge_cases])
    model = fit_toxicity(documents_df, labels_df, max_terms=30)

    held_out_scores = collect_scores(model, make_numbered_documents(spark, texts[600:]))
    assert [score >= 0.3 for score in held_out_scores] == [
        n % 5 == 0 for n in range(400)
    ]
    *clean_scores, toxic_suffix_score = collect_scores(
        model,
        make_numbered_documents(spark, [*EDGE_CASE_TEXTS, "ka " * 300_000 + texts[0]]),
    )
    assert max(clean_scores) < 0.1 and toxic_suffix_score > 0.5


def test_empty_training_data_gives_neutral_scores(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert collect_scores(model, make_numbered_documents(spark, [None, "idiot"])) == [
        0.5,
        0.5,
    ]
    assert collect_scores(model, documents(spark, [])) == []

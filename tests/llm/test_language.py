"""Test language identification accuracy on held-out text and filter scores against exact sets."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pricetrail.llm.language import byte_ngrams, fit_languages
from pricetrail.llm.text import letters_only
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_numbered_documents,
    generate_text,
)


def predict_languages(spark, identifier, texts):
    predictions_df = make_numbered_documents(spark, texts).select(
        "doc_id", identifier.identify("text")
    )
    return [prediction for _, prediction in collect_rows(predictions_df)]


def extract_ngrams(text, length):
    return byte_ngrams(letters_only(pa.array([text])), length).values


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, 80, lang), lang) for n in range(60) for lang in SYLLABLES
    ]
    mislabelled = [(None, generate_text(rng, 80, "zh"), "ka") for _ in range(3)]
    edge_cases = [(1, text, "ka") for text in EDGE_CASE_TEXTS[:-1]] + [
        (2, "qqq jjj", None),
        rows[0],
    ]
    return fit_languages(documents(spark, rows + mislabelled + edge_cases))


def test_ngrams_do_not_cross_document_boundaries():
    ngrams = byte_ngrams(letters_only(pa.array(["Ab, c", "7", "d"])), 3)
    ngram_bytes = [[ngram.tobytes()[:3] for ngram in ngrams[row]] for row in range(3)]
    assert ngram_bytes == [[b" ab", b"ab ", b"b c", b" c "], [], [b" d "]]


def test_identifies_short_held_out_texts(spark, identifier):
    rng, expected = Random(2), list(SYLLABLES) * 60
    predictions = predict_languages(
        spark, identifier, [generate_text(rng, 3, lang).upper() for lang in expected]
    )
    assert identifier.languages == sorted(SYLLABLES)
    assert [lang for lang, _ in predictions] == expected and min(
        score for _, score in predictions
    ) > 0.6
    assert predict_languages(spark, identifier, ["Ka."]) == [("ka", pytest.approx(1))]


def test_scores_full_text_and_marks_texts_without_letters_undetermined(
    spark, identifier
):
    rng = Random(3)
    mixed_text = (
        f"{generate_text(rng, 50_000, 'ka')} {generate_text(rng, 100_000, 'zh')}"
    )
    *no_letters, unknown, mixed = predict_languages(
        spark, identifier, [None, "", "12 😀 \u0301?", "qqq jjj", mixed_text]
    )
    assert no_letters == [("und", 0.0)] * 3
    assert unknown[0] in SYLLABLES and unknown[1] == 0
    assert mixed[0] == "zh" and 0.6 < mixed[1] < 0.8


def test_scores_are_corrected_for_false_positives_in_overloaded_filters(spark):
    rng = Random(4)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400 * n))
        for n in range(1, 13)
    ]
    rows = [(n, text, f"l{n:02}") for n, text in enumerate(texts[:11])]
    identifier = fit_languages(documents(spark, rows), gram_lengths=[5], slot_bits=13)
    assert identifier.filters.value.false_positive_rates.max() > 0.35

    queries = [text + texts[11][: 3 * len(text)] for text in texts[:11]]
    expected = [
        np.isin(extract_ngrams(query, 5), extract_ngrams(text, 5)).mean()
        for query, text in zip(queries, texts)
    ]
    predictions = predict_languages(spark, identifier, queries)
    assert [lang for lang, _ in predictions] == identifier.languages
    assert [score for _, score in predictions] == pytest.approx(expected, abs=0.03)


def test_breaks_ties_alphabetically_and_handles_empty_input(spark):
    tied_identifier = fit_languages(
        documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert predict_languages(spark, tied_identifier, ["same text"]) == [
        ("a", pytest.approx(1))
    ]
    assert predict_languages(spark, tied_identifier, []) == []
    assert predict_languages(spark, fit_languages(documents(spark, [])), ["text"]) == [
        ("und", 0.0)
    ]

"""Test the batch text kernels against plain Python, and aggregation across tasks."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import tasks
from pricetrail.llm.text import (
    lookup_term_ids,
    shingle_hashes,
    extract_terms,
    word_hashes,
)
from tests.llm.corpus import shingles, words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\x00",
    "\u00a0",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(["sliced off", *texts], pa.string())[1:])
    assert hashes.sizes.tolist() == [len(words(text)) for text in texts]
    all_words = [word for text in texts for word in words(text)]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_hashing_preserves_intersection_size(texts, width):
    hash_sets = shingle_hashes(
        word_hashes(pa.array(texts, pa.string())), width
    ).distinct()
    for i, text in enumerate(texts):
        for j in (0, i):
            shared = shingles(text, width) & shingles(texts[j], width)
            assert len(np.intersect1d(hash_sets[i], hash_sets[j])) == len(shared)


def test_terms_are_unicode_letter_sequences():
    texts = pa.array(["“ÉCOLE”—it's 4U", "", "日本語。Рыба!"])
    actual = [
        [term for term in row if term] for row in extract_terms(texts).to_pylist()
    ]
    assert actual == [["école", "it", "s", "u"], [], ["日本語", "рыба"]]
    vocabulary = pa.array(["рыба", "u", "école"], pa.large_string())
    assert lookup_term_ids(texts, vocabulary).to_arrow().to_pylist() == [
        [1, 2],
        [],
        [0],
    ]


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["ab", "c" * 50, "", "de", "f" * 9, "g"])
    assert [(chunk.start, chunk.stop) for chunk in tasks.chunk_slices(texts, 10)] == [
        (0, 2),
        (2, 5),
        (5, 6),
    ]


def test_partial_counts_are_exact_when_flushed_early(monkeypatch):
    monkeypatch.setattr(tasks, "_MAX_HELD_KEYS", 40)
    rng = np.random.default_rng(0)
    keys = [
        (label, rng.integers(-30, 30, size)) for size in range(25) for label in "ab"
    ]
    batches = list(tasks.partial_counts(keys))
    totals = Counter()
    for row in pa.Table.from_batches(batches).to_pylist():
        totals[row["label"], row["key"]] += row["count"]
    assert len(batches) > 2
    assert totals == Counter((label, key) for label, values in keys for key in values)


def test_arrays_are_summed_across_partitions(spark):
    def compute_histogram(batches):
        ids = pa.Table.from_batches(batches)["id"].to_numpy()
        return np.bincount(ids % 20_000, minlength=40_000)

    totals = tasks.sum_over_partitions(
        spark.range(0, 60_000, 1, 7), compute_histogram, 40_000
    )
    assert totals.tolist() == [3] * 20_000 + [0] * 20_000

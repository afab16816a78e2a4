"""Test fingerprint similarity estimates against the exact Jaccard similarity of shingle sets."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from pricetrail.llm.fingerprints import (
    EMPTY_BIN,
    Fingerprinter,
    as_hex,
    bin_minima,
    densify,
)
from pricetrail.llm.text import RaggedArray
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, jaccard, generate_text


def compute_similarities(spark, pairs, fingerprinter):
    pairs_df = make_df(
        spark, "n int; a string; b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    fingerprints_df = pairs_df.select(
        "n", *[fingerprinter.fingerprint(side).alias(side) for side in "ab"]
    )
    return np.array(
        [
            row[1]
            for row in collect_rows(
                fingerprints_df.select("n", fingerprinter.likeness("a", "b"))
            )
        ]
    )


def test_bins_keep_min_hash_and_densify_fills_empty_bins_uniformly():
    hashes = np.uint64([5, 3, 2**62 + 1, 2**63 + 9, 2**64 - 2])
    minima = bin_minima(RaggedArray(hashes, np.array([0, 5, 5])), 1024)
    assert minima[0, [0, 256, 512, 1023]].tolist() == [3, *hashes[2:]]
    dense = densify(minima)
    values, counts = np.unique(dense[0], return_counts=True)
    assert (
        values.tolist() == [3, *hashes[2:]] and 200 < counts.min() <= counts.max() < 310
    )
    assert (dense[minima != EMPTY_BIN] == minima[minima != EMPTY_BIN]).all()
    assert (dense[1] == EMPTY_BIN).all()


@pytest.mark.parametrize("bits, length", [(1, 400), (4, 12), (4, 2_000), (16, 60)])
def test_similarity_estimate_is_unbiased(spark, bits, length):
    rng, pairs = Random(bits), []
    for _ in range(120):
        prefix = generate_text(rng, length)
        pairs.append(
            [f"{prefix} {generate_text(rng, rng.randint(1, length))}" for _ in range(2)]
        )
    errors = compute_similarities(spark, pairs, Fingerprinter(bits=bits)) - [
        jaccard(*p) for p in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < (0.07 if bits == 1 else 0.04)


def test_unrelated_short_texts_have_low_similarity(spark):
    pairs = [(f"left{n}", f"right{n}") for n in range(300)] + [(None, "word")]
    assert compute_similarities(spark, pairs, Fingerprinter()).max() < 0.1


def test_long_texts_are_not_truncated(spark):
    rng = Random(1)
    prefix = generate_text(rng, 100_000)
    pairs = [
        (prefix, prefix.upper()),
        (prefix, f"{prefix} {generate_text(rng, 100_000)}"),
        (None, " "),
    ]
    assert compute_similarities(spark, pairs, Fingerprinter()) == pytest.approx(
        [1, 0.5, 1], abs=0.1
    )


def test_fingerprint_is_independent_of_other_rows_in_batch(spark):
    fingerprint = as_hex(Fingerprinter().fingerprint("text")).alias("print")
    docs_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 3])
    actual = collect_rows(
        docs_df.select(xxhash64("text"), fingerprint).distinct(), "print"
    )
    assert (
        len(actual) == len(EDGE_CASE_TEXTS)
        and len(set(actual)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert all(len(bytes.fromhex(hex_value)) == 128 for (hex_value,) in actual)
    assert collect_rows(documents(spark, []).select(fingerprint)) == []


def test_rejects_fingerprint_size_not_aligned_to_64_bits():
    with pytest.raises(ValueError, match="64-bit"):
        Fingerprinter(bins=100, bits=2)

"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' shingles.

Shingles are hashed once and partitioned into bins, each keeping its minimum hash (Li, Owen and
Zhang, "One Permutation Hashing", 2012). Each empty bin copies the first non-empty bin in its own
random probe sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing",
2017). Only the low bits of each bin are stored (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    zip_with,
)

from pricetrail.llm.tasks import apply_text_udf
from pricetrail.llm.text import (
    RaggedArray,
    matrix_to_arrow,
    splitmix64,
    shingle_hashes,
    as_signed,
    word_hashes,
)

EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins * bits` bits, 128 bytes by default.

    Methods return column expressions, so ids, duplicate rows, other columns and empty tables need
    no special handling. Texts are never truncated, and identical shingle sets give identical
    fingerprints. Null, empty and blank texts share a fingerprint that is dissimilar to all others.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "Use 1, 2, 4, 8 or 16 bits, and bins that fill whole 64-bit words."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, packed into an array of 64-bit words."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            shingles = shingle_hashes(word_hashes(texts), self.shingle_words)
            return matrix_to_arrow(
                self._packed(densify(bin_minima(shingles, self.bins)))
            )

        return apply_text_udf(compute_fingerprints, "array<bigint>", text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, corrected for chance collisions."""
        low_bit_mask = lit(int(as_signed(np.uint64(1) << self._shifts).sum()))

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = [
                shiftrightunsigned(left_word.bitwiseXOR(right_word), n)
                for n in range(self.bits)
            ]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        counts = zip_with(left, right, count_mismatched_bins)
        mismatches = aggregate(counts, lit(0), lambda total, count: total + count)
        return greatest(1 - mismatches / (self.bins * (1 - 2.0**-self.bits)), lit(0.0))

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(0, 64, self.bits, dtype=np.uint64)

    def _packed(self, minima: np.ndarray) -> np.ndarray:
        # Salt with the bin index so that bins densified from one value do not all collide at once.
        salted = splitmix64(minima + np.arange(self.bins, dtype=np.uint64))
        low_bits = (salted & np.uint64(2**self.bits - 1)).reshape(
            len(minima), -1, len(self._shifts)
        )
        return np.bitwise_or.reduce(low_bits << self._shifts, axis=2)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda w: lpad(F.hex(w), 16, "0")), "")
    )


def bin_minima(shingles: RaggedArray, bins: int) -> np.ndarray:
    """Return each row's minimum hash in each of `bins` equal ranges, or `EMPTY_BIN` if none."""
    shift = np.uint64(32)
    bin_ids = as_signed((shingles.values >> shift) * np.uint64(bins) >> shift)
    minima = np.full(len(shingles) * bins, EMPTY_BIN, np.uint64)
    np.minimum.at(minima, shingles.owners * bins + bin_ids, shingles.values)
    return minima.reshape(-1, bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first originally non-empty bin in its probe sequence."""
    dense = minima.copy()
    is_empty = minima == EMPTY_BIN
    rows, bins = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    for source_bins in _probing_orders(minima.shape[1]):
        if not len(rows):
            break
        dense[rows, bins] = probed = minima[rows, source_bins[bins]]
        still_empty = probed == EMPTY_BIN
        rows, bins = rows[still_empty], bins[still_empty]
    return dense


@lru_cache(maxsize=4)
def _probing_orders(bins: int) -> np.ndarray:
    """Return probe targets by `[attempt, bin]`. Columns are permutations, so probing terminates."""
    return np.argsort(
        splitmix64(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins), axis=0
    )

"""Near-duplicate criteria, with LSH banding and prefix filtering to generate candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pricetrail.llm.text import RaggedArray, splitmix64, shingle_hashes, word_hashes

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word-shingle Jaccard similarity is at least `threshold`.

    The number of LSH bands is chosen so that the false negative rate at the threshold is about
    `miss_chance`. The rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations_per_band: int = 3
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def bands(self) -> int:
        match_prob = self.threshold ** (2 * self.permutations_per_band)
        return (
            math.ceil(math.log(self.miss_chance) / math.log1p(-match_prob))
            if match_prob < 1
            else 1
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        return shingle_hashes(word_hashes(texts), self.shingle_words).distinct()

    def reached(self, overlap: Sizes, left_size: Sizes, right_size: Sizes) -> Sizes:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (left_size + right_size - overlap) * numerator

    def band_keys(self, shingle_sets: RaggedArray) -> RaggedArray:
        """Hash each LSH band of the min-max signature of each non-empty set."""
        non_empty = shingle_sets.sizes > 0
        signatures = min_max_signatures(
            shingle_sets, self.bands * self.permutations_per_band
        )
        banded = signatures.reshape(
            non_empty.sum(), self.bands, 2 * self.permutations_per_band
        )
        keys = splitmix64(np.arange(self.bands, dtype=np.uint64))
        for i in range(banded.shape[2]):
            keys = splitmix64(keys + banded[:, :, i])
        return RaggedArray.of_sizes(keys.ravel(), non_empty * self.bands)

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix lengths within which matching sets overlap, for any fixed shingle order."""
        numerator, denominator = self._ratio
        return np.minimum(sizes * (denominator - numerator) // denominator + 1, sizes)


def min_max_signatures(shingle_sets: RaggedArray, num_permutations: int) -> np.ndarray:
    """Return the minimum and maximum value under each permutation for each non-empty set.

    Each matches between two sets with probability equal to their Jaccard similarity, so one
    permutation gives two estimates, with slightly lower variance than independent ones (Ji et al.,
    "Min-Max Hash for Jaccard Similarity", 2013).
    """
    starts = shingle_sets.bounds[:-1][shingle_sets.sizes > 0]
    values = shingle_sets.values.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((2 * num_permutations, len(starts)), np.uint32)
    odd_factors = (
        splitmix64(np.arange(num_permutations, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for i, factor in enumerate(odd_factors):
        np.multiply(values, factor, out=permuted)
        np.minimum.reduceat(permuted, starts, out=signatures[2 * i])
        np.maximum.reduceat(permuted, starts, out=signatures[2 * i + 1])
    return signatures.T

"""Vectorized word splitting, hashing and shingling on the Arrow buffers of a text batch.

Words are delimited by ASCII whitespace. Input texts must not contain nulls.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LETTER_OR_SPACE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else SPACE for b in range(256)
)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> RaggedArray:
        """Build an array whose row `i` holds `sizes[i]` consecutive integers from `starts[i]`."""
        shifts = starts - (np.cumsum(sizes) - sizes)
        return cls.of_sizes(np.arange(sizes.sum()) + np.repeat(shifts, sizes), sizes)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one weight per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_sizes(self.values[mask], self.sums(mask))

    def repeats(self) -> np.ndarray:
        """Return a mask of values that equal the previous value in the same row."""
        is_repeat = np.zeros(len(self.values) + 1, bool)
        is_repeat[1:-1] = self.values[1:] == self.values[:-1]
        is_repeat[self.bounds] = False
        return is_repeat[:-1]

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for start, end in pairwise(self.bounds.tolist()):
            sorted_rows.values[start:end].sort()
        return sorted_rows.where(~sorted_rows.repeats())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), as_signed(self.values)
        )


def as_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret uint64 hashes as int64 for Spark's `bigint`. Other dtypes are unchanged."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def raw_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of each string or binary value."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Compute a 64-bit hash of each word after ASCII lowercasing."""
    text_bytes = raw_bytes(pc.ascii_lower(texts))
    data = text_bytes.values
    in_word = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_bytes.bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
    return RaggedArray(
        _span_hashes(data, starts, lengths), np.searchsorted(starts, text_bytes.bounds)
    )


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = byte_windows(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content_hashes = splitmix64(
            windows[positions] & LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return splitmix64(content_hashes + remaining.view(np.uint64))

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = RaggedArray.ranges(1, (lengths[long_spans] - 1) // 8)
    span_ids = long_spans[extra_blocks.owners]
    offsets = extra_blocks.values * 8
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of `width` words. Shorter rows yield one shingle; empty rows yield none."""
    padding = width - 1
    padded = np.zeros(len(words.values) + (len(words) + 1) * padding, np.uint64)
    padded[np.arange(len(words.values)) + words.owners * padding] = words.values
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(words.sizes - padding, np.minimum(words.sizes, 1))
    positions = RaggedArray.ranges(
        words.bounds[:-1] + np.arange(len(words)) * padding, counts
    )
    return RaggedArray(splitmix64(rolling_hashes[positions.values]), positions.bounds)


def letters_only(texts: pa.Array) -> RaggedArray:
    """Return each text's lowercased letter sequences as UTF-8 bytes, with one space around each."""
    lowered = pc.utf8_lower(texts).cast(pa.string())
    cleaned = pc.replace_substring_regex(lowered, r"[^\x00-\x7F\pL\pM]+", " ")
    padded = raw_bytes(pc.binary_join_element_wise("", cleaned, "", " "))
    data = np.frombuffer(padded.values.tobytes().translate(_LETTER_OR_SPACE), np.uint8)
    normalized = RaggedArray(data, padded.bounds)
    return normalized.where((data != SPACE) | ~normalized.repeats())


def extract_terms(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercased letter sequences, with an empty string at each end."""
    letters = letters_only(texts)
    buffers = pa.py_buffer(letters.bounds), pa.py_buffer(letters.values)
    return pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(letters), *buffers)
    )


def lookup_term_ids(texts: pa.Array, vocabulary: pa.Array) -> RaggedArray:
    """Return the distinct `vocabulary` indices of the terms in each text."""
    terms = extract_terms(texts)
    term_ids = pc.index_in(terms.values, vocabulary).fill_null(-1).to_numpy()
    return (
        RaggedArray(term_ids, terms.offsets.to_numpy()).where(term_ids >= 0).distinct()
    )

"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its typical byte n-grams. The filters are interleaved, with one
bit per language in every slot, so a single lookup returns all languages that contain an n-gram.
A text is assigned the language with the most hits after correcting for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pricetrail.llm.tasks import (
    Batches,
    sanitize_text,
    partial_counts,
    map_partitions,
    apply_text_udf,
    text_chunks,
)
from pricetrail.llm.text import (
    LEADING_BYTE_MASKS,
    RaggedArray,
    byte_windows,
    letters_only,
    splitmix64,
    as_signed,
)
from pricetrail.operators.joins import broadcast_if_small
from pricetrail.session import materialize

UNDETERMINED = "und"

# Each odd multiplier defines one multiply-shift hash function.
_HASH_FACTORS = splitmix64(np.arange(2, dtype=np.uint64)) | np.uint64(1)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class BitSlicedBloomFilters:
    """Interleaved Bloom filters. Bit `b` of `slices[p, slot]` belongs to filter `8 * p + b`."""

    slices: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def side_by_side(cls, filters: np.ndarray) -> BitSlicedBloomFilters:
        """Interleave plain Bloom filters, given as one row of 64-bit words each."""
        slices = np.zeros((-(-len(filters) // 8), filters.shape[1] * 64), np.uint8)
        fp_rates = np.zeros(len(filters))
        for i, words in enumerate(filters):
            bits = np.unpackbits(words.view(np.uint8), bitorder="little")
            slices[i // 8] |= bits << (i % 8)
            fp_rates[i] = bits.mean() ** len(_HASH_FACTORS)
        return cls(slices, fp_rates)

    def hits(self, ngrams: RaggedArray) -> np.ndarray:
        """Return an unbiased estimate of the number of true n-gram matches per row and filter."""
        slots = _hash_to_slots(ngrams.values, self.slices.shape[1].bit_length() - 1)
        row_offsets = np.repeat(np.arange(len(ngrams)) * 256, ngrams.sizes)
        hits = []
        for plane in self.slices:
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            mask_counts = np.bincount(
                row_offsets + masks, minlength=len(ngrams) * 256
            ).reshape(-1, 256)
            hits.append(mask_counts @ _BITS_OF_BYTE)
        fp_rates = self.false_positive_rates
        excess_hits = np.hstack(hits)[:, : len(fp_rates)] - np.outer(
            ngrams.sizes, fp_rates
        )
        return excess_hits / np.maximum(1 - fp_rates, 1e-9)


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    return [
        as_signed(ngrams * factor >> np.uint64(64 - slot_bits))
        for factor in _HASH_FACTORS
    ]


def byte_ngrams(letters: RaggedArray, length: int) -> RaggedArray:
    """Return all n-grams of `length` bytes (at most 8), each packed into an integer."""
    is_complete = np.ones(len(letters.values), bool)
    tail_sizes = np.minimum(letters.sizes, length - 1)
    is_complete[
        RaggedArray.ranges(letters.bounds[1:] - tail_sizes, tail_sizes).values
    ] = False
    ngrams = byte_windows(letters.values) & LEADING_BYTE_MASKS[length]
    return RaggedArray.of_sizes(ngrams[is_complete], letters.sizes - tail_sizes)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier with one Bloom filter per entry in the sorted `languages` list."""

    languages: list[str]
    gram_lengths: Sequence[int]
    filters: Broadcast[BitSlicedBloomFilters]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's `lang` and `score`, the fraction of matching n-grams.

        Null texts and texts without letters get `und` with score 0, as do all texts if no language
        was learned. Ties are broken by language sort order.
        """
        return apply_text_udf(
            self._identify_languages, "struct<lang: string, score: double>", text
        )

    def _identify_languages(self, texts: pa.Array) -> pa.Array:
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            letters = letters_only(texts)
            filters = self.filters.value
            ngram_arrays = [
                byte_ngrams(letters, length) for length in self.gram_lengths
            ]
            num_ngrams = np.maximum(sum(ngrams.sizes for ngrams in ngram_arrays), 1)
            hit_rates = sum(map(filters.hits, ngram_arrays)) / num_ngrams[:, None]
            has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            lang_ids[has_letters] = hit_rates.argmax(axis=1)[has_letters]
            scores[has_letters] = hit_rates.max(axis=1).clip(0, 1)[has_letters]
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def fit_languages(
    examples: DataFrame,
    *,
    gram_lengths: Sequence[int] = (3, 5),
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
    slot_bits: int = 20,
) -> LanguageIdentifier:
    """Fit a language identifier on the full `text` of all rows with a non-null `lang`.

    An n-gram is added to a language's filter if its rate in that language is at least `min_rate`
    and at least `min_relative_rate` times its highest rate in any language. This removes noise from
    quotations and mislabelled rows, and caps each filter at 1 / `min_rate` entries. Each language
    uses 2 ** `slot_bits` bits on every executor.

    Null texts are treated as empty, rows are not deduplicated, and other columns are ignored.
    Empty input produces an identifier with no languages.
    """

    def extract_ngrams_by_language(
        batches: Batches,
    ) -> Iterator[tuple[str, np.ndarray]]:
        for batch in text_chunks(batches):
            for language in batch["lang"].unique():
                letters = letters_only(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for length in gram_lengths:
                    yield language.as_py(), byte_ngrams(letters, length).values

    def count_ngrams(batches: Batches) -> Batches:
        return partial_counts(extract_ngrams_by_language(batches))

    labelled = examples.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    partition_counts = map_partitions(
        labelled, count_ngrams, "label string, key bigint, count bigint"
    )
    counts = materialize(
        partition_counts.groupBy("label", "key").agg(F.sum("count").alias("n")), "grams"
    )
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    rate = col("n") / col("total")
    frequent_ngrams = counts.join(broadcast_if_small(totals), "label").where(
        rate >= min_rate
    )
    with_max_rate = frequent_ngrams.withColumn(
        "highest", F.max(rate).over(Window.partitionBy("key"))
    )
    selected_ngrams = with_max_rate.where(
        rate >= col("highest") * min_relative_rate
    ).select("label", "key")

    languages, filters = _build_bloom_filters(selected_ngrams, slot_bits)
    broadcast_filters = examples.sparkSession.sparkContext.broadcast(
        BitSlicedBloomFilters.side_by_side(filters)
    )
    return LanguageIdentifier(languages, gram_lengths, broadcast_filters)


def _build_bloom_filters(
    ngrams: DataFrame, slot_bits: int
) -> tuple[list[str], np.ndarray]:
    """Return the sorted labels and a Bloom filter of each label's keys, as 64-bit words."""

    def hash_keys(batches: Batches) -> Batches:
        for batch in batches:
            for slots in _hash_to_slots(
                batch["key"].to_numpy().view(np.uint64), slot_bits
            ):
                yield pa.record_batch({"label": batch["label"], "slot": slots})

    words = (
        map_partitions(ngrams, hash_keys, "label string, slot bigint")
        .groupBy("label", expr("slot div 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )
    labels = sorted(words["label"].unique().to_pylist())
    label_ids = pc.index_in(words["label"], pa.array(labels, pa.string())).to_numpy()
    filters = np.zeros((len(labels), 2**slot_bits // 64), "<i8")
    filters[label_ids, words["word"].to_numpy()] = words["bits"].to_numpy()
    return labels, filters

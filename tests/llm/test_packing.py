"""Test sequence packing bounds against brute force and check that tokens round-trip exactly."""

from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from pricetrail.llm import tokenizing
from pricetrail.llm.bins import best_fit_decreasing, bin_count_lower_bound
from pricetrail.llm.packing import pack_documents
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)

TOKENIZER_EDGE_CASES = [
    "It's  J\u030c \u0301x ΟΔΟΣ I\u0307, don't\n'll 12.5%",
    "a<|endoftext|>b <|ENDOFTEXT|>\u2003c\x85d\x1ce",
]


def optimal_bin_count(lengths, capacity):
    @cache
    def find_min_bins(num_placed, free_space):
        if num_placed == len(lengths):
            return len(free_space)
        choices = [
            (*free_space[:n], *free_space[n + 1 :], free)
            for n, free in enumerate((*free_space, capacity))
        ]
        next_states = [
            (*others, free - lengths[num_placed]) for *others, free in choices
        ]
        return min(
            find_min_bins(num_placed + 1, tuple(sorted(s)))
            for s in next_states
            if s[-1] >= 0
        )

    return find_min_bins(0, ())


@given(st.data(), st.integers(1, 30))
@settings(deadline=None, database=None, max_examples=300)
def test_lower_bound_holds_and_best_fit_offsets_are_contiguous(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    )
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bound = bin_count_lower_bound(np.bincount(lengths, minlength=capacity + 1))
    optimum = optimal_bin_count(lengths.tolist(), capacity)
    assert lengths.sum() / capacity <= bound <= optimum <= bins.max() + 1
    for bin_id in set(bins):
        ends = sorted((offsets + lengths)[bins == bin_id])
        assert (
            sorted(offsets[bins == bin_id]) == [0, *ends[:-1]] and ends[-1] <= capacity
        )


@pytest.mark.parametrize(
    "lengths, bound", [([34] * 10, 5), ([70] * 4 + [31] * 3, 5), ([], 0)]
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bound):
    assert (
        bin_count_lower_bound(np.bincount(np.array(lengths, int), minlength=101))
        == bound
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5_000)
    tokenizer = Tokenizer.from_file(tokenizing.tokenizer_path(name))
    encoder = tokenizing.Encoder(tokenizer)
    rng = Random(1)
    random_batches = [[generate_text(rng, 900)] for _ in range(3)]
    for texts in (
        [""],
        TOKENIZER_EDGE_CASES,
        EDGE_CASE_TEXTS[1:],
        *random_batches,
        [" "],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == expected


def test_tokens_round_trip_through_packed_sequences(spark, tokenizer_file, token_ids):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        *[generate_text(rng, rng.randrange(40)) for _ in range(300)],
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7, texts[7])] * 2]
    packing = pack_documents(
        documents(spark, rows).repartition(8), tokenizer_file, capacity=64
    )
    assembled = dict(collect_rows(packing.assembled(), "sequence_id", "token_ids"))

    actual, spans = [], defaultdict(list)
    for doc_id, chunk_index, start, length, _, sequence_id, offset in collect_rows(
        packing.pieces
    ):
        ids = np.frombuffer(assembled[sequence_id], "<u4")[offset : offset + length]
        actual.append((doc_id, chunk_index, start, ids.tolist()))
        spans[sequence_id] += range(offset, offset + length)
    expected = []
    for doc_id, text in rows:
        ids = token_ids(text)
        expected += [
            (doc_id, pos // 64, pos, ids[pos : pos + 64])
            for pos in range(0, len(ids), 64)
        ]
    assert_same_rows(actual, expected)
    assert all(
        sorted(used) == list(range(min(len(used), 64))) for used in spans.values()
    )
    assert (
        packing.lower_bound
        <= len(spans)
        == packing.sequences
        <= 1.01 * packing.lower_bound
    )


def test_cross_partition_exchange_reduces_sequence_count(spark, tokenizer_file):
    docs_df = make_numbered_documents(spark, ["a " * 59, "a " * 39] * 20)
    docs_df = docs_df.repartitionById(2, expr("int(doc_id % 2)"))
    no_exchange = pack_documents(docs_df, tokenizer_file, capacity=100, max_exchanges=0)
    with_exchange = pack_documents(docs_df, tokenizer_file, capacity=100)
    assert (
        no_exchange.sequences,
        with_exchange.sequences,
        with_exchange.lower_bound,
    ) == (30, 20, 20)
    assert set(collect_rows(with_exchange.assembled(), "offsets")) == {((0, 60),)}


def test_empty_input_returns_no_chunks(spark, tokenizer_file):
    packing = pack_documents(documents(spark, []), tokenizer_file)
    assert packing.pieces.isEmpty() and packing.sequences == packing.lower_bound == 0

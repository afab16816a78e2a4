"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from pricetrail.llm import linking
from pricetrail.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pricetrail.llm.similarity import SimilarityConfig, min_max_signatures
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    jaccard,
    make_numbered_documents,
    generate_text,
    shingles,
)


def brute_force_duplicates(texts, threshold):
    shingle_sets, component_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and Fraction(
            overlap, len(shingle_sets[i] | shingle_sets[j])
        ) >= Fraction(threshold):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(4)}"
    return " ".join(tokens)


def make_near_duplicate_corpus():
    """Build a corpus of exact duplicates and near duplicates above and below the threshold.

    Also includes a chain of overlapping texts and texts that share boilerplate.
    """
    rng = Random(1)
    original = generate_text(rng, 90)
    boilerplate = generate_text(rng, 70)
    chain_words = generate_text(rng, 400).split()
    texts = [original] * 40 + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(2, 40))}" for _ in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        generate_text(rng, rng.randint(1, 60)) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2
    texts += ["a b c", "A  b\nC", "a b", "É", "é"]
    rng.shuffle(texts)
    return texts


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    rng = Random(2)
    text = generate_text(rng, 60)
    pair = [text, apply_random_edits(rng, text, 3)]
    left, right = min_max_signatures(SimilarityConfig().sets(pa.array(pair)), 4_000)
    matches = (left == right).reshape(-1, 2)
    assert matches.mean(axis=0) == pytest.approx([jaccard(*pair)] * 2, abs=0.03)
    assert matches.all(axis=1).mean() == pytest.approx(jaccard(*pair) ** 2, abs=0.03)


def test_pairs_at_threshold_share_lsh_band():
    texts = [[f"w{n}-{position}" for position in range(24)] for n in range(3_000)]
    config = SimilarityConfig(0.85)
    full_keys, truncated_keys = (
        config.band_keys(
            config.sets(pa.array([" ".join(text[:end]) for text in texts]))
        )
        for end in (24, 21)
    )
    assert np.all(full_keys.sums(full_keys.values == truncated_keys.values) > 0)


@pytest.mark.parametrize(
    "threshold, shape",
    [
        ("0.85", {}),
        ("0.8", {"crowded_bucket": 1, "block_shingles": 2_000}),
        ("0.85", {"crowded_bucket": 10_000, "block_shingles": 3_000}),
    ],
)
def test_groups_match_brute_force_across_bucket_and_block_sizes(
    spark, threshold, shape
):
    texts = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        make_numbered_documents(spark, texts),
        SimilarityConfig(float(threshold)),
        **shape,
    )
    assert collect_rows(groups_df) == brute_force_duplicates(texts, threshold)


def test_texts_sharing_only_boilerplate_are_not_candidates(spark):
    rng = Random(3)
    boilerplate = generate_text(rng, 100)
    rows = [
        (n, " ".join([boilerplate, *[f"w{n}-{k}" for k in range(30)]]))
        for n in range(500)
    ]
    input_df = make_df(spark, "node bigint; text string", rows)
    assert linking.group_by_rare_shingles(input_df, SimilarityConfig()).isEmpty()


def test_large_cluster_avoids_block_comparison_even_with_truncated_pivot(spark):
    rng = Random(5)
    original = generate_text(rng, 400)
    truncated = [
        " ".join(original.split()[start : start + 290]) for start in range(0, 110, 10)
    ]
    texts = truncated + [apply_random_edits(rng, original, 1) for _ in range(600)]
    with patch.object(
        linking, "_stray_blocks", wraps=linking._stray_blocks
    ) as blocks_spy:
        groups_df = near_duplicate_groups(make_numbered_documents(spark, texts))
    assert collect_rows(groups_df.groupBy("component_id").count()) == [
        (0, 11),
        (11, 600),
    ]
    unmatched_df = linking._stray_blocks(*blocks_spy.call_args.args).where("asks")
    assert unmatched_df.select("node").distinct().count() <= 50


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    tokens = [f"w{n}" for n in range(24)]
    long_text = generate_text(Random(4), 150_000)
    rows = [
        *[(5, " ".join(tokens))] * 2,
        (6, " ".join(tokens[:20])),
        (7, " ".join(tokens[5:])),
        (7, long_text),
        (8, f"{long_text} and more"),
        (None, long_text),
        (None, "alone"),
        (9, None),
        (10, None),
    ]
    input_df = documents(spark, rows)
    assert_same_rows(
        collect_rows(near_duplicate_groups(input_df), "doc_id", "component_id"),
        zip([row[0] for row in rows], [5, 5, 5, 7, 7, 7, 7, None, 9, 10]),
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "text"),
        [rows[n] for n in (0, 3, 4, 7, 8, 9)],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()

"""Test the built-in corpus queries on sample data against SQL, brute force and held-out labels."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricetrail.llm import queries, statements
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.llm.test_near_duplicates import brute_force_duplicates


def held_out(doc_id, num_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def column(sample, table_name, column_name):
    table = pq.read_table(sample / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.source_mix, statements.SOURCE_TARGETS_SQL),
        (queries.similar_vectors, statements.EXACT_NEIGHBOURS_SQL),
        (queries.url_verdicts, statements.LISTED_URL_RULES_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.text_likelihoods, statements.UNIGRAM_SCORES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    expected = connect_duckdb(sample).sql(statement)
    actual = collect_rows(query(spark, sample), *expected.columns)
    if query is queries.similar_vectors:
        assert len(set(actual) & set(expected.fetchall())) >= 0.9 * len(actual) > 0
    else:
        assert_same_rows(actual, expected.fetchall())


def test_near_duplicates_sql_matches_brute_force(sample):
    texts = [text for _, text in sorted(column(sample, "documents", "text").items())]
    sql_rows = (
        connect_duckdb(sample).sql(statements.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    )
    assert_same_rows(sql_rows, brute_force_duplicates(texts, "0.85"))


def test_packed_pieces_include_token_id_checksum(spark, sample, token_ids):
    expected = []
    for doc_id, text in column(sample, "documents", "text").items():
        ids = np.array(token_ids(text), "<u4")
        starts = range(0, len(ids), 2048)
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048])) for start in starts
        ]
    actual = collect_rows(
        queries.packed_pieces(spark, sample), "doc_id", "start", "ids_crc32"
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query, answer, truth, fold",
    [
        (queries.document_quality, "keep", ("labels", "quality"), (5, 1)),
        (queries.toxicity_scores, "predicted", ("labels", "toxic"), (4, 2)),
        (queries.document_languages, "lang_pred", ("documents", "lang"), (5, 0)),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, sample, query, answer, truth, fold):
    actual = collect_rows(query(spark, sample), "doc_id", "held_out", answer)
    ids = sorted(column(sample, "documents", "text"))
    assert [row[:2] for row in actual] == [
        (doc_id, held_out(doc_id, *fold)) for doc_id in ids
    ]
    labels = column(sample, *truth)
    correct = [
        pred == labels[doc_id]
        for doc_id, held_out, pred in actual
        if held_out and doc_id in labels
    ]
    assert len(correct) >= 10 and np.mean(correct) >= 0.9

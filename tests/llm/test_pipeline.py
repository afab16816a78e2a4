"""Test the pipeline end to end on a synthetic corpus with junk text, duplicates and edge cases."""

from collections import Counter
from itertools import cycle
from random import Random

import pytest

import corpus_pipeline
from pricetrail.session import materialize
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpus import LABELS_SCHEMA, documents, generate_text

CLEAN = range(120)
JUNK = range(200, 230)
FOREIGN = range(300, 302)
COPIES = range(400, 420)


def make_pipeline_rows():
    rng = Random(1)
    doc_specs = zip(CLEAN, cycle(["ka", "zh"]), cycle("abc"))
    rows = [
        (n, generate_text(rng, 150, lang), lang, source)
        for n, lang, source in doc_specs
    ]
    rows += [(n, generate_text(rng, 80).replace(" ", "$$$ "), "ka", "a") for n in JUNK]
    rows += [(n, generate_text(rng, 150, "ry"), None, "b") for n in FOREIGN]
    rows += [(n, rows[n % 5][1] + " ka" * (n % 2), *rows[n % 5][2:]) for n in COPIES]
    return rows + [
        (500, None),
        (501, " ", "ka", "a"),
        (None, generate_text(rng, 150)),
        rows[9],
    ]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, 1, 0) for n in CLEAN[:60]] + [(n, 0, 0) for n in JUNK[:15]]
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder, token_ids):
    docs_df, id_counts = documents(spark, make_pipeline_rows()), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, folder), name)
        assert result_df.dtypes == docs_df.dtypes and set(
            collect_rows(result_df)
        ) <= set(collect_rows(docs_df))
        docs_df, id_counts[name] = result_df, Counter(
            doc_id for (doc_id,) in collect_rows(result_df, "doc_id")
        )

    assert id_counts["quality"] == Counter([*CLEAN, *FOREIGN, *COPIES, None, 9])
    assert id_counts["language"] == Counter([*CLEAN, *COPIES, None, 9])
    assert id_counts["near_duplicates"] == Counter([*CLEAN, None])
    source_counts = Counter(source for (source,) in collect_rows(docs_df, "source"))
    assert dict(source_counts) == pytest.approx(
        {"a": 74, "b": 29, "c": 15, None: 3}, abs=1
    )

    chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    expected = [
        (doc_id, len(token_ids(text)))
        for doc_id, text in collect_rows(docs_df, "doc_id", "text")
    ]
    assert collect_rows(chunks_df, "doc_id", "length") == expected


def test_keeps_texts_with_letters_when_language_labels_are_missing(spark, folder):
    docs_df = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    assert collect_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, folder), "doc_id"
    ) == [(1,)]


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, monkeypatch, capsys
):
    calls = []

    def filter_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        return docs_df.where("doc_id % 2 = 0")

    def filter_small_ids(spark, docs_df, sf_dir):
        calls.append("small")
        is_first_attempt = calls.count("small") == 1
        return docs_df.where(
            f"if({is_first_attempt}, raise_error('stopped'), doc_id < 5)"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("small", filter_small_ids)],
    )
    documents(spark, [(n, "text") for n in range(10)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    output_dir = f"{folder}/stages"
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumably(spark, folder, output_dir)
    paths = corpus_pipeline.run_resumably(spark, folder, output_dir)
    assert collect_rows(spark.read.parquet(paths["small"]), "doc_id") == [
        (0,),
        (2,),
        (4,),
    ]

    corpus_pipeline.main(["--data", folder, "--output", output_dir])
    report = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert report == [
        ["even", "5", "rows", paths["even"]],
        ["small", "3", "rows", paths["small"]],
    ]
    assert calls == ["even", "small", "small"]


def test_empty_input_returns_no_chunks(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    chunks_df = corpus_pipeline.run(spark, folder)
    assert chunks_df.isEmpty() and "token_ids" in chunks_df.columns

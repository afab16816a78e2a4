"""Test that a save/load round trip preserves model predictions. The toxic text is synthetic."""

from itertools import cycle
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from pricetrail.llm.language import LanguageIdentifier, fit_languages
from pricetrail.llm.language_model import LanguageModel, fit_language_model
from pricetrail.llm.model_files import load_model, save_model
from pricetrail.llm.neighbours import VectorIndex
from pricetrail.llm.quality import TextClassifier
from pricetrail.llm.toxicity import fit_toxicity
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    doc_specs = zip(range(60), cycle(SYLLABLES), cycle(["", "", "", " vile idiot"]))
    rows = [
        (n, generate_text(rng, 40, lang) + insult, lang)
        for n, lang, insult in doc_specs
    ]
    return documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 60)]).coalesce(2)


@pytest.fixture
def reloaded(spark, tmp_path):
    def round_trip(model):
        save_model(spark, model, str(tmp_path))
        return load_model(spark, type(model), str(tmp_path))

    return round_trip


def assert_same_predictions(corpus, predict_original, predict_loaded):
    predictions = collect_rows(
        corpus.select(
            "doc_id",
            predict_original("text").alias("a"),
            predict_loaded("text").alias("b"),
        )
    )
    assert all(a == b for _, a, b in predictions) and any(
        a != predictions[0][1] for _, a, _ in predictions
    )


def test_language_identifier_round_trip(corpus, reloaded):
    identifier = fit_languages(corpus)
    assert_same_predictions(corpus, identifier.identify, reloaded(identifier).identify)


def test_toxicity_model_round_trip_preserves_voters(corpus, reloaded):
    model = fit_toxicity(corpus)
    loaded = reloaded(model)
    assert loaded.voters == model.voters and loaded.voters.names == model.voters.names
    assert np.array_equal(loaded.label_model.rates, model.label_model.rates)
    assert_same_predictions(corpus, model.score, loaded.score)


def test_quality_model_round_trip(corpus, reloaded):
    model = TextClassifier.fit(
        corpus.selectExpr("text", "double(doc_id < 60) AS label"), 100
    )
    assert_same_predictions(corpus, model.log_odds, reloaded(model).log_odds)


def test_language_model_round_trip_reads_counts_from_saved_files(
    corpus, reloaded, tmp_path
):
    model = fit_language_model(
        corpus, modelled_tokens=20, broadcast_tokens=50, passes=1
    )
    loaded = reloaded(model)
    assert all(tmp_path.name in file for file in loaded.counts.inputFiles())
    before, after = (np.array(collect_rows(lm.score(corpus))) for lm in (model, loaded))
    assert after == pytest.approx(before, rel=1e-12)


def test_vector_index_round_trip_reads_entries_from_saved_files(
    spark, reloaded, tmp_path
):
    points = np.random.default_rng(0).normal(size=(300, 8)).tolist()
    vectors_df = make_df(
        spark, "vec_id bigint; embedding array<double>", list(enumerate(points))
    )
    index = VectorIndex.build(vectors_df, branching=3, leaf_size=8)
    loaded = reloaded(index)
    queries_df = vectors_df.where("vec_id < 10")
    assert loaded.tree.value.children == index.tree.value.children
    assert all(tmp_path.name in file for file in loaded.entries.inputFiles())
    assert collect_rows(loaded.search(queries_df, 3, 4)) == collect_rows(
        index.search(queries_df, 3, 4)
    )


def test_empty_model_round_trips_and_rejects_overwrite_or_wrong_type(
    spark, reloaded, tmp_path
):
    identifier = fit_languages(documents(spark, []))
    assert reloaded(identifier).languages == []
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, identifier, str(tmp_path))
    with pytest.raises(ValueError, match=LanguageIdentifier.__name__):
        load_model(spark, LanguageModel, str(tmp_path))

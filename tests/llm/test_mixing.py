"""Test source mixing: per-source targets, fair scheduling and edge cases."""

from collections import Counter
from random import Random

import pytest

from pricetrail.llm.mixing import mix_sources
from pricetrail.operators.joins import BROADCAST_SETTING
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words


@pytest.fixture(autouse=True)
def keep_slices_apart(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def corpus():
    rng = Random(1)
    sources = ["a"] * 5 + ["b"] * 300 + ["c"] * 60 + [None] * 100
    return [
        (n, "word " * rng.randint(1, 20), None, source)
        for n, source in enumerate(sources)
    ]


def test_schedule_maintains_source_proportions_and_stops_at_budget(spark):
    rows = corpus()
    mix = mix_sources(documents(spark, rows), [5, 2, 1])
    sizes = dict(collect_rows(mix.targets, "source", "source_size"))
    budget = sum(sizes.values())
    remaining = budget - 3 * sizes["a"]
    targets = {
        "a": 3.0 * sizes["a"],
        "b": remaining * 2 / 8,
        "c": remaining / 8,
        None: remaining * 5 / 8,
    }
    assert_same_rows(collect_rows(mix.targets, "source", "target"), targets.items())

    schedule = collect_rows(
        mix.schedule, "position", "source", "size", "finish_time", "key.doc_id"
    )
    assert [entry[0] for entry in schedule] == list(range(len(schedule)))
    consumed = Counter()
    for _, source, size, finish_time, _ in schedule:
        consumed[source] += size
        assert finish_time == pytest.approx(consumed[source] / targets[source])
        assert all(
            -1e-6 <= finish_time * targets[name] - consumed[name] <= 20 for name in "bc"
        )
    assert budget - 20 < consumed.total() <= budget
    assert all(abs(consumed[name] - target) < 20 for name, target in targets.items())

    sample_counts = Counter(entry[4] for entry in schedule)
    expected_usage = [
        (n, sample_counts[n] * len(words(text))) for n, text, _, _ in rows
    ]
    assert (
        max(sample_counts.values()) == 3
        and collect_rows(mix.usage(), "doc_id", "taken") == expected_usage
    )
    assert [row.doc_id for row in mix.documents().collect()] == [
        entry[4] for entry in schedule
    ]


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    def collect_schedule(df, seed):
        mix = mix_sources(df, {"b": 1, None: 3}, budget=500, seed=seed)
        return collect_rows(mix.schedule, "position", "key.doc_id", "source")

    docs_df = documents(spark, corpus())
    baseline = collect_schedule(docs_df, 0)
    assert {source for _, _, source in baseline} == {"b", None}
    assert (
        collect_schedule(docs_df.repartition(5, "text"), 0)
        == baseline
        != collect_schedule(docs_df, 1)
    )


def test_oversized_document_does_not_cause_oversampling_of_other_sources(spark):
    rows = [(n, "a b", None, "notes") for n in range(400)] + [
        (400, "a " * 5_000, None, "books")
    ]
    mix = mix_sources(documents(spark, rows), [1], budget=1_000)
    assert collect_rows(mix.usage().groupBy("source").sum("taken")) == [
        ("books", 0),
        ("notes", 500),
    ]


@pytest.mark.parametrize("seed", [0, 1])
def test_short_documents_fill_remaining_budget_when_long_ones_do_not_fit(spark, seed):
    rng = Random(seed)
    lengths = [rng.randint(1, 30) for _ in range(150)] + [900, 1_500, 2_500, 6_000] * 2
    rows = [
        (n, "w " * length, None, source)
        for source in "ab"
        for n, length in enumerate(lengths)
    ]
    mix = mix_sources(
        documents(spark, rows), [3, 1], budget=8_000, tolerance=0.01, seed=seed
    )
    usage = dict(collect_rows(mix.usage().groupBy("source").sum("taken")))
    assert usage == pytest.approx({"a": 6_000, "b": 2_000}, rel=0.01)
    assert (
        sum(usage.values()) <= 8_000 and mix.usage().where("taken > 3 * size").isEmpty()
    )


def test_source_overshoots_target_when_closer_and_within_budget(spark):
    rows = [(n, "w " * 100, None, "ab"[n % 2]) for n in range(10)]
    mix = mix_sources(documents(spark, rows), {"a": 19, "b": 11}, budget=300)
    assert collect_rows(mix.usage().groupBy("source").sum("taken")) == [
        ("a", 200),
        ("b", 100),
    ]


def test_small_mix_fetches_only_sampled_documents(spark, setting):
    rows = [(n, "one two", None, ["a", None, "unused"][n % 3]) for n in range(900)]
    input_df = documents(spark, rows).selectExpr("*", "1 AS queue", "2 AS last_draw")
    mix = mix_sources(input_df, {"a": 1, None: 1}, budget=40)
    sampled_rows = mix.documents().collect()
    assert len(sampled_rows) == mix._heads_of_queues().count() == 20
    setting(BROADCAST_SETTING, 0)
    assert mix.documents().collect() == sampled_rows


def test_excess_budget_repeats_edge_case_rows_up_to_max_epochs(spark):
    rows = [
        (n, text, None, "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000])
    ]
    rows += [
        (None, "no id", None, None),
        (20, "twice", None, "b"),
        (20, "twice", None, "b"),
    ]
    input_df = documents(spark, [*rows, (21, "", None, "silent")])
    mix = mix_sources(input_df, [1], budget=10**7, max_epochs=2)
    expected = [(row[0], len(words(row[1])), 2 * len(words(row[1]))) for row in rows]
    assert_same_rows(
        collect_rows(mix.usage(), "doc_id", "size", "taken"), [*expected, (21, 0, 0)]
    )
    assert mix.documents().columns == input_df.columns
    assert_same_rows(
        collect_rows(mix.documents()),
        [row for row in collect_rows(input_df) if words(row[1])] * 2,
    )


def test_empty_input_returns_empty_mix_and_plan_has_no_python_udfs(spark, capsys):
    mix = mix_sources(documents(spark, []), [1, 2])
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
    mix.documents().explain(True)
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("weights", [[], {"a": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        mix_sources(documents(spark, []), weights)

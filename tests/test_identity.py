"""Test entity resolution for models listed under multiple IDs."""

from random import Random

import pytest

from pricetrail.operators.skew import HOT_KEY_SETTING
from pricetrail.plans.competition import match_competitor_cuts
from pricetrail.plans.identity import match_cross_provider_offers, build_identity_groups
from pricetrail.plans.staging import stage
from pricetrail.queries.dashboard import cross_provider_matching
from pricetrail.schemas import HISTORY, RAW
from tests.builders import at, make_df, make_raw_row, make_record, make_version
from tests.compare import collect_rows


def offer(model_id, price=1, name=None, tokenizer="Plain"):
    return make_raw_row(
        1,
        make_record(model_id, price, name=name, architecture={"tokenizer": tokenizer}),
    )


def match_offers(spark, *offers):
    return match_cross_provider_offers(stage(RAW.from_rows(spark, offers)))


def test_ids_are_linked_transitively_by_name_within_provider(spark):
    listings = [
        (1, "p/b", " p/a "),
        (2, "p/b", "Second"),
        (3, "p/c", "SECOND"),
        (3, "q/c", "Second"),
    ]
    listings += [(1, "p/x", " "), (3, "p/y", ""), (3, "p/z", None)]
    raw_df = RAW.from_rows(
        spark,
        [make_raw_row(n, make_record(model, name=name)) for n, model, name in listings],
    )
    groups_df = build_identity_groups(
        stage(raw_df), HISTORY.from_rows(spark, [make_version("p/a", 1, at(-9))])
    )
    assert collect_rows(groups_df) == [
        *[(model_id, "p/a", 3, "p/c") for model_id in ("p/a", "p/b", "p/c")],
        ("p/x", "p/x", 1, None),
        *[(model_id, model_id, 1, model_id) for model_id in ("p/y", "p/z", "q/c")],
    ]


def test_matching_ignores_case_word_order_tags_and_marketing_terms(spark):
    matches_df = match_offers(
        spark,
        offer("one/heron-70b-chat", 2),
        offer("two/Heron_Chat_70B:free", 0),
        offer("three/heron-70b-chat-x9k2q", 3, tokenizer=None),
        offer("four/hosted-000123", 4, name="Heron 70B Chat (preview)"),
    )
    assert collect_rows(
        matches_df, "provider", "matched_on", "cheapest_paid_model_id", "premium_pct"
    ) == [
        ("four", "name", "one/heron-70b-chat", 100),
        ("one", "id", "one/heron-70b-chat", 0),
        ("three", "id", "one/heron-70b-chat", 50),
        ("two", "id", "one/heron-70b-chat", None),
    ]


def test_different_size_version_family_or_tokenizer_does_not_match(spark):
    assert match_offers(
        spark,
        offer("one/heron-3.5-70b"),
        offer("one/heron-3.5-70b:free", 0),
        offer("two/heron-3.5-8b"),
        offer("three/heron-5.3-70b"),
        offer("four/egret-3.5-70b"),
        offer("five/heron-3.5-70b", tokenizer="Other"),
        offer("six/"),
        offer("seven/", name=" "),
    ).isEmpty()


def test_matching_distinguishes_variants_long_versions_and_number_order(spark):
    slug_pairs = [
        ("heron-70b", "heron-70b-vision"),
        ("egret-large-2407", "egret-large-2411"),
        ("crane-3-5", "crane-5-3"),
        ("stork-3-3", "stork-3"),
    ]
    offers = [
        offer(f"{provider}/{slug}", name=f"{slug[:5]} model")
        for pair in slug_pairs
        for provider, slug in zip(("one", "two"), pair)
    ]
    assert match_offers(spark, *offers).isEmpty()


def test_single_word_ids_match_and_unrelated_offers_do_not_affect_matches(spark):
    model_ids = ["one/heron-70b-x9k2q", "one/ibis2", "two/heron-70b", "two/ibis2"]
    matches_df = match_offers(spark, *map(offer, [*model_ids, "three/egret-8b-x9k2q"]))
    assert collect_rows(matches_df, "model_id") == [
        (model_id,) for model_id in model_ids
    ]


def test_matching_recovers_ground_truth_from_skewed_offers(spark):
    models = [
        f"{family}-{size}b"
        for family in ("heron", "egret", "ibis")
        for size in (8, 70, 400)
    ]
    expected = {}
    for i in range(300):
        model = models[0 if i % 3 == 0 else i % len(models)]
        expected[f"maker{i % 40}/{model}-tag{i}"] = model
    matches = collect_rows(
        match_offers(spark, *map(offer, expected)), "model_id", "underlying_model"
    )
    assert {
        model_id: model.replace(" ", "-") for model_id, model in matches
    } == expected


def test_matched_offers_are_unique_and_span_multiple_providers(spark, awkward):
    matches = cross_provider_matching(spark, awkward).collect()
    assert matches and len(matches) == len({row.model_id for row in matches})
    for row in matches:
        providers = {other.provider for other in matches if other[:2] == row[:2]}
        assert row.provider_count == len(providers) > 1


@pytest.mark.parametrize("hot_key_rows", [10, 10**6])
def test_price_cut_is_matched_to_latest_prior_competitor_cut(
    spark, setting, hot_key_rows
):
    setting(HOT_KEY_SETTING, hot_key_rows)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    model_by_id = {"a/1": "heron", "a/2": "heron", "b/1": "heron", "c/1": "heron"}
    model_by_id |= {"a/3": "egret", "b/3": "egret"}
    rng, history, cuts = Random(1), [], []
    for model_id in [*model_by_id, "d/unmatched"]:
        start_days = sorted(rng.sample(range(40), 12))
        prices = [rng.choice([1, 2, 3, None]) for _ in start_days]
        history += [
            make_version(model_id, price, at(start))
            for start, price in zip(start_days, prices)
        ]
        changes = zip(start_days[1:], prices, prices[1:])
        cuts += [
            (start, model_id)
            for start, old, new in changes
            if old and new and new < old
        ]

    expected = []
    for start, model_id in cuts:
        model = model_by_id.get(model_id)
        competitor_cuts = [
            cut
            for cut in cuts
            if model_by_id.get(cut[1]) == model and cut[1][0] != model_id[0]
        ]
        if prior_cuts := [cut for cut in competitor_cuts if cut[0] < start]:
            prior_start, competitor_id = max(prior_cuts)
            expected.append(
                (
                    model,
                    model_id,
                    at(start),
                    competitor_id,
                    at(prior_start),
                    start - prior_start,
                )
            )

    schema = "model_id string; underlying_model string; tokenizer string"
    offers_df = make_df(spark, schema, [(*pair, None) for pair in model_by_id.items()])
    assert collect_rows(
        match_competitor_cuts(offers_df, HISTORY.from_rows(spark, history))
    ) == sorted(expected)

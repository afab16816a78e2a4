"""Test queries on small datasets against manually calculated results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from pricetrail.queries.catalog import QUERIES
from pricetrail.schemas import (
    FILTERS,
    HISTORY,
    INPUT_PRICE,
    LOOKUPS,
    PENDING,
    RAW,
    RESPONSES,
)
from tests import awkward_tables
from tests.builders import (
    at,
    day,
    make_raw_row,
    make_raw_rows,
    make_record,
    make_response,
    make_version,
)
from tests.compare import assert_same_rows, collect_rows

TABLES = {
    "raw": RAW,
    "history": HISTORY,
    "filters": FILTERS,
    "lookups": LOOKUPS,
    "pending": PENDING,
    "responses": RESPONSES,
}


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query runner.

    The runner executes a query by name and collects the selected columns.
    """

    def write_tables(**tables):
        data_dir = awkward_tables.write(
            tmp_path, {TABLES[k].name: v for k, v in tables.items()}
        )
        return lambda query_name, *columns: collect_rows(
            QUERIES[query_name](spark, str(data_dir)), *columns
        )

    return write_tables


def make_price_versions(model_id, *prices, first=1):
    """Build contiguous daily history versions, one per price, leaving the last open-ended."""
    end_times = [at(first + n) for n in range(1, len(prices))] + [None]
    return [
        make_version(model_id, p, at(first + n), end_times[n])
        for n, p in enumerate(prices)
    ]


def test_weekly_price_cuts_include_seventh_day_and_sort_null_percentages_last(given):
    prices_by_day = {
        2: {"a/old": 4, "a/edge": 4, "b/tie": 8, "c/deep": 10, "d/up": 1},
        3: {"a/old": 1, "a/edge": 4, "b/tie": 8, "c/deep": 10, "d/up": 1},
        4: {"a/old": 1, "a/edge": 3, "b/tie": 8, "c/deep": 1, "d/up": 2},
        10: {"a/old": 1, "b/tie": 6, "c/deep": 10, "d/up": 2},
    }
    output_cut_rows = [
        make_raw_row(n, make_record("a/free-input", 0, price))
        for n, price in ((4, 2), (10, 1))
    ]
    run_query = given(raw=make_raw_rows(prices_by_day) + output_cut_rows)
    assert run_query(
        "weekly_price_cuts", "position", "model_id", "input_price_change_pct"
    ) == [
        (1, "c/deep", -90),
        (2, "a/edge", -25),
        (3, "b/tie", -25),
        (4, "a/free-input", None),
    ]


def test_latest_price_moves_return_top_100_with_ties_broken_by_id(given):
    tied_versions = [
        row for n in range(100) for row in make_price_versions(f"m/{n:02}", 2, 1)
    ]
    run_query = given(
        history=tied_versions + make_price_versions("z/new", 0, 1, None, first=5)
    )
    moves = run_query(
        "latest_price_moves", "position", "price_change_id", "input_price_change_pct"
    )
    assert moves[:2] == [(1, "z/new|2", None), (2, "m/00|2", -50)]
    assert moves[99:] == [(100, "m/98|2", -50)]


def test_biggest_moves_return_top_10_per_side_and_direction(given):
    rising_versions = [
        row
        for n in range(12)
        for row in make_price_versions(f"m/{n:02}", 10, 11 + n // 2)
    ]
    run_query = given(
        history=rising_versions
        + make_price_versions("x/falls", 4, 1)
        + make_price_versions("x/was-free", 0, 9)
    )
    moves = run_query(
        "biggest_moves", "side", "direction", "position", "model_id", "change_pct"
    )
    assert len(moves) == 22
    assert [row[1:] for row in moves[:3] + moves[10:11]] == [
        ("fall", 1, "x/falls", -75),
        ("rise", 1, "m/10", 60),
        ("rise", 2, "m/11", 60),
        ("rise", 10, "m/03", 20),
    ]


def test_price_change_of_exactly_50_percent_does_not_alert(given):
    prices = {"a": (2, 3), "b": (2, 1), "c": (2, "3.01")}
    prices |= {"d": (0, 5), "e": (2, 0), "f": (2, None, 9)}
    raw = [
        make_raw_row(n, make_record(m, p))
        for m in prices
        for n, p in enumerate(prices[m], 1)
    ]
    run_query = given(
        raw=raw,
        history=[row for m in prices for row in make_price_versions(m, *prices[m])],
    )
    expected = [(model_id, side) for model_id in "ce" for side in ("input", "output")]
    assert run_query("price_change_alerts", "model_id", "side") == expected
    assert run_query("stream_price_alerts", "model_id", "side") == expected


def test_price_reversals_require_next_version_to_revert_cut(given):
    run_query = given(
        history=make_price_versions("a", 4, 3, 4)
        + make_price_versions("b", 4, 3, 2, 4)
        + make_price_versions("c", 3, 4, 3)
    )
    assert run_query("price_reversals") == [("a", at(2), at(3), 1, 4, 3, 4, 3)]


def test_market_digest_counts_events_by_week_starting_monday(given):
    history = [
        make_version("p/a", 4, at(1), at(4, 23)),
        make_version("p/a", 3, at(5), at(6)),
    ]
    run_query = given(history=[*history, make_version("p/a", 5, at(6), at(12))])
    assert run_query("weekly_market_digest") == [
        ("p", day(-2), 1, 1, 0, 0, 0),
        ("p", day(5), 0, 0, 1, 1, 1),
        ("p", day(12), 0, 1, 0, 0, 0),
    ]


RAW_MARKET_ROWS = [
    make_raw_row(1, make_record("gone/model", 100)),
    make_raw_row(2, make_record("a/100%", 1, context_length=31_999)),
    make_raw_row(2, make_record("a/x_y", 2, context_length=32_000)),
    make_raw_row(2, make_record("a/xzy", 0, context_length=199_999, name="École")),
    make_raw_row(2, make_record("A/big", 3, context_length=200_000)),
    make_raw_row(2, make_record("b/dear", 9, context_length=1_000_000)),
    make_raw_row(2, make_record("b/varies", -1, context_length=0)),
    make_raw_row(2, make_record("b/unknown", None, context_length=None, name=None)),
    make_raw_row(2, make_record("c/free", 0, context_length=999_999)),
]
SAVED_FILTER_ROWS = [
    (1, None, [], [None], " "),
    (2, None, None, None, "%"),
    (3, None, None, None, " X_Y "),
    (4, ["a", "a", None], ["free"], None, "éCOLE"),
    (5, ["B"], None, None, None),
    (6, ["b"], ["paid"], ["1m_plus", "unknown"], None),
]


def test_panels_count_models_in_latest_snapshot(given):
    run_query = given(raw=RAW_MARKET_ROWS)
    assert run_query("market_kpis") == [(8, 2, 4, 2)]
    assert run_query("pricing_mix") == [
        ("free", 2, 0.25),
        ("paid", 5, 0.625),
        ("variable", 1, 0.125),
    ]
    expected_shares = [
        ("A", 1, 0.125),
        ("a", 3, 0.375),
        ("b", 3, 0.375),
        ("c", 1, 0.125),
    ]
    assert run_query("provider_share") == expected_shares
    assert run_query("top_providers") == [
        (1, "a", 3, 1),
        (2, "b", 3, 0),
        (3, "A", 1, 0),
        (4, "c", 1, 1),
    ]
    expected_tiers = {
        "under_32k": 2,
        "32k_200k": 2,
        "200k_1m": 2,
        "1m_plus": 1,
        "unknown": 1,
    }
    assert dict(run_query("context_tiers")) == expected_tiers
    assert run_query("market_concentration") == [
        (day(1), 1, "gone", 1, 1),
        (day(2), 4, "a", 0.375, 0.3125),
    ]


def test_saved_filters_treat_wildcards_as_literals(given):
    run_query = given(raw=RAW_MARKET_ROWS, filters=SAVED_FILTER_ROWS)
    matches = [
        row
        for row in run_query("catalog_search", "filter_id", "model_id")
        if row[0] > 1
    ]
    assert matches == [
        (2, "a/100%"),
        (3, "a/x_y"),
        (4, "a/xzy"),
        (6, "b/dear"),
        (6, "b/unknown"),
    ]
    assert run_query("filtered_kpis") == [
        (1, 8, 2, 4, 2),
        (2, 1, 0, 1, 1),
        (3, 1, 0, 1, 2),
        (4, 1, 1, 1, None),
        (5, 0, 0, 0, None),
        (6, 2, 0, 1, 9),
    ]


def test_empty_filter_matches_unfiltered_panels(given):
    run_query = given(raw=RAW_MARKET_ROWS, filters=SAVED_FILTER_ROWS)
    panels = run_query("filtered_panels")
    for name in ("pricing_mix", "provider_share", "context_tiers"):
        assert [row[2:4] for row in panels if row[:2] == (1, name)] == [
            r[:2] for r in run_query(name)
        ]
    assert [row[1:] for row in panels if row[0] >= 5] == [
        ("context_tiers", "1m_plus", 1, 0.5),
        ("context_tiers", "unknown", 1, 0.5),
        ("pricing_mix", "paid", 2, 1.0),
        ("provider_share", "b", 2, 1.0),
    ]


def test_price_moves_are_filtered_by_latest_model_attributes(given):
    history = (
        make_price_versions("a/xzy", 2, 1)
        + make_price_versions("b/left", 1, 2, 0)
        + make_price_versions("b/dear", 0, 9, first=4)
    )
    filters = [
        (1, None, None, None, None),
        (2, None, ["free"], None, None),
        SAVED_FILTER_ROWS[4],
    ]
    run_query = given(raw=RAW_MARKET_ROWS, history=history, filters=filters)
    moves = run_query("filtered_price_moves")
    assert [row[1:] for row in moves if row[0] == 1] == run_query("latest_price_moves")
    assert [row[:3] for row in moves if row[0] > 1] == [
        (2, 1, "b/left|3"),
        (2, 2, "a/xzy|2"),
        (2, 3, "b/left|2"),
    ]


def test_market_cube_rolls_up_each_dimension(given):
    cube = {row[1:5]: row[5:] for row in given(raw=RAW_MARKET_ROWS[1:])("market_cube")}
    assert cube[7, "*", "*", "*"] == (8, 4, 1, Decimal("3.75"))
    assert cube[3, "a", "*", "*"] == (3, 1, 1, Decimal("1.5"))
    assert cube[5, "*", "free", "*"] == (2, 2, None, None)
    assert cube[0, "b", "paid", "1m_plus"] == (1, 1, 9, 9)


def test_provider_summaries_aggregate_models(given):
    run_query = given(
        raw=RAW_MARKET_ROWS,
        history=make_price_versions("a/x_y", 5, 2)
        + make_price_versions("gone/model", 100),
    )
    assert run_query("provider_dimension")[1::3] == [
        ("a", 3, 3, 1, day(2), day(2), True, 2, 1, 2),
        ("gone", 1, 0, 0, day(1), day(1), False, 1, None, None),
    ]
    assert run_query("stream_provider_summary")[1:4] == [
        ("a", day(2), 3, 1, 199_999, "a/100%", 1),
        ("b", day(2), 3, 0, 1_000_000, "b/dear", 9),
        ("c", day(2), 1, 1, 999_999, None, None),
    ]


def test_modality_pairs_exclude_duplicates_and_nulls(given):
    def make_model_row(model_id, price, input_modalities):
        architecture = {
            "input_modalities": input_modalities,
            "output_modalities": ["text"],
        }
        return make_raw_row(1, make_record(model_id, price, architecture=architecture))

    raw = [
        make_model_row("a/y", 2, ["text", "text", None]),
        make_model_row("a/x", 2, ["text"]),
        make_model_row("c/z", 1, []),
    ]
    assert given(raw=[*raw, make_model_row("b/f", 0, ["image", "text"])])(
        "modality_coverage"
    ) == [
        ("image", "text", 1, 1, 1, None, None),
        ("text", "text", 3, 1, 2, "a/x", 2),
    ]


def test_source_freshness_passes_at_exactly_two_days_and_warns_at_exactly_four(given):
    run_query = given(
        raw=[(day(1), "a", "{}", None, at(2, 14)), (day(1), "b", "{}", None, None)]
    )
    checks = run_query("source_freshness", "checked_at", "age_seconds", "status")
    assert checks[0] == (at(1, 14), None, "error") and checks[3] == (
        at(4, 14),
        172_800,
        "pass",
    )
    assert [row[2] for row in checks[1:]] == ["pass"] * 3 + ["warn"] * 2 + ["error"] * 5


def test_load_calendar_audit_flags_missing_low_volume_and_late_loads(given):
    def make_load_rows(day_number, row_count, source_file, loaded_at):
        return [
            (day(day_number), str(n), "{}", source_file, loaded_at)
            for n in range(row_count)
        ]

    raw = (
        make_load_rows(1, 50, "f", at(1, 23.9))
        + make_load_rows(3, 49, "f", at(3))
        + make_load_rows(4, 60, None, at(5))
    )
    assert given(raw=raw)("load_calendar_audit") == [
        (day(1), 50, 1, 0, at(1, 23.9), None, "ok"),
        (day(2), 0, 0, 0, None, None, "missing"),
        (day(3), 49, 1, 0, at(3), -1, "too_few"),
        (day(4), 60, 0, 60, at(5), 11, "late"),
    ]


def test_removal_is_transient_if_model_reappears_in_next_snapshot(given):
    prices_by_day = {1: {"p/a": 1, "p/b": 1, "q/c": 1}, 2: {"q/c": 1}}
    prices_by_day |= {5: {"p/a": 1}, 6: {"p/a": 1, "p/b": 1}}
    assert given(raw=make_raw_rows(prices_by_day))("brief_absences") == [
        (day(2), "p", 2, 1)
    ]


def test_schema_drift_and_parse_failure_reports_reflect_raw_payloads(given):
    payloads = [
        (1, {"created": 5}),
        (2, {"created": "x", "p": {"q": [1]}}),
        (2, {"created": None}),
    ]
    raw = [
        (day(n), str(i), json.dumps(fields), None, None)
        for i, (n, fields) in enumerate(payloads)
    ]
    run_query = given(raw=raw)
    assert run_query(
        "schema_drift_report", "field_path", "json_type", "is_new", "is_gone"
    ) == [
        ("created", "null", True, False),
        ("created", "number", False, True),
        ("created", "string", True, False),
        ("p", "object", True, False),
        ("p.q", "array", True, False),
    ]
    created_field_counts = [
        row[2:] for row in run_query("parse_failure_report") if row[1] == "created"
    ]
    assert created_field_counts == [(0, 1, 0), (1, 0, 1)]


def test_required_field_and_not_null_checks_report_each_violation(given):
    records = [{"id": "a", "pricing": None}, {"id": "", "pricing": {}}, {"id": " "}, 7]
    null_name_row = (1, *make_raw_row(1, make_record("a", name=None, context_length=0)))
    pending = [
        null_name_row,
        null_name_row,
        (2, None, *make_raw_row(1, make_record("b", name=""))[1:]),
    ]
    run_query = given(responses=[make_response(9, 1, 0, records)] * 2, pending=pending)
    violations = run_query(
        "check_required_fields", "position", "model_id", "missing_id", "missing_pricing"
    )
    assert violations == [
        (2, None, True, False),
        (3, " ", False, True),
        (4, None, True, True),
    ]
    assert run_query("check_not_null", "model_id", "column_name", "severity") == [
        *[("a", "model_name", "warn")] * 2,
        ("b", "model_snapshot_id", "error"),
        ("b", "snapshot_date", "error"),
    ]


def test_date_dimension_spans_both_fact_tables(given):
    run_query = given(
        raw=make_raw_rows({1: {"a": 1}, 5: {"a": 1}}),
        history=make_price_versions("a", 1, first=0),
    )
    date_rows = run_query("date_dimension")
    assert date_rows[:1] + date_rows[4:] == [
        (day(0), 2026, 3, 9, 40, day(-2), 3, False, None),
        (day(4), 2026, 4, 10, 40, day(-2), 7, False, day(1)),
        (day(5), 2026, 4, 10, 41, day(5), 1, True, day(5)),
    ]


def test_history_daily_market_uses_end_of_day_state(given):
    history = [
        make_version("a", 1, at(1)),
        make_version("a", 0, at(3)),
        make_version("b", 2, at(1, 9), at(4)),
    ]
    assert given(history=history)("history_daily_market") == [
        (day(1), 2, 0, 0, 2, Decimal("1.5")),
        (day(2), 2, 1, 0, 1, 2),
        (day(3), 1, 1, 0, 0, None),
        (day(4), 1, 1, 0, 0, None),
    ]


def test_monthly_prices_are_time_weighted_excluding_gaps(given):
    history = [
        make_version("a", 1, at(0), at(2)),
        make_version("a", 5, at(9)),
        make_version("a", None, at(12)),
    ]
    expected = [
        ("a", date(2026, 9, 1), 24.0, 1.0, 1.0, 1),
        ("a", day(1), 96.0, 4.0, 4.0, 2),
    ]
    assert_same_rows(given(history=history)("time_weighted_prices"), expected)


def test_survival_and_cohort_metrics_are_measured_from_launch(given):
    history = [
        make_version("a", 4, at(1), at(11)),
        make_version("b", 4, at(1), at(20)),
        make_version("b", 1, at(20), at(41)),
        make_version("c", 4, at(1)),
        make_version("d", 4, at(21)),
    ]
    run_query = given(history=history)
    expected_survival = [(10, 4, 1, 0, 0.75), (20, 3, 0, 1, 0.75), (40, 2, 1, 1, 0.375)]
    assert_same_rows(run_query("listing_survival"), expected_survival)
    assert_same_rows(run_query("launch_cohort_prices"), [(day(1), 30, 3, 2, 1, 0, 0.5)])


PRICES_BY_DAY = {
    1: {"p/a": 1, "p/b": 4},
    3: {"p/a": 4, "p/b": 4},
    16: {"p/a": 2, "p/c": 8},
}


def test_missing_dates_fall_back_to_previous_snapshot(given):
    requests = [("p/a", at(2, 23)), ("p/b", at(20)), ("p/a", at(0)), ("P/A", at(3))]
    lookups = [
        (n, at(20), model_id, as_of, 1, 1)
        for n, (model_id, as_of) in enumerate(requests)
    ]
    run_query = given(raw=make_raw_rows(PRICES_BY_DAY), lookups=lookups)
    assert run_query(
        "price_on_day", "lookup_id", "priced_on", "is_listed", INPUT_PRICE
    ) == [
        (0, day(1), True, 1),
        (1, day(16), False, None),
        (2, None, False, None),
        (3, day(3), False, None),
    ]
    comparisons = run_query(
        "price_two_weeks_ago", "model_id", "compared_on", "input_price_change_pct"
    )
    assert comparisons == [("p/a", day(1), 100), ("p/c", day(1), None)]
    filled_rows = run_query(
        "daily_prices_gap_filled", "model_id", "price_date", INPUT_PRICE, "is_filled"
    )
    assert len(filled_rows) == 32
    assert filled_rows[1:3] == [("p/a", day(2), 1, True), ("p/a", day(3), 4, False)]


def test_price_indexes_separate_repricing_from_exits_and_entries(given):
    run_query = given(raw=make_raw_rows(PRICES_BY_DAY))
    index_rows = run_query(
        "provider_price_index", "snapshot_date", "matched_models", "price_index"
    )
    assert_same_rows(
        index_rows, [(day(1), 0, 100.0), (day(3), 2, 200.0), (day(16), 1, 100.0)]
    )
    expected_decomposition = [
        (day(3), 2, 4.0, 1.0, 2.0, 1.0),
        (day(16), 2, 4.0, 1.0, 0.5, 2.0),
    ]
    assert_same_rows(run_query("typical_price_bridge")[1:], expected_decomposition)


def test_models_retain_latest_attributes(given):
    run_query = given(raw=make_raw_rows(PRICES_BY_DAY))
    assert run_query(
        "stream_model_upsert", "model_id", INPUT_PRICE, "last_seen_date", "days_listed"
    ) == [
        ("p/a", 2, day(16), 3),
        ("p/b", 4, day(3), 2),
        ("p/c", 8, day(16), 1),
    ]
    trend = run_query("capability_price_trend")
    assert trend[:2] + trend[4:] == [
        (day(1), "unknown", False, 1, 0, 1, 4, 4),
        (day(1), "unknown", True, 1, 0, 1, 1, 1),
        (day(16), "unknown", True, 2, 0, 2, 2, 5),
    ]


def test_price_series_selects_most_requested_known_model(given):
    requests = [(1, "p/c"), (1, "p/c"), (2, "p/b"), (3, "P/A"), (4, "P/A")]
    run_query = given(
        raw=make_raw_rows(PRICES_BY_DAY),
        lookups=[(n, at(20), m, None, 1, 1) for n, m in requests],
    )
    assert run_query(
        "model_price_series", "model_id", "snapshot_date", "source_file", "loaded_at"
    ) == [
        ("p/b", day(1), "day-1.json", at(1, 13)),
        ("p/b", day(3), "day-3.json", at(3, 13)),
    ]


def test_price_spike_requires_at_least_tenfold_deviation(given):
    prices = [2, 2, 2, 20, "19.99", "0.2", 0]
    run_query = given(
        raw=make_raw_rows({n: {"a": price} for n, price in enumerate(prices, 1)})
    )
    spikes = run_query("price_spike_days", "snapshot_date", "usual_price", "direction")
    assert spikes == [(day(4), 2, "high"), (day(6), 2, "low")]


def test_price_forecast_extrapolates_daily_doubling(given):
    run_query = given(raw=make_raw_rows({1: {"p/a": 1}, 3: {"p/a": 4, "q/once": 1}}))
    expected = [("p", day(3 + n), 2, 4.0 * 2**n) for n in range(1, 8)]
    assert_same_rows(run_query("provider_price_forecast"), expected)


def test_lookup_costs_are_deduplicated_and_rounded_after_aggregation(given):
    as_of_times = [at(1), at(2) - timedelta(microseconds=1), at(2), at(0)]
    lookups = [
        (n, at(9, 0.5), "p/a", as_of, 2_500, None)
        for n, as_of in enumerate(as_of_times)
    ]
    run_query = given(
        raw=make_raw_rows({5: {"p/a": 10}}),
        history=make_price_versions("p/a", 1, 4),
        lookups=lookups * 2,
    )
    assert run_query("lookup_cost_by_provider") == [
        ("p", 3, 7_500, 0, Decimal("0.02"), Decimal("0.08"))
    ]
    assert run_query("stream_lookup_pricing") == [(at(9), 4, 3, 3, Decimal("0.02"))]

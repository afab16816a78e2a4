"""Parsing raw records into typed columns. The malformed JSON below is synthetic test data."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from pricetrail.operators.joins import BROADCAST_SETTING
from pricetrail.operators.json_fields import JsonField
from pricetrail.plans.staging import (
    PRICING_COLUMNS,
    latest_models,
    publish_views,
    stage,
    stage_last_seen,
)
from pricetrail.schemas import INPUT_PRICE, RAW, STAGED
from tests.builders import at, day, make_raw_rows, make_raw_df, make_record
from tests.compare import collect_rows


def get_staged_values(spark, payloads, *columns):
    """Stage each JSON payload and return the selected column values in input order."""
    raw_df = RAW.from_rows(
        spark, [(day(1), "a/b", payload, None, None) for payload in payloads]
    )
    values = zip(*stage(raw_df).select(*columns).toArrow().to_pydict().values())
    return [row[0] if len(columns) == 1 else row for row in values]


def assert_parsed_values(spark, template, column, cases):
    payloads = [template.replace("?", literal) for literal in cases]
    assert dict(zip(cases, get_staged_values(spark, payloads, column))) == cases


def test_output_matches_declared_schema(spark):
    assert stage(RAW.empty(spark)).dtypes == list(STAGED.columns.items())


def test_derives_keys_from_model_id_without_normalizing(spark):
    ids = ["acme/big", "solo", "a/b/c", "Acme /x", "/x", None]
    raw_df = RAW.from_rows(
        spark, [(day(1), model_id, "{}", None, None) for model_id in ids]
    )
    assert collect_rows(stage(raw_df), "model_snapshot_id", "provider") == [
        (None, None),
        ("/x|2026-10-01", ""),
        ("Acme /x|2026-10-01", "Acme "),
        ("a/b/c|2026-10-01", "a"),
        ("acme/big|2026-10-01", "acme"),
        ("solo|2026-10-01", "solo"),
    ]


def test_integer_fields_accept_only_digits_with_optional_sign(spark):
    cases = {"8192": 8192, '"8192"': 8192, '"+7"': 7, "-1": -1, '"007"': 7}
    invalid = [
        "8191.5",
        "1e3",
        '" 7"',
        '"7\\n"',
        '"many"',
        '""',
        "true",
        "{}",
        "[1]",
        "9" * 20,
    ]
    assert_parsed_values(
        spark, '{"context_length": ?}', "context_length", cases | dict.fromkeys(invalid)
    )


def test_boolean_fields_accept_only_true_and_false(spark):
    cases = {
        "true": True,
        '"TRUE"': True,
        '"False"': False,
        '"yes"': None,
        "1": None,
        '"t"': None,
    }
    assert_parsed_values(
        spark, '{"top_provider": {"is_moderated": ?}}', "is_moderated", cases
    )


def test_date_fields_require_valid_year_month_and_day(spark):
    cases = {'"2024-02-29"': date(2024, 2, 29), '"2025-3-9"': date(2025, 3, 9)}
    invalid = [
        '"2025-03"',
        '"2025-02-30"',
        '"2025-03-09T00:00"',
        '"0000-01-01"',
        "20250309",
    ]
    template = '{"knowledge_cutoff": ?}'
    assert_parsed_values(
        spark, template, "knowledge_cutoff", cases | dict.fromkeys(invalid)
    )


def test_creation_times_outside_years_1_to_9999_are_null(spark):
    cases = {
        '"0"': datetime(1970, 1, 1, tzinfo=timezone.utc),
        "253402300799": datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
        "253402300800": None,
        "-62135596801": None,
        "9000000000000000000": None,
    }
    assert_parsed_values(spark, '{"created": ?}', "model_created_at", cases)


def test_string_fields_preserve_scalars_and_reject_objects_and_arrays(spark):
    cases = {'" Café "': " Café ", '""': "", "7": "7", '"{}"': "{}", '"[1]"': "[1]"}
    invalid = ["{}", '["x"]', '{"en": "x"}', "null"]
    assert_parsed_values(
        spark, '{"name": ?}', "model_name", cases | dict.fromkeys(invalid)
    )


def test_array_fields_preserve_order_duplicates_and_nulls(spark):
    cases = {'["b", "A", "b", null]': ["b", "A", "b", None], "[]": [], '["[x"]': ["[x"]}
    invalid = ['"text"', '{"a": 1}', '["text", ["image"]]', '["text", {}]']
    template = '{"architecture": {"input_modalities": ?}}'
    assert_parsed_values(
        spark, template, "input_modalities", cases | dict.fromkeys(invalid)
    )


def test_prices_are_exact_and_rounded_half_up(spark):
    cases = {
        '"0.00000015"': "0.15",
        "1.5e-7": "0.15",
        '"15E-8"': "0.15",
        '"0.0000000000005"': "0.000001",
        '"0.00000000000049999999999999999999999999999999999"': "0",
        '"1e-999999999"': "0",
        '"999999.999999999999"': "999999999999.999999",
    }
    invalid = [
        '"1000000"',
        '"1e999999999"',
        '"-1"',
        '"n/a"',
        '""',
        '"NaN"',
        '"1d"',
        '{"a": "1"}',
    ]
    decimal_cases = {literal: Decimal(price) for literal, price in cases.items()}
    assert_parsed_values(
        spark,
        '{"pricing": {"prompt": ?}}',
        INPUT_PRICE,
        decimal_cases | dict.fromkeys(invalid),
    )


def test_unquoted_numbers_keep_full_precision(spark):
    prices = {
        "0.00000000000049999999999999999999": 0,
        "123456.123456789012": Decimal("123456123456.789012"),
    }
    assert_parsed_values(
        spark, '{"note": "\\" 1.0", "pricing": {"prompt": ?}}', INPUT_PRICE, prices
    )
    assert_parsed_values(
        spark,
        '{"name": ?}',
        "model_name",
        {literal: literal for literal in ("3.10", "1e3", "-0")},
    )
    template = '{"pricing": {"prompt": ?, "completion": 0}}'
    assert_parsed_values(spark, template, "is_free", {"1e-400": False, "0.0": True})
    assert_parsed_values(
        spark, template, "is_variable_pricing", {"-1e400": True, "-1e-400": True}
    )


def test_pricing_flags_use_unrounded_prices(spark):
    raw_prices = [
        ("0", "0.0"),
        ("-0", 0),
        ("0", "1e-40"),
        ("0", None),
        ("-1e-40", "1e-6"),
        ("x", "-2"),
    ]
    payloads = [
        json.dumps({"pricing": {"prompt": prompt, "completion": completion}})
        for prompt, completion in raw_prices
    ]
    assert get_staged_values(spark, payloads, *PRICING_COLUMNS) == [
        (0, 0, False, True),
        (0, 0, False, True),
        (0, 0, False, False),
        (0, None, False, False),
        (None, 1, True, False),
        (None, None, True, False),
    ]


def test_invalid_json_nulls_all_parsed_fields(spark):
    payload = json.dumps(make_record("a/b"))
    invalid = [
        payload[:-1],
        payload + "}",
        payload + " x",
        f"{payload},{payload}",
        f"[{payload}]",
        "",
        "7",
        None,
    ]
    invalid += [
        payload.replace('"', "'"),
        payload[:-1] + ', "more": NaN}',
        payload[:-1] + ",}",
    ]
    invalid += [payload + '],"z":[1', payload + ',"end"]', payload[:-1] + ", 1.5: 2}"]
    values = get_staged_values(spark, invalid, "model_name", INPUT_PRICE, "is_free")
    assert values == [(None, None, False)] * len(invalid)


@pytest.mark.parametrize("parent", ["architecture", "top_provider"])
def test_type_mismatch_does_not_affect_sibling_fields(spark, parent):
    invalid = ["text", "", 7, [{"modality": "x"}], {"input_modalities": {"a": [1]}}]
    payloads = [
        json.dumps({parent: value, **make_record("a/b", 2)}, indent=1)
        for value in invalid
    ]
    values = get_staged_values(spark, payloads, "model_name", INPUT_PRICE, "modality")
    assert values == [("A/B", 2, None)] * len(invalid)


def test_rejects_unknown_field_type():
    with pytest.raises(ValueError, match="float"):
        JsonField("price", "float")


def test_get_latest_models_uses_snapshot_date_not_load_time(spark):
    delisted_row, previous_row, latest_row = make_raw_rows(
        {1: {"a/gone": 1, "a/kept": 1}, 2: {"a/kept": None}}
    )
    raw_df = RAW.from_rows(
        spark, [(*delisted_row[:4], at(9)), previous_row, latest_row]
    )
    assert collect_rows(latest_models(stage(raw_df)), "model_id", INPUT_PRICE) == [
        ("a/kept", None)
    ]


def test_publish_views_registers_sql_views(spark):
    publish_views(make_raw_df(spark, {1: {"a/x": 1, "a/y": 1}, 2: {"a/x": 2}}))
    assert [
        spark.table(name).count() for name in ("staged_models", "latest_models")
    ] == [3, 1]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_stage_last_seen_returns_latest_row_per_model(spark, setting, broadcast_bytes):
    setting(BROADCAST_SETTING, broadcast_bytes)
    raw_df = make_raw_df(
        spark, {1: {"a/x": 1, "a/y": 5}, 2: {"a/y": 6}, 4: {"a/x": None}}
    )
    assert collect_rows(stage_last_seen(raw_df, [INPUT_PRICE])) == [
        ("a/x", None, day(1), day(4)),
        ("a/y", 6, day(1), day(2)),
    ]

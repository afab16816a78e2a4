"""Input tables with as many edge cases as their key constraints allow.

All data is synthetic, including the deliberately corrupted JSON.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from pricetrail.schemas import (
    FILTERS,
    HISTORY,
    LOOKUPS,
    PENDING,
    PRICE_TYPE,
    RAW,
    RESPONSES,
)
from pricetrail.sources.table import Table
from tests.builders import at, make_catalogue, day, make_response, make_version

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    PRICE_TYPE: pa.decimal128(18, 6),
}

HOT_MODEL = "big/model-0"

_MODEL_IDS = [
    *[
        f"{provider}/model-{index}"
        for index in range(12)
        for provider in ("big", f"small{index % 5}")
    ],
    *[
        "",
        "*",
        "*/star",
        "/",
        "noslash",
        "Big/model-0",
        "big/model-0 ",
        "a/b/c",
        "bar|1/x|2",
    ],
    *["école/İstanbul", "～/wave", "\U0001f600/smile"],
]
_LOADED_DAYS = (1, 2, 3, 5, 6, 9, 16, 17, 18, 20)

# Candidate values for each field. The first two in each list are the typical ones.
_QUOTES = [
    *[
        "0.000001",
        "0.0000025",
        "0.000004",
        "0.0000005",
        "0.00003",
        "0",
        "-1",
        "1.5e-7",
        0.000002,
    ],
    *[
        "0.0000000000004",
        "0.0000000000005",
        "0.02",
        "n/a",
        "",
        None,
        {"base": "1"},
        ["1"],
        "1e9",
    ],
]
_INTEGERS = [
    32_000,
    200_000,
    31_999,
    1_000_000,
    0,
    -5,
    "8192",
    "+7",
    1.5,
    "many",
    None,
    {},
    True,
]
_NAMES = [
    "One",
    "Two",
    " one ",
    "ÉCOLE",
    "école",
    "",
    "100%_[x]",
    "{curly}",
    None,
    7,
    {"en": "x"},
]
_LISTS = [
    ["text"],
    ["text", "image"],
    [],
    ["Text", "text", "text", None],
    ["smell"],
    "text",
    None,
]
_FIELD_VALUES = {
    "created": [
        1_700_000_000,
        1_750_000_000,
        "1700000000",
        10**12,
        -62_135_596_800,
        None,
    ],
    "knowledge_cutoff": [
        "2024-06-30",
        "2025-3-9",
        "2025-03",
        "2025-02-30",
        "1582-10-10",
        "",
        None,
    ],
    "context_length": _INTEGERS,
    "top_provider.max_completion_tokens": _INTEGERS,
    "top_provider.is_moderated": [True, False, "TRUE", "yes", 1, None],
    "architecture.modality": [
        "text->text",
        "text+image->text",
        "unknown",
        "",
        None,
        ["text"],
    ],
    "architecture.tokenizer": ["Plain", "Other", None],
    "architecture.input_modalities": _LISTS,
    "architecture.output_modalities": _LISTS,
    "pricing.prompt": _QUOTES,
    "pricing.completion": _QUOTES,
}


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for each input table, keyed by table name."""
    rng = Random(seed)
    return {
        RAW.name: _generate_snapshots(rng, _LOADED_DAYS),
        PENDING.name: _generate_pending_rows(rng),
        HISTORY.name: _history(rng),
        LOOKUPS.name: _generate_lookups(rng),
        RESPONSES.name: _generate_responses(),
        FILTERS.name: _generate_filters(rng),
    }


def write(output_dir: Path, tables: Mapping[str, list[tuple]]) -> Path:
    """Write the input tables as Parquet. Any table missing from `tables` is written empty."""
    for table in (RAW, PENDING, HISTORY, LOOKUPS, RESPONSES, FILTERS):
        write_parquet(
            output_dir / f"{table.name}.parquet", table, tables.get(table.name, [])
        )
    return output_dir


def write_parquet(path: Path, table: Table, rows: list[tuple]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in table.columns.items()]
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(table.names, r)) for r in rows], schema), path
    )


def _biased_choice(rng: Random, values: list) -> object:
    return rng.choice(values if rng.random() < 0.5 else values[:2])


def _generate_record_json(
    rng: Random, model_id: str, values: Mapping[str, object]
) -> str:
    record: dict = {"id": model_id}
    for path, value in values.items():
        parent, _, key = path.rpartition(".")
        (record.setdefault(parent, {}) if parent else record)[key] = value
    if rng.random() < 0.1:
        key = rng.choice(
            ["pricing", "architecture", "top_provider", "new.field", 'quo"te']
        )
        record[key] = rng.choice([None, {}, [], "text", {"inner": [1]}])
    payload = json.dumps(record, ensure_ascii=rng.random() < 0.9)
    corrupted = [
        payload[:-9],
        payload + "}",
        payload + payload,
        f"[{payload}]",
        "",
        "null",
        "not json",
    ]
    return rng.choice(corrupted) if rng.random() < 0.05 else payload


def _generate_snapshots(rng: Random, days: tuple[int, ...]) -> list[tuple]:
    rows = []
    for model_id in _MODEL_IDS:
        values = {
            path: _biased_choice(rng, choices)
            for path, choices in _FIELD_VALUES.items()
        }
        values["name"] = rng.choice([model_id.title(), rng.choice(_NAMES)])
        for day_number in days:
            if rng.random() < 0.5:
                path = rng.choice([*_FIELD_VALUES, "name", *["pricing.prompt"] * 6])
                values[path] = rng.choice(_FIELD_VALUES.get(path, _NAMES))
            if rng.random() < 0.05:
                values.update({"pricing.prompt": "0", "pricing.completion": 0})
            if rng.random() < 0.8:
                payload = _generate_record_json(rng, model_id, values)
                loaded_at = rng.choice(
                    [at(day_number, 14), at(day_number + day_number % 3, 14), None]
                )
                rows.append(
                    (
                        day(day_number),
                        model_id,
                        payload,
                        rng.choice(["a", None]),
                        loaded_at,
                    )
                )
    rng.shuffle(rows)
    return rows


def _generate_pending_rows(rng: Random) -> list[tuple]:
    batch_days = [(4,), (6,), (6,), (22,), (0,), (9,), (16,), (17, 18), (20,)]
    batches = [_generate_snapshots(rng, days) for days in batch_days]
    batches[5] += [batches[5][0]] * 120
    batches[6] += [(None, "x", "{}", None, None), (day(16), None, None, None, None)]
    batches[8] += [(*batches[8][0][:2], "{}", None, None)]
    return [(batch_id, *row) for batch_id, rows in enumerate(batches) for row in rows]


def _history(rng: Random) -> list[tuple]:
    prices = [1, 2, 3, "2.5", "0.000001", "20000.000001", 0, -1, None]
    rows = []
    for model_id in [*_MODEL_IDS[:-3], "gone/model"]:
        version_count = 90 if model_id == HOT_MODEL else rng.randint(1, 9)
        starts = [
            at(-250, 12 * half_day)
            for half_day in sorted(rng.sample(range(500), version_count))
        ]
        for start, next_start in zip(starts, [*starts[1:], None]):
            end = _biased_choice(
                rng, [next_start] * 3 + [None, start, at(-rng.randrange(250))]
            )
            input_price = _biased_choice(rng, prices)
            output_price = _biased_choice(rng, prices)
            context_length = _biased_choice(rng, [32_000, 32_000, None])
            rows.append(
                make_version(
                    model_id,
                    input_price,
                    start,
                    end,
                    output_price,
                    context_length,
                    input_price is None,
                )
            )
    return rows


def _generate_lookups(rng: Random) -> list[tuple]:
    token_choices = [1_000, 2**33, 0, -7, None]
    rows = []
    for lookup_id in range(400):
        model_id = (
            HOT_MODEL
            if lookup_id % 3 == 0
            else rng.choice([*_MODEL_IDS, "nobody", None])
        )
        as_of = at(rng.choice([-260, -5]), 12 * rng.randrange(rng.choice([60, 560])))
        asked_at = at(1, rng.randrange(300) / 2)
        token_counts = rng.choice(token_choices), rng.choice(token_choices)
        rows.append(
            (
                lookup_id,
                asked_at,
                model_id,
                as_of if lookup_id % 19 else None,
                *token_counts,
            )
        )
    return rows + rows[:30] + [rows[3]] * 200


def _generate_responses() -> list[tuple]:
    invalid_records = [
        {"id": ""},
        {"id": 7, "pricing": None},
        {"id": " "},
        None,
        "text",
        [],
        {"pricing": 1},
    ]
    valid_body = json.dumps({"data": make_catalogue(1, 2)}, indent=1)
    rows = [
        make_response(1, 4, 0, make_catalogue(0)),
        make_response(2, 20, 0, make_catalogue(0, 3)),
        make_response(3, 21, 0, make_catalogue(0)),
        make_response(4, 21, 1, None, status=None),
        make_response(5, 21, 1, valid_body, hours=14),
        make_response(6, 21, 1, valid_body[:-20], hours=15),
        make_response(7, 22, 0, make_catalogue(0)),
        make_response(8, 22, 1, make_catalogue(1, size=49)),
        make_response(9, 22, 1, valid_body, status=503),
        make_response(10, 22, 2, None, status=404),
        make_response(11, 23, 0, make_catalogue(0)),
        make_response(12, 23, 1, make_catalogue(0)),
        make_response(14, 25, 0, make_catalogue(0, 5, size=51)),
        make_response(13, 25, 0, make_catalogue(0, 4)),
        make_response(15, 25, 0, make_catalogue(0) + invalid_records, hours=20),
        make_response(16, 26, 0, '{"data": {}}', status=200),
        make_response(17, 26, 0, [], status=429),
    ]
    return rows + [rows[2]] * 120


def _generate_filters(rng: Random) -> list[tuple]:
    providers = [
        None,
        [],
        [None],
        ["big"],
        ["big", "big", "*", None],
        ["BIG", "small1", ""],
    ]
    price_classes = [None, [], ["paid"], ["free", "variable", "Paid"]]
    context_tiers = [None, [None], ["32k_200k"], ["unknown", "under_32k", "1m_plus"]]
    search_terms = [None, "", "  ", " MODEL-1 ", "%_[", "École", ".", "one"]
    return [
        (
            filter_id,
            *[
                _biased_choice(rng, values)
                for values in (providers, price_classes, context_tiers, search_terms)
            ],
        )
        for filter_id in range(40)
    ]

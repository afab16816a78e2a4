"""Builders for small test inputs. All providers, models and prices are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pricetrail.schemas import RAW
from pricetrail.sources.table import Table

Price = int | str | None


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 October 2026."""
    return date(2026, 9, 30) + timedelta(days=number)


def at(number: int, hours: float = 0) -> datetime:
    return datetime.combine(day(number), time(), timezone.utc) + timedelta(hours=hours)


def to_decimal(price: Price) -> Decimal | None:
    return None if price is None else Decimal(price)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with a schema given as "name type; name type"."""
    columns = dict(column.split(None, 1) for column in schema.split(";"))
    return Table("rows", columns).from_rows(spark, rows).repartition(3)


def make_record(
    model_id: str, price: Price = 1, output: Price = None, **fields: object
) -> dict:
    """Build a catalogue record. Prices are per million tokens; `output` defaults to `price`."""
    quotes = [to_decimal(price), to_decimal(price if output is None else output)]
    prompt, completion = [
        None if quote is None else f"{quote / 10**6:f}" for quote in quotes
    ]
    return {
        "id": model_id,
        "name": model_id.upper(),
        "context_length": 8000,
        "pricing": {"prompt": prompt, "completion": completion},
        **fields,
    }


def make_raw_row(number: int, record: dict) -> tuple:
    return (
        day(number),
        record["id"],
        json.dumps(record),
        f"day-{number}.json",
        at(number, 13),
    )


def make_raw_rows(prices_by_day: Mapping[int, Mapping[str, Price]]) -> list[tuple]:
    """Build raw rows from {day number: {model ID: price}}."""
    return [
        make_raw_row(day_number, make_record(model_id, price))
        for day_number, prices in prices_by_day.items()
        for model_id, price in prices.items()
    ]


def make_raw_df(
    spark: SparkSession, prices_by_day: Mapping[int, Mapping[str, Price]]
) -> DataFrame:
    return RAW.from_rows(spark, make_raw_rows(prices_by_day))


def make_version(
    model_id: str,
    price: Price,
    start: datetime,
    end: datetime | None = None,
    output: Price = None,
    context: int | None = 8000,
    is_variable: bool = False,
) -> tuple:
    """Build a history row consistent with `make_record(model_id, price)`."""
    prices = to_decimal(price), to_decimal(price if output is None else output)
    model_fields = model_id, model_id.split("/")[0], model_id.upper(), start.date()
    return (
        *model_fields,
        context,
        None,
        *prices,
        is_variable,
        prices == (0, 0),
        start,
        end,
    )


def make_catalogue(shard: int, price: Price = 1, size: int = 50) -> list[dict]:
    return [make_record(f"maker{shard}/model-{index}", price) for index in range(size)]


def make_response(
    response_id: int,
    number: int,
    shard: int,
    body: list | str | None,
    status: int | None = 200,
    hours: float = 13,
) -> tuple:
    """Build a fetched response row. `body` is a list of records or raw text."""
    payload = json.dumps({"data": body}) if isinstance(body, list) else body
    source_url = f"https://catalogue.invalid/{shard}"
    return (
        response_id,
        day(number),
        shard,
        at(number, hours),
        source_url,
        status,
        payload,
    )

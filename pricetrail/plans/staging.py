"""Parse raw JSON records into typed columns with exact prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, when

from pricetrail.functions.keys import extract_provider, surrogate_key
from pricetrail.functions.prices import per_million_tokens, sign_of
from pricetrail.operators.joins import fits_broadcast, bloom_filter_by_keys
from pricetrail.operators.json_fields import JsonField, with_json_fields
from pricetrail.operators.snapshots import compute_seen_date_ranges, get_latest_snapshot
from pricetrail.schemas import INPUT_PRICE, LATEST, OUTPUT_PRICE, STAGED
from pricetrail.session import built_once, checkpoint

# Source JSON field for each staged column.
RECORD_FIELDS = {
    "model_name": JsonField("name"),
    "model_created_at": JsonField("created", "epoch_seconds"),
    "knowledge_cutoff": JsonField("knowledge_cutoff", "date"),
    "context_length": JsonField("context_length", "integer"),
    "max_completion_tokens": JsonField("top_provider.max_completion_tokens", "integer"),
    "modality": JsonField("architecture.modality"),
    "input_modalities": JsonField("architecture.input_modalities", "text_list"),
    "output_modalities": JsonField("architecture.output_modalities", "text_list"),
    "tokenizer": JsonField("architecture.tokenizer"),
    "is_moderated": JsonField("top_provider.is_moderated", "boolean"),
}

# The source quotes prices in dollars per token. A negative quote indicates variable pricing.
QUOTE_FIELDS = {
    "input_quote": JsonField("pricing.prompt", "number_text"),
    "output_quote": JsonField("pricing.completion", "number_text"),
}

# Staged columns derived from the quotes.
PRICING_COLUMNS = (INPUT_PRICE, OUTPUT_PRICE, "is_variable_pricing", "is_free")


def stage(raw: DataFrame, columns: Sequence[str] = tuple(STAGED.columns)) -> DataFrame:
    """Parse each raw row into one typed row, without a shuffle.

    Parsing is the largest cost of most jobs, so request only the `columns` you need. They may be
    staged columns or any column of `raw`.
    """
    requested_fields = {
        name: field for name, field in RECORD_FIELDS.items() if name in columns
    }
    keyed = raw.withColumns(_key_columns())
    if set(columns).isdisjoint(PRICING_COLUMNS):
        return with_json_fields(keyed, "raw_json", requested_fields).selectExpr(
            *columns
        )
    sign_exprs, pricing_exprs = _pricing_steps()
    parsed = with_json_fields(keyed, "raw_json", requested_fields | QUOTE_FIELDS)
    return (
        parsed.withColumns(sign_exprs).withColumns(pricing_exprs).selectExpr(*columns)
    )


@built_once
def _key_columns() -> dict[str, Column]:
    return {
        "model_snapshot_id": surrogate_key("model_id", "snapshot_date"),
        "provider": extract_provider("model_id"),
    }


@built_once
def _pricing_steps() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the quote sign expressions and the pricing expressions that depend on them."""
    input_quote = col("input_quote")
    output_quote = col("output_quote")
    input_sign = col("input_sign")
    output_sign = col("output_sign")
    sign_exprs = {
        "input_sign": sign_of(input_quote),
        "output_sign": sign_of(output_quote),
    }
    return sign_exprs, {
        INPUT_PRICE: when(input_sign >= 0, per_million_tokens(input_quote)),
        OUTPUT_PRICE: when(output_sign >= 0, per_million_tokens(output_quote)),
        "is_variable_pricing": least(input_sign, output_sign).eqNullSafe(-1),
        "is_free": input_sign.eqNullSafe(0) & output_sign.eqNullSafe(0),
    }


def stage_last_seen(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every model's first and last seen dates and the staged `columns` of its latest row.

    The latest rows are identified by id and date alone. If those keys fit in a broadcast, only
    matching rows are parsed. Otherwise all are, since typed rows are cheaper to shuffle than JSON.
    """
    key_columns = ["model_id", "snapshot_date"]
    date_ranges = checkpoint(compute_seen_date_ranges(raw, *key_columns)).selectExpr(
        "*", "last_seen_date AS snapshot_date"
    )
    if fits_broadcast(date_ranges.select(key_columns)):
        raw = raw.join(
            broadcast(date_ranges.select(key_columns)), key_columns, "left_semi"
        )
    return (
        stage(raw, [*key_columns, *columns])
        .join(date_ranges, key_columns)
        .drop("snapshot_date")
    )


def stage_first_and_last(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each model's first and last rows, plus any Bloom filter false positives.

    These rows are identified by id and date alone, so most records are neither parsed nor shuffled.
    A model's last row has the staged `columns`, while its first may have only the id and date.
    """
    key_columns = ["model_id", "snapshot_date"]
    snapshot_date = col("snapshot_date")
    date_ranges = checkpoint(compute_seen_date_ranges(raw, *key_columns))
    latest_date = lit(date_ranges.agg(F.max("last_seen_date")).first()[0])
    removed_keys = date_ranges.selectExpr(
        "model_id", "last_seen_date AS snapshot_date"
    ).where(snapshot_date < latest_date)
    last_rows = raw.where(snapshot_date == latest_date).union(
        bloom_filter_by_keys(raw.where(snapshot_date < latest_date), removed_keys)
    )
    first_rows = date_ranges.where("first_seen_date < last_seen_date")
    # Rebalance because most of these rows come from the latest snapshot's few files.
    return stage(
        last_rows.hint("rebalance", "model_id"), [*key_columns, *columns]
    ).unionByName(
        first_rows.selectExpr("model_id", "first_seen_date AS snapshot_date"),
        allowMissingColumns=True,
    )


def latest_models(staged: DataFrame) -> DataFrame:
    """Return the model catalogue from the latest snapshot."""
    return get_latest_snapshot(staged, "snapshot_date").selectExpr(LATEST.names)


def publish_views(raw: DataFrame) -> None:
    """Register staging and the latest catalogue as temp views, which store no data to go stale."""
    staged = stage(raw)
    staged.createOrReplaceTempView(STAGED.name)
    latest_models(staged).createOrReplaceTempView(LATEST.name)

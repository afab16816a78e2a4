"""Schemas of the tables that the library reads and publishes."""

from pricetrail.sources.table import Table

PRICE_TYPE = "decimal(18,6)"
PERCENT_TYPE = "decimal(27,2)"

INPUT_PRICE = "input_price_per_1m_tokens"
OUTPUT_PRICE = "output_price_per_1m_tokens"
BLENDED_PRICE = "blended_price_per_1m_tokens"

# A change in any of these columns creates a new model version in the SCD Type 2 history.
TRACKED_COLUMNS = (
    INPUT_PRICE,
    OUTPUT_PRICE,
    "context_length",
    "max_completion_tokens",
    "is_variable_pricing",
)

SHARDS = Table("shards", {"shard_id": "bigint", "source": "string"})

RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        "snapshot_date": "date",
        "shard_id": "bigint",
        "fetched_at": "timestamp",
        "source": "string",
        "http_status": "int",
        "body": "string",
    },
    day_column="snapshot_date",
)

RAW = Table(
    "model_snapshots",
    {
        "snapshot_date": "date",
        "model_id": "string",
        "raw_json": "string",
        "source_file": "string",
        "loaded_at": "timestamp",
    },
    required=("snapshot_date", "model_id", "raw_json"),
    day_column="snapshot_date",
    cluster_by=("model_id",),
)

PENDING = Table("pending_rows", {"batch_id": "bigint", **RAW.columns})

BATCH_REPORT = Table(
    "batch_report",
    {
        **PENDING.pick("batch_id", "snapshot_date"),
        "row_count": "bigint",
        "incomplete_rows": "bigint",
        "day_count": "bigint",
        "duplicate_ids": "bigint",
        "status": "string",
        "rows_written": "bigint",
    },
)

LOOKUPS = Table(
    "price_lookups",
    {
        "lookup_id": "bigint",
        "asked_at": "timestamp",
        "model_id": "string",
        "price_at": "timestamp",
        "input_tokens": "bigint",
        "output_tokens": "bigint",
    },
)

FILTERS = Table(
    "dashboard_filters",
    {
        "filter_id": "bigint",
        "providers": "array<string>",
        "pricing_classes": "array<string>",
        "context_tiers": "array<string>",
        "search_text": "string",
    },
)

STAGED = Table(
    "staged_models",
    {
        "model_snapshot_id": "string",
        "snapshot_date": "date",
        "model_id": "string",
        "provider": "string",
        "model_name": "string",
        "model_created_at": "timestamp",
        "knowledge_cutoff": "date",
        "context_length": "bigint",
        "max_completion_tokens": "bigint",
        "modality": "string",
        "input_modalities": "array<string>",
        "output_modalities": "array<string>",
        "tokenizer": "string",
        "is_moderated": "boolean",
        "loaded_at": "timestamp",
        INPUT_PRICE: PRICE_TYPE,
        OUTPUT_PRICE: PRICE_TYPE,
        "is_variable_pricing": "boolean",
        "is_free": "boolean",
    },
)

_LIMITS = STAGED.pick("context_length", "max_completion_tokens")
_PRICING = STAGED.pick(INPUT_PRICE, OUTPUT_PRICE, "is_variable_pricing", "is_free")

LATEST = Table(
    "latest_models",
    {
        **STAGED.pick("model_id", "provider", "model_name", "snapshot_date"),
        **_LIMITS,
        **_PRICING,
    },
)

HISTORY = Table(
    "pricing_history",
    {**LATEST.columns, "valid_from": "timestamp", "valid_to": "timestamp"},
)

MODEL_DIMENSION = Table(
    "model_dimension",
    {
        **STAGED.pick(
            "model_id", "provider", "model_name", "model_created_at", "knowledge_cutoff"
        ),
        **_LIMITS,
        **STAGED.pick("modality", "tokenizer", "is_moderated"),
        **_PRICING,
        "first_seen_date": "date",
        "last_seen_date": "date",
        "is_active": "boolean",
        "price_version_count": "bigint",
    },
)

DAILY_PRICES = Table(
    "daily_prices",
    {
        **STAGED.pick("model_snapshot_id", "snapshot_date", "model_id", "provider"),
        **_LIMITS,
        **_PRICING,
        BLENDED_PRICE: PRICE_TYPE,
    },
    day_column="snapshot_date",
    cluster_by=("provider", "model_id"),
)

PRICE_CHANGES = Table(
    "price_changes",
    {
        "price_change_id": "string",
        **STAGED.pick("model_id", "provider", "model_name"),
        "changed_on": "date",
        "version_number": "bigint",
        "old_input_price": PRICE_TYPE,
        "new_input_price": PRICE_TYPE,
        "input_price_change_pct": PERCENT_TYPE,
        "old_output_price": PRICE_TYPE,
        "new_output_price": PRICE_TYPE,
        "output_price_change_pct": PERCENT_TYPE,
        "old_context_length": "bigint",
        "new_context_length": "bigint",
        "change_type": "string",
        "is_current_version": "boolean",
    },
)

PROVIDER_SUMMARY = Table(
    "provider_daily_summary",
    {
        "provider_day_id": "string",
        "snapshot_date": "date",
        "provider": "string",
        "model_count": "bigint",
        "free_model_count": "bigint",
        "max_context_length": "bigint",
        "median_paid_blended_price": PRICE_TYPE,
        "cheapest_paid_model_id": "string",
        "cheapest_paid_blended_price": PRICE_TYPE,
    },
)

MARTS = (MODEL_DIMENSION, DAILY_PRICES, PRICE_CHANGES, PROVIDER_SUMMARY)

DATE_DIMENSION = Table(
    "date_dimension",
    {
        "calendar_date": "date",
        "calendar_year": "int",
        "calendar_quarter": "int",
        "calendar_month": "int",
        "iso_week": "int",
        "week_start": "date",
        "day_of_week": "int",
        "is_loaded": "boolean",
        "latest_loaded_date": "date",
    },
)

PROVIDER_DIMENSION = Table(
    "provider_dimension",
    {
        "provider": "string",
        "model_count": "bigint",
        "active_model_count": "bigint",
        "free_model_count": "bigint",
        "first_seen_date": "date",
        "last_seen_date": "date",
        "is_active": "boolean",
        "price_version_count": "bigint",
        "min_paid_input_price": PRICE_TYPE,
        "max_paid_input_price": PRICE_TYPE,
    },
)

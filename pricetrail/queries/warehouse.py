"""Queries for staging, the marts, and the jobs that build and publish them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit

from pricetrail import schemas
from pricetrail.jobs.build import (
    BuildResult,
    ParsedDayCache,
    ParsedRaw,
    build_in_full,
    build_new_days,
)
from pricetrail.jobs.daily_fact import DailyFact
from pricetrail.jobs.load import apply_batches
from pricetrail.jobs.restate import restate_marts
from pricetrail.operators.checks import count_status, row_counts
from pricetrail.plans import marts
from pricetrail.plans.lookups import get_most_requested_model
from pricetrail.plans.quality import QUALITY_REPORT, compute_control_totals
from pricetrail.plans.staging import publish_views
from pricetrail.queries.inputs import open_inputs
from pricetrail.session import cached, run_concurrently, new_scratch_path
from pricetrail.sources.table import Table

PUBLICATION_REPORT = Table(
    "publication_report",
    {
        "attempt": "int",
        "table_name": "string",
        "staging_errors": "bigint",
        "staging_warnings": "bigint",
        "published": "boolean",
        "visible_attempt": "int",
        "visible_rows": "bigint",
    },
)

READER_REPORT = Table(
    "reader_report",
    {
        **PUBLICATION_REPORT.pick("attempt", "table_name", "published"),
        "row_count": "bigint",
        "price_sum": "decimal(38,6)",
        "newest_day": "date",
        "column_names": "string",
    },
)


def staged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the `staged_models` view of typed, cleaned columns per model and day.

    Unparseable values become null and the row is retained. Prices are per million tokens.
    """
    publish_views(open_inputs(spark, data_dir).raw)
    return spark.table(schemas.STAGED.name)


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the `latest_models` view of the latest catalogue snapshot.

    Removed models are excluded, which is how the history detects removals.
    """
    publish_views(open_inputs(spark, data_dir).raw)
    return spark.table(schemas.LATEST.name)


def model_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every model ever listed, with its latest attributes, lifespan and version count.

    Removed models are retained with `is_active` false, so historical facts still join to them.
    """
    inputs = open_inputs(spark, data_dir)
    return inputs.new_table(schemas.MODEL_DIMENSION).replace(inputs.dimension())


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's daily prices, partitioned by date and clustered by provider and model.

    The blended price weights input to output 3:1, giving a single metric for comparing models.
    """
    inputs = open_inputs(spark, data_dir)
    with cached(inputs.daily()) as daily_df:
        return inputs.new_table(schemas.DAILY_PRICES).replace(daily_df)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every price or limit change, with its old and new values and change type.

    A model's first version and its removal do not count as changes.
    """
    inputs = open_inputs(spark, data_dir)
    return inputs.new_table(schemas.PRICE_CHANGES).replace(inputs.changes())


def provider_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each provider's daily counts, max context length, and median and lowest paid price.

    The median is approximate, but is always one of the provider's observed prices.
    """
    inputs = open_inputs(spark, data_dir)
    summary_df = marts.provider_daily_summary(inputs.daily())
    return inputs.new_table(schemas.PROVIDER_SUMMARY).replace(summary_df)


def provider_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each provider's lifespan, model counts and price range.

    The free model count and the price range cover active models only.
    """
    inputs = open_inputs(spark, data_dir)
    providers_df = marts.provider_dimension(inputs.dimension())
    return inputs.new_table(schemas.PROVIDER_DIMENSION).replace(providers_df)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date dimension covering the full date range of the facts, flagging loaded dates.

    `latest_loaded_date` tells reports which snapshot to use for a date that has none.
    """
    inputs = open_inputs(spark, data_dir)
    calendar_df = marts.date_dimension(inputs.raw, inputs.history)
    return inputs.new_table(schemas.DATE_DIMENSION).replace(calendar_df)


def daily_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily fact, apply the load batches to raw, and refresh only changed partitions.

    The result matches a full rebuild. `refreshed` flags the rewritten rows.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    fact = DailyFact(spark, new_scratch_path(spark, "daily-fact"))
    warehouse.raw.replace_days(inputs.raw)
    fact.refresh(warehouse.raw)
    apply_batches(warehouse, inputs.pending)
    refreshed_dates = fact.refresh(warehouse.raw)
    return fact.table.read().withColumn(
        "refreshed", col("snapshot_date").isin(refreshed_dates)
    )


def price_series_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the last 14 days of the stored daily fact for the providers in the saved filters.

    Other partitions are never listed, and clustering lets the scan skip most other providers.
    """
    inputs = open_inputs(spark, data_dir)
    fact = DailyFact(spark, new_scratch_path(spark, "daily-fact"))
    fact.replace_days(inputs.raw)
    providers_df = inputs.filters.select(explode("providers").alias("provider"))
    return fact.price_series(fact.last_days(14), providers_df)


def model_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price series of the most requested model, with each row's source file.

    Both tables are filtered to that model, so clustering lets the scans skip most other rows.
    """
    inputs = open_inputs(spark, data_dir)
    raw = inputs.new_warehouse().raw
    fact = DailyFact(spark, new_scratch_path(spark, "daily-fact"))
    model_id, _, _ = run_concurrently(
        spark,
        lambda: get_most_requested_model(inputs.lookups, inputs.raw),
        lambda: raw.replace_days(inputs.raw),
        lambda: fact.replace_days(inputs.raw),
    )
    return fact.model_series(model_id, raw)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish, then return per-provider control totals for all seven tables.

    Raises ValueError if a data quality check blocks the release.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(inputs.history)
    _require_published(build_in_full(warehouse, inputs.raw))
    views = {
        view.name: spark.table(view.name) for view in (schemas.STAGED, schemas.LATEST)
    }
    return compute_control_totals(views | warehouse.published_tables()).drop(
        "oldest_day", "current_rows"
    )


def warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all but the latest day, add it incrementally, and return totals and check results.

    The update reads no older raw partitions, but its tables and report match a full build.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(inputs.history)
    older_df, latest_df = _split_latest_day(inputs.raw)
    warehouse.raw.replace_days(older_df)
    if warehouse.raw.days():
        _require_published(build_in_full(warehouse))
    warehouse.raw.replace_days(latest_df)
    update = _require_published(build_new_days(warehouse))

    checks_df = update.release.read(QUALITY_REPORT).select(
        lit(QUALITY_REPORT.name).alias("table_name"),
        concat_ws("|", "table_name", "column_name", "check_name").alias("item"),
        col("failures").alias("row_count"),
    )
    totals_df = compute_control_totals(warehouse.published_tables()).withColumnRenamed(
        "provider", "item"
    )
    return totals_df.unionByName(checks_df, allowMissingColumns=True)


def warehouse_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, apply the load batches, republish, and return the row-level diff.

    The history is derived from raw data, so late and corrected days propagate to the change fact.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    warehouse.raw.replace_days(inputs.raw)
    parsed_cache = ParsedDayCache(warehouse.raw)
    _require_published(restate_marts(warehouse, parsed_cache)[0])
    apply_batches(warehouse, inputs.pending)
    build, diff_df = restate_marts(warehouse, parsed_cache)
    _require_published(build)
    return diff_df


def named_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt three publishes to a new catalog database, and report what SQL readers see each time.

    The inputs are the raw table without its latest day, the full table, and the full table plus the
    unvalidated load batches. After a blocked attempt, the views still serve the last good release.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(
        inputs.history, database=f"marts_{uuid.uuid4().hex}"
    )
    loaded = ParsedRaw.of(inputs.raw)
    pending = ParsedRaw.of(inputs.pending.drop("batch_id"))
    older = loaded.where(col("snapshot_date") < _get_latest_day(inputs.raw))

    report_rows = []
    reader_session = spark.newSession()
    for attempt, parsed in enumerate((older, loaded, loaded.union(pending)), 1):
        is_published = (
            not parsed.staged.isEmpty()
            and build_in_full(warehouse, parsed).is_published
        )
        summaries = _summarize_catalog_marts(reader_session, warehouse.database)
        report_rows += [
            (attempt, name, is_published, *metrics)
            for name, metrics in summaries.items()
        ]
    return READER_REPORT.from_rows(spark, report_rows)


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to publish from the raw table, then from raw plus the unvalidated load batches.

    Reports each mart's visible release and row count after each attempt.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(inputs.history)
    loaded = ParsedRaw.of(inputs.raw)
    pending = ParsedRaw.of(inputs.pending.drop("batch_id"))

    report_rows = []
    for parsed in (loaded, loaded.union(pending)):
        build = build_in_full(warehouse, parsed)
        staging_checks = [
            outcome
            for outcome in build.outcomes
            if outcome.table_name == schemas.STAGED.name
        ]
        build_summary = (
            count_status(staging_checks, "error"),
            count_status(staging_checks, "warn"),
            build.is_published,
        )
        current_release = warehouse.releases.current()
        counts = row_counts([warehouse.published(mart) for mart in schemas.MARTS])
        report_rows += [
            (
                build.release.number,
                mart.name,
                *build_summary,
                current_release and current_release.number,
                row_count,
            )
            for mart, row_count in zip(schemas.MARTS, counts)
        ]
    return PUBLICATION_REPORT.from_rows(spark, report_rows)


def _require_published(build: BuildResult) -> BuildResult:
    if not build.is_published:
        failed_checks = [
            outcome for outcome in build.outcomes if outcome.status == "error"
        ]
        raise ValueError(
            f"Nothing was published, because tests failed: {failed_checks}"
        )
    return build


def _get_latest_day(raw: DataFrame) -> Column:
    return lit(raw.agg(F.max("snapshot_date")).first()[0])


def _split_latest_day(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest_date = _get_latest_day(raw)
    return raw.where(col("snapshot_date") < latest_date), raw.where(
        col("snapshot_date") == latest_date
    )


def _summarize_catalog_marts(
    reader_session: SparkSession, database: str
) -> dict[str, tuple]:
    """Return each mart's row count, price sum, latest date and columns, queried by catalog name."""
    mart_names = [mart.name for mart in schemas.MARTS]
    if not reader_session.catalog.databaseExists(database):
        return dict.fromkeys(mart_names, (0, None, None, None))
    tables = {
        name: reader_session.sql(f"SELECT * FROM {database}.{name}")
        for name in mart_names
    }
    totals = compute_control_totals(tables, by=()).collect()
    metrics = {
        row.table_name: (row.row_count, row.price_sum, row.newest_day) for row in totals
    }
    return {
        name: (*metrics.get(name, (0, None, None)), ",".join(sorted(df.columns)))
        for name, df in tables.items()
    }

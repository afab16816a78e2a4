"""Streaming queries. Each runs until all available files of its input table are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.queries.inputs import open_inputs
from pricetrail.session import new_scratch_path
from pricetrail.streaming.ingest import IncrementalIngest
from pricetrail.streaming.job import StreamJob
from pricetrail.streaming.lookups import LookupPricing
from pricetrail.streaming.snapshots import ModelUpsert, PriceAlerts, ProviderSummary


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history from streamed API responses, using only complete, valid days.

    The result is independent of arrival order: late-arriving and corrected days are merged in.
    """
    return _run_catch_up(
        IncrementalIngest(spark, new_scratch_path(spark, "ingest")), data_dir
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each price change of more than 50 percent in the snapshot stream.

    Each row is compared with the same model's previous row, regardless of the time between them.
    """
    return _run_catch_up(
        PriceAlerts(spark, new_scratch_path(spark, "price-alerts")), data_dir
    )


def stream_model_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each model's latest attributes from raw rows that may arrive out of order."""
    return _run_catch_up(
        ModelUpsert(spark, new_scratch_path(spark, "model-upsert")), data_dir
    )


def stream_provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each provider's daily counts and cheapest paid model from streamed raw rows."""
    return _run_catch_up(
        ProviderSummary(spark, new_scratch_path(spark, "provider-summary")), data_dir
    )


def stream_lookup_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly counts and costs of streamed lookups, deduplicating redeliveries."""
    history_df = open_inputs(spark, data_dir).history
    return _run_catch_up(
        LookupPricing(spark, new_scratch_path(spark, "lookups"), history_df), data_dir
    )


def _run_catch_up(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(open_inputs(job.spark, data_dir).path_of(job.source))

"""Queries that maintain the SCD Type 2 price history and track models over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.jobs import history as jobs
from pricetrail.operators.snapshots import find_presence_intervals
from pricetrail.plans import batches, history_audit, identity, timeline
from pricetrail.plans.history import snapshot_changes, diff_histories
from pricetrail.queries.inputs import open_inputs
from pricetrail.schemas import HISTORY, TRACKED_COLUMNS
from pricetrail.session import run_concurrently


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the stored history, opening and closing versions as needed.

    Changed models get a new version and removed models are closed. Older snapshots are ignored.
    """
    inputs = open_inputs(spark, data_dir)
    return jobs.merge_latest_snapshot(
        inputs.new_table(HISTORY, inputs.history), inputs.raw
    )


def scd2_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the full history using only the raw snapshots.

    A missing snapshot is not treated as a removal, and a relisted model starts a new version.
    """
    inputs = open_inputs(spark, data_dir)
    return jobs.rebuild(inputs.new_table(HISTORY), inputs.raw)


def scd2_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored history up to date by applying all unprocessed raw snapshots.

    Unlike merging only the latest snapshot, this also captures price changes that were reverted.
    """
    inputs = open_inputs(spark, data_dir)
    return jobs.catch_up(inputs.new_table(HISTORY, inputs.history), inputs.raw)


def late_day_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving and corrected snapshots to a rebuilt history and list affected versions.

    Only the snapshots around each accepted load batch are reprocessed.
    """
    inputs = open_inputs(spark, data_dir)
    history_table = inputs.new_table(HISTORY)
    baseline_df, latest_batches = run_concurrently(
        spark,
        lambda: jobs.rebuild(history_table, inputs.raw),
        lambda: batches.get_latest_accepted_batches(
            batches.validate_batches(inputs.pending)
        ),
    )
    corrected_df = batches.apply_batches_to_raw(
        inputs.raw, inputs.pending, latest_batches
    )
    return diff_histories(
        baseline_df,
        jobs.repair(history_table, corrected_df, changed_days=list(latest_batches)),
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping, unclosed, empty, redundant or negative versions in the stored history.

    These result from manual edits and can double-count a model. Gaps between versions are valid.
    """
    return history_audit.find_integrity_issues(open_inputs(spark, data_dir).history)


def history_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix all issues found by the integrity audit and store the repaired history.

    The periods during which each model was listed are preserved.
    """
    inputs = open_inputs(spark, data_dir)
    return jobs.repair_history(inputs.new_table(HISTORY, inputs.history))


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored history against each raw snapshot to detect missed merges."""
    inputs = open_inputs(spark, data_dir)
    return history_audit.reconcile(inputs.history, inputs.staged(*TRACKED_COLUMNS))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List models added, removed or modified between consecutive snapshots, with changed fields.

    All staged values are compared, including those the history does not track.
    """
    return snapshot_changes(open_inputs(spark, data_dir).raw)


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous intervals during which each model was listed.

    A missed run does not split an interval. `days_away` is the length of the gap before relisting.
    """
    return find_presence_intervals(
        open_inputs(spark, data_dir).raw, "model_id", "snapshot_date"
    )


def history_daily_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily market size and mean price using only the history.

    Values are as of the end of each day, including dates whose raw rows are no longer retained.
    """
    return timeline.daily_market(open_inputs(spark, data_dir).history)


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly mean prices, weighted by how long each version was valid.

    Periods when the model was unlisted or either price was missing are excluded.
    """
    return timeline.monthly_average_prices(open_inputs(spark, data_dir).history)


def model_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs used for the same model over time, linked by shared names.

    Names are compared in lowercase within each provider. `current_model_id` is an ID in the
    group that is still listed.
    """
    inputs = open_inputs(spark, data_dir)
    return identity.build_identity_groups(inputs.staged("model_name"), inputs.history)

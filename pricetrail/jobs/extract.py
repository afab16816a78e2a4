"""The extract job: validate fetched responses and archive the valid ones."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull

from pricetrail.operators.joins import broadcast_if_small
from pricetrail.plans.responses import (
    MIN_RECORDS,
    grade_responses,
    get_latest_valid_responses,
)
from pricetrail.session import checkpoint, run_concurrently, materialize
from pricetrail.sources.archive import Archive, document_digest

logger = logging.getLogger(__name__)


def extract_day(archive: Archive, responses: DataFrame, day: date) -> bool:
    """Archive one day's responses, and return whether every shard now has a document."""
    # Rebalance: a day's responses tend to be in a few files, so a few tasks would do all the parsing.
    day_responses = responses.where(col("snapshot_date") == day).hint(
        "rebalance", "response_id"
    )
    archive_responses(archive, materialize(day_responses, "responses"))
    coverage = archive.coverage([day]).first()
    if coverage is None:
        logger.error("%s has no responses", day)
    elif coverage.missing_shards:
        logger.error(
            "%s lacks a passing response for %d shards", day, coverage.missing_shards
        )
    return coverage is not None and not coverage.missing_shards


def archive_responses(
    archive: Archive, responses: DataFrame, min_records: int = MIN_RECORDS
) -> None:
    """Archive the latest valid response per day and shard, and log every response's verdict.

    Only the days present in `responses` are overwritten. A failure never deletes an archived
    document: a shard with only failed responses keeps its existing document, and a day with no
    valid responses keeps all of its documents.
    """
    archive_validated_responses(
        archive, responses, checkpoint(validate_responses(responses, min_records))
    )


def validate_responses(
    responses: DataFrame, min_records: int = MIN_RECORDS
) -> DataFrame:
    """Return each distinct response with its verdict, and a digest in place of its body."""
    return grade_responses(
        responses.withColumn("digest", document_digest("body")), min_records
    )


def archive_validated_responses(
    archive: Archive, responses: DataFrame, validated: DataFrame
) -> None:
    """Archive as `archive_responses` does, using precomputed `validate_responses` results."""
    copy_counts = responses.groupBy("response_id").agg(F.count("*").alias("copies"))
    latest_valid, verdict_counts = run_concurrently(
        archive.spark,
        lambda: checkpoint(
            get_latest_valid_responses(validated).join(copy_counts, "response_id")
        ),
        lambda: sorted(validated.groupBy("snapshot_date", "verdict").count().collect()),
    )
    failures = [row for row in verdict_counts if row.verdict != "ok"]
    for day, verdict, count in failures:
        logger.warning("%s: %d responses were not archived: %s", day, count, verdict)

    documents = select_response_bodies(responses, latest_valid)
    log = validated.join(latest_valid, "response_id", "left")
    log = log.withColumn("is_archived", isnotnull("copies"))
    if rerun_days := {row.snapshot_date for row in failures}.intersection(
        archive.days()
    ):
        retained = materialize(
            _get_retained_documents(archive, rerun_days, validated), "spared"
        )
        documents = documents.union(retained.select(documents.columns))
        log = log.unionByName(retained.drop("body", "path"), allowMissingColumns=True)
    archive.replace_days({row.snapshot_date for row in verdict_counts}, documents, log)


def select_response_bodies(responses: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the date and body of each selected response, shuffling only duplicated bodies."""
    matched = responses.join(broadcast_if_small(selected), "response_id")
    deduplicated = (
        matched.where("copies > 1")
        .select("response_id", "snapshot_date", "body")
        .distinct()
    )
    unique = matched.where("copies = 1").select(deduplicated.columns)
    return unique.union(deduplicated).drop("response_id")


def _get_retained_documents(
    archive: Archive, days: set[date], validated: DataFrame
) -> DataFrame:
    """Return archived documents that a rerun has no valid replacement for, with their log entries."""

    def any_passed_by(alias: str, *group_keys: str) -> DataFrame:
        return validated.groupBy(*group_keys).agg(
            bool_or(col("verdict") == "ok").alias(alias)
        )

    archived = archive.log.read(days).where("is_archived")
    retained = (
        archived.join(any_passed_by("day_passed", "snapshot_date"), "snapshot_date")
        .join(
            any_passed_by("passed", "snapshot_date", "shard_id"),
            ["snapshot_date", "shard_id"],
            "left",
        )
        .where("NOT day_passed OR NOT passed")
    )
    return archive.bodies(days, retained.select(archived.columns))

"""The audit job: a read-only reconciliation of the raw table against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    every,
    expr,
    isnotnull,
    lit,
    when,
)

from pricetrail.functions.json_values import canonical_json_hash
from pricetrail.sources.archive import Archive

# Each (snapshot_date, model_id) key is counted under the first matching condition.
_FINDING_CONDITIONS = {
    "repeated_ids": "archived > 1",
    "archive_only_ids": "loaded = 0",
    "raw_only_ids": "archived = 0",
    "equal_ids": "is_equal",
    "differing_ids": "true",
}


def compare_with_archive(archive: Archive, raw: DataFrame) -> DataFrame:
    """Return one row per day with the number of ids for each finding and a `status`.

    The status is `not_archived`, `not_loaded`, `in_sync` or `out_of_sync`. Records are compared as
    JSON values. Only days present in both sources are parsed, and hashes are shuffled in place of
    the full records.
    """
    archived_days = archive.days()
    loaded_days = raw.agg(collect_set("snapshot_date")).first()[0]
    common_days = set(archived_days).intersection(loaded_days)
    digest = when(
        col("snapshot_date").isin(*common_days), canonical_json_hash("raw_json")
    )

    def hash_records(df: DataFrame, is_archived: bool) -> DataFrame:
        source_flag = lit(is_archived).alias("is_archived")
        return df.select(
            "snapshot_date", "model_id", source_flag, digest.alias("digest")
        )

    hashed_df = hash_records(archive.records(archived_days), True).union(
        hash_records(raw, False)
    )
    is_equal = every(isnotnull("digest")) & (F.min("digest") == F.max("digest"))
    comparison_df = hashed_df.groupBy("snapshot_date", "model_id").agg(
        count_if("is_archived").alias("archived"),
        count_if(~col("is_archived")).alias("loaded"),
        is_equal.alias("is_equal"),
    )
    finding = coalesce(
        *[
            when(expr(condition), name)
            for name, condition in _FINDING_CONDITIONS.items()
        ]
    )
    status = (
        when(F.sum("archived") == 0, "not_archived")
        .when(F.sum("loaded") == 0, "not_loaded")
        .when(every(finding == "equal_ids"), "in_sync")
        .otherwise("out_of_sync")
    )
    counts = [count_if(finding == name).alias(name) for name in _FINDING_CONDITIONS]
    return comparison_df.groupBy("snapshot_date").agg(*counts, status.alias("status"))

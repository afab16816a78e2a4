"""Lookup, sampling and labelling helpers for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from pricetrail.llm.tasks import sanitize_text
from pricetrail.session import checkpoint


def text_digest() -> Column:
    """Return the first 16 bytes of the SHA-256 of `text`, treating null as an empty string."""
    return unhex(substring(sha2(sanitize_text("text"), 256), 1, 32))


def lookup_documents(
    documents: DataFrame, join_key: Column, keys_df: DataFrame
) -> DataFrame:
    """Inner join `keys_df` to one arbitrary document per `key`, added as a `row` struct."""
    keyed_df = documents.select(join_key.alias("key"), struct("*").alias("row"))
    return keyed_df.dropDuplicates(["key"]).join(keys_df, "key")


def average_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean of each `doc_id`'s non-null labels as a `label` between 0 and 1."""
    non_null_df = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    return non_null_df.groupBy("doc_id").agg(avg("label").alias("label"))


def hash_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return up to `limit` rows with the lowest 64-bit `hash_col`. Scans the input twice.

    A plain top-k would take `limit` rows from every task. Prefiltering on the hash reduces this
    to about twice `limit` across all tasks.
    """
    fraction = (2 * limit + 20) / max(df.count(), 1)
    return (
        df.where(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col, *df.columns)
        .limit(limit)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return `text` and `label` for up to `limit` ids hash-sampled from `average_labels` output."""
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample_df = hash_sample(matched_labels, xxhash64("doc_id"), limit)
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .drop("doc_id")
    )


def sample_distinct_texts(documents: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct texts by hash. Only the sampled texts are shuffled."""
    hashed_df = documents.select("text", xxhash64("text").alias("draw"))
    sample_df = hash_sample(
        checkpoint(hashed_df.select("draw").distinct()), col("draw"), limit
    )
    return (
        hashed_df.join(broadcast(sample_df), "draw")
        .dropDuplicates(["draw"])
        .drop("draw")
    )

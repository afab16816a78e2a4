"""Cluster near-duplicate documents using min-max hashing with LSH banding.

Exact duplicates are first collapsed into one node. Nodes with a matching signature band share a
bucket, candidate pairs within buckets are verified on full shingle sets, and the clusters are the
connected components. Oversized buckets are neither truncated nor expanded into all pairs: their
texts are rebucketed by their rarest shingles, which preserves every edge between them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from pricetrail.llm.linking import (
    find_pivot_edges,
    group_by_rare_shingles,
    find_cross_component_edges,
)
from pricetrail.llm.rows import lookup_documents, text_digest
from pricetrail.llm.similarity import SimilarityConfig
from pricetrail.llm.tasks import sanitize_text, apply_text_udf
from pricetrail.operators.components import connected_components
from pricetrail.operators.joins import broadcast_if_small
from pricetrail.session import materialize

LARGE_BUCKET_THRESHOLD = 16
BLOCK_SHINGLES = 200_000


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the smallest ID in the connected component, and rows with that ID are kept.
    `crowded_bucket` and `block_shingles` are performance settings. Texts are compared in full
    regardless of length, and the similarity threshold is inclusive. A text shorter than the shingle
    size counts as one shingle. Null or blank texts have no shingles and never match.

    Edges connect texts, not IDs: two texts with the same ID are clustered independently, and
    duplicate rows get the same result. Null IDs sort last. Other columns are ignored, and empty
    input produces empty output.
    """
    clustered = _with_representatives(
        documents, similarity, crowded_bucket, block_shingles
    )
    representative_id = col("leader.doc_id")
    return clustered.select(
        "doc_id",
        col("size").alias("n_shingles"),
        representative_id.alias("component_id"),
        representative_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per `near_duplicate_groups` cluster, with all input columns."""
    clustered = _with_representatives(
        documents, similarity, LARGE_BUCKET_THRESHOLD, BLOCK_SHINGLES
    )
    representatives = clustered.select(col("leader").alias("key")).distinct()
    join_key = struct("doc_id", text_digest().alias("digest"))
    return lookup_documents(documents, join_key, representatives).select("row.*")


def _with_representatives(
    documents: DataFrame,
    similarity: SimilarityConfig,
    crowded_bucket: int,
    block_shingles: int,
) -> DataFrame:
    """Return each row's `doc_id`, `size` and cluster representative (`leader`: ID and text digest)."""
    digest = text_digest().alias("digest")
    sketches = documents.select(
        "doc_id", digest, _lsh_sketch(similarity).alias("sketch")
    )
    signatures = materialize(
        sketches.select("doc_id", "digest", "sketch.*"), "signatures"
    )
    deduplicated = (
        signatures.where("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), first("bands").alias("bands"))
    )
    nodes = materialize(
        deduplicated.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    lsh_buckets = materialize(_find_shared_buckets(nodes, crowded_bucket), "buckets")
    texts_df = materialize(
        _get_candidate_texts(documents, nodes, lsh_buckets), "candidates"
    )
    leaders = _select_representatives(
        nodes, _find_components(lsh_buckets, texts_df, similarity, block_shingles)
    )
    leader = coalesce("leader", struct("doc_id", "digest"))
    return signatures.join(leaders, "digest", "left").select(
        "doc_id", "size", leader.alias("leader")
    )


def _lsh_sketch(similarity: SimilarityConfig) -> Column:
    def min_max_bands(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        fields = [
            pa.array(shingle_sets.sizes),
            similarity.band_keys(shingle_sets).to_arrow(),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "bands"])

    return apply_text_udf(
        min_max_bands, "struct<size: bigint, bands: array<bigint>>", "text"
    )


def _find_shared_buckets(nodes: DataFrame, crowded_bucket: int) -> DataFrame:
    # Use an aggregate and a join instead of a window so that skewed buckets are spread across tasks.
    members = nodes.select(explode("bands").alias("bucket"), "node", "size")
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("n"), F.min("node").alias("pivot")
    )
    shared_buckets = bucket_stats.where("n > 1").withColumn(
        "crowded", col("n") > crowded_bucket
    )
    return members.join(shared_buckets.drop("n"), "bucket")


def _get_candidate_texts(
    documents: DataFrame, nodes: DataFrame, lsh_buckets: DataFrame
) -> DataFrame:
    """Return the text of each node that shares a bucket, flagging nodes in any oversized bucket."""
    node_flags = lsh_buckets.groupBy("node").agg(F.max("crowded").alias("crowded"))
    candidates = materialize(
        nodes.select("node", "digest").join(node_flags, "node"), "wanted"
    )
    texts_df = documents.select(
        text_digest().alias("digest"), sanitize_text("text").alias("text")
    )
    candidate_texts = texts_df.join(broadcast_if_small(candidates), "digest")
    return candidate_texts.select("node", "crowded", "text").dropDuplicates(["node"])


def _find_components(
    lsh_buckets: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return each matched `node` with the `root` of its connected component."""
    buckets = lsh_buckets.where("NOT crowded").drop("crowded")
    texts_to_rebucket = texts_df.where("crowded").drop("crowded")
    texts_df = texts_df.drop("crowded")
    if not texts_to_rebucket.isEmpty():
        buckets = buckets.unionByName(
            materialize(group_by_rare_shingles(texts_to_rebucket, similarity), "groups")
        )
    # Also check the pivots of oversized buckets, since one good pivot can connect a whole cluster.
    all_buckets = buckets.unionByName(lsh_buckets.where("crowded").drop("crowded"))
    roots = connected_components(
        find_pivot_edges(all_buckets, texts_df, similarity), "node", "other"
    )
    edges = materialize(
        find_cross_component_edges(
            buckets, roots, texts_df, similarity, block_shingles
        ),
        "strays",
    )
    return (
        roots
        if edges.isEmpty()
        else connected_components(edges.union(roots), "node", "other")
    )


def _select_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each `digest` to its cluster representative (`leader`)."""
    root = coalesce("root", "node").alias("root")
    with_roots = nodes.join(roots, "node", "left").select("doc_id", "digest", root)
    sort_key = struct(isnull("doc_id"), struct("doc_id", "digest").alias("leader"))
    representatives = with_roots.groupBy("root").agg(
        F.min(sort_key)["leader"].alias("leader")
    )
    return with_roots.join(representatives, "root").select("digest", "leader")

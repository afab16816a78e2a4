"""Predefined corpus jobs. Each takes a session and a directory of Parquet tables it only reads.

Jobs that train a model select a holdout set by a checksum of the document id, so their results
show how the model performs on unseen text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    crc32,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    split,
    when,
)

from pricetrail.llm.fingerprints import Fingerprinter, as_hex
from pricetrail.llm.language import fit_languages
from pricetrail.llm.language_model import fit_language_model
from pricetrail.llm.mixing import mix_sources
from pricetrail.llm.near_duplicates import near_duplicate_groups
from pricetrail.llm.neighbours import nearest_neighbours
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.quality import classify_quality
from pricetrail.llm.similarity import SimilarityConfig
from pricetrail.llm.tokenizing import tokenizer_path
from pricetrail.llm.toxicity import fit_toxicity
from pricetrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
)
from pricetrail.session import configure

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)

# Hostname keywords that indicate gambling, drug, adult, advertising and spam sites.
SUSPECT_HOST_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix.

    Source weights cycle through 5, 2 and 1, and no source is repeated more than three times.
    """
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    pieces = pack_documents(documents, tokenizer_path(TOKENIZER)).pieces
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether to keep it.

    Documents have no URL, so the source is used as the host and the language as the path.
    A fifth of the labels is held out.
    """
    is_held_out = _in_fold(5, 1)
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    scored_df = classify_quality(documents, train_labels, col("source"), col("lang"))
    components = ("text_score", "host_prior", "path_prior")
    return scored_df.select(
        "doc_id", "keep", "score", *components, is_held_out.alias("held_out")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 128-byte fingerprint as a hex string."""
    fingerprint = Fingerprinter().fingerprint("text").alias("fingerprint")
    fingerprints_df = read_table(spark, data_dir, "documents").select(
        "doc_id", fingerprint
    )
    return fingerprints_df.withColumn("fingerprint", as_hex("fingerprint"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 50 == 0), 5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back on rules mined from labelled pages.

    For mining, a page's label comes from the first match among `SUSPECT_HOST_WORDS`, `URL_RULES`,
    and the labels of the document whose id is the last number in its path, where low quality or
    toxic means blocked.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    doc_id = regexp_extract("path", r"/(\d+)\D*$", 1).try_cast("bigint")
    rule_verdicts = classify_urls(pages, URL_RULES).withColumn("doc_id", doc_id)
    is_blocked = (
        when(arrays_overlap(split("host", r"\W"), lit(SUSPECT_HOST_WORDS)), True)
        .when(isnotnull("rule"), col("verdict") == BLOCK)
        .otherwise(expr("quality = 0 OR toxic = 1"))
    )
    labelled_df = rule_verdicts.join(
        labels.select("doc_id", "quality", "toxic"), "doc_id", "left"
    )
    verdicts = classify_urls(
        pages, URL_RULES, mine_rules(labelled_df.withColumn("blocked", is_blocked))
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A quarter of the labels is held out."""
    is_held_out = _in_fold(4, 2)
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    score = model.score("text").alias("score")
    scored_df = documents.select("doc_id", is_held_out.alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking texts with a similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. A fifth of the documents is held out."""
    is_held_out = _in_fold(5, 0)
    documents = read_table(spark, data_dir, "documents")
    prediction = fit_languages(documents.where(~is_held_out)).identify("text")
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and language model log probability. A seventh is held out."""
    is_held_out = _in_fold(7, 2)
    documents = read_table(spark, data_dir, "documents")
    scored_df = fit_language_model(documents.where(~is_held_out)).score(documents)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)

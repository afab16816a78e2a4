"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the directory of input tables. Every
stage but the last returns rows from its input and preserves all columns, whatever their names.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from pricetrail.llm.language import fit_languages
from pricetrail.llm.mixing import mix_sources
from pricetrail.llm.near_duplicates import drop_near_duplicates
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.quality import classify_quality
from pricetrail.llm.queries import SOURCE_WEIGHTS, TOKENIZER, read_table
from pricetrail.llm.tokenizing import tokenizer_path
from pricetrail.session import configure, materialize, start_session
from pricetrail.sources.folder import Folder

# Minimum fraction of a text's n-grams that must belong to a single language.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    The classifier is trained on the `labels` table. A document's site is identified by its source
    and language, either of which may be null. Duplicate rows are all kept or all dropped.
    """
    wrapped = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("document")
    )
    labels = read_table(spark, sf_dir, "labels")
    classified = classify_quality(wrapped, labels, col("source"), col("lang"))
    return classified.where("keep").select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are not mostly in one of the corpus's languages, or contain no letters.

    The identifier is trained on `lang` but scores each row by its text alone, so a null `lang` is
    allowed and duplicate rows are all kept or all dropped. If no row has a language label, every
    text containing a letter is kept.
    """
    configure(spark)
    identifier = fit_languages(docs)
    if not identifier.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(identifier.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80 percent of their 5-word shingles, keeping the smallest id.

    Duplicate rows are kept once, null ids sort last, and null or blank texts are never clustered.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight, sampling each document zero to three times.

    A null source sorts last, duplicate rows count separately, and texts without words are dropped.
    """
    configure(spark)
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the chunks with their token ids and positions.

    Duplicate rows are included. A null or empty text produces only the end token.
    """
    configure(spark)
    chunks = pack_documents(docs, tokenizer_path(TOKENIZER)).pieces
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, str]:
    """Run the same stages as `run`, checkpointing to `folder`, and return each stage's output path.

    A rerun resumes after the last completed stage. Each attempt writes a new table named after its
    upstream table, so nothing is overwritten and recomputing a stage also recomputes all downstream
    stages. Use a separate folder for each set of input tables.
    """
    output_dir, paths = Folder(spark, folder), {}
    docs = read_table(spark, sf_dir, "documents")
    upstream = "documents"
    for name, stage in STAGES:
        completed = next(
            output_dir.find(f"{name}/{upstream}-*/_SUCCESS"), ""
        ).removesuffix("/_SUCCESS")
        table = completed or f"{name}/{upstream}-{uuid.uuid4().hex[:8]}"
        paths[name] = f"{output_dir.path}/{table}"
        if not completed:
            stage(spark, docs, sf_dir).write.parquet(paths[name], compression="zstd")
        docs = spark.read.parquet(paths[name])
        upstream = table.rpartition("-")[2]
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    options = parser.parse_args(argv)
    spark = start_session()
    for name, path in run_resumably(spark, options.data, options.output).items():
        print(f"{name:<16} {spark.read.parquet(path).count():>15,} rows  {path}")


if __name__ == "__main__":
    main()

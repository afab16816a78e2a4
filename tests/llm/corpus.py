"""Small test corpora. All words, languages, addresses and noise are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint; text string; lang string; source string"
LABELS_SCHEMA = "doc_id bigint; quality int; toxic int"

SYLLABLES = {
    "ka": "ka ri mo tu sen lo va ni ke pa".split(),
    "zh": "zhe wul bry dof gux chi yeb qua".split(),
    "ry": "ры ба но во ст ка ми лу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "A\u00a0b\x00c É",
    "😀 日本語",
    "w" * 70_000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size digest node position score keep host path label length offset bucket"
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def _build_vocabulary(lang: str) -> list[str]:
    rng = Random(lang)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(600)
    ]


def generate_text(rng: Random, word_count: int, lang: str = "ka") -> str:
    vocabulary = _build_vocabulary(lang)
    weights = [1 / (rank + 5) for rank in range(len(vocabulary))]
    return " ".join(rng.choices(vocabulary, weights, k=word_count))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def jaccard(left: str | None, right: str | None) -> float:
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from (id, text[, lang[, source]]) rows, adding `CONFLICTING_COLUMN_NAMES`."""
    documents_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows]
    )
    return documents_df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES.split(), "a.b"]}
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))

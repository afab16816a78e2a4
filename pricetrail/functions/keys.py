"""Keys and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lower, nullif, substring_index, trim


def surrogate_key(first_col: str, *other_cols: str) -> Column:
    """Concatenate the columns into a pipe-delimited key; null if any column is null."""
    parts = [col(first_col).cast("string")]
    for name in other_cols:
        parts += [lit("|"), col(name).cast("string")]
    return concat(*parts)


def extract_provider(model_id: Column | str) -> Column:
    """Return the part of the model id before the first slash, or the whole id if it has none."""
    return substring_index(model_id, "/", 1)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, converting empty strings to null."""
    return nullif(lower(trim(text)), lit(""))

"""Extract typed columns from a JSON string column, with one parse per row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import getitem, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    isnotnull,
    lit,
    when,
)

from pricetrail.functions import lenient
from pricetrail.functions.json_values import (
    decode,
    decoded_value,
    is_container,
    is_well_formed,
    get_variant_field,
    parse_strictly,
    quote_numbers,
)
from pricetrail.session import built_once

_CASTS = {
    "any": lambda text: text,
    "integer": lenient.to_integer,
    "number_text": lenient.to_number_text,
    "boolean": lenient.to_boolean,
    "date": lenient.to_date,
    "epoch_seconds": lenient.epoch_to_timestamp,
}


@dataclass(frozen=True)
class JsonField:
    """A dotted path into a JSON object and the expected type of its value.

    `kind` is one of `text`, `text_list`, `integer`, `number_text`, `boolean`, `date`, `epoch_seconds`
    or `any`, which returns the raw value as a string. Scalars may be quoted or unquoted.
    """

    path: str
    kind: str = "text"

    def __post_init__(self) -> None:
        if not self.is_text and self.kind not in _CASTS:
            raise ValueError(f"Unknown kind of JSON field: {self.kind}")

    @property
    def keys(self) -> list[str]:
        return self.path.split(".")

    @property
    def is_text(self) -> bool:
        return self.kind in ("text", "text_list")


def with_json_fields(
    df: DataFrame, column: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Add a column per field. Missing, wrongly typed or unparsable values become null.

    Only the requested paths are decoded. The few records with ambiguous results are also parsed
    in full, which is several times slower.
    """
    if not fields:
        return df
    for step in _build_parsing_steps(column, tuple(fields.values())):
        df = df.select("*", step)
    field_cols = {name: _validated_value(field) for name, field in fields.items()}
    return df.withColumns(field_cols).drop("_decoded", "_in_full", "_record")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for columns that may come from `with_json_fields`.

    Spark would push a plain filter below the projection and parse each record twice. Generators
    cannot be pushed down, so this uses one to emit the matching rows.
    """
    match_generator = explode(when(condition, array(lit(True))))
    return df.select("*", match_generator.alias("_kept")).drop("_kept")


@built_once
def _build_parsing_steps(column: str, fields: tuple[JsonField, ...]) -> list[Column]:
    record = decoded_value(col("_decoded"))
    is_valid = is_well_formed(col("_decoded"))
    needs_reparse = reduce(or_, _reparse_conditions(record, fields), ~is_valid)
    # Malformed JSON nulls the whole record, while a type mismatch nulls only that field.
    reparsed = get_variant_field(
        "_in_full", "$", f"struct<{_build_schema_ddl(fields)}>"
    )
    return [
        decode(column, _build_schema_ddl(fields)).alias("_decoded"),
        when(needs_reparse, parse_strictly(quote_numbers(column))).alias("_in_full"),
        coalesce(reparsed, when(is_valid, record)).alias("_record"),
    ]


def _reparse_conditions(
    record: Column, fields: tuple[JsonField, ...]
) -> Iterator[Column]:
    """Yield conditions indicating that the fast parser may have coerced a value.

    An object or array in a string field is returned as JSON text. An unquoted number round-trips
    through a double, and is formatted with a decimal point, as `Infinity`, or as `0` for `-0`.
    """
    joined_text = concat_ws(
        "|", lit(""), *[_extract_field(record, f) for f in fields if f.is_text], lit("")
    )
    yield joined_text.rlike(r"\|(?:[{\[]|(?:0|-?\d+\.\d+(?:E-?\d+)?|\W+Infinity\W)\|)")
    for field in fields:
        if field.kind == "number_text":
            # A double is never formatted like the source's typical quoted prices, e.g. "0.0000015".
            number_text = _extract_field(record, field)
            yield ~number_text.startswith("0.000") & (
                number_text.contains(".") | number_text.contains("Infinity")
            )


@built_once
def _validated_value(field: JsonField) -> Column:
    raw_value = _extract_field(col("_record"), field)
    if not field.is_text:
        return _CASTS[field.kind](raw_value)
    path = "$" + "".join(f'["{key}"]' for key in field.keys)
    if field.kind == "text":
        variants = array(get_variant_field("_in_full", path))
    else:
        variants = get_variant_field("_in_full", path, "array<variant>")
    # The higher-order function also stops codegen from fusing all parsing steps into one method,
    # which would be too large for the JVM to compile.
    has_type_mismatch = isnotnull("_in_full") & exists(variants, is_container)
    return when(has_type_mismatch, None).otherwise(raw_value)


def _extract_field(record: Column, field: JsonField) -> Column:
    return reduce(getitem, field.keys, record)


def _build_schema_ddl(fields: Iterable[JsonField]) -> str:
    schema_tree: dict = {}
    for field in fields:
        *parent_keys, leaf_key = field.keys
        parent_node = reduce(
            lambda node, key: node.setdefault(key, {}), parent_keys, schema_tree
        )
        parent_node[leaf_key] = (
            "array<string>" if field.kind == "text_list" else "string"
        )
    return _format_struct_fields(schema_tree)


def _format_struct_fields(schema_tree: dict) -> str:
    return ", ".join(
        f"`{key}`: {node if isinstance(node, str) else f'struct<{_format_struct_fields(node)}>'}"
        for key, node in schema_tree.items()
    )

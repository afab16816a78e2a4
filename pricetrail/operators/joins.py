"""Semi-join key filters, fact-to-dimension joins and as-of joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from pricetrail.operators.skew import HotKeys
from pricetrail.operators.windows import (
    apply_skew_aware_window,
    max_before,
    max_overall,
)

BROADCAST_SETTING = "spark.pricetrail.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 * 1024**2

# Per-entry overhead of a broadcast hash table, excluding the values.
_BYTES_PER_KEY = 64

# Maximum Bloom filter size, in 64-bit words.
_FILTER_WORDS = 2**19


def fits_broadcast(keys: DataFrame) -> bool:
    """Return whether `keys` is small enough to broadcast. Scans it once to estimate its size."""
    text_bytes = octet_length(concat_ws("", *keys.columns))
    estimated_bytes = keys.agg(F.sum(text_bytes + _BYTES_PER_KEY)).first()[0] or 0
    return estimated_bytes <= int(
        keys.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Measure `keys` and add a broadcast hint if it fits. Otherwise the join will shuffle."""
    return broadcast(keys) if fits_broadcast(keys) else keys


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys`, broadcasting the keys if possible to avoid shuffling wide rows."""
    return rows.join(broadcast_if_small(keys), keys.columns, "left_semi")


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` with a Bloom filter on `keys`, keeping all matches and some false positives.

    Key columns must have the same types as in `rows`. The filter's size is bounded, so `rows` is
    never shuffled; more keys only raise the false positive rate.
    """
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("bigint")
    word_index = pmod(key_hash, _FILTER_WORDS)
    bit_positions = [
        pmod(shiftright(key_hash, offset), 64).cast("int") for offset in (32, 40, 48)
    ]
    bitmask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (_shift_left(one, position) for position in bit_positions),
    )
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits)


def join_dimension(
    fact_df: DataFrame, dimension_df: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Left-join dimension `attributes`, given as {alias: column}, and add an `in_dimension` flag.

    The dimension grows with the data, so Spark decides from its size whether to broadcast it.
    """
    aliased_cols = [col(column).alias(name) for name, column in attributes.items()]
    lookup_df = dimension_df.select(key, lit(True).alias("in_dimension"), *aliased_cols)
    return fact_df.join(lookup_df, key, "left").fillna({"in_dimension": False})


def as_of_join(
    probe_df: DataFrame,
    history: DataFrame,
    key: str,
    timestamp_col: str,
    columns: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each probe row to its key's latest version with `valid_from` <= `timestamp_col`.

    Adds `version`, a struct of `valid_from` and `columns` or null, and `is_known`, which is true if
    the key appears anywhere in the history. Probes and versions are sorted into one timeline per
    key, so cost scales with the sum of their row counts, not the product. `hot` keys are sliced.
    """
    versions_df = history.select(
        key,
        col("valid_from").alias("_moment"),
        struct("valid_from", *columns).alias("_version"),
    )
    # Versions have a null `_spread`, so they sort before probes with the same timestamp. It also
    # salts those probes so they can be split across slices.
    salted_probe_df = probe_df.select(
        key,
        col(timestamp_col).alias("_moment"),
        xxhash64(*probe_df.columns).alias("_spread"),
        struct(*[name for name in probe_df.columns if name != key]).alias("_probe"),
    )
    window_functions = {
        "version": max_before(col("_version")),
        "is_known": max_overall(isnotnull("_version")),
    }
    timeline_df = versions_df.where(isnotnull(key)).unionByName(
        salted_probe_df, allowMissingColumns=True
    )
    return (
        apply_skew_aware_window(
            timeline_df, key, ["_moment", "_spread"], window_functions, hot
        )
        .where(isnotnull("_probe"))
        .select(key, "_probe.*", *window_functions)
        .select(*probe_df.columns, *window_functions)
    )

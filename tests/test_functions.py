"""Test decimal arithmetic against exact fractions, and UTC dates in a non-UTC session."""

from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

from pyspark.sql.functions import col

from pricetrail.functions import dates, prices
from pricetrail.functions.labels import context_tier
from tests.builders import at, day, make_df
from tests.compare import collect_rows

PRICE_PAIR_SCHEMA = "a decimal(18,6); b decimal(18,6)"


def round_half_up(value, decimals):
    """Round to the given number of decimal places, with ties rounded away from zero."""
    magnitude = floor(abs(Fraction(value)) * 10**decimals + Fraction(1, 2))
    return Fraction(-magnitude if value < 0 else magnitude, 10**decimals)


def micros_to_decimal(micros):
    return Decimal(micros).scaleb(-6)


def generate_random_prices(seed, count=2_000):
    rng = Random(seed)
    return [
        micros_to_decimal(rng.randrange(1, 10 ** rng.randint(1, 18)))
        for _ in range(count)
    ]


def test_blended_price_is_rounded_once(spark):
    pairs_df = make_df(
        spark,
        PRICE_PAIR_SCHEMA,
        zip(generate_random_prices(1), generate_random_prices(2)),
    )
    for a, b, blended in pairs_df.select("*", prices.blended_price("a", "b")).collect():
        assert blended == round_half_up((3 * Fraction(a) + Fraction(b)) / 4, 6)


def test_percent_change_is_rounded_to_nine_decimals_and_then_to_two(spark):
    cases = list(zip(generate_random_prices(3), generate_random_prices(4)))
    # Quotients just below, at and above 0.0000499995, the double-rounding boundary.
    for old in (2 * 10**9, 9 * 10**9 + 1, 10**17 + 1_999_900_001, 2 * 10**17 + 1):
        boundary = old * 99_999 // (2 * 10**9)
        deltas = [
            sign * (boundary + offset) for sign in (1, -1) for offset in (-1, 0, 1)
        ]
        cases += [
            (micros_to_decimal(old), micros_to_decimal(old + delta)) for delta in deltas
        ]
    cases += [(-old, new) for old, new in cases[-200:]]
    change_col = prices.percent_change(col("a"), col("b"))
    for old, new, percent in (
        make_df(spark, PRICE_PAIR_SCHEMA, cases).select("*", change_col).collect()
    ):
        assert percent == round_half_up(
            round_half_up(Fraction(new) / Fraction(old) - 1, 9) * 100, 2
        )


def test_percent_change_is_null_for_zero_baseline_or_null_input(spark):
    pairs_df = make_df(
        spark,
        PRICE_PAIR_SCHEMA,
        [(Decimal(0), Decimal(1)), (None, 1), (Decimal(1), None)],
    )
    assert (
        collect_rows(pairs_df.select(prices.percent_change(col("a"), col("b"))))
        == [(None,)] * 3
    )


def test_mean_price_is_rounded_once(spark):
    cases = [
        (total, Random(int(total)).randint(1, 10**6))
        for total in generate_random_prices(5)
    ]
    cases += [
        (micros_to_decimal(49_999), 100_000),
        (micros_to_decimal(1), 2),
        (None, 0),
    ]
    df = make_df(spark, "total decimal(28,6); size bigint", cases)
    for total, size, mean in df.select(
        "*", prices.mean_price(df.total, df.size)
    ).collect():
        assert mean == (round_half_up(Fraction(total) / size, 6) if size else None)


def test_cost_is_exact_for_any_token_count(spark):
    token_counts = [2**63 - 1, -5_000, 5_000, 4_999, None]
    cases = [
        (tokens, price)
        for tokens in token_counts
        for price in [1, *generate_random_prices(6, 50)]
    ]
    df = make_df(
        spark, "tokens bigint; price decimal(18,6)", [(t, Decimal(p)) for t, p in cases]
    )
    cost_col = prices.to_dollars(prices.cost_in_microdollars(df.tokens, df.price))
    for tokens, price, amount in df.select("*", cost_col).collect():
        assert amount == round_half_up((tokens or 0) * Fraction(price) / 10**6, 2)


def test_context_tier_lower_bound_is_inclusive(spark):
    expected = [
        (None, "unknown"),
        (-1, "under_32k"),
        (31_999, "under_32k"),
        (32_000, "32k_200k"),
        (200_000, "200k_1m"),
        (999_999, "200k_1m"),
        (1_000_000, "1m_plus"),
    ]
    lengths_df = make_df(spark, "context_length bigint", [row[:1] for row in expected])
    assert collect_rows(lengths_df.select("*", context_tier())) == expected


def test_date_functions_use_utc_regardless_of_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    timestamps_df = make_df(spark, "instant timestamp", [(at(4, 23.75),), (at(5),)])
    utc_day = dates.utc_day("instant")
    result_df = timestamps_df.select(
        utc_day,
        dates.day_start(utc_day),
        dates.to_inclusive_end_date("instant"),
        dates.hour_start("instant"),
        dates.week_start(utc_day),
    )
    assert collect_rows(result_df) == [
        (day(4), at(4), day(4), at(4, 23), day(-2)),
        (day(5), at(5), day(4), at(5), day(5)),
    ]

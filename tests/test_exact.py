"""Tests that sums and rounding match exact rational arithmetic."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kickstand.functions.exact import round_half_even, rounded_ratio, total
from kickstand.operators import pricing
from kickstand.tables import USD_RATES
from tests.builders import market, ride
from tests.compare import column, values


def exactly(number):
    return Fraction(str(number))


@pytest.mark.parametrize(
    ("value", "places", "expected"),
    [
        (2.5, 0, 2.0),
        (3.5, 0, 4.0),
        (0.125, 2, 0.12),
        (1.015, 2, 1.02),
        (-2.675, 2, -2.68),
        (None, 2, None),
    ],
)
def test_ties_round_to_even(frames, value, places, expected):
    assert column(frames.of("x double", [(value,)]), round_half_even("x", places)) == [
        expected
    ]


def test_floating_point_error_does_not_affect_tie_rounding(frames):
    assert column(
        frames.of("x double", [(math.nextafter(0.125, 1),)]), round_half_even("x", 2)
    ) == [0.12]


def test_rounding_never_returns_negative_zero(frames):
    (rounded,) = column(frames.of("x double", [(-0.001,)]), round_half_even("x", 2))
    assert math.copysign(1, rounded) == 1


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_matches_exact_arithmetic(frames, places):
    rng = random.Random(places)
    pairs = [
        (rng.randint(-4000, 4000) / 400, rng.choice([1, 2, 3, 8, 60, 0.01]))
        for _ in range(3000)
    ]
    pairs.append((1e11 + 0.0001, 2e13))
    actual = column(
        frames.of("a double, b double", pairs), rounded_ratio("a", "b", places)
    )
    assert actual == [float(round(exactly(a) / exactly(b), places)) for a, b in pairs]


def test_ratio_is_null_for_zero_or_null_denominator(frames):
    df = frames.of("a long, b long", [(1, 0), (1, None), (None, 0), (None, 3)])
    assert column(df, rounded_ratio("a", "b", 2)) == [None] * 4


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_is_exact_regardless_of_partitioning(frames, partitions):
    rng = random.Random(1)
    amounts = [rng.randint(-(10**9), 10**9) / 10**4 for _ in range(5000)]
    df = frames.of("x double", [(amount,) for amount in amounts]).repartition(
        partitions
    )
    assert column(df, total("x")) == [float(sum(map(exactly, amounts)))]


def test_total_preserves_digits_beyond_decimal_scale(frames):
    assert column(frames.of("x double", [(0.00001,)] * 1000), total("x")) == [
        pytest.approx(0.01)
    ]


def test_total_is_zero_for_null_or_empty_input(frames):
    null_df = frames.of("x double", [(None,)])
    assert (
        column(null_df, total("x"))
        == column(null_df.filter(F.lit(False)), total("x"))
        == [0.0]
    )


def test_list_prices_are_exact_for_any_duration(frames):
    durations = [*range(-130, 700), 86_400, 9_999_999_999, 10**14 + 10]
    priced_df = pricing.with_list_price(
        frames.rides(ride(duration_sec=seconds) for seconds in durations),
        frames.markets([market(base_fare_local=1.25, per_minute_local=0.27)]),
        frames.of(USD_RATES.schema, [(1, 0.025)]),
    )
    rows = values(priced_df, "duration_sec", "list_fare_local", "list_fare_usd")
    assert len(rows) == len(durations)
    for seconds, fare_local, fare_usd in rows:
        expected_local = round(exactly(1.25) + exactly(0.27) * seconds / 60, 2)
        assert (fare_local, fare_usd) == (
            float(expected_local),
            float(round(expected_local * exactly(0.025), 4)),
        )

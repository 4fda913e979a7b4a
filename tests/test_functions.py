"""Tests for scalar and aggregate expressions."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.frames import aggregate, create_local_dataframe, project
from farelens.functions import numeric, temporal
from farelens.functions.trip import VIOLATION_PREDICATES, RATIOS, IS_VALID
from tests.building import at, make_df, trip, values


def create_doubles_df(spark, numbers):
    return create_local_dataframe(
        spark, [[number] for number in numbers], {"x": "double"}
    )


@settings(max_examples=20, deadline=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.integers(-(10**6), 10**6).map(lambda n: n / 1000),
        max_size=200,
    )
)
def test_round_half_away_matches_decimal_rounding_of_scaled_double(spark, numbers):
    numbers = [*numbers, 1.005, 0.125, -0.125, 0.0049999999999999994, 2.0**70]
    rounded = [
        row.y
        for row in project(
            create_doubles_df(spark, numbers), y=numeric.round_half_away("x", 2)
        ).collect()
    ]
    assert rounded == [
        float(Decimal(x * 100).to_integral_value(ROUND_HALF_UP)) / 100 for x in numbers
    ]


def test_round_half_away_preserves_null_and_avoids_negative_zero(spark):
    zero, null = values(
        create_doubles_df(spark, [-0.00001, None]), numeric.round_half_away("x", 2)
    )
    assert (math.copysign(1, zero), null) == (1, None)


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum(spark, partitions):
    amounts = ["0.1"] * 999 + ["123456789.07", "-0.000001"]
    df = create_doubles_df(spark, [*map(float, amounts), None]).repartition(partitions)
    total = float(sum(map(Decimal, amounts)))
    assert values(df, numeric.exact_sum("x"), numeric.exact_mean("x")) == [
        (total, total / len(amounts))
    ]


def test_stddev_is_zero_for_partitioned_constant_and_null_for_single_row(spark):
    df = create_doubles_df(spark, [0.1] * 100).repartition(7)
    assert aggregate(df, spread=numeric.sample_stddev("x")).first().spread == 0
    assert (
        aggregate(df.limit(1), spread=numeric.sample_stddev("x")).first().spread is None
    )


def test_timestamp_in_session_dst_gap_is_not_shifted(spark):
    timestamps = [at("03-12 02:30:00.5"), at("03-12 01:30")]
    df = create_local_dataframe(
        spark, [timestamps], {"t": "timestamp_ntz", "u": "timestamp_ntz"}
    )
    assert values(df, temporal.day("t"), temporal.hour("t"), temporal.weekday("t")) == [
        (date(2023, 3, 12), 2, 1)
    ]
    assert values(
        df,
        temporal.month_start("t"),
        temporal.start_of_day("t"),
        temporal.hour_start("t"),
    ) == [(date(2023, 3, 1), datetime(2023, 3, 12), datetime(2023, 3, 12, 2))]
    assert values(
        df, temporal.seconds_between("u", "t"), temporal.seconds_between("t", "u")
    ) == [(3600, -3601)]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"trip_seconds": 7, "trip_miles": 1.0, "tips": 2.0}, (514.29, 20.0, 10.0)),
        ({"trip_seconds": 0, "tips": None}, (None, None, 5.0)),
        ({"trip_miles": 0.0, "fare": 0.0}, (None, 0.0, None)),
        ({"fare": None}, (12.0, 0.0, None)),
    ],
)
def test_speed_tip_percentage_and_fare_per_mile(spark, changes, expected):
    assert values(make_df(spark, [trip("a", **changes)]), *RATIOS.values()) == [
        expected
    ]


def test_trip_is_valid_iff_it_has_no_violations(spark):
    trips = [
        trip("a"),
        trip("b", None),
        *(trip("c", fare=fare) for fare in (None, math.nan, 0.0, -1.0)),
    ]
    actual = values(
        make_df(spark, trips),
        f"coalesce({IS_VALID}, false)",
        " OR ".join(VIOLATION_PREDICATES.values()),
    )
    assert actual == [(False, True)] * 5 + [(True, False)]

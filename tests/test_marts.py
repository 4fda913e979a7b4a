"""Tests for the cleaned view, the data marts and the reports built on them."""

from datetime import date

import pytest

from farelens.forest.inputs import build_feature_matrix, scorable
from farelens.operators import reports
from farelens.operators.cleaning import clean_trips
from farelens.operators.merge import with_trip_date
from farelens.operators.summary import (
    daily_taxi_sketches,
    hourly_summary,
    trailing_active_taxis,
)
from farelens.operators.zscores import build_feature_mart
from farelens.plans import marts
from farelens.queries.common import read_clean_trips
from farelens.queries.marts import approx_active_taxis
from farelens.queries.marts_sql import EXACT_ACTIVE_TAXIS
from farelens.schema import ZSCORES
from tests.building import make_df, trip, values
from tests.comparing import assert_same_rows, run_sql

TRIPS = [
    trip("a", "01-01 00:15", tips=2.0, trip_total=12.0),
    trip(
        "b",
        "01-01 00:45",
        trip_seconds=1200,
        trip_miles=5.0,
        fare=20.0,
        tips=None,
        trip_total=20.0,
    ),
    trip(
        "c",
        "03-02 23:00",
        taxi_id=None,
        trip_seconds=7,
        trip_miles=1.0,
        fare=30.0,
        trip_total=30.0,
        company=None,
    ),
]


def test_hourly_summary_matches_hand_computed_values(spark):
    assert values(hourly_summary(clean_trips(make_df(spark, TRIPS)))) == [
        (
            date(2023, 1, 1),
            0,
            1,
            1,
            "Cash",
            "A",
            2,
            1,
            30,
            15,
            2,
            20,
            32,
            3.5,
            15,
            13.5,
            4.5,
            10,
            20,
            2,
            5,
        ),
        (
            date(2023, 3, 2),
            23,
            5,
            3,
            "Cash",
            None,
            1,
            0,
            30,
            30,
            0,
            0,
            30,
            1,
            0.12,
            514.29,
            30,
            30,
            30,
            1,
            1,
        ),
    ]


def test_zscores_match_hand_computed_values(spark):
    assert values(build_feature_mart(clean_trips(make_df(spark, TRIPS))), *ZSCORES) == [
        (-1.0, -0.3203, -0.0039, -0.5825, -0.5431),
        (0.0, 1.1209, 1.002, -0.5722, -0.611),
        (1.0, -0.8006, -0.998, 1.1547, 1.154),
    ]


def test_constant_distance_keeps_trips_scorable_and_imputes_zero_zscore(spark):
    features_df = build_feature_mart(
        clean_trips(make_df(spark, [row | {"trip_miles": 0.1} for row in TRIPS]))
    )
    assert values(features_df, "miles_zscore") == [None] * 3
    assert (
        values(build_feature_matrix(scorable(features_df)), "miles_zscore") == [0.0] * 3
    )


def test_clean_view_reflects_appends_and_mart_rebuild_is_idempotent(spark, warehouse):
    raw_table = warehouse.raw_trips()
    marts.publish_clean_view(warehouse, raw_table.name)
    for expected_count, row in enumerate(TRIPS, start=1):
        raw_table.append(
            with_trip_date(make_df(spark, [row, trip("invalid", fare=0.0)]))
        )
        assert warehouse.table(marts.CLEAN_VIEW).read().count() == expected_count

    for _ in range(2):
        reconciliation_df = marts.reconcile_daily_counts(
            marts.build_marts(warehouse, raw_table.name)
        )
        assert values(
            reconciliation_df, "view_rows", "summary_trips", "feature_rows"
        ) == [(1, 1, 1), (2, 2, 2)]


def test_summary_refresh_rewrites_only_affected_partitions(spark, warehouse):
    raw_table = warehouse.raw_trips()
    summary_table = marts.get_or_create_summary_table(warehouse)
    raw_table.append(with_trip_date(make_df(spark, TRIPS)))
    files_before = set(
        summary_table.replace(
            hourly_summary(clean_trips(raw_table.read()))
        ).inputFiles()
    )

    new_trips_df = make_df(
        spark,
        [
            trip("d", "01-01 00:30", taxi_id="other"),
            trip("e", "03-02 09:00", trip_end_timestamp=None),
        ],
    )
    raw_table.append(with_trip_date(new_trips_df))
    marts.refresh_summary_days(
        raw_table, summary_table, marts.get_affected_days(new_trips_df)
    )

    expected_df = hourly_summary(clean_trips(raw_table.read()))
    assert_same_rows(summary_table.read().select(expected_df.columns), expected_df)
    assert files_before & set(summary_table.read().inputFiles()) == {
        file for file in files_before if "2023-03-02" in file
    }


@pytest.mark.parametrize(
    "report",
    [
        reports.trips_by_weekday,
        reports.revenue_by_hour,
        reports.top_companies,
        reports.payment_mix,
    ],
)
def test_report_from_summary_matches_report_from_trips(spark, awkward_dir, report):
    clean_df = read_clean_trips(spark, awkward_dir)
    assert_same_rows(
        report(hourly_summary(clean_df)), report(reports.per_trip_totals(clean_df))
    )


@pytest.mark.parametrize("folder", ["city_dir", "awkward_dir"])
def test_approx_active_taxis_is_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = {
        (row["company"], row["trip_date"]): row
        for row in run_sql(EXACT_ACTIVE_TAXIS, data_dir).to_pylist()
    }
    estimates = approx_active_taxis(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for estimate in estimates:
        expected = exact_counts[estimate.company, estimate.trip_date]
        assert estimate.trips_28d == expected["trips_28d"]
        assert estimate.taxis_28d == pytest.approx(
            expected["taxis_28d"], rel=0.05, abs=2
        )


def test_sketches_handle_high_cardinality_and_null_taxi_ids(spark):
    trips_df = spark.range(400_000).selectExpr(
        "if(id < 10, 'anonymous', 'huge') AS company",
        "DATE '2023-03-01' + int(id DIV 100000) AS trip_date",
        "if(id < 10, NULL, string(id % 150000)) AS taxi_id",
    )
    estimates = values(
        trailing_active_taxis(daily_taxi_sketches(trips_df)), "taxis_28d"
    )
    assert estimates == pytest.approx([0, 100_000, 150_000, 150_000, 150_000], rel=0.05)

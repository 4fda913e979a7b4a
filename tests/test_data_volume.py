"""Tests for shuffle volume and output size. All IDs and keys are synthetic."""

from datetime import date

import pytest

from farelens.frames import aggregate, collect_distinct_dates, project
from farelens.operators import joins, merge
from farelens.operators.cleaning import clean_trips
from farelens.operators.windows import LoadWindow
from farelens.plans import exports, loading, marts
from farelens.queries.common import copy_raw_table
from farelens.schema import KEY_COLUMN, TRIP_SCHEMA
from farelens.sources import abbreviations
from farelens.sources.dataset import Dataset
from farelens.sources.rewrite import overwrite_partitions
from farelens.sources.scratch import materialize
from tests.building import list_data_files, make_df, measure_shuffle_bytes, trip, values

TRIP_COUNT = 20_000
ID_BYTES = 128
MARCH_WINDOW = LoadWindow.opening(date(2023, 3, 1))


@pytest.fixture(autouse=True)
def always_abbreviate(monkeypatch):
    monkeypatch.setattr(abbreviations, "FEWEST_TRIPS", 0)


def generate_fleet_trips(spark, taxis: int = 500):
    """Generate trips over four days in March, with pseudo-randomly assigned taxi IDs as long as those in the city's dataset."""
    base_df = spark.range(0, TRIP_COUNT, 1, 1).crossJoin(
        make_df(spark, [trip(None)]).hint("broadcast")
    )
    column_overrides = {
        "unique_key": "sha1(string(id))",
        "taxi_id": f"sha2(string(pmod(hash(id), {taxis})), 512)",
        "trip_start_timestamp": f"trip_start_timestamp + make_dt_interval(int(id * 4 DIV {TRIP_COUNT}))",
    }
    return materialize(
        project(
            base_df, **{column: column for column in TRIP_SCHEMA} | column_overrides
        )
    )


@pytest.mark.parametrize(("most_listed", "shortened"), [(10, 4), (1, 2)])
def test_abbreviated_ids_round_trip_and_preserve_equality_and_order(
    spark, monkeypatch, most_listed, shortened
):
    monkeypatch.setattr(abbreviations, "MOST_LISTED_TAXIS", most_listed)
    taxi_ids = [
        None,
        "",
        "a" * 7,
        "a" * 8,
        "a" * 9,
        "b" * 20,
        "b" * 20,
        "b" * 7,
        "c" * 9,
        "c" * 10,
        "é" * 9,
        "🚕" * 9,
    ]
    trips_df = make_df(
        spark, [trip(str(i), taxi_id=taxi_id) for i, taxi_id in enumerate(taxi_ids)]
    )
    rank_expr = "dense_rank() OVER (ORDER BY taxi_id)"
    with abbreviations.taxi_abbreviations(trips_df, len(taxi_ids)) as id_mapping:
        abbreviated_df = id_mapping.shorten(trips_df)
        assert abbreviated_df.exceptAll(trips_df).count() == shortened
        assert values(abbreviated_df, "unique_key", rank_expr) == values(
            trips_df, "unique_key", rank_expr
        )
        assert values(id_mapping.restore(abbreviated_df)) == values(trips_df)


def test_raw_table_copy_avoids_shuffling_full_ids(spark, warehouse, tmp_path):
    trips_df = generate_fleet_trips(spark)
    trips_df.write.parquet(f"{tmp_path}/raw_taxi_trips.parquet")
    assert (
        measure_shuffle_bytes(
            spark, lambda: copy_raw_table(Dataset(spark, str(tmp_path)), warehouse)
        )
        < TRIP_COUNT * ID_BYTES
    )
    assert values(warehouse.raw_trips().read(), *TRIP_SCHEMA) == values(trips_df)


def test_summary_avoids_shuffling_full_ids_and_per_taxi_sums(spark, warehouse):
    trips_df = generate_fleet_trips(spark)
    randomised_df = project(
        trips_df,
        "* EXCEPT (fare, company)",
        fare="1 + rand(1) * 50",
        company="string(int(rand(2) * 20))",
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: marts.build_summary(warehouse, clean_trips(randomised_df))
        )
        < TRIP_COUNT * 40
    )
    expected = (
        randomised_df.selectExpr("date(trip_start_timestamp)", "company", "taxi_id")
        .distinct()
        .count()
    )
    summary_df = warehouse.table(marts.SUMMARY_TABLE).read()
    assert values(summary_df, "sum(total_trips)", "sum(unique_taxis)") == [
        (TRIP_COUNT, expected)
    ]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_high_cardinality_taxi_ids_are_stored_compactly(spark, warehouse, write):
    table = warehouse.table("trips")
    getattr(table, write)(generate_fleet_trips(spark, taxis=TRIP_COUNT // 2))
    assert (
        sum(file.stat().st_size for file in list_data_files(table.location))
        < TRIP_COUNT * ID_BYTES / 2
    )


def test_overwritten_partitions_are_stored_compactly(spark, warehouse):
    target_table = warehouse.raw_trips()
    trips_df = merge.with_trip_date(generate_fleet_trips(spark))
    overwrite_partitions(target_table, collect_distinct_dates(trips_df), trips_df)
    assert target_table.read().count() == TRIP_COUNT
    assert (
        sum(file.stat().st_size for file in list_data_files(target_table.location))
        < TRIP_COUNT * 40
    )


def test_large_anti_join_avoids_shuffling_unmatched_trips(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 2)
    monkeypatch.setattr(joins, "FILTER_WORDS", 256)
    trips_df = generate_fleet_trips(spark)
    unmatched_rows = []
    excluded_df = trips_df.filter(f"{KEY_COLUMN} LIKE '0%'")
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: unmatched_rows.extend(
                values(joins.anti_join(trips_df, excluded_df, KEY_COLUMN))
            ),
        )
        < TRIP_COUNT * 30
    )
    assert unmatched_rows == values(trips_df.filter(f"{KEY_COLUMN} NOT LIKE '0%'"))


def test_loading_exports_avoids_shuffling_full_ids(spark, warehouse, tmp_path):
    trips_df = generate_fleet_trips(spark)
    target_table = warehouse.raw_trips()
    progress_table = warehouse.table("progress")
    exports.export_windows(trips_df, [MARCH_WINDOW], str(tmp_path))
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: exports.load_exports(
            str(tmp_path), [MARCH_WINDOW], target_table, progress_table
        ),
    )
    assert shuffle_bytes < 2 * TRIP_COUNT * ID_BYTES
    assert values(target_table.read(), *TRIP_SCHEMA) == values(trips_df)


def test_prefilters_history_when_batch_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 10)
    candidate_ids = values(
        joins.prefilter_by_keys(spark.range(5000), spark.range(100), "id", 100)
    )
    assert candidate_ids[:100] == list(range(100)) and len(candidate_ids) < 110


def test_backfill_avoids_shuffling_full_ids_and_keeps_min_taxi_id_per_key(
    spark, warehouse
):
    trips_df = generate_fleet_trips(spark)
    target_table = warehouse.raw_trips()
    duplicates_df = project(
        trips_df.filter(f"{KEY_COLUMN} LIKE '0%'"),
        "* EXCEPT (taxi_id)",
        taxi_id="reverse(taxi_id)",
    )
    source_df = trips_df.unionByName(duplicates_df)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: loading.backfill(
            source_df, MARCH_WINDOW.start, MARCH_WINDOW.start, target_table
        ),
    )
    assert shuffle_bytes < 2 * TRIP_COUNT * ID_BYTES
    assert values(target_table.read(), KEY_COLUMN, "taxi_id") == values(
        aggregate(source_df, KEY_COLUMN, taxi_id="min(taxi_id)")
    )

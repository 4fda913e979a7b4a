"""Build the cleaned view, the hourly summary and the feature mart from the raw table."""

from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelens.concurrency import run_concurrently
from farelens.frames import aggregate, collect_distinct_dates, project, union_all
from farelens.functions import temporal
from farelens.functions.numeric import exact_sum
from farelens.functions.trip import IS_VALID
from farelens.operators.cleaning import clean_trips, clean_trips_query
from farelens.operators.summary import SUMMARY_SCHEMA, hourly_summary
from farelens.operators.zscores import build_feature_mart
from farelens.schema import START_COLUMN
from farelens.sources.abbreviations import taxi_abbreviations
from farelens.sources.warehouse import Table, Warehouse

CLEAN_VIEW = "clean_trips"
SUMMARY_TABLE = "trips_summary"
FEATURE_TABLE = "anomaly_features"


class Marts(NamedTuple):
    """DataFrames that read from the published view and mart tables."""

    clean: DataFrame
    summary: DataFrame
    features: DataFrame


def publish_clean_view(warehouse: Warehouse, raw_table_name: str) -> DataFrame:
    """Publish the cleaned trips as a view that always reflects the current contents of the raw table."""
    return warehouse.publish_view(CLEAN_VIEW, clean_trips_query(raw_table_name))


def build_summary(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Fully rebuild the hourly summary table."""
    with taxi_abbreviations(clean, clean.count()) as abbreviations:
        return warehouse.table(SUMMARY_TABLE).replace(
            hourly_summary(abbreviations.shorten(clean))
        )


def build_features(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Fully rebuild the feature mart, since each load changes the baselines and therefore every z-score."""
    return warehouse.table(FEATURE_TABLE).replace(build_feature_mart(clean))


def build_marts(warehouse: Warehouse, raw_table_name: str) -> Marts:
    """Publish the cleaned view over the raw table, then build both marts from it concurrently."""
    clean = publish_clean_view(warehouse, raw_table_name)
    build_tasks = (
        partial(build_fn, warehouse, clean)
        for build_fn in (build_summary, build_features)
    )
    return Marts(clean, *run_concurrently(warehouse.spark, build_tasks))


def reconcile_daily_counts(marts: Marts) -> DataFrame:
    """Return daily reconciliation metrics for the view and each mart. Trip counts match after a correct build."""
    layers = union_all(
        [
            project(marts.clean, "trip_date", in_view="true"),
            project(marts.summary, "trip_date", "total_trips", "total_fare"),
            project(marts.features, "trip_date", "fare_zscore", in_features="true"),
        ]
    )
    return aggregate(
        layers,
        "trip_date",
        view_rows="count(in_view)",
        summary_rows="count(total_trips)",
        summary_trips="sum(total_trips)",
        summary_fare=exact_sum("total_fare"),
        feature_rows="count(in_features)",
        max_fare_zscore="max(fare_zscore)",
    )


def get_or_create_summary_table(
    warehouse: Warehouse, name: str = f"{SUMMARY_TABLE}_by_day"
) -> Table:
    """Return the day-partitioned hourly summary table used for incremental refreshes, creating it if missing."""
    return warehouse.table(name, partition_by="trip_date").create(SUMMARY_SCHEMA)


def get_affected_days(new_trips: DataFrame) -> set[date]:
    """Return the dates of the summary partitions affected by the new trips."""
    return collect_distinct_dates(
        new_trips.filter(IS_VALID), temporal.day(START_COLUMN)
    )


def refresh_summary_days(
    raw_table: Table, summary_table: Table, days: Collection[date]
) -> None:
    """Recompute the given days from their raw partitions, since means and taxi counts cannot be updated incrementally."""
    if days:
        trips = raw_table.read().filter(
            temporal.date_partition_filter("trip_date", days)
        )
        summary_table.replace_partitions(hourly_summary(clean_trips(trips)))

"""Queries that build the cleaned trips view, data marts and business reports."""

from pyspark.sql import DataFrame, SparkSession

from farelens.frames import project
from farelens.functions.temporal import date_partition_filter
from farelens.operators import reports, summary
from farelens.operators.windows import LoadWindow
from farelens.plans import loading, marts
from farelens.queries.common import (
    NEXT_MONTH,
    copy_raw_table,
    read_repartitioned_clean_trips,
    read_clean_trips,
)
from farelens.sources.dataset import Dataset
from farelens.sources.warehouse import Warehouse


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of valid trips, with date parts, speed, tip percentage and fare per mile."""
    return marts.publish_clean_view(
        Warehouse.temporary(spark), Dataset(spark, data_dir).stored_trips_name()
    )


def trips_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary mart with one row per date, hour, payment type and company."""
    return marts.build_summary(
        Warehouse.temporary(spark), read_clean_trips(spark, data_dir)
    )


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature mart with five z-scores per valid trip, computed against the full history."""
    return marts.build_features(
        Warehouse.temporary(spark), read_repartitioned_clean_trips(spark, data_dir)
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned view and both marts in one run, then reconcile their daily counts."""
    built_marts = marts.build_marts(
        Warehouse.temporary(spark), Dataset(spark, data_dir).stored_trips_name()
    )
    return marts.reconcile_daily_counts(built_marts)


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load March and return the summary, with only the affected date partitions rewritten and flagged ``refreshed``."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_table = copy_raw_table(data, warehouse)
    summary_table = marts.get_or_create_summary_table(warehouse)
    summary_table.replace(summary.hourly_summary(read_clean_trips(spark, data_dir)))

    loading.load_windows(
        data.source_trips(), [LoadWindow.opening(NEXT_MONTH)], raw_table
    )
    inserted_df = raw_table.read().filter(
        f"window_start = DATE '{NEXT_MONTH}' AND trip_date >= DATE '{NEXT_MONTH}'"
    )
    affected_days = marts.get_affected_days(inserted_df)
    marts.refresh_summary_days(raw_table, summary_table, affected_days)
    return project(
        summary_table.read(),
        *summary.SUMMARY_SCHEMA,
        refreshed=date_partition_filter("trip_date", affected_days),
    )


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips per day of the week."""
    return reports.trips_by_weekday(_load_trip_totals(spark, data_dir))


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and revenue per hour of the day."""
    return reports.revenue_by_hour(_load_trip_totals(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by trip count."""
    return reports.top_companies(_load_trip_totals(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of trips per payment type."""
    return reports.payment_mix(_load_trip_totals(spark, data_dir))


def company_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, exact distinct taxi counts and revenue per company and month, with subtotals."""
    return summary.company_month_totals(read_clean_trips(spark, data_dir))


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's active taxi count over the trailing 28 days from stored daily sketches."""
    sketches_df = summary.daily_taxi_sketches(read_clean_trips(spark, data_dir))
    return summary.trailing_active_taxis(
        Warehouse.temporary(spark).table("daily_taxi_sketches").replace(sketches_df)
    )


def _load_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.per_trip_totals(read_clean_trips(spark, data_dir))

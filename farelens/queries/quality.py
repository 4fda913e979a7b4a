"""Data quality gates, tests and audits for the source, the batch files and the raw table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import audit, cleaning, quality
from farelens.operators.batch_files import parse_lines
from farelens.operators.summary import SUMMARY_KEY, hourly_summary
from farelens.operators.windows import monthly_windows
from farelens.queries.common import (
    FIRST_MONTH,
    LOADED_PERIOD,
    SCHEDULED_WINDOWS,
    read_clean_trips,
)
from farelens.schema import END, KEY_COLUMN, START_COLUMN
from farelens.sources.dataset import Dataset

# Raw table freshness is evaluated as of the morning after its last load window.
CHECKED_AT = datetime(2023, 3, 4, 6)


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts and the validation status for each batch file."""
    return quality.validate_files(parse_lines(Dataset(spark, data_dir).batch_lines()))


def window_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts and the validation status for each load window in the year, including empty ones."""
    load_windows = monthly_windows(FIRST_MONTH, FIRST_MONTH.replace(month=12))
    return quality.validate_windows(
        Dataset(spark, data_dir).source_trips(), load_windows
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in each scheduled batch, after deduplication."""
    return quality.profile_nulls(
        Dataset(spark, data_dir).source_trips(), SCHEDULED_WINDOWS
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys in the raw table."""
    return quality.find_unique_violations(
        Dataset(spark, data_dir).stored_trips(), KEY_COLUMN
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records with a null identifier or timestamp, returning one row per null column."""
    return quality.find_not_null_violations(
        Dataset(spark, data_dir).stored_trips(),
        [KEY_COLUMN, "taxi_id", START_COLUMN, END],
    )


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unique and not-null tests on the key of each layer, from the source to the summary."""
    data = Dataset(spark, data_dir)
    raw_df = data.stored_trips()
    clean_df = cleaning.clean_trips(raw_df)
    return quality.key_tests(
        {
            "taxi_trips": (data.source_trips(), [KEY_COLUMN]),
            "raw_taxi_trips": (raw_df, [KEY_COLUMN]),
            "clean_trips": (clean_df, [KEY_COLUMN]),
            "trips_summary": (hourly_summary(clean_df), SUMMARY_KEY),
        }
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the latest trip in the raw table, overall and per company."""
    return quality.evaluate_freshness(
        Dataset(spark, data_dir).stored_trips(), CHECKED_AT
    )


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source trips that cleaning would drop, with their rejection reasons."""
    return cleaning.get_rejected_trips(Dataset(spark, data_dir).source_trips())


def contradictory_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per company that reach the marts despite inconsistent timestamps or amounts."""
    return quality.count_inconsistencies(read_clean_trips(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source keys with conflicting duplicate records and list the columns that differ."""
    return audit.find_conflicting_duplicates(Dataset(spark, data_dir).source_trips())


def reconcile_source_and_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips in the loaded period that are missing from the raw table or were later changed or deleted upstream."""
    data = Dataset(spark, data_dir)
    return audit.reconcile(data.source_trips(), data.stored_trips(), LOADED_PERIOD)


def publishing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from trip end to feed publication for each company."""
    return audit.publishing_delays(Dataset(spark, data_dir).feed())


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trip counts and revenue with and without the feed's corrections applied."""
    return audit.correction_impact(Dataset(spark, data_dir).feed())


def disputed_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with a disputed payment from the source, the raw table and the feed."""
    data = Dataset(spark, data_dir)
    tables = {
        "taxi_trips": data.source_trips(),
        "raw_taxi_trips": data.stored_trips(),
        "trip_feed": data.feed(),
    }
    return audit.find_matching_records(tables, "payment_type", "Dispute")

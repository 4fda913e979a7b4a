"""Queries that load source trips and batch files. Each load writes to its own copy of the raw table."""

import logging
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelens.frames import aggregate, project, union_all
from farelens.functions.numeric import exact_sum
from farelens.operators import batch_files, dedup, merge
from farelens.operators.joins import split_by_keys
from farelens.operators.windows import LoadWindow, extract_window
from farelens.plans import exports, loading
from farelens.plans.file_loading import load_files
from farelens.plans.repair import repair
from farelens.queries.common import (
    FIRST_MONTH,
    LAST_MONTH,
    LOADED_PERIOD,
    NEXT_MONTH,
    SCHEDULED_WINDOWS,
    copy_raw_table,
)
from farelens.schema import KEY_COLUMN, TRIP_SCHEMA
from farelens.sources import csv, scratch
from farelens.sources.dataset import Dataset
from farelens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAST_DAY = date(2023, 6, 30)


def monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load March and return the raw table. A batch that fails validation is logged and leaves the table unchanged."""
    data = Dataset(spark, data_dir)
    target = copy_raw_table(data)
    with suppress(loading.GateError):
        loading.load_window(data.source_trips(), NEXT_MONTH, target)
    return project(target.read(), *TRIP_SCHEMA, "trip_date")


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all scheduled windows into an empty raw table. Where windows overlap, the earliest takes precedence."""
    target = Warehouse.temporary(spark).raw_trips()
    loading.backfill(
        Dataset(spark, data_dir).source_trips(), FIRST_MONTH, LAST_MONTH, target
    )
    return project(target.read(), *TRIP_SCHEMA, "trip_date")


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a backfill, then return daily raw table totals. Each window must be applied exactly once."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    source_df = data.source_trips()
    target = copy_raw_table(data, warehouse)
    journal = warehouse.table("load_journal")

    def interrupt_after_march_write(window: LoadWindow) -> None:
        if window.start >= NEXT_MONTH:
            raise InterruptedError

    # The first run fails after writing March but before recording it in the journal.
    with suppress(InterruptedError):
        loading.resume_backfill(
            source_df,
            SCHEDULED_WINDOWS,
            target,
            journal,
            on_written=interrupt_after_march_write,
        )
    # The second run resumes from persisted state alone and completes the backfill. The third is a no-op.
    loading.resume_backfill(source_df, SCHEDULED_WINDOWS, target, journal)
    loading.resume_backfill(source_df, SCHEDULED_WINDOWS, target, journal)
    return aggregate(
        target.read(),
        "trip_date",
        trips="count(*)",
        distinct_keys=f"count(DISTINCT {KEY_COLUMN})",
        null_key_trips=f"count_if({KEY_COLUMN} IS NULL)",
        total_fare=exact_sum("fare"),
    )


def daily_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only days with late, missing or new trips, and report the outcome for each day from January to June."""
    data = Dataset(spark, data_dir)
    return loading.backfill_incomplete_days(
        data.source_trips(), FIRST_MONTH, LAST_DAY, copy_raw_table(data)
    )


def catchup_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scheduled window as multiple CSV files, load them into the raw table and return inserted trips."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    target = copy_raw_table(data, warehouse)
    export_dir = f"{warehouse.location}/exports"
    exports.export_windows(data.source_trips(), SCHEDULED_WINDOWS, export_dir)
    exports.load_exports(
        export_dir, SCHEDULED_WINDOWS, target, warehouse.table("export_progress")
    )
    return project(
        target.read().filter("window_start IS NOT NULL"),
        "window_start",
        *TRIP_SCHEMA,
        "trip_date",
    )


def repair_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after syncing its loaded period with the source. Upserted rows include their ``finding``."""
    data = Dataset(spark, data_dir)
    target = copy_raw_table(data)
    upsert_findings_df = repair(data.source_trips(), LOADED_PERIOD, target).filter(
        "finding <> 'withdrawn'"
    )
    repaired_df = project(target.read(), *TRIP_SCHEMA, "trip_date")
    candidates_df, unmatched_df = split_by_keys(
        repaired_df, upsert_findings_df, KEY_COLUMN
    )
    return union_all(
        [unmatched_df, candidates_df.join(upsert_findings_df, KEY_COLUMN, "left")]
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the scheduled loads and return extracted, staged and inserted row counts per window."""
    data = Dataset(spark, data_dir)
    return merge.simulate_load(
        data.source_trips(), data.stored_trips(), SCHEDULED_WINDOWS
    )


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all source trips by trip key."""
    return dedup.deduplicate_trips(Dataset(spark, data_dir).source_trips())


def extract_batch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the June batch to CSV and read it back."""
    batch_df = extract_window(
        Dataset(spark, data_dir).source_trips(), LoadWindow.opening(LAST_MONTH)
    )
    export_path = csv.export_batch(batch_df, scratch.new_temp_path(spark))
    log.info("Exported %d rows to %s", batch_df.count(), export_path)
    return csv.read_csv(spark, export_path)


def load_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid batch files into the raw table and return the inserted trips with their batch ID and line number."""
    data = Dataset(spark, data_dir)
    target = copy_raw_table(data)
    load_files(data.batch_lines(), target)
    return project(
        target.read().filter("batch_id IS NOT NULL"),
        "batch_id",
        "line_no",
        *TRIP_SCHEMA,
        "trip_date",
    )


def parse_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all batch files and stage the well-formed lines as typed trip records."""
    trips_df = batch_files.select_well_formed_trips(
        batch_files.parse_lines(Dataset(spark, data_dir).batch_lines())
    )
    return Warehouse.temporary(spark).table("staged_batch_trips").replace(trips_df)


def quarantine_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines from all batch files to a quarantine table with their rejection reasons."""
    malformed_df = batch_files.malformed_lines(
        batch_files.parse_lines(Dataset(spark, data_dir).batch_lines())
    )
    return Warehouse.temporary(spark).table("quarantined_lines").replace(malformed_df)


def infer_batch_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each batch file and compare them with the declared schema."""
    return batch_files.infer_types(Dataset(spark, data_dir).batch_lines())

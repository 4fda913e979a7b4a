"""Load source trips into the raw table for a single window, multiple windows, or incomplete days."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from farelens.frames import (
    aggregate,
    collect_distinct_dates,
    create_local_dataframe,
    project,
)
from farelens.functions.temporal import date_partition_filter
from farelens.operators import merge, quality
from farelens.operators.cleaning import conform_to_schema
from farelens.operators.dedup import deduplicate_trips
from farelens.operators.windows import (
    LoadWindow,
    daily_windows,
    extract_window,
    extract_windows,
    monthly_windows,
)
from farelens.schema import KEY_COLUMN, TRIP_SCHEMA
from farelens.sources import scratch
from farelens.sources.abbreviations import taxi_abbreviations
from farelens.sources.key_index import read_candidate_partitions
from farelens.sources.rewrite import read_for_update
from farelens.sources.warehouse import RawTable, Table

log = logging.getLogger(__name__)

JOURNAL_SCHEMA = {
    "window_start": "date",
    "window_end": "date",
    "extracted_rows": "bigint",
}

_DAILY_AUDIT_SCHEMA = {
    "trip_date": "date",
    "rows_before": "bigint",
    "batch_rows": "bigint",
    "inserted_rows": "bigint",
    "rows_after": "bigint",
    "outcome": "string",
}


class GateError(ValueError):
    """Raised when data fails quality checks. No rows from a failed batch are loaded."""


@dataclass(frozen=True)
class ValidationResult:
    """Validation result for one window's batch. The batch can be loaded if ``problems`` is empty."""

    window: LoadWindow
    extracted_rows: int
    problems: tuple[str, ...]


@dataclass(frozen=True)
class LoadReport:
    """Row counts at each stage of a load, and null counts per column after deduplication."""

    extracted_rows: int
    deduplicated_rows: int
    staged_rows: int
    target_rows: int
    nulls: Mapping[str, int]


def load_window(source: DataFrame, first_day: date, target: RawTable) -> LoadReport:
    """Extract, validate and deduplicate the 31-day window starting at ``first_day``, then insert the new trips.

    The batch is staged first so that the source is read once and validation and loading see the same rows.
    """
    window = LoadWindow.opening(first_day)
    with scratch.staged(conform_to_schema(extract_window(source, window))) as batch:
        result = _validate_window(
            window, quality.compute_quality_gate_counts(batch).first()
        )
        if result.problems:
            raise GateError(
                f"The batch of {first_day} failed: {', '.join(result.problems)}"
            )
        with _staging_table(deduplicate_trips(batch), target) as staged_trips:
            null_counts = quality.count_nulls(staged_trips).first().asDict()
            staged_rows = null_counts.pop("batch_rows")
            if duplicate_rows := result.extracted_rows - staged_rows:
                log.warning(
                    "Window %s: %d rows repeat a key, %d are left",
                    first_day,
                    duplicate_rows,
                    staged_rows,
                )
            incoming_trips = project(
                staged_trips, "*", window_start=f"DATE '{first_day}'"
            )
            existing_trips = read_candidate_partitions(
                target,
                staged_trips.dropna(subset=KEY_COLUMN),
                merge.identity(),
                staged_rows,
            )
            target.append_from(
                incoming_trips,
                merge.exclude_stored_trips(incoming_trips, existing_trips, staged_rows),
            )
    report = LoadReport(
        result.extracted_rows,
        staged_rows,
        staged_rows,
        target.read().count(),
        null_counts,
    )
    log.info("Window %s: %s", first_day, report)
    return report


def load_windows(
    source: DataFrame,
    windows: Sequence[LoadWindow],
    target: RawTable,
    exactly_once: bool = False,
) -> list[ValidationResult]:
    """Load multiple windows in a single merge, equivalent to loading them sequentially in date order.

    Windows that fail validation are reported and skipped; the rest are still loaded.
    """
    with stage_batches(source, windows) as batches:
        validation_results = _validate_windows(batches, windows)
        if passed_results := [
            result for result in validation_results if not result.problems
        ]:
            _merge_batches(batches, passed_results, target, exactly_once)
    return validation_results


def backfill(
    source: DataFrame, first_month: date, last_month: date, target: RawTable
) -> list[ValidationResult]:
    """Load a 31-day window for each month in the range and log the target's row count per window.

    The backfill is idempotent: rerunning it on the same source inserts nothing, even for trips with a null key.
    """
    windows = monthly_windows(first_month, last_month)
    validation_results = load_windows(source, windows, target, exactly_once=True)
    counts_by_window = _count_stored_rows(target, windows, per="window_start")
    for window in windows:
        log.info(
            "Window %s: %d rows in %s",
            window.start,
            counts_by_window[window.start],
            target.name,
        )
    return validation_results


def resume_backfill(
    source: DataFrame,
    windows: Sequence[LoadWindow],
    target: RawTable,
    journal: Table,
    on_written: Callable[[LoadWindow], None] | None = None,
) -> list[ValidationResult]:
    """Load the windows missing from the journal in date order, recording each one before starting the next.

    ``on_written`` is called after a window is written and before it is journaled. If the run stops there, the next run
    reloads the window without creating duplicates, even for trips with a null key. Failed windows are not journaled.
    """
    completed_windows = {
        LoadWindow(row.window_start, row.window_end)
        for row in journal.create(JOURNAL_SCHEMA).read().collect()
    }
    pending_windows = sorted(set(windows) - completed_windows)
    log.info(
        "%d of %d windows are still to be loaded", len(pending_windows), len(windows)
    )
    if not pending_windows:
        return []
    with stage_batches(source, pending_windows) as batches:
        validation_results = _validate_windows(batches, pending_windows)
        for result in (result for result in validation_results if not result.problems):
            _merge_batches(batches, [result], target, exactly_once=True)
            if on_written:
                on_written(result.window)
            journal.append(
                create_local_dataframe(
                    journal.spark,
                    [(*result.window, result.extracted_rows)],
                    JOURNAL_SCHEMA,
                ).coalesce(1)
            )
    return validation_results


def stage_batches(
    source: DataFrame, windows: Sequence[LoadWindow]
) -> AbstractContextManager[DataFrame]:
    """Stage all window batches from a single source read so that validation and loading see the same rows."""
    return scratch.staged(extract_windows(source, windows), partition_by="window_start")


def insert_new_trips(
    target: RawTable,
    batch: DataFrame,
    existing_trips: DataFrame,
    channel: merge.IngestChannel,
    batch_rows: int,
    exactly_once: bool,
) -> None:
    """Append the result of ``merge.find_new_trips`` for a materialized batch to the target.

    Taxi IDs stay abbreviated during the shuffles by key and day.
    """
    with taxi_abbreviations(batch, batch_rows) as abbreviations:
        new_trips = merge.find_new_trips(
            abbreviations.shorten(batch),
            existing_trips,
            channel,
            batch_rows,
            exactly_once,
        )
        target.append_from(batch, new_trips, abbreviations)


def backfill_incomplete_days(
    source: DataFrame, first_day: date, last_day: date, target: RawTable
) -> DataFrame:
    """Load the days with source trip keys missing from the target, and return an audit row for every day in the range.

    Trips with a null key are inserted only on days that also have missing keys, which keeps reruns idempotent.
    """
    windows = daily_windows(first_day, last_day)
    validation_results = quality.validate_windows(source, windows).collect()
    existing_trips = read_for_update(target)
    counts_before = _count_stored_rows(target, windows, per="trip_date")

    extracted_rows = sum(result.extracted_rows for result in validation_results)
    new_trips = merge.find_new_trips(
        extract_windows(source, windows),
        existing_trips,
        merge.WINDOW_CHANNEL,
        extracted_rows,
    )
    with scratch.staged(new_trips) as candidate_trips:
        if incomplete_days := collect_distinct_dates(
            candidate_trips.filter(f"{KEY_COLUMN} IS NOT NULL")
        ):
            target.append(
                candidate_trips.filter(
                    date_partition_filter("trip_date", incomplete_days)
                )
            )

    counts_after = _count_stored_rows(target, windows, per="trip_date")
    audit_records = []
    for result in validation_results:
        day = result.window_start
        batch_rows = result.extracted_rows - result.duplicate_rows
        outcome = (
            "loaded" if day in incomplete_days else "current" if batch_rows else "empty"
        )
        audit_records.append(
            (
                day,
                counts_before[day],
                batch_rows,
                counts_after[day] - counts_before[day],
                counts_after[day],
                outcome,
            )
        )
    return create_local_dataframe(target.spark, audit_records, _DAILY_AUDIT_SCHEMA)


def _validate_windows(
    batches: DataFrame, windows: Sequence[LoadWindow]
) -> list[ValidationResult]:
    counts_by_window = {
        row.window_start: row
        for row in quality.compute_quality_gate_counts(
            batches, "window_start"
        ).collect()
    }
    return [
        _validate_window(window, counts_by_window.get(window.start))
        for window in windows
    ]


def _merge_batches(
    batches: DataFrame,
    passed_results: Sequence[ValidationResult],
    target: RawTable,
    exactly_once: bool,
) -> None:
    valid_batches = batches.filter(
        date_partition_filter(
            "window_start", (result.window.start for result in passed_results)
        )
    )
    batch_rows = sum(result.extracted_rows for result in passed_results)
    existing_trips = read_candidate_partitions(
        target, valid_batches, merge.identity(merge.WINDOW_CHANNEL), batch_rows
    )
    insert_new_trips(
        target,
        valid_batches,
        existing_trips,
        merge.WINDOW_CHANNEL,
        batch_rows,
        exactly_once,
    )


def _validate_window(window: LoadWindow, counts: Row | None) -> ValidationResult:
    if counts is None or counts.batch_rows == 0:
        result = ValidationResult(window, 0, ("empty",))
    else:
        result = ValidationResult(
            window,
            counts.batch_rows,
            tuple(check for check in quality.QUALITY_GATE_PREDICATES if counts[check]),
        )
    log.info("Window %s: %d rows extracted", window.start, result.extracted_rows)
    if result.problems:
        log.error(
            "Window %s is not loaded: %s", window.start, ", ".join(result.problems)
        )
    return result


def _count_stored_rows(
    table: Table, windows: Sequence[LoadWindow], per: str
) -> Counter[date]:
    """Count the table's rows in the date range spanned by the windows, grouped by the date column ``per``."""
    date_range = LoadWindow.spanning(windows)
    trips = table.read().filter(
        f"trip_date >= DATE '{date_range.start}' AND trip_date < DATE '{date_range.end}'"
    )
    return Counter(dict(aggregate(trips, per, trips="count(*)").collect()))


@contextmanager
def _staging_table(batch: DataFrame, target: Table) -> Iterator[DataFrame]:
    """Write the batch to a temporary staging table for the target, replacing any left in the catalog by a crashed load."""
    with scratch.temporary_folder(target.spark) as staging_dir:
        staging_table = Table(target.spark, f"{target.name}_staging", staging_dir)
        staging_table.drop()
        try:
            staging_table.create(TRIP_SCHEMA).append(batch)
            yield staging_table.read()
        finally:
            staging_table.drop()

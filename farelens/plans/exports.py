"""Two-step ingestion via CSV: one job exports load windows from the source, and another loads those exports."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from farelens.concurrency import run_concurrently
from farelens.frames import aggregate, create_local_dataframe, project
from farelens.operators import merge, quality
from farelens.operators.cleaning import conform_to_schema
from farelens.operators.windows import LoadWindow, window_predicate
from farelens.plans.loading import insert_new_trips, stage_batches
from farelens.schema import KEY_COLUMN, TRIP_SCHEMA
from farelens.sources import csv, paths, scratch
from farelens.sources.key_index import read_candidate_partitions
from farelens.sources.warehouse import RawTable, Table

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

PROGRESS_SCHEMA = {
    "window_start": "date",
    "window_end": "date",
    "outcome": "string",
    "reason": "string",
    "batch_rows": "bigint",
    "duplicate_rows": "bigint",
    "inserted_rows": "bigint",
}


def export_windows(
    source: DataFrame, windows: Sequence[LoadWindow], folder: str, fewest_files: int = 3
) -> None:
    """Write each window's batch to a subfolder named after its start date, reading the source only once.

    Quoted fields may contain newlines, so the files are not splittable. Each batch is therefore written as files of
    bounded size, and as at least ``fewest_files`` files if it has that many rows.
    """
    with stage_batches(source, windows) as batches:
        row_counts = dict(aggregate(batches, "window_start", size="count(*)").collect())

        def export_window(window: LoadWindow) -> None:
            batch = batches.filter(f"window_start = DATE '{window.start}'").select(
                *TRIP_SCHEMA
            )
            rows_per_file = min(
                max(row_counts.get(window.start, 0) // fewest_files, 1), ROWS_PER_FILE
            )
            csv.export_batch(batch, f"{folder}/{window.start}", rows_per_file)

        run_concurrently(
            source.sparkSession, (partial(export_window, window) for window in windows)
        )


def load_exports(
    folder: str, windows: Sequence[LoadWindow], target: RawTable, progress: Table
) -> list[LoadWindow]:
    """Validate and merge each window's export in date order, and return the rejected windows.

    Each outcome is appended to ``progress`` before the next window starts. Reruns are idempotent: a window recorded as
    loaded is skipped, and one that was written but not recorded before a crash inserts no duplicates.
    """
    loaded = (
        progress.create(PROGRESS_SCHEMA).read().filter("outcome = 'loaded'").collect()
    )
    rejected = []
    for window in sorted(
        set(windows) - {LoadWindow(row.window_start, row.window_end) for row in loaded}
    ):
        reason, *counts = _load_export(
            csv.batch_folder(f"{folder}/{window.start}"), window, target
        )
        if reason:
            log.error("The export of %s is not loaded: %s", window.start, reason)
            rejected.append(window)
        entry = (*window, "rejected" if reason else "loaded", reason, *counts)
        progress.append(
            create_local_dataframe(target.spark, [entry], PROGRESS_SCHEMA).coalesce(1)
        )
    return rejected


def _load_export(
    export_path: str, window: LoadWindow, target: RawTable
) -> tuple[str | None, int, int, int]:
    """Load one export. Return the rejection reason, if any, and the batch's total, duplicate and stored row counts."""
    if not paths.exists(target.spark.sparkContext, export_path):
        return "missing", 0, 0, 0
    with scratch.staged(
        conform_to_schema(
            csv.read_records(target.spark, export_path), csv.CORRUPT_RECORD_COLUMN
        )
    ) as records:
        violations = quality.QUALITY_GATE_PREDICATES | {
            "outside_window": f"NOT ({window_predicate(window)})"
        }
        counts = aggregate(
            records,
            batch_rows="count(*)",
            duplicate_rows=f"count(*) - count(DISTINCT struct({KEY_COLUMN}))",
            empty="count(*) = 0",
            malformed_lines=f"count({csv.CORRUPT_RECORD_COLUMN})",
            **{
                name: f"count_if({csv.CORRUPT_RECORD_COLUMN} IS NULL AND {condition})"
                for name, condition in violations.items()
            },
        ).first()
        if reasons := [
            name for name in ("empty", "malformed_lines", *violations) if counts[name]
        ]:
            return ",".join(reasons), counts.batch_rows, counts.duplicate_rows, 0
        if counts.duplicate_rows:
            log.warning(
                "The export of %s: %d rows repeat a key",
                window.start,
                counts.duplicate_rows,
            )
        start_literal = f"DATE '{window.start}'"
        batch = project(records, *TRIP_SCHEMA, window_start=start_literal)
        existing = read_candidate_partitions(
            target, batch, merge.identity(merge.WINDOW_CHANNEL), counts.batch_rows
        )
        insert_new_trips(
            target,
            batch,
            existing,
            merge.WINDOW_CHANNEL,
            counts.batch_rows,
            exactly_once=True,
        )
    stored_trips = target.read().filter(
        f"trip_date >= {start_literal} AND trip_date < DATE '{window.end}'"
    )
    return (
        None,
        counts.batch_rows,
        counts.duplicate_rows,
        stored_trips.filter(f"window_start = {start_literal}").count(),
    )

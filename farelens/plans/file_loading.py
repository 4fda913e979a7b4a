"""Load CSV batch files into the raw table. A file that fails validation is rejected in full."""

import logging

from pyspark.sql import DataFrame

from farelens.frames import aggregate, collect_distinct_dates, project
from farelens.functions import temporal
from farelens.operators import batch_files, merge, quality
from farelens.operators.joins import join_group_summary, pin
from farelens.plans.loading import insert_new_trips
from farelens.schema import START_COLUMN
from farelens.sources.key_index import read_matching_partitions
from farelens.sources.scratch import staged
from farelens.sources.warehouse import RawTable, Table

log = logging.getLogger(__name__)

_PASSED_PREDICATE = "verdict <> 'fail'"


def load_files(lines: DataFrame, target: RawTable) -> DataFrame:
    """Validate each file and insert new trips from those that pass, keeping the first occurrence in file and line order.

    Returns each file's validation result, including its failure ``reason`` and ``inserted_rows``, and writes the
    results to ``file_grades(target)``. The load is idempotent: reloading the same files inserts nothing.
    """
    with staged(batch_files.parse_lines(lines).drop("line_text")) as parsed_lines:
        validation_results, affected_days = (
            pin(_with_reasons(quality.validate_files(parsed_lines))),
            set(),
        )
        if (
            batch_rows := aggregate(
                validation_results.filter(_PASSED_PREDICATE), lines="sum(data_lines)"
            )
            .first()
            .lines
        ):
            file_summary = project(
                validation_results, "batch_id", "data_lines", "verdict"
            )
            trips_with_verdict = join_group_summary(
                batch_files.select_well_formed_trips(parsed_lines),
                file_summary,
                ["batch_id"],
                weight="data_lines",
            )
            batch = trips_with_verdict.filter(_PASSED_PREDICATE).drop(
                "data_lines", "verdict"
            )
            existing_trips = read_matching_partitions(
                target, batch, merge.identity(merge.BATCH_FILE_CHANNEL), batch_rows
            )
            insert_new_trips(
                target,
                batch,
                existing_trips,
                merge.BATCH_FILE_CHANNEL,
                batch_rows,
                exactly_once=True,
            )
            affected_days = collect_distinct_dates(batch, temporal.day(START_COLUMN))
    validation_results = pin(
        _with_insert_counts(
            validation_results,
            target.read().filter(
                temporal.date_partition_filter("trip_date", affected_days)
            ),
        )
    )
    _log_validation_summary(validation_results, file_grades(target))
    return validation_results


def file_grades(target: Table) -> Table:
    """Return the table holding the latest validation result for every file submitted to the target."""
    return target.beside("file_grades")


def _with_reasons(validation_results: DataFrame) -> DataFrame:
    failed_checks_sql = ", ".join(
        f"if({check} > 0, '{check}', NULL)"
        for check in ("malformed_lines", *quality.QUALITY_GATE_PREDICATES)
    )
    return project(
        validation_results,
        "*",
        reason=f"nullif(concat_ws(',', if(data_lines = 0, 'empty', NULL), {failed_checks_sql}), '')",
    )


def _with_insert_counts(
    validation_results: DataFrame, target_trips: DataFrame
) -> DataFrame:
    """Add ``inserted_rows`` per file, counted from the target so that inserts from earlier attempts are included."""
    insert_counts = aggregate(
        target_trips.filter("batch_id IS NOT NULL"),
        "batch_id",
        inserted_rows="count(*)",
    )
    return validation_results.join(insert_counts, "batch_id", "left").fillna(
        {"inserted_rows": 0}
    )


def _log_validation_summary(validation_results: DataFrame, table: Table) -> None:
    retained_results = (
        table.create(dict(validation_results.dtypes))
        .read()
        .join(validation_results, "batch_id", "left_anti")
    )
    table.replace(validation_results.unionByName(retained_results).hint("rebalance"))
    for result in validation_results.filter("verdict <> 'pass'").toLocalIterator():
        if result.reason:
            log.error("File %d is not loaded: %s", result.batch_id, result.reason)
        else:
            log.warning(
                "File %d: %d lines repeat a key", result.batch_id, result.duplicate_rows
            )
    verdict_counts = dict(
        aggregate(validation_results, "verdict", files="count(*)").collect()
    )
    log.info(
        "Files by verdict: %s. Each one's grade is in %s", verdict_counts, table.name
    )

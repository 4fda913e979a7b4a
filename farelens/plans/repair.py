"""Resync the raw table with the source, including updates and deletes that insert-only loads cannot apply."""

import logging

from pyspark.sql import DataFrame

from farelens.frames import aggregate, collect_distinct_dates, union_all
from farelens.functions.temporal import date_partition_filter
from farelens.functions.trip import IS_LOADABLE
from farelens.operators.audit import reconcile
from farelens.operators.dedup import deduplicate_trips
from farelens.operators.joins import salted_join, split_by_keys, anti_join
from farelens.operators.merge import with_trip_date
from farelens.operators.windows import LoadWindow
from farelens.schema import KEY_COLUMN, TRIP_SCHEMA
from farelens.sources import scratch
from farelens.sources.rewrite import read_for_update, overwrite_partitions
from farelens.sources.warehouse import RawTable, Table

log = logging.getLogger(__name__)


def repair(source: DataFrame, period: LoadWindow, target: RawTable) -> DataFrame:
    """Fix every discrepancy that ``reconcile`` reports for the period, and return the keys with their ``finding``.

    All rows for withdrawn or changed keys are archived in ``removed_rows(target)`` and then deleted. For each missing
    or changed key, the source row that sorts first is inserted. Only day partitions with deletes or inserts are
    rewritten. A second run finds no discrepancies.
    """
    existing_trips = read_for_update(target)
    findings = scratch.materialize(
        reconcile(source, existing_trips, period).select(
            KEY_COLUMN, "finding", "source_rows", "raw_rows"
        )
    )
    with scratch.scope(target.spark):
        deletes = scratch.materialize(
            _join_findings(existing_trips, findings, "raw_rows")
        )
        source_versions = _join_findings(
            source.filter(IS_LOADABLE).select(*TRIP_SCHEMA), findings, "source_rows"
        )
        inserts = scratch.materialize(
            with_trip_date(deduplicate_trips(source_versions))
        )
        if affected_days := collect_distinct_dates(union_all([deletes, inserts])):
            removed_rows(target).append(deletes)
            target.announce(inserts)
            unchanged_trips = anti_join(
                existing_trips.filter(
                    date_partition_filter("trip_date", affected_days)
                ),
                findings,
                KEY_COLUMN,
            )
            overwrite_partitions(
                target, affected_days, union_all([unchanged_trips, inserts])
            )
    log.info(
        "Repaired keys of %s: %s",
        target.name,
        dict(aggregate(findings, "finding", keys="count(*)").collect()),
    )
    return findings.select(KEY_COLUMN, "finding")


def removed_rows(target: Table) -> Table:
    """Return the audit table of rows deleted from the target by repairs. Retrying a crashed repair may add duplicates."""
    return target.beside("removed_rows")


def _join_findings(trips: DataFrame, findings: DataFrame, count: str) -> DataFrame:
    """Inner join trips to findings on the trip key. ``count`` names the findings column with the trip count per key."""
    relevant_findings = findings.filter(f"{count} > 0").select(
        KEY_COLUMN, "finding", count
    )
    candidate_trips, _ = split_by_keys(trips, relevant_findings, KEY_COLUMN)
    return salted_join(
        candidate_trips,
        relevant_findings,
        KEY_COLUMN,
        count,
        spread_by="spark_partition_id()",
    ).drop(count)

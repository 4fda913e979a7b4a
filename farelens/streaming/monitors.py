"""Monitor the feed's hourly data quality and per-company freshness."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farelens.frames import aggregate, over, project
from farelens.functions import temporal
from farelens.functions.trip import VIOLATION_PREDICATES
from farelens.operators.quality import (
    ERROR_AFTER,
    QUALITY_GATE_PREDICATES,
    WARN_AFTER,
    freshness_verdict_expr,
)
from farelens.schema import END, KEY_COLUMN
from farelens.sources.scratch import staged
from farelens.sources.warehouse import Table, Warehouse
from farelens.streaming.batches import for_each_batch
from farelens.streaming.messages import Receipts

_QUALITY_FLAGS = {
    "null_key": f"{KEY_COLUMN} IS NULL",
    **{
        name: VIOLATION_PREDICATES[name]
        for name in ("null_start", "bad_fare", "bad_miles")
    },
    "late_messages": f"publish_time > {END} + INTERVAL 1 HOUR",
}
_COUNT_COLUMNS = ("deliveries", "messages", *_QUALITY_FLAGS)
_SUM_AGGREGATES = {name: f"sum({name})" for name in _COUNT_COLUMNS}

_INCREMENT_SCHEMA = {"hour_start": "timestamp_ntz"} | dict.fromkeys(
    [*_COUNT_COLUMNS, "epoch"], "bigint"
)
_ACTIVITY_SCHEMA = {
    "company": "string",
    "period": "bigint",
    "first_heard": "timestamp_ntz",
    "last_heard": "timestamp_ntz",
}


def quality_increments_table(warehouse: Warehouse) -> Table:
    """Return the quality monitor's table of hourly counts per micro-batch, creating it if missing."""
    return warehouse.table("feed_quality_increments", partition_by="epoch").create(
        _INCREMENT_SCHEMA
    )


def monitor_quality(feed_df: DataFrame, increments: Table) -> DataStreamWriter:
    """Count deliveries, distinct messages and quality violations per publish hour. See ``hourly_quality`` for totals.

    The table is tied to a single checkpoint, since a replayed micro-batch overwrites the partition for its epoch.
    """
    receipt_log = Receipts.beside(increments)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        seen_df = project(
            receipt_log.before(epoch, batch_df), "message_id", known="true"
        )
        delivery_counts_df = aggregate(
            batch_df, *batch_df.columns, deliveries="count(*)"
        ).join(seen_df, "message_id", "left")
        with staged(project(delivery_counts_df, "*", epoch=f"{epoch}L")) as messages_df:
            increments.replace_partitions(_aggregate_by_hour(messages_df))
            receipt_log.record(epoch, messages_df.filter("known IS NULL"))

    return for_each_batch(
        project(feed_df, "message_id", "publish_time", **_QUALITY_FLAGS), process_batch
    )


def hourly_quality(increments_df: DataFrame) -> DataFrame:
    """Return the total counts per hour, and whether that hour's messages would pass the load's quality gate."""
    totals_df = aggregate(increments_df, "hour_start", **_SUM_AGGREGATES)
    return project(totals_df, "*", passed=f"{' + '.join(QUALITY_GATE_PREDICATES)} = 0")


def compact_increments(increments: Table) -> None:
    """Merge the counts of all epochs except the last, which a restart may replay. The monitor must be stopped."""
    increments_df = increments.read()
    if last_epoch := aggregate(increments_df, last="max(epoch)").first().last:
        renumbered_df = project(
            increments_df,
            "* EXCEPT (epoch)",
            epoch=f"greatest(epoch, {last_epoch - 1}L)",
        )
        increments.replace(
            aggregate(renumbered_df, "hour_start", "epoch", **_SUM_AGGREGATES)
        )


def _aggregate_by_hour(messages_df: DataFrame) -> DataFrame:
    return aggregate(
        project(messages_df, "*", hour_start=temporal.hour_start("publish_time")),
        "hour_start",
        "epoch",
        deliveries="sum(deliveries)",
        messages="count_if(known IS NULL)",
        **{name: f"count_if(known IS NULL AND {name})" for name in _QUALITY_FLAGS},
    )


def monitor_freshness(
    feed_df: DataFrame, activity: Table, warn_after: timedelta = WARN_AFTER
) -> DataStreamWriter:
    """Record each company's first and last publish time per period, for use by ``find_activity_gaps``.

    Periods are ``warn_after`` long, so a longer gap cannot fall within one. Each micro-batch appends one row per
    company and period and reads no state, so out-of-order messages and replays are safe.
    """
    activity.create(_ACTIVITY_SCHEMA)
    unix_seconds_expr = temporal.seconds_between(
        "TIMESTAMP_NTZ '1970-01-01'", "publish_time"
    )
    period_expr = f"floor({unix_seconds_expr} / {int(warn_after.total_seconds())})"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        activity_df = aggregate(
            batch_df,
            "company",
            "period",
            first_heard="min(publish_time)",
            last_heard="max(publish_time)",
        )
        activity.append(activity_df)

    return for_each_batch(
        project(feed_df, "company", "publish_time", period=period_expr), process_batch
    )


def find_activity_gaps(
    activity_df: DataFrame,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each company's activity gaps longer than ``warn_after``, including ongoing ones."""
    periods_df = _aggregate_by_period(activity_df)
    feed_time = aggregate(activity_df, now="max(last_heard)").scalar()
    resumed_at_expr = f"lead(first_heard) {over(['company'], 'period')}"
    gaps_df = project(
        periods_df, "company", silent_from="last_heard", resumed_at=resumed_at_expr
    ).withColumn("feed_time", feed_time)
    duration_expr = temporal.seconds_between(
        "silent_from", "coalesce(resumed_at, feed_time)"
    )
    durations_df = project(
        gaps_df, "company", "silent_from", "resumed_at", silent_seconds=duration_expr
    )
    verdicts_df = project(
        durations_df,
        "*",
        verdict=freshness_verdict_expr("silent_seconds", warn_after, error_after),
    )
    return verdicts_df.filter("verdict <> 'pass'")


def compact_activity(activity: Table) -> None:
    """Compact the activity table to one row per company and period. ``monitor_freshness`` must be stopped."""
    activity.replace(_aggregate_by_period(activity.create(_ACTIVITY_SCHEMA).read()))


def _aggregate_by_period(activity_df: DataFrame) -> DataFrame:
    return aggregate(
        activity_df,
        "company",
        "period",
        first_heard="min(first_heard)",
        last_heard="max(last_heard)",
    )

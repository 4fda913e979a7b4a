"""Queries that replay the recorded feed or batch files through the streaming jobs, with a mid-stream restart."""

from pyspark.sql import DataFrame, SparkSession

from farelens.forest.scoring import AnomalyDetector
from farelens.frames import project
from farelens.operators.summary import SUMMARY_SCHEMA
from farelens.plans.marts import get_or_create_summary_table
from farelens.queries.common import copy_raw_table, load_latest_forest, read_clean_trips
from farelens.schema import TRIP_SCHEMA
from farelens.sources.dataset import Dataset
from farelens.sources.warehouse import Warehouse
from farelens.streaming import loading, monitors
from farelens.streaming.alerts import alert_on_fares
from farelens.streaming.corrections import upsert_feed
from farelens.streaming.messages import message_table
from farelens.streaming.replay import StreamJob, replay
from farelens.streaming.scoring import score_feed


def stream_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the raw table (insert-only) and return the inserted trips with their message IDs."""
    target = copy_raw_table(Dataset(spark, data_dir))
    _replay_feed(spark, data_dir, lambda feed: loading.load_feed(feed, target))
    return project(
        target.read().filter("message_id IS NOT NULL"),
        "message_id",
        *TRIP_SCHEMA,
        "trip_date"
    )


def stream_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message for each trip key and return the resulting raw table."""
    target = copy_raw_table(Dataset(spark, data_dir))
    _replay_feed(spark, data_dir, lambda feed: upsert_feed(feed, target))
    return project(target.read(), *TRIP_SCHEMA, "trip_date", "message_id")


def stream_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all batch files as a stream and return the load ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    target = copy_raw_table(dataset, warehouse)
    ledger = warehouse.table("file_ledger")
    replay(
        dataset.batch_lines(),
        "batch_id",
        lambda lines: loading.load_arriving_files(lines, target, ledger),
    )
    return ledger.read()


def stream_trips_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly summary of the feed's trips, including late arrivals."""
    warehouse = Warehouse.temporary(spark)
    raw_table = warehouse.raw_trips()
    summary_table = get_or_create_summary_table(warehouse)
    _replay_feed(
        spark,
        data_dir,
        lambda feed: loading.summarize_feed(feed, raw_table, summary_table),
    )
    return project(summary_table.read(), *SUMMARY_SCHEMA)


def stream_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message with the latest forest, calibrated once on the stored trips."""
    detector = AnomalyDetector.calibrate(
        load_latest_forest(spark, data_dir), read_clean_trips(spark, data_dir)
    )
    results_table = message_table(Warehouse.temporary(spark), "scored_messages")
    _replay_feed(
        spark, data_dir, lambda feed: score_feed(feed, detector, results_table)
    )
    return results_table.read().drop("publish_date")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of feed deliveries, distinct messages, data quality violations and late arrivals."""
    increments_table = monitors.quality_increments_table(Warehouse.temporary(spark))
    _replay_feed(
        spark, data_dir, lambda feed: monitors.monitor_quality(feed, increments_table)
    )
    return monitors.hourly_quality(increments_table.read())


def stream_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose fare is more than three standard deviations from the company's prior mean fare."""
    alerts_table = message_table(Warehouse.temporary(spark), "fare_alerts")
    _replay_feed(spark, data_dir, lambda feed: alert_on_fares(feed, alerts_table))
    return alerts_table.read().drop("publish_time", "publish_date")


def stream_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap of more than a day in which a company published no messages."""
    activity_table = Warehouse.temporary(spark).table("feed_activity")
    _replay_feed(
        spark, data_dir, lambda feed: monitors.monitor_freshness(feed, activity_table)
    )
    return monitors.find_activity_gaps(activity_table.read())


def _replay_feed(spark: SparkSession, data_dir: str, job: StreamJob) -> None:
    replay(Dataset(spark, data_dir).feed(), "publish_time", job)

"""Streaming anomaly scoring for trips."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farelens.forest.scoring import AnomalyDetector
from farelens.frames import project
from farelens.operators.cleaning import clean_trips
from farelens.schema import KEY_COLUMN
from farelens.sources.warehouse import Table
from farelens.streaming.batches import for_each_batch
from farelens.streaming.messages import append_new_messages


def score_feed(
    feed_df: DataFrame, detector: AnomalyDetector, target_table: Table
) -> DataStreamWriter:
    """Append one scored row per valid message to the target table. Corrections are scored like any other message."""
    labelled_df = detector.label(clean_trips(feed_df, "message_id", "publish_time"))
    scored_df = project(
        labelled_df,
        "message_id",
        "publish_time",
        KEY_COLUMN,
        "company",
        "anomaly_score",
        "is_anomaly",
    )
    return for_each_batch(
        scored_df, lambda batch_df, _: append_new_messages(batch_df, target_table)
    )

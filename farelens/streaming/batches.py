"""Process a stream's micro-batches with batch code."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farelens.sources import scratch


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch`` to delete scratch data after each micro-batch, so that it does not accumulate."""

    def process_with_cleanup(batch_df: DataFrame, epoch: int) -> None:
        with scratch.scope(batch_df.sparkSession):
            process_batch(batch_df, epoch)

    return stream_df.writeStream.foreachBatch(process_with_cleanup)

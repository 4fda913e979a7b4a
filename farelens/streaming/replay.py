"""Utilities for running file-source streaming jobs and replaying historical data through them."""

import math
from collections.abc import Callable
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from farelens.frames import aggregate
from farelens.sources import paths
from farelens.sources.parquet import WRITE_OPTIONS
from farelens.sources.scratch import temporary_folder

StreamJob = Callable[[DataFrame], DataStreamWriter]

BYTES_PER_TRIGGER = 64 << 30


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read Parquet files from a landing directory as a stream of size-limited micro-batches.

    Files are read whole, oldest first. Files beyond the limit are deferred to the next trigger, never skipped.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing_dir)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Resume from the checkpoint, process all available data, and stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    source_df: DataFrame,
    order_column: str,
    job: StreamJob,
    instalments: int = 2,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> None:
    """Write historical rows to a landing directory in ordered batches, running the job after each batch.

    The job stops after every batch and resumes from its checkpoint, like a scheduled incremental job. Rows with the
    same value in ``order_column``, which must not be null, land in the same batch. The batch count is raised above
    ``instalments`` if the input file size per batch would otherwise exceed ``bytes_per_trigger``.
    """
    spark = source_df.sparkSession
    input_bytes = sum(
        paths.size(spark.sparkContext, unquote(file)) for file in source_df.inputFiles()
    )
    num_batches = max(instalments, math.ceil(input_bytes / bytes_per_trigger))
    with temporary_folder(spark) as temp_dir:
        for predicate in _build_range_predicates(source_df, order_column, num_batches):
            source_df.filter(predicate).write.options(**WRITE_OPTIONS).parquet(
                f"{temp_dir}/landing", mode="append"
            )
            stream_df = spark.readStream.schema(source_df.schema).parquet(
                f"{temp_dir}/landing"
            )
            run_available_now(job(stream_df), f"{temp_dir}/checkpoint")


def _build_range_predicates(df: DataFrame, column: str, count: int) -> list[str]:
    """Build predicates that split all rows into consecutive ranges of ``column`` with roughly equal row counts."""
    fractions = ", ".join(f"{i / count}D" for i in range(1, count + 1))
    quantiles = f"percentile_approx({column}, array({fractions}), {50 * count})"
    bounds = (
        aggregate(df, ends=f"CAST({quantiles} AS ARRAY<STRING>)").first().ends or []
    )
    dtype = dict(df.dtypes)[column]
    # A bound equal to the maximum is exclusive, so data remains for a resumed run even if most rows share that value.
    cutoffs = dict.fromkeys(
        f"{column} {'<' if bound == bounds[-1] else '<='} CAST('{bound}' AS {dtype})"
        for bound in bounds[:-1]
    )
    return [
        f"NOT ({previous}) AND {current}"
        for previous, current in pairwise(["false", *cutoffs, "true"])
    ]

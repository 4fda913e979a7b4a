"""Repartition Parquet scans whose input splits are too coarse to use every core."""

from pyspark.sql import DataFrame

from farelens.frames import aggregate, project

# Ratio of the largest partition's row count to the average rows per core above which a shuffle pays off.
MAX_SKEW_RATIO = 2


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a skewed Parquet scan ahead of expensive per-row work, such as scoring or parsing.

    Parquet splits only at row group boundaries, so a million trips may land in one task. Such a scan is rebalanced.
    A scan that is tiny, or large enough to queue tasks for every core, is returned unchanged without measuring skew.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if not 1 < scan_df.rdd.getNumPartitions() <= MAX_SKEW_RATIO * cores:
        return scan_df
    task_sizes_df = aggregate(
        project(scan_df, task="spark_partition_id()"), "task", size="count(*)"
    )
    is_skewed = (
        aggregate(
            task_sizes_df,
            lopsided=f"max(size) > {MAX_SKEW_RATIO} * sum(size) / {cores}",
        )
        .first()
        .lopsided
    )
    # The file row index distributes even exact duplicates without a sort, and is deterministic across task retries.
    return scan_df.repartition(cores, "_metadata.row_index") if is_skewed else scan_df

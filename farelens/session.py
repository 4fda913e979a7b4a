"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

import sys
from collections.abc import Collection

from pyspark.sql import SparkSession

# In local mode on Linux, page faults and the process that Hadoop spawns for each output file add significant overhead.
_LINUX_JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"

_LOCAL_CONFIG = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        _LINUX_JVM_OPTIONS if sys.platform == "linux" else ""
    ),
    "spark.ui.showConsoleProgress": "false",
    # Spark's defaults target large tasks. These reduce memory allocation for small tasks while still using every core.
    "spark.buffer.pageSize": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_CLUSTER_CONFIG = {
    # AQE coalesces small shuffle partitions but never splits them for an aggregation, so start with a high count.
    _INITIAL_PARTITIONS_SETTING: "8192",
    # Also controls output file size in partitioned tables, though the files are several times smaller than this.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Each scoring or explanation task first builds the forest's lookup tables. Larger partitions amortise that cost.
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(
    local_cores: int | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Start a local session with ``local_cores`` cores, or use the ``spark-submit`` master if that is ``None``."""
    config = {"spark.app.name": "farelens", "spark.ui.enabled": "false"}
    if local_cores is not None:
        config |= _LOCAL_CONFIG | {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                local_cores
            ),
        }
    spark = SparkSession.builder.config(
        map=config | (config_overrides or {})
    ).getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        for key, value in cluster_defaults(spark.conf.getAll).items():
            spark.conf.set(key, value)
    return spark


def cluster_defaults(configured_keys: Collection[str]) -> dict[str, str]:
    """Return partition defaults for shuffles up to a few terabytes, omitting any overridden by ``configured_keys``."""
    overridden_keys = (
        {*configured_keys, _INITIAL_PARTITIONS_SETTING}
        if "spark.sql.shuffle.partitions" in configured_keys
        else configured_keys
    )
    return {
        key: value
        for key, value in _CLUSTER_CONFIG.items()
        if key not in overridden_keys
    }

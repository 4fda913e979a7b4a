"""Tests for Spark session configuration and concurrent step execution."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

from farelens.concurrency import run_concurrently
from farelens.session import cluster_defaults
from farelens.sources import scratch


def test_cluster_defaults_are_modifiable_at_runtime(spark):
    assert [spark.conf.isModifiable(key) for key in cluster_defaults([])] == [True] * 3


def test_cluster_defaults_do_not_override_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50000")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert list(cluster_defaults(session.conf.getAll)) == [
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    ]


def test_concurrent_steps_inherit_caller_scratch_scope(spark):
    with scratch.scope(spark):
        materialized_dfs = run_concurrently(
            spark, (partial(scratch.materialize, spark.range(size)) for size in (1, 2))
        )
        assert [df.count() for df in materialized_dfs] == [1, 2]
        files = [
            Path(urlparse(file).path)
            for df in materialized_dfs
            for file in df.inputFiles()
        ]
    assert not any(file.exists() for file in files)

"""Materialize intermediate results to shared storage so that they survive executor loss.

All scratch data is written to a new per-application folder under ``spark.checkpoint.dir``. That folder is deleted when
the application ends, and nothing outside it is ever deleted.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from farelens.sources.parquet import WRITE_OPTIONS
from farelens.sources.paths import resolve

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="farelens-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scope`` or, without one, the application ends."""
    parent = _scope_folder.get() or _application_folder(
        spark.sparkContext, get_checkpoint_root(spark)
    )
    return f"{parent}/{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path and delete it recursively on exit."""
    folder = new_temp_path(spark)
    try:
        yield folder
    finally:
        file_system, path = resolve(spark.sparkContext, folder)
        file_system.delete(path, True)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data that the current thread created within the block."""
    with temporary_folder(spark) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so that it is computed only once."""
    return _materialize_to_parquet(frame, new_temp_path(frame.sparkSession))


@contextmanager
def staged(frame: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits."""
    with temporary_folder(frame.sparkSession) as folder:
        yield _materialize_to_parquet(frame, folder, partition_by)


def keeps_only_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step DataFrame job to materialize its result and clean up its intermediate data.

    Scratch data is deleted when the job returns, and each step's shuffle files as soon as that step is written.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ).sparkSession
        folder = new_temp_path(spark)
        with scope(spark), _eager_shuffle_cleanup(spark):
            return _materialize_to_parquet(job(*args, **kwargs), folder)

    return wrapper


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _materialize_to_parquet(
    frame: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    frame.write.options(**WRITE_OPTIONS).parquet(folder, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@cache
def _application_folder(context: SparkContext, root: str) -> str:
    file_system, path = resolve(context, f"{root.rstrip('/')}/farelens-{uuid4().hex}")
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()

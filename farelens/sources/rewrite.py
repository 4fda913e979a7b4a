"""Crash-safe overwrites of a table's date partitions.

Replacing several Parquet partitions is not atomic. The new data is therefore written once to a staging folder and
then moved in partition by partition. An interrupted rewrite is completed by the next job that writes to the table.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from farelens.concurrency import run_concurrently
from farelens.frames import project
from farelens.sources import paths
from farelens.sources.parquet import WRITE_OPTIONS
from farelens.sources.warehouse import HIVE_DEFAULT_PARTITION, Table

# Marker files that track the progress of a rewrite.
_BINDING = "_binding"
_DAY_CLEARED = "_cleared"
_FINISHED = "_finished"


@dataclass(frozen=True)
class PartitionRewrite:
    """A crash-safe overwrite of date partitions in ``target``, committed once ``prepare`` succeeds."""

    target: Table
    folder: str

    @classmethod
    def of(cls, target: Table) -> Self:
        """Return the rewrite for a table, using a staging folder next to it."""
        return cls(target, target.beside("pending_rows").location)

    def prepare(
        self,
        dates: Iterable[date | None],
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Stage the full new contents of the given date partitions, as one file per date and partition of ``df``.

        ``check`` validates the staged rows. If it raises, the rewrite is not committed.
        """
        self.finish()
        spark = self.target.spark
        existing_df = self.target.read()
        cast_exprs = {
            name: f"CAST({name if name in df.columns else 'NULL'} AS {dtype})"
            for name, dtype in existing_df.dtypes
        }
        writer = project(df, **cast_exprs).write.options(
            **WRITE_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(
            self.folder, mode="overwrite", partitionBy=self.target.partition_by
        )
        if check:
            check(spark.read.schema(existing_df.schema).parquet(self.folder))
        for day in dates:
            paths.make_folder(
                spark.sparkContext,
                f"{self.folder}/{self.target.partition_by}={day or HIVE_DEFAULT_PARTITION}",
            )
        paths.create_marker(spark.sparkContext, f"{self.folder}/{_BINDING}")

    def finish(self) -> None:
        """Apply the prepared rewrite, if there is one. This is idempotent."""
        spark = self.target.spark
        if paths.exists(spark.sparkContext, f"{self.folder}/{_BINDING}"):
            partitions = list_partition_folders(self.target, self.folder)
            run_concurrently(
                spark,
                (partial(self._switch, day, name) for day, name in partitions.items()),
            )
            spark.catalog.refreshTable(self.target.name)
            paths.move(
                spark.sparkContext,
                f"{self.folder}/{_BINDING}",
                f"{self.folder}/{_FINISHED}",
            )

    def _switch(self, day: date | None, folder_name: str) -> None:
        context = self.target.spark.sparkContext
        staging_path = f"{self.folder}/{folder_name}"
        target_path = f"{self.target.folder()}/{folder_name}"
        if not paths.exists(context, f"{staging_path}/{_DAY_CLEARED}"):
            self.target.clear_days([day])
            paths.create_marker(context, f"{staging_path}/{_DAY_CLEARED}")
        for file in paths.list_file_sizes(context, staging_path, "part-"):
            paths.move(context, f"{staging_path}/{file}", f"{target_path}/{file}")


def overwrite_partitions(
    target: Table, dates: Iterable[date | None], df: DataFrame
) -> None:
    """Overwrite the given date partitions with ``df``, which may be read from the target itself."""
    rewrite = PartitionRewrite.of(target)
    rewrite.prepare(dates, target.arranged(df))
    rewrite.finish()


def read_for_update(target: Table) -> DataFrame:
    """Read a table that a job is about to modify, first completing any interrupted rewrite.

    Otherwise the job would treat missing rows as new trips, and completing the rewrite later would discard its inserts.
    """
    PartitionRewrite.of(target).finish()
    return target.read()


def list_partition_folders(table: Table, folder: str) -> dict[date | None, str]:
    """Map each partition date to its subfolder name, for a folder that is partitioned like the table."""
    prefix = f"{table.partition_by}="
    names = paths.list_file_sizes(table.spark.sparkContext, folder, prefix)
    return {
        (
            None
            if HIVE_DEFAULT_PARTITION in name
            else date.fromisoformat(name.removeprefix(prefix))
        ): name
        for name in names
    }

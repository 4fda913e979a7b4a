"""Compaction of the small files that frequent loads leave in a table's date partitions."""

import logging
import math
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from farelens.frames import (
    aggregate,
    collect_distinct_dates,
    create_local_dataframe,
    project,
)
from farelens.functions.hashing import row_hash
from farelens.functions.temporal import date_partition_filter
from farelens.sources import paths
from farelens.sources.rewrite import (
    PartitionRewrite,
    list_partition_folders,
    read_for_update,
)
from farelens.sources.warehouse import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

_FILE_COUNTS = {"files_before": "bigint", "files_after": "bigint"}


def compact_days(
    target: Table,
    days: Collection[date | None] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions with more files than their size requires, and return daily file counts before and after.

    If ``days`` is omitted, all partitions are checked, including the null-date partition. The new files replace the old
    ones only after they have been read back and verified to contain the same rows.
    """
    existing = read_for_update(target)
    column = target.partition_by
    sizes_before = _get_file_sizes(target, days)
    max_files_by_day = {
        day: math.ceil(sum(sizes) / file_bytes) for day, sizes in sizes_before.items()
    }
    if to_compact := {
        day: max_files
        for day, max_files in max_files_by_day.items()
        if len(sizes_before[day]) > max_files
    }:
        df = existing.filter(date_partition_filter(column, to_compact))
        rewrite = PartitionRewrite.of(target)
        rewrite.prepare(
            to_compact,
            _in_files(df, column, to_compact),
            check=partial(_require_same_rows, column, df),
        )
        rewrite.finish()
    log.info(
        "Rewrote %d of %d days of %s", len(to_compact), len(sizes_before), target.name
    )
    sizes_after = _get_file_sizes(target, days)
    file_counts = [
        (day, len(sizes), len(sizes_after[day])) for day, sizes in sizes_before.items()
    ]
    return create_local_dataframe(
        target.spark, file_counts, {column: "date"} | _FILE_COUNTS
    )


def _get_file_sizes(
    table: Table, days: Collection[date | None] | None
) -> dict[date | None, list[int]]:
    folder = table.folder()
    return {
        day: list(
            paths.list_file_sizes(
                table.spark.sparkContext, f"{folder}/{name}", "part-"
            ).values()
        )
        for day, name in list_partition_folders(table, folder).items()
        if days is None or day in days
    }


def _in_files(
    df: DataFrame, column: str, files: Mapping[date | None, int]
) -> DataFrame:
    """Repartition each day into at most ``files[day]`` tasks, salting by row position to spread exact duplicates too."""
    file_limits = broadcast(
        create_local_dataframe(
            df.sparkSession, files.items(), {"day": "date", "files": "bigint"}
        )
    )
    salted = project(
        df, "*", place="xxhash64(_metadata.file_name, _metadata.row_index)"
    )
    joined = salted.join(file_limits, expr(f"{column} <=> day"))
    num_partitions = (
        df.sparkSession.sparkContext.defaultParallelism
        + sum(files.values())
        - len(files)
    )
    return joined.repartition(
        num_partitions, column, expr("pmod(place, files)")
    ).select(df.columns)


def _require_same_rows(column: str, old: DataFrame, new: DataFrame) -> None:
    """Raise if any day's row count or checksums differ. Summing two 64-bit row hashes avoids shuffling the rows."""
    checksums = {
        f"sum_{seed}": f"sum(CAST({row_hash(old.columns, seed)} AS DECIMAL(20)))"
        for seed in (1, 2)
    }
    before, after = (
        aggregate(df, column, size="count(*)", **checksums) for df in (old, new)
    )
    unmatched = aggregate(
        before.union(after), *before.columns, sides="count(*)"
    ).filter("sides = 1")
    if mismatched_days := collect_distinct_dates(unmatched, column):
        raise RuntimeError(
            f"Compaction would change the rows of {', '.join(sorted(map(str, mismatched_days)))}."
        )

"""Look up the date partitions that contain given trip keys without scanning the raw table.

The index is a narrow companion table of (trip identity hash, trip date), bucketed and sorted by the hash. It is used
only for partition pruning; the raw table remains the source of truth. Entries are therefore written before their trips:
a stale entry, whose trip was never written or was later moved or deleted, only costs one extra partition read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farelens.frames import collect_distinct_dates, project
from farelens.functions.temporal import date_partition_filter
from farelens.operators import joins
from farelens.sources.rewrite import read_for_update
from farelens.sources.warehouse import RawTable

KEYS_PER_BUCKET = 10_000_000

# Up to this many hashes are pushed down as an IN filter, letting the scan skip other buckets, row groups and pages.
MOST_LISTED_HASHES = 200


def rebuild_key_index(target: RawTable) -> None:
    """Rebuild the index with a bucket count sized to the table, compacting small files and dropping stale entries."""
    existing_df = read_for_update(target)
    target.keys.replace(
        target.key_entries(existing_df),
        buckets=existing_df.count() // KEYS_PER_BUCKET + 1,
    )


def read_matching_partitions(
    target: RawTable, batch_df: DataFrame, identity: str, batch_rows: int
) -> DataFrame:
    """Read every date partition of the target that contains an ``identity`` from the batch, regardless of age."""
    if not target.keys.is_published():
        rebuild_key_index(target)
    dates = collect_distinct_dates(
        lookup_index_entries(
            target, project(batch_df, key_hash=f"xxhash64({identity})"), batch_rows
        )
    )
    return read_for_update(target).filter(date_partition_filter("trip_date", dates))


def read_candidate_partitions(
    target: RawTable, batch_df: DataFrame, identity: str, batch_rows: int
) -> DataFrame:
    """Read the matching partitions, or all if there is no index, for jobs too infrequent to justify building one."""
    if target.keys.is_published():
        return read_matching_partitions(target, batch_df, identity, batch_rows)
    return read_for_update(target)


def lookup_index_entries(
    target: RawTable, hashes: DataFrame, batch_rows: int
) -> DataFrame:
    """Return the index entries for at most ``batch_rows`` values of ``key_hash``, without shuffling the index."""
    index_df = target.keys.read()
    if batch_rows <= MOST_LISTED_HASHES:
        # Spark only uses a bucketed scan, and so prunes buckets, when an operator such as distinct() benefits from it.
        return index_df.filter(
            index_df.key_hash.isin([row.key_hash for row in hashes.collect()])
        ).distinct()
    if batch_rows <= joins.MAX_BROADCAST_HASHES:
        return index_df.join(broadcast(hashes), "key_hash", "left_semi")
    return index_df.join(
        target.keys.arranged(hashes.distinct()).hint("shuffle_hash"),
        "key_hash",
        "left_semi",
    )

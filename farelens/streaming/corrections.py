"""Upsert messages into a trip table: the latest message for each trip key replaces the existing rows for that key.

Parquet cannot update rows in place, so both the old and the new date partitions of each affected key are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farelens.frames import aggregate, collect_distinct_dates, union_all
from farelens.functions.temporal import date_partition_filter
from farelens.functions.trip import IS_LOADABLE, identity
from farelens.operators.dedup import first_per_key
from farelens.operators.joins import prefilter_by_keys, anti_join
from farelens.operators.merge import with_trip_date
from farelens.schema import KEY_COLUMN
from farelens.sources.key_index import read_matching_partitions
from farelens.sources.rewrite import overwrite_partitions
from farelens.sources.scratch import staged
from farelens.sources.warehouse import RawTable
from farelens.streaming.batches import for_each_batch

_VERSION_EXPR = "struct(publish_time, message_id)"


def upsert_feed(feed_df: DataFrame, target: RawTable) -> DataStreamWriter:
    """Upsert every loadable message that has a trip key. The result does not depend on arrival order."""
    loadable_df = feed_df.filter(f"{KEY_COLUMN} IS NOT NULL AND {IS_LOADABLE}")
    return for_each_batch(loadable_df, lambda batch_df, _: upsert(batch_df, target))


def upsert(messages_df: DataFrame, target: RawTable) -> None:
    """Replace all existing rows for each key with its latest message, unless the target already has a newer one."""
    with staged(_get_latest_updates(messages_df, target)) as updates_df:
        if dates := collect_distinct_dates(
            updates_df,
            "explode(array_append(coalesce(stored_days, array()), trip_date))",
        ):
            unchanged_df = anti_join(
                target.read().filter(date_partition_filter("trip_date", dates)),
                updates_df,
                KEY_COLUMN,
            )
            target.announce(updates_df)
            overwrite_partitions(
                target, dates, union_all([unchanged_df, updates_df.drop("stored_days")])
            )


def _get_latest_updates(messages_df: DataFrame, target: RawTable) -> DataFrame:
    """Return each key's latest message if newer than any stored version, with the key's current partition dates."""
    batch_rows = messages_df.count()
    existing_df = read_matching_partitions(target, messages_df, identity(), batch_rows)
    stored_versions_df = aggregate(
        prefilter_by_keys(
            existing_df.filter(f"{KEY_COLUMN} IS NOT NULL"),
            messages_df,
            KEY_COLUMN,
            batch_rows,
        ),
        KEY_COLUMN,
        stored_days="collect_set(struct(trip_date)).trip_date",
        stored_version=f"max({_VERSION_EXPR})",
    )
    latest_df = with_trip_date(
        first_per_key(
            messages_df, [KEY_COLUMN], ["publish_time DESC", "message_id DESC"]
        )
    )
    updates_df = latest_df.join(stored_versions_df, KEY_COLUMN, "left").filter(
        f"stored_version IS NULL OR stored_version < {_VERSION_EXPR}"
    )
    return updates_df.drop("stored_version")

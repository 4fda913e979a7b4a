"""Insert-only merge: the first loaded version of each trip key is kept, and null keys never match."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelens.frames import aggregate, over, project, union_all
from farelens.functions import temporal, trip
from farelens.operators.dedup import TRIP_VALUE_ORDER, first_per_key
from farelens.operators.joins import prefilter_by_keys
from farelens.operators.windows import LoadWindow, extract_windows, fill_missing_windows
from farelens.schema import KEY_COLUMN, START_COLUMN


class IngestChannel(NamedTuple):
    """An ingestion channel: the provenance column that identifies a delivery, and the arrival order of trip versions."""

    delivery: str
    order: Sequence[str]


WINDOW_CHANNEL = IngestChannel("window_start", ["window_start", *TRIP_VALUE_ORDER])
BATCH_FILE_CHANNEL = IngestChannel("batch_id", ["batch_id", "line_no"])
FEED_CHANNEL = IngestChannel("message_id", ["publish_time", "message_id"])


def identity(channel: IngestChannel | None = None) -> str:
    """Build the deduplication key expression for ``channel``. With no channel, it is null when the trip key is null."""
    return trip.identity(channel.delivery if channel else None)


def with_trip_date(trips_df: DataFrame) -> DataFrame:
    """Add ``trip_date``, the raw table's partition column."""
    return project(
        trips_df.drop("trip_date"), "*", trip_date=temporal.day(START_COLUMN)
    )


def find_new_trips(
    batch_df: DataFrame,
    target_df: DataFrame,
    channel: IngestChannel,
    batch_rows: int,
    exactly_once: bool = False,
) -> DataFrame:
    """Return the rows to insert: the first version of each key not found in any date partition of ``target_df``.

    The first null-key row of each delivery is also inserted. With ``exactly_once``, it is skipped if ``target_df``
    already has one from that delivery, which makes redelivery idempotent. ``batch_rows`` is an upper bound on the
    batch's row count and determines whether the target keys can be prefiltered before the shuffle.
    """
    batch_df = project(batch_df, "*", identity=identity(channel))
    existing_keys_df = project(
        target_df, identity=identity(channel if exactly_once else None)
    )
    existing_keys_df = prefilter_by_keys(
        existing_keys_df.filter("identity IS NOT NULL"),
        batch_df,
        "identity",
        batch_rows,
    ).distinct()
    deduplicated_df = first_per_key(batch_df, ["identity"], channel.order)
    return with_trip_date(
        deduplicated_df.join(existing_keys_df, "identity", "left_anti").drop("identity")
    )


def exclude_stored_trips(
    deduplicated_df: DataFrame, target_df: DataFrame, batch_rows: int
) -> DataFrame:
    """Like ``find_new_trips``, but skip the sort for a single delivery that is already deduplicated by key."""
    existing_keys_df = prefilter_by_keys(
        target_df.select(KEY_COLUMN).dropna(), deduplicated_df, KEY_COLUMN, batch_rows
    ).distinct()
    return with_trip_date(
        deduplicated_df.join(existing_keys_df, KEY_COLUMN, "left_anti")
    )


def simulate_load(
    source_df: DataFrame, target_df: DataFrame, windows: Sequence[LoadWindow]
) -> DataFrame:
    """Dry-run a load in date order and return the extracted, staged, matched and inserted row counts per window."""
    staged_df = aggregate(
        extract_windows(source_df, windows),
        KEY_COLUMN,
        "window_start",
        copies="count(*)",
    )
    existing_keys_df = (
        target_df.filter(f"{KEY_COLUMN} IS NOT NULL").select(KEY_COLUMN).distinct()
    )
    # Existing keys have a null window_start, so they sort before any staged row with the same key.
    match_flags_df = project(
        union_all([staged_df, existing_keys_df]),
        "*",
        matched=f"{KEY_COLUMN} IS NOT NULL AND row_number() {over([KEY_COLUMN], 'window_start NULLS FIRST')} > 1",
    )
    counts_df = aggregate(
        match_flags_df.filter("window_start IS NOT NULL"),
        "window_start",
        extracted_rows="sum(copies)",
        staged_rows="count(*)",
        matched_rows="count_if(matched)",
        inserted_rows="count_if(NOT matched)",
    )
    return project(
        fill_missing_windows(counts_df, windows).drop("window_end"),
        "*",
        target_rows=f"{target_df.count()} + sum(inserted_rows) {over([], 'window_start')}",
    )

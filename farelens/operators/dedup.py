"""Deterministic deduplication by key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from farelens.frames import over, project
from farelens.schema import KEY_COLUMN, TRIP_SCHEMA


def ascending(columns: Iterable[str]) -> list[str]:
    """Build ascending sort expressions with nulls last. Strings sort by code point."""
    return [f"{column} NULLS LAST" for column in columns]


# Tie-breaker for versions of a trip whose arrival order is unknown.
TRIP_VALUE_ORDER = ascending(column for column in TRIP_SCHEMA if column != KEY_COLUMN)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Null keys are treated as equal.

    Spark also applies the group limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    ranked_df = project(
        df, "*", place_in_key=f"row_number() {over(keys, ', '.join(order_by))}"
    )
    return ranked_df.filter("place_in_key = 1").drop("place_in_key")


def deduplicate_trips(trips_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on the trip key and any ``within`` columns, keeping the first row by ``TRIP_VALUE_ORDER``."""
    return first_per_key(trips_df, [*within, KEY_COLUMN], TRIP_VALUE_ORDER)

"""Shorten taxi IDs to reduce shuffle size. A full ID accounts for more than half of a shuffled trip's bytes.

An ID is truncated to its prefix only if no other ID shares that prefix. A mix of short and full IDs therefore preserves
equality and sort order, and can be counted, ranked and restored losslessly.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, desc, expr

from farelens.frames import aggregate, over, project
from farelens.sources import scratch

SHORT_LENGTH = 8

# Below this trip count, building the lookup table costs more than it saves.
FEWEST_TRIPS = 100_000

# The lookup table is broadcast, so limit it to the taxis with the most trips. The rest keep their full IDs.
MOST_LISTED_TAXIS = 200_000

_BEGINNING = f"substring(taxi_id, 1, {SHORT_LENGTH})"


@dataclass(frozen=True)
class ShortIdMapping:
    """A mapping between ``short_id`` and ``whole_id``, valid only for the trips it was built from."""

    listed: DataFrame | None = None

    def shorten(self, trips: DataFrame) -> DataFrame:
        """Replace each ``taxi_id`` found in the mapping with its short ID."""
        return self._replace(trips, _BEGINNING, "short_id")

    def restore(self, trips: DataFrame) -> DataFrame:
        """Restore the full IDs replaced by ``shorten``, preserving partitioning and row order."""
        return self._replace(trips, "taxi_id", "whole_id")

    def _replace(
        self, trips: DataFrame, join_key_expr: str, replacement_column: str
    ) -> DataFrame:
        if self.listed is None:
            return trips
        joined = trips.join(
            broadcast(self.listed), expr(f"{join_key_expr} = short_id"), "left"
        )
        return joined.withColumn(
            "taxi_id", coalesce(replacement_column, "taxi_id")
        ).select(*trips.columns)


WHOLE_IDS = ShortIdMapping()


@contextmanager
def taxi_abbreviations(trips: DataFrame, trip_count: int) -> Iterator[ShortIdMapping]:
    """Yield a short ID mapping for stored trips, valid only within the context. ``trip_count`` may be approximate."""
    if trip_count < FEWEST_TRIPS:
        yield WHOLE_IDS
        return
    taxis = project(
        aggregate(trips, "taxi_id", trips="count(*)"),
        "trips",
        short_id=_BEGINNING,
        whole_id="taxi_id",
    )
    prefix_counts = project(taxis, "*", namesakes=f"count(*) {over(['short_id'])}")
    unique_prefixes = prefix_counts.filter("namesakes = 1 AND short_id != whole_id")
    top_taxis = unique_prefixes.orderBy(desc("trips"), "short_id").limit(
        MOST_LISTED_TAXIS
    )
    with scratch.staged(top_taxis.select("short_id", "whole_id")) as id_lookup:
        yield ShortIdMapping(id_lookup)

"""Load windows: the date ranges in which trips are extracted from the source."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from farelens.frames import create_local_dataframe, project
from farelens.functions import temporal
from farelens.functions.trip import IS_METERED
from farelens.schema import START_COLUMN, TRIP_SCHEMA

# Longer than most months, so that adjacent windows overlap and pick up some late-arriving trips.
WINDOW_DAYS = 31


class LoadWindow(NamedTuple):
    """A range of trip start dates, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def opening(cls, first_day: date, days: int = WINDOW_DAYS) -> Self:
        """Create a window of ``days`` days starting on ``first_day``."""
        return cls(first_day, first_day + timedelta(days))

    @classmethod
    def spanning(cls, windows: Sequence[Self]) -> Self:
        """Return the smallest window that covers all the given windows."""
        if not windows:
            raise ValueError("At least one load window is needed.")
        return cls(
            min(window.start for window in windows),
            max(window.end for window in windows),
        )

    def days(self) -> list[date]:
        """Return the dates that the window covers."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days)
        ]


def monthly_windows(
    first_month: date, last_month: date, days: int | None = WINDOW_DAYS
) -> list[LoadWindow]:
    """Return a window starting on the first of each month, lasting ``days`` days or the calendar month if ``None``."""
    first_index, last_index = (
        month.year * 12 + month.month - 1 for month in (first_month, last_month)
    )
    starts = [
        date(month_index // 12, month_index % 12 + 1, 1)
        for month_index in range(first_index, last_index + 2)
    ]
    return [
        LoadWindow.opening(start, days or (next_start - start).days)
        for start, next_start in zip(starts, starts[1:])
    ]


def daily_windows(first_day: date, last_day: date) -> list[LoadWindow]:
    """Return one window per day from ``first_day`` to ``last_day``, inclusive."""
    return [
        LoadWindow.opening(day, 1)
        for day in LoadWindow(first_day, last_day + timedelta(1)).days()
    ]


def assign_windows(trips: DataFrame, windows: Sequence[LoadWindow]) -> DataFrame:
    """Return each trip once per window it starts in, tagged with ``window_start``. The date filter is pushed down."""
    days = [(day, window.start) for window in windows for day in window.days()]
    calendar = create_local_dataframe(
        trips.sparkSession, days, {"trip_date": "date", "window_start": "date"}
    )
    trips_with_date = project(
        trips.filter(window_predicate(LoadWindow.spanning(windows))),
        *TRIP_SCHEMA,
        trip_date=temporal.day(START_COLUMN),
    )
    return trips_with_date.join(broadcast(calendar), "trip_date")


def window_predicate(window: LoadWindow) -> str:
    """Build a SQL predicate matching trips that start in the window."""
    return f"{START_COLUMN} >= TIMESTAMP_NTZ '{window.start}' AND {START_COLUMN} < TIMESTAMP_NTZ '{window.end}'"


def extract_window(source: DataFrame, window: LoadWindow) -> DataFrame:
    """Extract the trips in the window that have a positive fare, distance and duration."""
    return project(
        source.filter(f"{window_predicate(window)} AND {IS_METERED}"), *TRIP_SCHEMA
    )


def extract_windows(source: DataFrame, windows: Sequence[LoadWindow]) -> DataFrame:
    """Extract the batches for multiple windows in a single scan, identified by ``window_start``."""
    return assign_windows(source.filter(IS_METERED), windows)


def create_windows_df(spark: SparkSession, windows: Sequence[LoadWindow]) -> DataFrame:
    """Create a DataFrame with one row per window: ``window_start`` and ``window_end`` (exclusive)."""
    return create_local_dataframe(
        spark, windows, {"window_start": "date", "window_end": "date"}
    )


def fill_missing_windows(counts: DataFrame, windows: Sequence[LoadWindow]) -> DataFrame:
    """Add ``window_end`` to counts keyed by ``window_start``, and fill in zeros for windows that have no rows."""
    coalesce_exprs = {
        name: f"coalesce({name}, 0)"
        for name in counts.columns
        if name != "window_start"
    }
    joined = create_windows_df(counts.sparkSession, windows).join(
        broadcast(counts), "window_start", "left"
    )
    return project(joined, "window_start", "window_end", **coalesce_exprs)

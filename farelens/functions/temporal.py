"""Date and time SQL expressions for ``TIMESTAMP_NTZ`` values.

``date_trunc`` and ``timestampdiff`` are avoided because they convert through the session time zone.
"""

from collections.abc import Iterable
from datetime import date


def day(timestamp: str) -> str:
    """Cast the timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def hour(timestamp: str) -> str:
    """Extract the hour (0 to 23)."""
    return f"CAST(hour({timestamp}) AS BIGINT)"


def weekday(timestamp: str) -> str:
    """Extract the day of the week (1 = Sunday, 7 = Saturday)."""
    return f"CAST(dayofweek({day(timestamp)}) AS BIGINT)"


def month(timestamp: str) -> str:
    """Extract the month (1 to 12)."""
    return f"CAST(month({day(timestamp)}) AS BIGINT)"


def month_start(timestamp: str) -> str:
    """Truncate the timestamp to the first date of its month."""
    return f"trunc({day(timestamp)}, 'MONTH')"


def start_of_day(timestamp: str) -> str:
    """Truncate the timestamp to midnight."""
    return f"CAST({day(timestamp)} AS TIMESTAMP_NTZ)"


def hour_start(timestamp: str) -> str:
    """Truncate the timestamp to the hour."""
    return f"({start_of_day(timestamp)} + make_dt_interval(0, hour({timestamp})))"


def seconds_between(start: str, end: str) -> str:
    """Compute the time from ``start`` to ``end``, rounded down to whole seconds."""
    return f"CAST(floor(CAST({end} - {start} AS DECIMAL(24, 6))) AS BIGINT)"


def date_partition_filter(column: str, dates: Iterable[date | None]) -> str:
    """Return a partition pruning predicate for the given dates. ``None`` matches rows with a null date."""
    dates = set(dates)
    date_literals = ", ".join(
        f"DATE '{partition_date}'" for partition_date in sorted(dates - {None})
    )
    predicate = f"{column} IN ({date_literals})" if date_literals else "false"
    return f"({predicate} OR {column} IS NULL)" if None in dates else predicate

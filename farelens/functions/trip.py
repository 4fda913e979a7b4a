"""SQL expressions for trip validation rules and derived columns."""

from farelens.functions import temporal
from farelens.functions.numeric import round_half_away
from farelens.schema import END, KEY_COLUMN, START_COLUMN


def all_positive(*columns: str) -> str:
    """Return a predicate that all columns are positive. It rejects null and NaN, which Spark orders above every number."""
    return " AND ".join(f"{column} > 0 AND NOT isnan({column})" for column in columns)


def not_positive(column: str) -> str:
    """Return a predicate that matches null, NaN, zero and negative values."""
    return f"({column} IS NULL OR isnan({column}) OR {column} <= 0)"


IS_METERED = all_positive("fare", "trip_miles", "trip_seconds")
IS_LOADABLE = f"{START_COLUMN} IS NOT NULL AND {IS_METERED}"
IS_VALID = f"{IS_LOADABLE} AND {END} IS NOT NULL"

# One predicate for each reason a trip can be rejected during cleaning.
VIOLATION_PREDICATES = {
    "null_start": f"{START_COLUMN} IS NULL",
    "null_end": f"{END} IS NULL",
    "bad_seconds": not_positive("trip_seconds"),
    "bad_miles": not_positive("trip_miles"),
    "bad_fare": not_positive("fare"),
}

DATE_PARTS = {
    "trip_date": temporal.day(START_COLUMN),
    "trip_hour": temporal.hour(START_COLUMN),
    "day_of_week": temporal.weekday(START_COLUMN),
    "trip_month": temporal.month(START_COLUMN),
}

# Guarded against division by zero so these can run on uncleaned trips.
RATIOS = {
    "avg_speed_mph": (
        f"if(trip_miles > 0 AND trip_seconds > 0, {round_half_away('trip_miles / (trip_seconds / 3600D)', 2)}, NULL)"
    ),
    "tip_percentage": f"if(fare > 0, {round_half_away('tips / fare * 100D', 2)}, 0D)",
    "fare_per_mile": f"if(trip_miles > 0, {round_half_away('fare / trip_miles', 2)}, NULL)",
}


def identity(delivery_id: str | None = None) -> str:
    """Build the deduplication key from the trip key, falling back to ``delivery_id``, if given, when the key is null."""
    key_expr = f"concat({KEY_COLUMN}, '#')"
    return (
        f"coalesce({key_expr}, concat({delivery_id}, ' without a key'))"
        if delivery_id
        else key_expr
    )

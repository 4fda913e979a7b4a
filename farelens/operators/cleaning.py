"""Validate trips, add derived columns and report rejected records."""

from pyspark.sql import DataFrame

from farelens.frames import alias_expressions, project
from farelens.functions.trip import DATE_PARTS, VIOLATION_PREDICATES, RATIOS, IS_VALID
from farelens.schema import KEY_COLUMN, START_COLUMN, TRIP_SCHEMA

_CLEAN_COLUMNS = [*TRIP_SCHEMA, *alias_expressions(DATE_PARTS | RATIOS)]


def conform_to_schema(trips_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the trip columns in schema order, cast them to their declared types and replace NaN with null.

    Strings are parsed, including timestamps. ``passthrough_cols`` lists additional input columns to keep.
    """
    cast_exprs = {
        name: f"CAST({name} AS {dtype})" for name, dtype in TRIP_SCHEMA.items()
    }
    nan_to_null_exprs = {
        name: f"nanvl({cast_exprs[name]}, NULL)"
        for name, dtype in TRIP_SCHEMA.items()
        if dtype == "double"
    }
    return project(trips_df, *passthrough_cols, **cast_exprs | nan_to_null_exprs)


def clean_trips(trips_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Keep trips with both timestamps and a positive fare, distance and duration, and add date parts and ratios.

    Duplicates are not removed. ``passthrough_cols`` lists additional input columns to keep.
    """
    return trips_df.filter(IS_VALID).selectExpr(*passthrough_cols, *_CLEAN_COLUMNS)


def clean_trips_query(table: str) -> str:
    """Return the SQL equivalent of ``clean_trips`` on ``table``, for use as a view definition."""
    return f"SELECT {', '.join(_CLEAN_COLUMNS)} FROM {table} WHERE {IS_VALID}"


def get_rejected_trips(trips_df: DataFrame) -> DataFrame:
    """Return the trips rejected by cleaning, with the rules they violate and any ratios that can still be derived."""
    violation_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in VIOLATION_PREDICATES.items()
    )
    output_cols = (
        KEY_COLUMN,
        START_COLUMN,
        "company",
        "trip_seconds",
        "trip_miles",
        "fare",
    )
    return project(
        trips_df.filter(" OR ".join(VIOLATION_PREDICATES.values())),
        *output_cols,
        reasons=f"concat_ws(',', {violation_exprs})",
        **RATIOS,
    )

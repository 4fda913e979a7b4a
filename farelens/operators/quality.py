"""Data quality checks for incoming batches and stored tables. Each check returns its results as a DataFrame."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from farelens.frames import aggregate, project, union_all
from farelens.functions import temporal
from farelens.functions.trip import VIOLATION_PREDICATES, IS_METERED
from farelens.operators.dedup import deduplicate_trips
from farelens.operators.windows import (
    LoadWindow,
    extract_windows,
    fill_missing_windows,
    assign_windows,
)
from farelens.schema import END, KEY_COLUMN, START_COLUMN, TRIP_SCHEMA

# Violations that fail an entire batch. An invalid duration does not.
QUALITY_GATE_PREDICATES = {
    name: VIOLATION_PREDICATES[name] for name in ("bad_fare", "bad_miles", "null_start")
}

# Timestamps have 15-minute granularity, so the elapsed time may differ from the metered duration by up to this much.
CLOCK_TOLERANCE_SECONDS = 15 * 60

_ITEMIZED_TOTAL = " + ".join(
    f"coalesce({column}, 0D)" for column in ("fare", "tips", "tolls", "extras")
)
_TOTAL_MISMATCH_CENTS = f"rint((trip_total - ({_ITEMIZED_TOTAL})) * 100D)"

# Cross-column inconsistencies that can remain after cleaning.
INCONSISTENCY_PREDICATES = {
    "ends_before_start": f"{END} < {START_COLUMN}",
    "clock_disagrees": f"abs({temporal.seconds_between(START_COLUMN, END)} - double(trip_seconds)) > {CLOCK_TOLERANCE_SECONDS}",
    "total_above_parts": f"{_TOTAL_MISMATCH_CENTS} > 0",
    "total_below_parts": f"{_TOTAL_MISMATCH_CENTS} < 0",
}

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=72)


def compute_quality_gate_counts(batch: DataFrame, *by: str) -> DataFrame:
    """Count the rows and quality gate violations in a batch, optionally grouped by the ``by`` columns."""
    violation_counts = {
        name: f"count_if({condition})"
        for name, condition in QUALITY_GATE_PREDICATES.items()
    }
    return aggregate(batch, *by, batch_rows="count(*)", **violation_counts)


def validate_files(inspected_lines: DataFrame) -> DataFrame:
    """Return violation counts and a verdict for each batch file: 'fail', 'warn' for duplicate keys, or 'pass'."""
    is_well_formed = "status = 'sound'"
    counts = aggregate(
        inspected_lines,
        "batch_id",
        data_lines="count_if(status <> 'header')",
        malformed_lines="count_if(status IN ('bad_shape', 'bad_value'))",
        **{
            name: f"count_if({is_well_formed} AND {condition})"
            for name, condition in QUALITY_GATE_PREDICATES.items()
        },
        duplicate_rows=_duplicate_count_expr(is_well_formed),
    )
    return project(
        counts,
        "*",
        verdict=_verdict_expr(
            f"data_lines = 0 OR malformed_lines + {' + '.join(QUALITY_GATE_PREDICATES)} > 0"
        ),
    )


def validate_windows(source: DataFrame, windows: Sequence[LoadWindow]) -> DataFrame:
    """Return each load window's verdict, with counts of the rows extraction would drop and the remaining duplicates."""
    counts = aggregate(
        assign_windows(source, windows),
        "window_start",
        source_rows="count(*)",
        **{
            name: f"count_if({VIOLATION_PREDICATES[name]})"
            for name in ("bad_fare", "bad_miles", "bad_seconds")
        },
        extracted_rows=f"count_if({IS_METERED})",
        duplicate_rows=_duplicate_count_expr(IS_METERED),
    )
    return project(
        fill_missing_windows(counts, windows),
        "*",
        verdict=_verdict_expr("extracted_rows = 0"),
    )


def count_nulls(trips: DataFrame, *by: str) -> DataFrame:
    """Return ``batch_rows`` and the null count of each trip column, aliased to that column's name."""
    return aggregate(
        trips,
        *by,
        batch_rows="count(*)",
        **{name: f"count_if({name} IS NULL)" for name in TRIP_SCHEMA},
    )


def profile_nulls(source: DataFrame, windows: Sequence[LoadWindow]) -> DataFrame:
    """Return null counts after deduplication, with one row per load window and trip column."""
    batches = deduplicate_trips(
        extract_windows(source, windows), within=["window_start"]
    )
    counts = fill_missing_windows(count_nulls(batches, "window_start"), windows)
    profile = counts.unpivot(
        ["window_start", "batch_rows"], list(TRIP_SCHEMA), "column_name", "null_rows"
    )
    return project(profile, "window_start", "column_name", "batch_rows", "null_rows")


def find_unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column`` with their row counts."""
    return aggregate(
        df.filter(f"{column} IS NOT NULL"), column, n_records="count(*)"
    ).filter("n_records > 1")


def find_not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the failing column in ``column_name``."""
    null_column_exprs = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    failing_rows = df.filter(_any_null_expr(columns))
    return project(
        failing_rows, f"explode(array({null_column_exprs})) AS column_name", "*"
    ).filter("column_name IS NOT NULL")


def key_tests(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Run 'unique' and 'not_null' tests on each table's key columns, in one pass per table."""
    results = []
    for name, (df, key_columns) in tables.items():
        totals = aggregate(
            aggregate(df, *key_columns, copies="count(*)"),
            tested_rows="coalesce(sum(copies), 0)",
            repeated=f"count_if(copies > 1 AND NOT {_any_null_expr(key_columns)})",
            incomplete=f"coalesce(sum(if({_any_null_expr(key_columns)}, copies, 0)), 0)",
        )
        unpivot_expr = "stack(2, 'unique', repeated, 'not_null', incomplete) AS (test_name, failures)"
        results.append(
            project(totals, "tested_rows", unpivot_expr, table_name=f"'{name}'")
        )
    return project(
        union_all(results),
        "table_name",
        "test_name",
        "tested_rows",
        "failures",
        passed="failures = 0",
    )


def count_inconsistencies(clean_trips: DataFrame) -> DataFrame:
    """Count cleaned trips per company with inconsistent timestamps or a total that differs from the itemized sum."""
    counts = {
        name: f"count_if({condition})"
        for name, condition in INCONSISTENCY_PREDICATES.items()
    }
    inconsistent_count = f"count_if({' OR '.join(INCONSISTENCY_PREDICATES.values())})"
    return aggregate(
        clean_trips,
        "company",
        trips="count(*)",
        **counts,
        contradictory_trips=inconsistent_count,
    )


def evaluate_freshness(
    trips: DataFrame,
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the age of the latest trip, overall and per company, with a verdict of 'pass', 'warn' or 'error'."""
    if as_of.tzinfo:
        as_of = as_of.astimezone(UTC).replace(tzinfo=None)
    per_company = aggregate(trips, "company", newest_start=f"max({START_COLUMN})")
    overall = aggregate(per_company, newest_start="max(newest_start)")
    latest_starts = union_all(
        [
            project(per_company, "*", grain="'company'"),
            project(overall, "*", grain="'table'"),
        ]
    )
    age_expr = temporal.seconds_between("newest_start", f"TIMESTAMP_NTZ '{as_of}'")
    with_age = project(
        latest_starts, "grain", "company", "newest_start", age_seconds=age_expr
    )
    return project(
        with_age,
        "*",
        verdict=freshness_verdict_expr("age_seconds", warn_after, error_after),
    )


def freshness_verdict_expr(
    age_seconds: str, warn_after: timedelta, error_after: timedelta
) -> str:
    """Build a SQL expression that maps an age in seconds to a freshness verdict. A null age maps to 'error'."""
    return f"""CASE
        WHEN {age_seconds} <= {warn_after.total_seconds()} THEN 'pass'
        WHEN {age_seconds} <= {error_after.total_seconds()} THEN 'warn'
        ELSE 'error'
    END"""


def _duplicate_count_expr(predicate: str) -> str:
    """Build an aggregate counting matching rows beyond the first per trip key. All null keys count as one key."""
    distinct_key_count = f"count(DISTINCT if({predicate}, {KEY_COLUMN}, NULL)) + least(count_if({predicate} AND {KEY_COLUMN} IS NULL), 1)"
    return f"count_if({predicate}) - ({distinct_key_count})"


def _verdict_expr(fail_condition: str) -> str:
    return f"CASE WHEN {fail_condition} THEN 'fail' WHEN duplicate_rows > 0 THEN 'warn' ELSE 'pass' END"


def _any_null_expr(columns: Sequence[str]) -> str:
    return f"({' OR '.join(f'{column} IS NULL' for column in columns)})"

"""Parse CSV batch files into typed columns. Lines are validated independently, so any file can be split across tasks."""

from pyspark.sql import DataFrame

from farelens.frames import aggregate, with_columns_evaluated_once, project
from farelens.functions import csv_fields
from farelens.schema import BATCH_LINE_SCHEMA, TRIP_SCHEMA

_TYPE_NAMES = {
    "string": "string",
    "bigint": "bigint",
    "double": "double",
    "timestamp_ntz": "timestamp",
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed trip columns and a ``status``: 'header', 'sound', 'bad_shape' or 'bad_value'.

    ``bad_column`` names the first field that does not match its type. Trip columns are null for malformed lines.
    """
    type_mismatch_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND NOT {csv_fields.matches_type(name, dtype)} THEN '{name}'"
        for name, dtype in TRIP_SCHEMA.items()
    )
    validated_df = with_columns_evaluated_once(
        _extract_raw_fields(lines_df), bad_column=f"CASE {type_mismatch_cases} END"
    )
    status_expr = """CASE
        WHEN line_no = 1 THEN 'header'
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN bad_column IS NOT NULL THEN 'bad_value'
        ELSE 'sound'
    END"""
    cast_exprs = {
        name: f"if(bad_column IS NULL, {csv_fields.cast_field(name, dtype)}, NULL)"
        for name, dtype in TRIP_SCHEMA.items()
    }
    return project(
        validated_df, *BATCH_LINE_SCHEMA, "bad_column", status=status_expr, **cast_exprs
    )


def select_well_formed_trips(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed data lines as typed trips, with their batch id and line number."""
    return project(
        parsed_df.filter("status = 'sound'"), "batch_id", "line_no", *TRIP_SCHEMA
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the data lines that would fail a load, with the reason for each."""
    malformed_df = parsed_df.filter("status IN ('bad_shape', 'bad_value')")
    return project(
        malformed_df,
        "batch_id",
        "line_no",
        "status AS reason",
        "bad_column",
        "line_text",
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-null values per file and column, and flag schema drift."""
    raw_fields_df = _extract_raw_fields(lines_df.filter("line_no <> 1")).filter(
        "well_shaped"
    )
    per_file_df = aggregate(
        raw_fields_df,
        "batch_id",
        **{f"{name}_filled": f"count({name})" for name in TRIP_SCHEMA},
        **{f"{name}_kinds": f"bit_or({_type_bit_expr(name)})" for name in TRIP_SCHEMA},
    )
    stack_args = ", ".join(
        f"'{name}', {name}_filled, {name}_kinds, '{_TYPE_NAMES[dtype]}'"
        for name, dtype in TRIP_SCHEMA.items()
    )
    per_column_df = project(
        per_file_df,
        "batch_id",
        f"stack({len(TRIP_SCHEMA)}, {stack_args}) AS (column_name, filled_fields, kinds, declared_type)",
    )
    inferred_type_expr = """CASE
        WHEN kinds = 0 THEN 'empty'
        WHEN kinds = 1 THEN 'bigint'
        WHEN kinds <= 3 THEN 'double'
        WHEN kinds = 4 THEN 'timestamp'
        ELSE 'string'
    END"""
    return project(
        per_column_df,
        "batch_id",
        "column_name",
        "filled_fields",
        inferred_type=inferred_type_expr,
        declared_type="declared_type",
        drifted=f"{inferred_type_expr} NOT IN ('empty', declared_type)",
    )


def _type_bit_expr(column: str) -> str:
    """Build a SQL expression encoding a field's narrowest type as a bit: 1 integer, 2 double, 4 timestamp, 8 string."""
    return f"""CASE
        WHEN {column} IS NULL THEN 0
        WHEN {csv_fields.matches(column, csv_fields.INTEGER_PATTERN)} THEN 1
        WHEN {csv_fields.matches_type(column, "double")} THEN 2
        WHEN {csv_fields.matches_type(column, "timestamp_ntz")} THEN 4
        ELSE 8
    END"""


def _extract_raw_fields(lines_df: DataFrame) -> DataFrame:
    split_df = with_columns_evaluated_once(
        lines_df, fields=csv_fields.split_fields("line_text", len(TRIP_SCHEMA))
    )
    field_exprs = {
        name: csv_fields.unquote(f"fields[{position}]")
        for position, name in enumerate(TRIP_SCHEMA)
    }
    return project(
        split_df, *BATCH_LINE_SCHEMA, well_shaped="fields IS NOT NULL", **field_exprs
    )

"""Test helpers for building synthetic trips, messages and tables."""

import re
from collections.abc import Callable
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from farelens import schema
from farelens.frames import create_local_dataframe
from farelens.operators.merge import with_trip_date

TABLE_SCHEMAS = {
    "taxi_trips": schema.TRIP_SCHEMA,
    "raw_taxi_trips": schema.TRIP_SCHEMA,
    "trip_batch_lines": schema.BATCH_LINE_SCHEMA,
    "trip_feed": schema.FEED_SCHEMA,
    "forest_nodes": schema.VERSIONED_NODE_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}


def at(text: str | None) -> datetime | None:
    """Parse a string such as '03-01 08:15' as a timestamp in 2023."""
    return datetime.fromisoformat(f"2023-{text}") if text else None


def trip(key: str | None, start: str | None = "03-01 08:00", **changes) -> dict:
    """Build a default ten-minute trip record, with ``changes`` as field overrides."""
    defaults = {
        "unique_key": key,
        "taxi_id": "cab",
        "trip_start_timestamp": at(start),
        "trip_end_timestamp": at(start) + timedelta(minutes=10) if start else None,
        "trip_seconds": 600,
        "trip_miles": 2.0,
        "pickup_community_area": 8.0,
        "dropoff_community_area": 32.0,
        "fare": 10.0,
        "tips": 0.0,
        "tolls": 0.0,
        "extras": 0.0,
        "trip_total": 10.0,
        "payment_type": "Cash",
        "company": "A",
    }
    return defaults | changes


def make_message(
    message_id: int,
    publish_time: str,
    key: str | None,
    start: str | None = "03-01 08:00",
    **changes,
) -> dict:
    """Build a feed message with a trip payload."""
    return {"message_id": message_id, "publish_time": at(publish_time)} | trip(
        key, start, **changes
    )


def csv_line(row: dict, **fields: str) -> str:
    """Serialize a trip as a CSV line. Overrides in ``fields`` are inserted verbatim, without escaping."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(
        fields.get(name, format_field(row[name])) for name in schema.TRIP_SCHEMA
    )


def make_batch_file(batch_id: int, lines: list[str]) -> list[dict]:
    """Build one row per line of a batch file, starting with the header."""
    numbered_lines = enumerate([",".join(schema.TRIP_SCHEMA), *lines], start=1)
    return [
        {"batch_id": batch_id, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def make_df(spark, rows: list[dict], table_schema: schema.Schema = schema.TRIP_SCHEMA):
    return create_local_dataframe(
        spark, [[row[name] for name in table_schema] for row in rows], table_schema
    )


def make_dated_trips_df(spark, *trips: dict):
    return with_trip_date(make_df(spark, list(trips)))


def list_data_files(location: str) -> set[Path]:
    return set(Path(urlparse(location).path).rglob("*.parquet"))


def get_query_plan(rows) -> str:
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def count_plan_operators(rows, operator: str) -> int:
    """Count occurrences of an operator in a formatted query plan or a DataFrame's plan."""
    plan = rows if isinstance(rows, str) else get_query_plan(rows)
    return len(re.findall(rf"^\(\d+\) (?:{operator})\b", plan, re.MULTILINE))


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write bytes across its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Long-running sessions evict skipped stages from the status store first, and those wrote no shuffle data.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def values(rows, *columns: str) -> list:
    """Collect a DataFrame as a sorted list of tuples, or of scalars for a single column."""
    sorted_rows = sorted(
        rows.selectExpr(*columns or ["*"]).collect(),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]


@contextmanager
def configured(spark, setting: str, value: str):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        arrow_schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in table_schema.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

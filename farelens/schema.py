"""Table schemas, each an ordered mapping from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

KEY_COLUMN = "unique_key"
START_COLUMN = "trip_start_timestamp"
END = "trip_end_timestamp"
ROUTE_COLUMNS = ("pickup_community_area", "dropoff_community_area")

TRIP_SCHEMA = {
    "unique_key": "string",
    "taxi_id": "string",
    "trip_start_timestamp": "timestamp_ntz",
    "trip_end_timestamp": "timestamp_ntz",
    "trip_seconds": "bigint",
    "trip_miles": "double",
    "pickup_community_area": "double",
    "dropoff_community_area": "double",
    "fare": "double",
    "tips": "double",
    "tolls": "double",
    "extras": "double",
    "trip_total": "double",
    "payment_type": "string",
    "company": "string",
}

FEED_SCHEMA = {"message_id": "bigint", "publish_time": "timestamp_ntz"} | TRIP_SCHEMA

BATCH_LINE_SCHEMA = {"batch_id": "bigint", "line_no": "bigint", "line_text": "string"}

# The source of a stored trip: a load window, a batch file line or a feed message. Columns for other sources are null.
# A load retried after a crash uses these columns to identify the rows it already wrote, even those with a null key.
PROVENANCE_SCHEMA = {
    "window_start": "date",
    "batch_id": "bigint",
    "line_no": "bigint",
    "message_id": "bigint",
    "publish_time": "timestamp_ntz",
}

DELIVERY_ID_COLUMNS = ("window_start", "batch_id", "message_id")

RAW_SCHEMA = TRIP_SCHEMA | PROVENANCE_SCHEMA | {"trip_date": "date"}

# Maps each standardised measure to its z-score column.
ZSCORE_COLUMN_BY_MEASURE = {
    "fare": "fare_zscore",
    "trip_miles": "miles_zscore",
    "trip_seconds": "seconds_zscore",
    "avg_speed_mph": "speed_zscore",
    "fare_per_mile": "fare_per_mile_zscore",
}
MEASURES = tuple(ZSCORE_COLUMN_BY_MEASURE)
ZSCORES = tuple(ZSCORE_COLUMN_BY_MEASURE.values())

# Model input features. Order matters: saved tree nodes reference features by index.
FEATURES = (*ZSCORES, "trip_hour", "day_of_week")

NODE_SCHEMA = {
    "tree_id": "int",
    "node_id": "int",
    "node_depth": "int",
    "feature": "int",
    "threshold": "double",
    "n_rows": "bigint",
}

VERSIONED_NODE_SCHEMA = NODE_SCHEMA | {"model_version": "bigint"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())

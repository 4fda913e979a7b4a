"""DuckDB reference SQL for the load queries."""

from farelens.queries.common_sql import (
    BATCH_FILE_CTES,
    BATCH_CTES,
    DEDUP_ORDER_BY,
    LOADABLE_PREDICATE,
    METERED_PREDICATE,
    NEW_KEY_PREDICATE,
    TRIP_COLUMNS,
    count_if_sql,
    load_window_ctes,
    total,
)
from farelens.queries.quality_sql import RECONCILE_SOURCE_AND_RAW

MONTHLY_LOAD = f"""
    WITH {BATCH_CTES}
    SELECT *, trip_start_timestamp::DATE AS trip_date FROM (FROM raw_taxi_trips UNION ALL FROM march_inserts)"""

BACKFILL_MONTHS = f"WITH {BATCH_CTES} SELECT {TRIP_COLUMNS}, trip_start_timestamp::DATE AS trip_date FROM first_loads"

BACKFILL_RESTART = f"""
    WITH {BATCH_CTES}
    SELECT trip_start_timestamp::DATE AS trip_date, count(*) AS trips, count(DISTINCT unique_key) AS distinct_keys,
        {count_if_sql("unique_key IS NULL")} AS null_key_trips, {total("fare")} AS total_fare
    FROM (FROM raw_taxi_trips UNION ALL SELECT {TRIP_COLUMNS} FROM first_loads AS incoming WHERE {NEW_KEY_PREDICATE})
    GROUP BY ALL"""

DAILY_CATCHUP = f"""
    WITH days AS (
        SELECT day::DATE AS trip_date
        FROM generate_series(DATE '2023-01-01', DATE '2023-06-30', INTERVAL 1 DAY) AS t(day)),
    batches AS (
        FROM days JOIN taxi_trips ON trip_start_timestamp::DATE = trip_date WHERE {METERED_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY trip_date, unique_key ORDER BY {DEDUP_ORDER_BY}) = 1),
    absent AS (
        FROM batches AS incoming WHERE {NEW_KEY_PREDICATE}
        QUALIFY unique_key IS NULL OR trip_date = min(trip_date) OVER (PARTITION BY unique_key)),
    counts AS (
        SELECT trip_date,
            (SELECT count(*) FROM raw_taxi_trips WHERE trip_start_timestamp::DATE = days.trip_date) AS rows_before,
            (SELECT count(*) FROM batches WHERE trip_date = days.trip_date) AS batch_rows,
            (SELECT if(count(unique_key) > 0, count(*), 0) FROM absent WHERE trip_date = days.trip_date)
                AS inserted_rows
        FROM days)
    SELECT *, rows_before + inserted_rows AS rows_after,
        CASE WHEN batch_rows = 0 THEN 'empty' WHEN inserted_rows > 0 THEN 'loaded' ELSE 'current' END AS outcome
    FROM counts"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in ("unique_key", "taxi_id", "payment_type", "company")
)

CATCHUP_FROM_EXPORTS = f"""
    WITH {load_window_ctes()},
    exported AS (SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM windowed WHERE {METERED_PREDICATE})
    SELECT window_start, {TRIP_COLUMNS}, trip_start_timestamp::DATE AS trip_date
    FROM exported AS incoming WHERE {NEW_KEY_PREDICATE}
    QUALIFY row_number() OVER (
        PARTITION BY unique_key, if(unique_key IS NULL, window_start, NULL)
        ORDER BY window_start, {DEDUP_ORDER_BY}) = 1"""

REPAIR_RAW_TABLE = f"""
    WITH findings AS (SELECT unique_key, finding FROM ({RECONCILE_SOURCE_AND_RAW})),
    gained AS (
        FROM taxi_trips JOIN findings USING (unique_key) WHERE {LOADABLE_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY {DEDUP_ORDER_BY}) = 1)
    SELECT {TRIP_COLUMNS}, trip_start_timestamp::DATE AS trip_date, finding
    FROM (FROM gained UNION ALL BY NAME FROM raw_taxi_trips ANTI JOIN findings USING (unique_key))"""

LOAD_COUNTS = f"""
    WITH {BATCH_CTES},
    counts AS (
        SELECT window_start,
            (SELECT count(*) FROM windowed WHERE window_start = windows.window_start AND {METERED_PREDICATE}) AS extracted_rows,
            (SELECT count(*) FROM batches WHERE window_start = windows.window_start) AS staged_rows,
            (SELECT count(*) FROM first_loads AS incoming WHERE window_start = windows.window_start AND {NEW_KEY_PREDICATE})
                AS inserted_rows
        FROM windows)
    SELECT window_start, extracted_rows, staged_rows, staged_rows - inserted_rows AS matched_rows, inserted_rows,
        ((SELECT count(*) FROM raw_taxi_trips) + sum(inserted_rows) OVER (ORDER BY window_start))::BIGINT AS target_rows
    FROM counts"""

DEDUP_TRIPS = f"FROM taxi_trips QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY {DEDUP_ORDER_BY}) = 1"

EXTRACT_BATCH_CSV = f"""
    SELECT * REPLACE (
        nullif(unique_key, '') AS unique_key, nullif(taxi_id, '') AS taxi_id,
        nullif(payment_type, '') AS payment_type, nullif(company, '') AS company)
    FROM taxi_trips
    WHERE trip_start_timestamp::DATE BETWEEN DATE '2023-06-01' AND DATE '2023-07-01' AND {METERED_PREDICATE}"""

LOAD_BATCH_FILES = f"""
    WITH {BATCH_FILE_CTES}
    SELECT batch_id, line_no, {TRIP_COLUMNS}, trip_start_timestamp::DATE AS trip_date FROM file_inserts"""

PARSE_BATCH_FILES = f"WITH {BATCH_FILE_CTES} SELECT batch_id, line_no, {TRIP_COLUMNS} FROM lines WHERE sound"

QUARANTINE_BATCH_LINES = f"""
    WITH {BATCH_FILE_CTES}
    SELECT batch_id, line_no, if(well_shaped, 'bad_value', 'bad_shape') AS reason, bad_column, line_text
    FROM lines WHERE NOT sound"""

INFER_BATCH_TYPES = f"""
    WITH {BATCH_FILE_CTES}
    SELECT batch_id, column_name, count(text) AS filled_fields,
        CASE count(text)
            WHEN 0 THEN 'empty'
            WHEN {count_if_sql("regexp_full_match(text, '-?[0-9]{1,18}')")} THEN 'bigint'
            WHEN {count_if_sql("is_double")} THEN 'double'
            WHEN {count_if_sql("is_timestamp")} THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type,
        declared_type, inferred_type NOT IN ('empty', declared_type) AS drifted
    FROM fields GROUP BY batch_id, column_name, declared_type"""

"""DuckDB reference SQL for the data quality gates, tests and audits."""

from farelens.queries.common_sql import (
    BATCH_CTES,
    BATCH_FILE_CTES,
    CLEAN_CTE,
    LOADABLE_PREDICATE,
    METERED_PREDICATE,
    TRIP_COLUMNS,
    TRIP_COLUMN_LIST,
    VALID_PREDICATE,
    count_if_sql,
    load_window_ctes,
    round_sql,
    hourly_summary_sql,
    total,
)

BATCH_QUALITY_GATE = f"WITH {BATCH_FILE_CTES} FROM files"

WINDOW_QUALITY_GATE = f"""
    WITH {load_window_ctes("2023-12-01")}
    SELECT window_start, window_end, count(trip_start_timestamp) AS source_rows,
        source_rows - {count_if_sql("fare > 0")} AS bad_fare,
        source_rows - {count_if_sql("trip_miles > 0")} AS bad_miles,
        source_rows - {count_if_sql("trip_seconds > 0")} AS bad_seconds,
        {count_if_sql(METERED_PREDICATE)} AS extracted_rows,
        extracted_rows - count(DISTINCT [unique_key]) FILTER (WHERE {METERED_PREDICATE}) AS duplicate_rows,
        CASE WHEN extracted_rows = 0 THEN 'fail' WHEN duplicate_rows > 0 THEN 'warn' ELSE 'pass' END AS verdict
    FROM windows LEFT JOIN windowed USING (window_start, window_end) GROUP BY window_start, window_end"""

NULL_PROFILE = f"WITH {BATCH_CTES} " + " UNION ALL ".join(
    f"""SELECT window_start, '{name}' AS column_name, count(fare) AS batch_rows,
            count(fare) - count({name}) AS null_rows
        FROM windows LEFT JOIN batches USING (window_start) GROUP BY window_start"""
    for name in TRIP_COLUMN_LIST
)

UNIQUE_KEY_VIOLATIONS = """
    SELECT unique_key, count(*) AS n_records FROM raw_taxi_trips GROUP BY unique_key HAVING count(unique_key) > 1"""

NOT_NULL_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, * FROM raw_taxi_trips WHERE {name} IS NULL"
    for name in TRIP_COLUMN_LIST[:4]
)

MART_TESTS = f"""
    WITH {CLEAN_CTE},
    keys AS (
        SELECT 'taxi_trips' AS table_name, [unique_key] AS parts FROM taxi_trips
        UNION ALL SELECT 'raw_taxi_trips', [unique_key] FROM raw_taxi_trips
        UNION ALL SELECT 'clean_trips', [unique_key] FROM clean
        UNION ALL SELECT 'trips_summary', [trip_date::TEXT, trip_hour::TEXT, payment_type, company]
        FROM ({hourly_summary_sql("clean")})),
    tallies AS (
        SELECT table_name, count(*) AS copies, list_count(parts) = len(parts) AS whole
        FROM keys GROUP BY table_name, parts),
    tests AS (
        SELECT table_name, unnest(['unique', 'not_null']) AS test_name
        FROM unnest(['taxi_trips', 'raw_taxi_trips', 'clean_trips', 'trips_summary']) AS t(table_name))
    SELECT table_name, test_name, coalesce(sum(copies), 0)::BIGINT AS tested_rows,
        if(test_name = 'unique', {count_if_sql("whole AND copies > 1")},
            coalesce(sum(copies) FILTER (WHERE NOT whole), 0))::BIGINT AS failures,
        failures = 0 AS passed
    FROM tests LEFT JOIN tallies USING (table_name) GROUP BY table_name, test_name"""

SOURCE_FRESHNESS = """
    SELECT if(grouping(company) = 1, 'table', 'company') AS grain, company, max(trip_start_timestamp) AS newest_start,
        floor((epoch_us(TIMESTAMP '2023-03-04 06:00:00') - epoch_us(newest_start)) / 1e6)::BIGINT AS age_seconds,
        CASE WHEN age_seconds IS NULL OR age_seconds > 259200 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS verdict
    FROM raw_taxi_trips GROUP BY ROLLUP (company)"""

REJECTED_TRIPS = f"""
    SELECT unique_key, trip_start_timestamp, company, trip_seconds, trip_miles, fare,
        concat_ws(',',
            if(trip_start_timestamp IS NULL, 'null_start', NULL), if(trip_end_timestamp IS NULL, 'null_end', NULL),
            if(trip_seconds > 0, NULL, 'bad_seconds'), if(trip_miles > 0, NULL, 'bad_miles'),
            if(fare > 0, NULL, 'bad_fare')
        ) AS reasons,
        if(trip_miles > 0 AND trip_seconds > 0, {round_sql("trip_miles / (trip_seconds / 3600e0)")}, NULL)
            AS avg_speed_mph,
        if(fare > 0, {round_sql("tips / fare * 100")}, 0) AS tip_percentage,
        if(trip_miles > 0, {round_sql("fare / trip_miles")}, NULL) AS fare_per_mile
    FROM taxi_trips WHERE ({VALID_PREDICATE}) IS NOT TRUE"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in TRIP_COLUMN_LIST
)

CONFLICTING_DUPLICATES = f"""
    SELECT unique_key, count(*) AS n_records, count(DISTINCT ({TRIP_COLUMNS})) AS n_versions,
        concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns,
        min(trip_start_timestamp::DATE) AS first_date, max(trip_start_timestamp::DATE) AS last_date
    FROM taxi_trips WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING n_versions > 1"""

RECONCILE_SOURCE_AND_RAW = f"""
    WITH loadable AS (FROM taxi_trips WHERE {LOADABLE_PREDICATE}),
    sides AS (SELECT *, 'source' AS side FROM loadable UNION ALL SELECT *, 'raw' FROM raw_taxi_trips),
    suspects AS (
        SELECT unique_key FROM sides WHERE trip_start_timestamp::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-03'
        EXCEPT SELECT unique_key FROM (FROM loadable INTERSECT FROM raw_taxi_trips))
    SELECT unique_key,
        CASE WHEN bool_and(side = 'source') THEN 'missing' WHEN bool_and(side = 'raw') THEN 'withdrawn'
            ELSE 'changed' END AS finding,
        {count_if_sql("side = 'source'")} AS source_rows, {count_if_sql("side = 'raw'")} AS raw_rows,
        max(fare) FILTER (WHERE side = 'source') AS source_fare, max(fare) FILTER (WHERE side = 'raw') AS raw_fare
    FROM sides JOIN suspects USING (unique_key) GROUP BY unique_key"""

PUBLISHING_DELAYS = """
    WITH delays AS (
        SELECT company, floor((epoch_us(publish_time) - epoch_us(trip_end_timestamp)) / 1e6) AS delay
        FROM (SELECT DISTINCT * FROM trip_feed) WHERE trip_end_timestamp IS NOT NULL
        QUALIFY unique_key IS NULL OR row_number() OVER (PARTITION BY unique_key ORDER BY publish_time, message_id) = 1)
    SELECT company, count(*) AS trips, median(delay) AS median_seconds, quantile_cont(delay, 0.99) AS p99_seconds,
        max(delay) AS max_seconds
    FROM delays GROUP BY company"""

DISPUTED_TRIP_RECORDS = """
    FROM (
        SELECT 'trip_feed' AS origin, * FROM trip_feed
        UNION ALL SELECT 'taxi_trips', NULL, NULL, * FROM taxi_trips
        UNION ALL SELECT 'raw_taxi_trips', NULL, NULL, * FROM raw_taxi_trips)
    WHERE payment_type = 'Dispute'"""

CONTRADICTORY_TRIPS = f"""
    WITH {CLEAN_CTE},
    compared AS (
        SELECT company, trip_end_timestamp < trip_start_timestamp AS backwards,
            floor(date_diff('microsecond', trip_start_timestamp, trip_end_timestamp) / 1e6) AS clock_seconds,
            abs(clock_seconds - trip_seconds) > 900 AS off_clock,
            roundbankers((trip_total - list_sum([0e0, fare, tips, tolls, extras])) * 100, 0) AS cents
        FROM clean)
    SELECT company, count(*) AS trips, {count_if_sql("backwards")} AS ends_before_start,
        {count_if_sql("off_clock")} AS clock_disagrees, {count_if_sql("cents > 0")} AS total_above_parts,
        {count_if_sql("cents < 0")} AS total_below_parts,
        {count_if_sql("backwards OR off_clock OR cents <> 0")} AS contradictory_trips
    FROM compared GROUP BY company"""

CORRECTION_IMPACT = f"""
    WITH ranked AS (
        SELECT trip_start_timestamp::DATE AS trip_date, coalesce(trip_total, 0) AS amount,
            row_number() OVER (PARTITION BY unique_key ORDER BY publish_time, message_id) = 1 AS is_first,
            row_number() OVER (PARTITION BY unique_key ORDER BY publish_time DESC, message_id DESC) = 1 AS is_latest
        FROM trip_feed WHERE unique_key IS NOT NULL AND {LOADABLE_PREDICATE})
    SELECT trip_date,
        {count_if_sql("is_first")} AS first_trips, {round_sql(total("if(is_first, amount, 0)"))} AS first_revenue,
        {count_if_sql("is_latest")} AS latest_trips, {round_sql(total("if(is_latest, amount, 0)"))} AS latest_revenue,
        {round_sql("latest_revenue - first_revenue")} AS revenue_change
    FROM ranked WHERE is_first OR is_latest GROUP BY trip_date"""

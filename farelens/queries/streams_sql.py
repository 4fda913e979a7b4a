"""DuckDB reference SQL for the output of the streaming jobs after all input has been processed."""

from farelens.queries.common_sql import (
    BATCH_FILE_CTES,
    LABEL_COLUMNS,
    LOADABLE_PREDICATE,
    NEW_KEY_PREDICATE,
    SCORED_CTES,
    TRIP_COLUMNS,
    VALID_PREDICATE,
    clean_trips_sql,
    count_if_sql,
    scored,
    spread,
    zscore_sql,
    hourly_summary_sql,
    with_zscores_sql,
)

_MESSAGES = "messages AS (SELECT DISTINCT * FROM trip_feed)"
_FIRST_OF_ITS_KEY = """
    unique_key IS NULL OR row_number() OVER (PARTITION BY unique_key ORDER BY publish_time, message_id) = 1"""

STREAM_LOAD_TRIPS = f"""
    WITH {_MESSAGES}
    SELECT message_id, {TRIP_COLUMNS}, trip_start_timestamp::DATE AS trip_date
    FROM messages AS incoming WHERE {LOADABLE_PREDICATE} AND {NEW_KEY_PREDICATE} QUALIFY {_FIRST_OF_ITS_KEY}"""

STREAM_UPSERT_CORRECTIONS = f"""
    WITH winners AS (
        FROM trip_feed WHERE unique_key IS NOT NULL AND {LOADABLE_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY publish_time DESC, message_id DESC) = 1)
    SELECT {TRIP_COLUMNS}, trip_start_timestamp::DATE AS trip_date, message_id
    FROM (FROM winners UNION ALL BY NAME FROM raw_taxi_trips ANTI JOIN winners USING (unique_key))"""

STREAM_BATCH_FILES = f"""
    WITH {BATCH_FILE_CTES}
    SELECT batch_id, data_lines, if(verdict = 'fail', 'rejected', 'loaded') AS outcome,
        (SELECT count(*) FROM file_firsts WHERE batch_id = files.batch_id) AS staged_rows,
        (SELECT count(*) FROM file_inserts WHERE batch_id = files.batch_id) AS inserted_rows
    FROM files"""

STREAM_TRIPS_SUMMARY = f"""
    WITH {_MESSAGES}, trips AS ({clean_trips_sql("messages")} QUALIFY {_FIRST_OF_ITS_KEY}) {hourly_summary_sql("trips")}"""

STREAM_SCORE_TRIPS = f"""
    WITH {SCORED_CTES}, {_MESSAGES},
    feed_clean AS ({clean_trips_sql("messages")}),
    feed_features AS ({with_zscores_sql("feed_clean")}),
    {scored("feed_scored", "feed_features")}
    SELECT message_id, publish_time, unique_key, company, {LABEL_COLUMNS} FROM feed_scored"""

STREAM_QUALITY_MONITOR = f"""
    SELECT date_trunc('hour', publish_time) AS hour_start, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
        {count_if_sql("unique_key IS NULL")} AS null_key,
        {count_if_sql("trip_start_timestamp IS NULL")} AS null_start,
        {count_if_sql("(fare > 0) IS NOT TRUE")} AS bad_fare,
        {count_if_sql("(trip_miles > 0) IS NOT TRUE")} AS bad_miles,
        {count_if_sql("epoch_us(publish_time) - epoch_us(trip_end_timestamp) > 3600000000")} AS late_messages,
        null_start + bad_fare + bad_miles = 0 AS passed
    FROM (SELECT *, count(*) AS copies FROM trip_feed GROUP BY ALL) GROUP BY hour_start"""

STREAM_ZSCORE_ALERTS = f"""
    WITH {_MESSAGES}
    SELECT message_id, unique_key, company, fare, count(*) OVER earlier AS earlier_trips,
        {zscore_sql("fare", "avg(fare) OVER earlier", spread("fare", "OVER earlier"))} AS fare_zscore
    FROM messages WHERE {VALID_PREDICATE}
    WINDOW earlier AS (
        PARTITION BY company ORDER BY publish_time, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY abs(fare_zscore) > 3"""

STREAM_FRESHNESS_GAPS = """
    WITH pauses AS (
        SELECT company, publish_time AS silent_from,
            lead(publish_time) OVER (PARTITION BY company ORDER BY publish_time) AS resumed_at,
            max(publish_time) OVER () AS feed_end
        FROM (SELECT DISTINCT company, publish_time FROM trip_feed))
    SELECT company, silent_from, resumed_at,
        (epoch_us(coalesce(resumed_at, feed_end)) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
        if(silent_seconds > 259200, 'error', 'warn') AS verdict
    FROM pauses WHERE silent_seconds > 86400"""

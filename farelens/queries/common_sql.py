"""Shared DuckDB SQL expressions and CTEs for the reference queries in this package.

They favor simplicity over speed and share no code with the Spark implementation, so they can verify it independently.
"""

TRIP_COLUMNS = (
    "unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, "
    "dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company"
)
TRIP_COLUMN_LIST = TRIP_COLUMNS.split(", ")
DEDUP_ORDER_BY = ", ".join(f"{name} NULLS LAST" for name in TRIP_COLUMN_LIST[1:])

METERED_PREDICATE = "fare > 0 AND trip_miles > 0 AND trip_seconds > 0"
LOADABLE_PREDICATE = f"trip_start_timestamp IS NOT NULL AND {METERED_PREDICATE}"
VALID_PREDICATE = f"trip_end_timestamp IS NOT NULL AND {LOADABLE_PREDICATE}"

FEATURE_LIST = [
    "fare_zscore",
    "miles_zscore",
    "seconds_zscore",
    "speed_zscore",
    "fare_per_mile_zscore",
    "trip_hour",
    "day_of_week",
]
MAX_ABS_ZSCORE = f"greatest({', '.join(f'abs({name})' for name in FEATURE_LIST[:5])})"


def round_sql(expr: str, scale: int = 2) -> str:
    """Return SQL that rounds to ``scale`` decimal places, with ties rounded away from zero."""
    return f"(round(({expr}) * 1e{scale}) / 1e{scale} + 0e0)"


def total(expr: str) -> str:
    """Return SQL for a sum that is exact to six decimal places."""
    return f"sum(({expr})::DECIMAL(30, 6))::DOUBLE"


def count_if_sql(condition: str) -> str:
    """Return SQL that counts the rows matching the condition."""
    return f"count(*) FILTER (WHERE {condition})"


def spread(expr: str, window: str = "") -> str:
    """Return SQL for the sample standard deviation, which is exactly 0 for a constant column."""
    is_constant = (
        f"count({expr}) {window} > 1 AND min({expr}) {window} = max({expr}) {window}"
    )
    return f"CASE WHEN {is_constant} THEN 0e0 ELSE stddev_samp({expr}) {window} END"


def zscore_sql(expr: str, mean: str, stddev: str) -> str:
    """Return SQL for a z-score rounded to four decimal places, which is NULL when ``stddev`` is 0."""
    return round_sql(f"({expr} - {mean}) / nullif({stddev}, 0)", 4)


def clean_trips_sql(table: str) -> str:
    """Return a query that selects the valid trips in ``table`` and adds derived columns."""
    return f"""
        SELECT *,
            trip_start_timestamp::DATE AS trip_date,
            hour(trip_start_timestamp) AS trip_hour,
            dayofweek(trip_start_timestamp) + 1 AS day_of_week,
            month(trip_start_timestamp) AS trip_month,
            {round_sql("trip_miles / (trip_seconds / 3600e0)")} AS avg_speed_mph,
            {round_sql("tips / fare * 100")} AS tip_percentage,
            {round_sql("fare / trip_miles")} AS fare_per_mile
        FROM {table} WHERE {VALID_PREDICATE}"""


def hourly_summary_sql(clean_table: str) -> str:
    """Return a query that aggregates cleaned trips into the hourly summary."""
    return f"""
        SELECT trip_date, trip_hour, day_of_week, trip_month, payment_type, company,
            count(*) AS total_trips,
            count(DISTINCT taxi_id) AS unique_taxis,
            {round_sql(total("fare"))} AS total_fare,
            {round_sql(total("fare") + " / count(*)")} AS avg_fare,
            {round_sql(total("tips"))} AS total_tips,
            {round_sql(total("tip_percentage") + " / count(tip_percentage)")} AS avg_tip_pct,
            {round_sql(total("trip_total"))} AS total_revenue,
            {round_sql(total("trip_miles") + " / count(*)")} AS avg_miles,
            {round_sql(total("trip_seconds") + " / count(*) / 60")} AS avg_duration_min,
            {round_sql(total("avg_speed_mph") + " / count(*)")} AS avg_speed_mph,
            {round_sql(total("fare_per_mile") + " / count(*)")} AS avg_fare_per_mile,
            {round_sql("min(fare)")} AS min_fare,
            {round_sql("max(fare)")} AS max_fare,
            {round_sql("min(trip_miles)")} AS min_miles,
            {round_sql("max(trip_miles)")} AS max_miles
        FROM {clean_table} GROUP BY ALL"""


def with_zscores_sql(clean_table: str) -> str:
    """Return a query that adds z-scores to cleaned trips using the single-row ``baselines`` CTE."""
    metric_aliases = {
        "fare": "fare",
        "trip_miles": "miles",
        "trip_seconds": "seconds",
        "avg_speed_mph": "speed",
    }
    zscore_exprs = (
        zscore_sql(
            name,
            f"(SELECT avg_{alias} FROM baselines)",
            f"(SELECT std_{alias} FROM baselines)",
        )
        + f" AS {alias}_zscore"
        for name, alias in (metric_aliases | {"fare_per_mile": "fare_per_mile"}).items()
    )
    return f"SELECT *, {', '.join(zscore_exprs)} FROM {clean_table}"


def scored(cte_name: str, features_table: str) -> str:
    """Return CTEs, ending in ``cte_name``, that score ``features_table`` by traversing every tree in ``forest``."""
    feature_vector = (
        f"[{', '.join(f'coalesce({feature}, 0)::DOUBLE' for feature in FEATURE_LIST)}]"
    )
    traversal_sql = f"""
        SELECT point, model_version, tree_id, 1 AS node_id
        FROM (SELECT DISTINCT point FROM {cte_name}_points) JOIN roots ON true"""
    for _ in range(8):
        traversal_sql = f"""
            SELECT point, model_version, tree_id,
                if(feature < 0, node_id, 2 * node_id + (point[feature + 1] > threshold)::INT) AS node_id
            FROM ({traversal_sql}) JOIN forest USING (model_version, tree_id, node_id)"""
    return f"""
        {cte_name}_points AS MATERIALIZED (SELECT *, {feature_vector} AS point FROM {features_table}),
        {cte_name}_leaves AS MATERIALIZED (
            SELECT point, model_version, tree_id, node_depth + unbuilt AS length
            FROM ({traversal_sql}) JOIN forest USING (model_version, tree_id, node_id)),
        {cte_name}_scores AS MATERIALIZED (
            SELECT point, model_version, sum(length)::DOUBLE / count(*) AS path_length,
                -pow(2, -path_length / max(typical)) AS raw_score
            FROM {cte_name}_leaves JOIN roots USING (model_version, tree_id) GROUP BY point, model_version),
        {cte_name} AS MATERIALIZED (FROM {cte_name}_points JOIN {cte_name}_scores USING (point))"""


def forest_ctes(condition: str) -> str:
    """Return the ``forest`` and ``roots`` CTEs for saved nodes matching the condition. Decimals keep ties exact."""
    return f"""
        forest AS MATERIALIZED (
            SELECT *, (CASE WHEN n_rows <= 2 THEN n_rows - 1
                ELSE 2 * (ln(n_rows - 1) + 0.5772156649015329e0) - 2e0 * (n_rows - 1) / n_rows
            END)::DECIMAL(30, 14) AS unbuilt
            FROM forest_nodes WHERE {condition}),
        roots AS (SELECT model_version, tree_id, unbuilt::DOUBLE AS typical FROM forest WHERE node_id = 1)"""


def percentile(expr: str, pct: str = "5") -> str:
    """Return a SQL aggregate for a linearly interpolated percentile, using integer arithmetic for its position."""
    position = f"({pct} * (count(*) - 1))"
    lower, upper = (
        f"list_sort(list({expr}))[({position} + {offset}) // 100 + 1]"
        for offset in (0, 99)
    )
    return f"({lower} + ({upper} - {lower}) * ({position} % 100 / 100e0))"


def load_window_ctes(last_month: str = "2023-06-01") -> str:
    """Return the CTEs ``windows`` (31 days from the start of each month) and ``windowed`` (source rows per window)."""
    return f"""
        windows AS (
            SELECT opens::DATE AS window_start, opens::DATE + 31 AS window_end
            FROM generate_series(DATE '2023-01-01', DATE '{last_month}', INTERVAL 1 MONTH) AS months(opens)),
        windowed AS (
            FROM windows JOIN taxi_trips
            ON trip_start_timestamp >= window_start AND trip_start_timestamp < window_end)"""


NEW_KEY_PREDICATE = "NOT EXISTS (FROM raw_taxi_trips AS stored WHERE stored.unique_key = incoming.unique_key)"

BATCH_CTES = f"""{load_window_ctes()},
    batches AS (
        FROM windowed WHERE {METERED_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY window_start, unique_key ORDER BY {DEDUP_ORDER_BY}) = 1),
    first_loads AS (
        FROM batches QUALIFY unique_key IS NULL OR window_start = min(window_start) OVER (PARTITION BY unique_key)),
    march_inserts AS (
        SELECT {TRIP_COLUMNS} FROM batches AS incoming WHERE window_start = DATE '2023-03-01' AND {NEW_KEY_PREDICATE})"""

CLEAN_CTE = f"clean AS ({clean_trips_sql('raw_taxi_trips')})"

FEATURE_CTES = f"""{CLEAN_CTE},
    baselines AS MATERIALIZED (
        SELECT count(*) AS trips,
            avg(fare) AS avg_fare, {spread("fare")} AS std_fare,
            avg(trip_miles) AS avg_miles, {spread("trip_miles")} AS std_miles,
            avg(trip_seconds) AS avg_seconds, {spread("trip_seconds")} AS std_seconds,
            avg(avg_speed_mph) AS avg_speed, {spread("avg_speed_mph")} AS std_speed,
            avg(fare_per_mile) AS avg_fare_per_mile, {spread("fare_per_mile")} AS std_fare_per_mile
        FROM clean),
    features AS ({with_zscores_sql("clean")}),
    scorable AS (FROM features WHERE fare_zscore IS NOT NULL AND speed_zscore IS NOT NULL)"""

SCORED_CTES = f"""{FEATURE_CTES},
    {forest_ctes("model_version = (SELECT max(model_version) FROM forest_nodes)")},
    {scored("scored", "scorable")},
    cutoff AS MATERIALIZED (SELECT {percentile("raw_score")} AS score_offset FROM scored)"""

LABEL_COLUMNS = "raw_score - (FROM cutoff) AS anomaly_score, coalesce(raw_score < (FROM cutoff), false)::BIGINT AS is_anomaly"

LABELLED_CTES = f"{SCORED_CTES}, labelled AS (SELECT *, {LABEL_COLUMNS} FROM scored)"

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_LINE_PATTERN = ",".join([_FIELD_PATTERN] * 15)
_COLUMN_TYPES = (
    ["string"] * 2 + ["timestamp"] * 2 + ["bigint"] + ["double"] * 8 + ["string"] * 2
)
DECLARED_TYPES = dict(zip(TRIP_COLUMN_LIST, _COLUMN_TYPES))
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(\+00:00)?"
)
_CAST_BY_TYPE = {
    "string": "text",
    "timestamp": "try_cast(replace(text, '+00:00', '') AS TIMESTAMP)",
    "bigint": "try_cast(replace(text, '.0', '') AS BIGINT)",
    "double": "try_cast(nullif(text, 'NaN') AS DOUBLE)",
}
_TYPED_COLUMNS = ", ".join(
    f"max({_CAST_BY_TYPE[dtype]}) FILTER (WHERE column_name = '{name}') AS {name}"
    for name, dtype in DECLARED_TYPES.items()
)

BATCH_FILE_CTES = f"""
    data_lines AS (
        SELECT *, regexp_full_match(line_text, '{_LINE_PATTERN}') AS well_shaped FROM trip_batch_lines WHERE line_no <> 1),
    quoted_fields AS (
        SELECT batch_id, line_no, unnest(range(15)) AS place, unnest({TRIP_COLUMN_LIST}) AS column_name,
            unnest({list(DECLARED_TYPES.values())}) AS declared_type,
            unnest(regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)) AS field
        FROM data_lines WHERE well_shaped),
    fields AS (
        SELECT *, nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '') AS text,
            regexp_full_match(text, '-?\\d+(\\.\\d+)?|NaN') AS is_double,
            regexp_full_match(text, '{_TIMESTAMP_PATTERN}') AND try_cast(text[:10] AS DATE) IS NOT NULL AS is_timestamp,
            text IS NULL OR CASE declared_type WHEN 'double' THEN is_double WHEN 'timestamp' THEN is_timestamp
                WHEN 'bigint' THEN regexp_full_match(text, '-?\\d{{1,18}}(\\.0)?') ELSE true END AS fits
        FROM quoted_fields),
    typed AS (
        SELECT batch_id, line_no, arg_min(column_name, place) FILTER (WHERE NOT fits) AS bad_column, {_TYPED_COLUMNS}
        FROM fields GROUP BY batch_id, line_no),
    lines AS (
        SELECT *, well_shaped AND bad_column IS NULL AS sound
        FROM data_lines LEFT JOIN typed USING (batch_id, line_no)),
    file_counts AS (
        SELECT batch_id, count(line_no) AS data_lines, {count_if_sql("NOT sound")} AS malformed_lines,
            {count_if_sql("sound AND (fare > 0) IS NOT TRUE")} AS bad_fare,
            {count_if_sql("sound AND (trip_miles > 0) IS NOT TRUE")} AS bad_miles,
            {count_if_sql("sound AND trip_start_timestamp IS NULL")} AS null_start,
            {count_if_sql("sound")} - count(DISTINCT [unique_key]) FILTER (WHERE sound) AS duplicate_rows
        FROM (SELECT DISTINCT batch_id FROM trip_batch_lines) LEFT JOIN lines USING (batch_id) GROUP BY batch_id),
    files AS (
        SELECT *, CASE WHEN data_lines = 0 OR malformed_lines + bad_fare + bad_miles + null_start > 0 THEN 'fail'
            WHEN duplicate_rows > 0 THEN 'warn' ELSE 'pass' END AS verdict
        FROM file_counts),
    file_firsts AS (
        FROM lines WHERE batch_id IN (SELECT batch_id FROM files WHERE verdict <> 'fail')
        QUALIFY line_no = min(line_no) OVER (PARTITION BY batch_id, unique_key)),
    file_inserts AS (
        FROM file_firsts AS incoming WHERE {NEW_KEY_PREDICATE}
        QUALIFY unique_key IS NULL OR batch_id = min(batch_id) OVER (PARTITION BY unique_key))"""

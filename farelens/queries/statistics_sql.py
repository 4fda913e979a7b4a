"""DuckDB reference SQL for the baseline and z-score queries."""

from farelens.queries.common_sql import (
    CLEAN_CTE,
    FEATURE_LIST,
    FEATURE_CTES,
    MAX_ABS_ZSCORE,
    spread,
    zscore_sql,
)

_ZSCORES = FEATURE_LIST[:5]

_MEASURED_CTES = f"""{CLEAN_CTE},
    measured AS (
        SELECT date_trunc('month', trip_date)::DATE AS month_start,
            unnest(['fare', 'trip_miles', 'trip_seconds', 'avg_speed_mph', 'fare_per_mile']) AS measure,
            unnest([fare, trip_miles, trip_seconds, avg_speed_mph, fare_per_mile]) AS value
        FROM clean)"""

MEASURED_VALUES = f"WITH {_MEASURED_CTES} FROM measured"

GLOBAL_STATS = f"WITH {FEATURE_CTES} FROM baselines"

RUNNING_GLOBAL_STATS = f"""
    WITH {_MEASURED_CTES}
    SELECT months.month_start, measure,
        count(*) FILTER (WHERE measured.month_start = months.month_start) AS month_trips,
        avg(value) FILTER (WHERE measured.month_start = months.month_start) AS month_mean,
        count(*) AS history_trips, avg(value) AS history_mean, {spread("value")} AS history_stddev
    FROM (SELECT DISTINCT month_start FROM measured) AS months
    JOIN measured ON measured.month_start <= months.month_start
    GROUP BY months.month_start, measure"""

ZSCORE_OUTLIERS = f"""
    WITH {FEATURE_CTES}
    SELECT unique_key, trip_date, company, {", ".join(_ZSCORES)}, {MAX_ABS_ZSCORE} AS max_abs_zscore,
        {_ZSCORES}[list_position([{", ".join(f"abs({name})" for name in _ZSCORES)}], max_abs_zscore)] AS worst_feature
    FROM features WHERE max_abs_zscore > 3"""

_ROUTE_ZSCORES = ", ".join(
    f"{zscore_sql(measure, f'avg({measure}) OVER route', spread(measure, 'OVER route'))} AS {name}"
    for measure, name in zip(["fare", "trip_miles", "trip_seconds"], _ZSCORES)
)

ROUTE_ZSCORE_OUTLIERS = f"""
    WITH {CLEAN_CTE}
    SELECT unique_key, trip_date, pickup_community_area, dropoff_community_area, count(*) OVER route AS route_trips,
        {_ROUTE_ZSCORES}
    FROM clean WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
    WINDOW route AS (PARTITION BY pickup_community_area, dropoff_community_area)
    QUALIFY greatest(abs(fare_zscore), abs(miles_zscore), abs(seconds_zscore)) > 3"""

_OUTLIER_PREDICATE = f"coalesce(abs({zscore_sql('value', 'avg(value) OVER whole', spread('value', 'OVER whole'))}) > 3, false)"

ITERATIVE_ZSCORE_CLIPPING = f"""
    WITH RECURSIVE {_MEASURED_CTES},
    survivors AS (
        SELECT measure, value, 0::BIGINT AS rounds FROM measured
        UNION ALL
        SELECT measure, value, rounds + 1
        FROM (SELECT *, {_OUTLIER_PREDICATE} AS beyond FROM survivors WINDOW whole AS (PARTITION BY measure))
        QUALIFY bool_or(beyond) OVER (PARTITION BY measure) AND NOT beyond),
    kept AS (FROM survivors QUALIFY rounds = max(rounds) OVER (PARTITION BY measure))
    SELECT measure, coalesce(max(rounds), 0) AS rounds, count(value) AS kept_trips,
        (SELECT count(*) FROM clean) - count(value) AS removed_trips,
        avg(value) AS mean_value, {spread("value")} AS stddev_value, min(value) AS min_value, max(value) AS max_value
    FROM unnest(['fare', 'trip_miles', 'trip_seconds', 'avg_speed_mph', 'fare_per_mile']) AS t(measure)
    LEFT JOIN kept USING (measure) GROUP BY measure"""

MODEL_INPUT = f"""
    WITH {FEATURE_CTES}
    SELECT unique_key, trip_date, trip_hour, day_of_week, trip_month, fare, trip_miles, trip_seconds, tip_percentage,
        avg_speed_mph, fare_per_mile, COLUMNS('_zscore$'), payment_type, company, COLUMNS('_community_area$')
    FROM scorable"""

FEATURE_MATRIX = f"""
    WITH {FEATURE_CTES}
    SELECT unique_key, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in FEATURE_LIST)} FROM scorable"""

FEATURE_DRIFT = f"""
    WITH {FEATURE_CTES},
    measured AS (
        SELECT date_trunc('month', trip_date)::DATE AS own_month, unnest({FEATURE_LIST}) AS feature,
            unnest([fare, trip_miles, trip_seconds, avg_speed_mph, fare_per_mile, trip_hour, day_of_week]) AS value
        FROM scorable),
    binned AS (
        SELECT own_month, feature, if(feature NOT LIKE '%zscore', value,
            20 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1) // count(*) OVER (PARTITION BY feature)) AS bin
        FROM measured),
    sides AS (
        SELECT month_start, feature, bin, count(*) FILTER (WHERE own_month = month_start) AS recent,
            count(*) FILTER (WHERE own_month < month_start) AS earlier
        FROM (SELECT DISTINCT own_month AS month_start FROM binned) JOIN binned ON own_month <= month_start
        GROUP BY ALL),
    totals AS (
        SELECT month_start, feature, sum(recent)::BIGINT AS trips, sum(earlier)::BIGINT AS earlier_trips
        FROM sides GROUP BY ALL)
    SELECT month_start, feature, trips, earlier_trips,
        sum(abs(recent / trips - earlier / nullif(earlier_trips, 0))) / 2 AS shifted_share
    FROM sides JOIN totals USING (month_start, feature) GROUP BY ALL"""

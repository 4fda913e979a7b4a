"""DuckDB SQL reference queries for the anomaly reports."""

from farelens.queries.common_sql import (
    LABELLED_CTES,
    MAX_ABS_ZSCORE,
    count_if_sql,
    round_sql,
    total,
)

_COUNT_AGGREGATES = f"count(*) AS trips, {count_if_sql('is_anomaly = 1')} AS anomalies"

ANOMALY_RATE = f"""
    WITH {LABELLED_CTES}
    SELECT {_COUNT_AGGREGATES}, {round_sql("anomalies / nullif(trips, 0) * 100")} AS anomaly_pct FROM labelled"""

ANOMALIES_PER_DAY = f"WITH {LABELLED_CTES} SELECT trip_date, {_COUNT_AGGREGATES} FROM labelled GROUP BY trip_date"

TOP_ANOMALY_COMPANIES = f"""
    WITH {LABELLED_CTES}
    SELECT row_number() OVER (ORDER BY anomalies DESC, company NULLS LAST) AS company_rank, *
    FROM (SELECT company, {_COUNT_AGGREGATES} FROM labelled GROUP BY company) QUALIFY company_rank <= 10"""

SCORE_HISTOGRAM = f"""
    WITH {LABELLED_CTES}
    SELECT floor(anomaly_score / 1e-2)::BIGINT AS score_bin, score_bin * 1e-2 AS bin_start, count(*) AS trips
    FROM labelled GROUP BY score_bin"""

ANOMALIES_BY_WEEKDAY_HOUR = f"""
    WITH {LABELLED_CTES}
    SELECT day_of_week, trip_hour, {_COUNT_AGGREGATES}, avg(is_anomaly) AS anomaly_share,
        avg(is_anomaly) / (SELECT nullif(avg(is_anomaly), 0) FROM labelled) AS lift
    FROM labelled GROUP BY day_of_week, trip_hour"""

ANOMALY_PROFILE = f"""
    WITH {LABELLED_CTES}
    SELECT is_anomaly, measure, count(*) AS trips, avg(value) AS mean_value, min(value) AS min_value,
        median(value) AS median_value, max(value) AS max_value
    FROM (UNPIVOT labelled ON fare, trip_miles, avg_speed_mph, fare_per_mile INTO NAME measure VALUE value)
    GROUP BY is_anomaly, measure"""

ZSCORE_FOREST_AGREEMENT = f"""
    WITH {LABELLED_CTES}
    SELECT date_trunc('month', trip_date)::DATE AS month_start,
        {count_if_sql("is_anomaly = 1 AND outlier")} AS flagged_by_both,
        {count_if_sql("is_anomaly = 1 AND NOT outlier")} AS forest_only,
        {count_if_sql("is_anomaly = 0 AND outlier")} AS zscore_only,
        {count_if_sql("is_anomaly = 0 AND NOT outlier")} AS flagged_by_neither
    FROM (SELECT *, {MAX_ABS_ZSCORE} > 3 AS outlier FROM labelled) GROUP BY month_start"""

TAXI_ANOMALY_RATES = f"""
    WITH {LABELLED_CTES}
    SELECT taxi_id, {_COUNT_AGGREGATES}, avg(is_anomaly) AS anomaly_share, {total("fare * is_anomaly")} AS anomalous_fare,
        min(anomaly_score) AS worst_score, first(unique_key ORDER BY anomaly_score, unique_key NULLS LAST) AS worst_key
    FROM labelled WHERE taxi_id IS NOT NULL GROUP BY taxi_id"""

ROUTE_ANOMALY_RATES = f"""
    WITH {LABELLED_CTES}
    SELECT pickup_community_area, dropoff_community_area, {_COUNT_AGGREGATES}, anomalies / trips AS anomaly_share,
        avg(avg_speed_mph) FILTER (WHERE is_anomaly = 0) AS normal_avg_speed_mph,
        avg(avg_speed_mph) FILTER (WHERE is_anomaly = 1) AS anomalous_avg_speed_mph,
        avg(fare_per_mile) FILTER (WHERE is_anomaly = 0) AS normal_fare_per_mile,
        avg(fare_per_mile) FILTER (WHERE is_anomaly = 1) AS anomalous_fare_per_mile
    FROM labelled GROUP BY pickup_community_area, dropoff_community_area"""

"""DuckDB reference SQL for the data marts and business reports."""

from farelens.queries.common_sql import (
    BATCH_CTES,
    CLEAN_CTE,
    FEATURE_CTES,
    clean_trips_sql,
    round_sql,
    hourly_summary_sql,
    total,
)

CLEAN_TRIPS = clean_trips_sql("raw_taxi_trips")

TRIPS_SUMMARY = f"WITH {CLEAN_CTE} {hourly_summary_sql('clean')}"

ANOMALY_FEATURES = f"""
    WITH {FEATURE_CTES}
    SELECT unique_key, taxi_id, trip_date, trip_hour, day_of_week, trip_month, fare, trip_miles, trip_seconds, tips,
        tip_percentage, avg_speed_mph, fare_per_mile, payment_type, company, pickup_community_area,
        dropoff_community_area, COLUMNS('_zscore$')
    FROM features"""

BUILD_MARTS = f"""
    WITH {FEATURE_CTES},
    trip_days AS (SELECT trip_date, count(*) AS trips, max(fare_zscore) AS max_fare_zscore FROM features GROUP BY ALL)
    SELECT trip_date, trips AS view_rows, count(*) AS summary_rows, sum(total_trips)::BIGINT AS summary_trips,
        {total("total_fare")} AS summary_fare, trips AS feature_rows, max_fare_zscore
    FROM ({hourly_summary_sql("clean")}) JOIN trip_days USING (trip_date) GROUP BY ALL"""

INCREMENTAL_SUMMARY_REFRESH = f"""
    WITH {BATCH_CTES},
    clean AS ({clean_trips_sql("(FROM raw_taxi_trips UNION ALL FROM march_inserts)")})
    SELECT *, trip_date IN (SELECT trip_date FROM ({clean_trips_sql("march_inserts")})) AS refreshed
    FROM ({hourly_summary_sql("clean")})"""

TRIPS_BY_WEEKDAY = f"WITH {CLEAN_CTE} SELECT day_of_week, count(*) AS total_trips FROM clean GROUP BY ALL"

REVENUE_BY_HOUR = f"""
    WITH {CLEAN_CTE}
    SELECT trip_hour, count(*) AS total_trips, {round_sql(total("trip_total"))} AS total_revenue
    FROM clean GROUP BY ALL"""

TOP_COMPANIES = f"""
    WITH {CLEAN_CTE}
    SELECT row_number() OVER (ORDER BY count(*) DESC, company NULLS LAST) AS company_rank,
        company, count(*) AS total_trips
    FROM clean GROUP BY company QUALIFY company_rank <= 10"""

PAYMENT_MIX = f"""
    WITH {CLEAN_CTE}
    SELECT payment_type, count(*) AS total_trips, count(*) / (SELECT count(*) FROM clean) AS trip_share
    FROM clean GROUP BY payment_type"""

COMPANY_MONTH_TOTALS = f"""
    WITH {CLEAN_CTE}
    SELECT CASE WHEN grouping(company) = 0 THEN if(grouping(month_start) = 0, 'company_month', 'company')
            ELSE if(grouping(month_start) = 0, 'month', 'all') END AS grain,
        month_start, company, count(*) AS total_trips, count(DISTINCT taxi_id) AS unique_taxis,
        {round_sql(total("trip_total"))} AS total_revenue, min(fare) AS min_fare, max(fare) AS max_fare
    FROM (SELECT *, date_trunc('month', trip_date)::DATE AS month_start FROM clean)
    GROUP BY CUBE (month_start, company) HAVING count(*) > 0"""

# The exact counts that the sketches estimate.
EXACT_ACTIVE_TAXIS = f"""
    WITH {CLEAN_CTE}
    SELECT days.company, days.trip_date, count(*) AS trips_28d, count(DISTINCT taxi_id) AS taxis_28d
    FROM (SELECT DISTINCT company, trip_date FROM clean) AS days
    JOIN clean ON clean.company IS NOT DISTINCT FROM days.company AND days.trip_date - clean.trip_date BETWEEN 0 AND 27
    GROUP BY ALL"""

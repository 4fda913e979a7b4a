"""Aggregations of cleaned trips: the hourly summary, monthly totals and mergeable sketches of active taxis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelens.frames import aggregate, alias_expressions, project
from farelens.functions import temporal
from farelens.functions.numeric import exact_mean, exact_sum, round_half_away
from farelens.schema import MEASURES

SUMMARY_KEY = ("trip_date", "trip_hour", "payment_type", "company")

_DIMENSION_SCHEMA = {
    "trip_date": "date",
    "trip_hour": "bigint",
    "day_of_week": "bigint",
    "trip_month": "bigint",
    "payment_type": "string",
    "company": "string",
}
_MEASURE_COLUMNS = (*MEASURES, "tips", "tip_percentage", "trip_total")
_COUNT_AGGREGATES = {
    "total_trips": "count_if(measured)",
    "unique_taxis": "count(DISTINCT taxi_id)",
}
_AMOUNT_AGGREGATES = {
    "total_fare": exact_sum("fare"),
    "avg_fare": exact_mean("fare"),
    "total_tips": exact_sum("tips"),
    "avg_tip_pct": exact_mean("tip_percentage"),
    "total_revenue": exact_sum("trip_total"),
    "avg_miles": exact_mean("trip_miles"),
    "avg_duration_min": "avg(trip_seconds) / 60D",
    "avg_speed_mph": exact_mean("avg_speed_mph"),
    "avg_fare_per_mile": exact_mean("fare_per_mile"),
    "min_fare": "min(fare)",
    "max_fare": "max(fare)",
    "min_miles": "min(trip_miles)",
    "max_miles": "max(trip_miles)",
}
SUMMARY_SCHEMA = (
    _DIMENSION_SCHEMA
    | dict.fromkeys(_COUNT_AGGREGATES, "bigint")
    | dict.fromkeys(_AMOUNT_AGGREGATES, "double")
)

# 2 ** 14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def hourly_summary(clean_trips: DataFrame) -> DataFrame:
    """Aggregate trip metrics by date, hour, payment type and company. Null keys form their own groups.

    The distinct taxi count makes Spark aggregate by group and taxi first, which also spreads skewed groups over tasks.
    Each trip is exploded into a taxi row and a measures row, so partial sums are shuffled per group and not per taxi.
    """
    exploded = project(
        project(clean_trips, "*", measured="explode(array(true, false))"),
        *_DIMENSION_SCHEMA,
        "measured",
        taxi_id="if(measured, NULL, taxi_id)",
        **{name: f"if(measured, {name}, NULL)" for name in _MEASURE_COLUMNS},
    )
    aggregated = aggregate(
        exploded, *_DIMENSION_SCHEMA, **_COUNT_AGGREGATES, **_AMOUNT_AGGREGATES
    )
    return project(
        aggregated,
        *_DIMENSION_SCHEMA,
        *_COUNT_AGGREGATES,
        **{name: round_half_away(name, 2) for name in _AMOUNT_AGGREGATES},
    )


def company_month_totals(clean_trips: DataFrame) -> DataFrame:
    """Aggregate trips, exact distinct taxis and revenue by company and month, with subtotals and a grand total.

    ``grain`` identifies the aggregation level. Trips are pre-aggregated to one row per month, company and taxi, so the
    cube only expands those rows to the four grains.
    """
    per_taxi = aggregate(
        project(clean_trips, "*", month_start=temporal.month_start("trip_date")),
        "month_start",
        "company",
        "taxi_id",
        trips="count(*)",
        revenue=exact_sum("trip_total"),
        lowest="min(fare)",
        highest="max(fare)",
    )
    totals = {
        "total_trips": "sum(trips)",
        "unique_taxis": "count(DISTINCT taxi_id)",
        "total_revenue": round_half_away(exact_sum("revenue"), 2),
        "min_fare": "min(lowest)",
        "max_fare": "max(highest)",
    }
    grain = {
        "grain": "array('company_month', 'month', 'company', 'all')[CAST(grouping_id() AS INT)]"
    }
    cube = per_taxi.cube("month_start", "company").agg(
        *map(expr, alias_expressions(grain | totals))
    )
    return project(cube, "grain", "month_start", "company", *totals)


def daily_taxi_sketches(clean_trips: DataFrame) -> DataFrame:
    """Return the trip count and a HyperLogLog sketch of taxis per company and day, mergeable over any date range."""
    # Hash first, because the sketch would ignore empty strings.
    taxi_hash = "if(taxi_id IS NULL, NULL, xxhash64(taxi_id))"
    sketch = f"hll_sketch_agg({taxi_hash}, {SKETCH_PRECISION})"
    return aggregate(
        clean_trips, "company", "trip_date", trips="count(*)", taxis=sketch
    )


def trailing_active_taxis(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Return exact trip and approximate taxi counts for the ``days`` days ending on each day a company was active."""
    exploded = project(sketches, "*", days_later=f"explode(sequence(0, {days - 1}))")
    exploded = project(
        exploded,
        "company",
        "trips",
        "taxis",
        own_day="days_later = 0",
        trip_date="trip_date + days_later",
    )
    totals = {
        f"trips_{days}d": "sum(trips)",
        f"taxis_{days}d": "hll_sketch_estimate(hll_union_agg(taxis))",
    }
    rolling_totals = aggregate(
        exploded, "company", "trip_date", active="any(own_day)", **totals
    )
    return rolling_totals.filter("active").drop("active")

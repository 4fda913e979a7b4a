"""Business reports over any DataFrame with ``total_trips`` and ``total_revenue``, such as the hourly summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from farelens.frames import aggregate, over, project
from farelens.functions.numeric import exact_sum, round_half_away

TOP_COMPANIES = 10


def per_trip_totals(clean_trips: DataFrame) -> DataFrame:
    """Add the report input columns to cleaned trips, so reports can run without building the summary first."""
    return project(clean_trips, "*", total_trips="1L", total_revenue="trip_total")


def trips_by_weekday(totals: DataFrame) -> DataFrame:
    """Count trips per day of the week (1 = Sunday, 7 = Saturday)."""
    return aggregate(totals, "day_of_week", total_trips="sum(total_trips)")


def revenue_by_hour(totals: DataFrame) -> DataFrame:
    """Sum trips and revenue per hour of the day."""
    revenue = round_half_away(exact_sum("total_revenue"), 2)
    return aggregate(
        totals, "trip_hour", total_trips="sum(total_trips)", total_revenue=revenue
    )


def top_companies(totals: DataFrame, count: int = TOP_COMPANIES) -> DataFrame:
    """Return the ``count`` companies with the most trips."""
    return rank_companies(
        aggregate(totals, "company", total_trips="sum(total_trips)"),
        "total_trips",
        count,
    )


def payment_mix(totals: DataFrame) -> DataFrame:
    """Return each payment type's trip count and share of all trips."""
    payment_totals = aggregate(totals, "payment_type", total_trips="sum(total_trips)")
    all_trips = aggregate(payment_totals, all_trips="sum(total_trips)").scalar()
    return payment_totals.withColumn("trip_share", col("total_trips") / all_trips)


def rank_companies(companies: DataFrame, measure: str, count: int) -> DataFrame:
    """Return the top ``count`` companies by ``measure``, ranked from 1. Ties are broken by name, nulls last."""
    top_n = companies.orderBy(desc(measure), asc_nulls_last("company")).limit(count)
    rank = f"row_number() {over([], f'{measure} DESC, company NULLS LAST')}"
    return project(top_n, f"CAST({rank} AS BIGINT) AS company_rank", "*")

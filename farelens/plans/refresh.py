"""Run the end-to-end pipeline from the source to the dashboard tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from farelens.concurrency import run_concurrently
from farelens.forest.training import DEFAULT_FOREST_SETTINGS, ForestSettings
from farelens.frames import aggregate, project, union_all
from farelens.functions import temporal
from farelens.functions.numeric import exact_sum, round_half_away
from farelens.operators import anomaly_reports, reports
from farelens.plans.detection import RESULTS_TABLE, detect_anomalies
from farelens.plans.loading import GateError, backfill
from farelens.plans.marts import FEATURE_TABLE, SUMMARY_TABLE, build_marts
from farelens.sources.warehouse import Warehouse

# Maps each report table to its source table and the function that builds it.
REPORTS = {
    "trips_by_weekday": (SUMMARY_TABLE, reports.trips_by_weekday),
    "revenue_by_hour": (SUMMARY_TABLE, reports.revenue_by_hour),
    "top_companies": (SUMMARY_TABLE, reports.top_companies),
    "payment_mix": (SUMMARY_TABLE, reports.payment_mix),
    "anomalies_per_day": (RESULTS_TABLE, anomaly_reports.anomalies_per_day),
    "top_anomaly_companies": (RESULTS_TABLE, anomaly_reports.top_anomaly_companies),
    "score_histogram": (RESULTS_TABLE, anomaly_reports.score_histogram),
}


def full_refresh(
    source: DataFrame,
    first_month: date,
    last_month: date,
    warehouse: Warehouse,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Backfill, build the marts, detect anomalies and write the reports. A failed stage aborts the run.

    Returns daily counts of loaded, valid, scored and anomalous trips, along with the revenue from valid trips.
    """
    raw_table = warehouse.raw_trips()
    results_table = warehouse.table(RESULTS_TABLE)
    if all(
        result.problems
        for result in backfill(source, first_month, last_month, raw_table)
    ):
        raise GateError("Every window failed its checks.")
    marts = build_marts(warehouse, raw_table.name)
    detect_anomalies(warehouse.table(FEATURE_TABLE), results_table, settings)
    write_reports(warehouse)
    return _build_daily_funnel(raw_table.read(), marts.clean, results_table.read())


def write_reports(warehouse: Warehouse) -> None:
    """Overwrite the seven report tables."""
    reports_by_name = {
        name: build_fn(warehouse.table(source_table_name).read())
        for name, (source_table_name, build_fn) in REPORTS.items()
    }
    run_concurrently(
        warehouse.spark,
        (
            partial(warehouse.table(name).replace, report)
            for name, report in reports_by_name.items()
        ),
    )


def _build_daily_funnel(
    raw_trips: DataFrame, valid_trips: DataFrame, scored_trips: DataFrame
) -> DataFrame:
    funnel_stages = union_all(
        [
            project(raw_trips, "trip_date", loaded="true"),
            project(valid_trips, "trip_date", "trip_total", valid="true"),
            project(scored_trips, "is_anomaly", trip_date=temporal.day("trip_date")),
        ]
    )
    return aggregate(
        funnel_stages,
        "trip_date",
        loaded_trips="count(loaded)",
        valid_trips="count(valid)",
        total_revenue=round_half_away(exact_sum("trip_total"), 2),
        scored_trips="count(is_anomaly)",
        anomalies="count_if(is_anomaly = 1)",
    )

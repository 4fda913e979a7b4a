"""Z-score standardisation and outlier detection for trip measures."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from farelens.frames import aggregate, with_columns_evaluated_once, project
from farelens.functions import temporal
from farelens.functions.numeric import double, sample_stddev, zscore
from farelens.operators.joins import join_group_summary, pin
from farelens.operators.moments import (
    deviation,
    unpivot_measures,
    moment_exprs,
    with_running_moments,
)
from farelens.schema import (
    KEY_COLUMN,
    MEASURES,
    ROUTE_COLUMNS,
    ZSCORE_COLUMN_BY_MEASURE,
    ZSCORES,
)

OUTLIER_THRESHOLD = 3.0

_SHORT_NAMES = dict(
    zip(MEASURES, ("fare", "miles", "seconds", "speed", "fare_per_mile"))
)

# The columns of the feature mart that come before the z-scores.
_MART_COLUMNS = (
    "unique_key",
    "taxi_id",
    "trip_date",
    "trip_hour",
    "day_of_week",
    "trip_month",
    "fare",
    "trip_miles",
    "trip_seconds",
    "tips",
    "tip_percentage",
    "avg_speed_mph",
    "fare_per_mile",
    "payment_type",
    "company",
    *ROUTE_COLUMNS,
)


@dataclass(frozen=True)
class Baselines:
    """The mean and sample standard deviation of each measure, computed over ``trips`` historical trips."""

    trips: int
    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def of(cls, clean_trips: DataFrame) -> Self:
        """Compute the baselines in one pass over cleaned trips."""
        stats = global_stats(clean_trips).first()
        means = {
            measure: stats[f"avg_{short_name}"]
            for measure, short_name in _SHORT_NAMES.items()
        }
        stddevs = {
            measure: stats[f"std_{short_name}"]
            for measure, short_name in _SHORT_NAMES.items()
        }
        return cls(stats.trips, means, stddevs)


def global_stats(clean_trips: DataFrame) -> DataFrame:
    """Return one row with the trip count and each measure's mean (``avg_``) and sample standard deviation (``std_``)."""
    stats = {}
    for measure, short_name in _SHORT_NAMES.items():
        stats |= {
            f"avg_{short_name}": f"avg({measure})",
            f"std_{short_name}": sample_stddev(measure),
        }
    return aggregate(clean_trips, trips="count(*)", **stats)


def with_zscores(clean_trips: DataFrame, baselines: Baselines) -> DataFrame:
    """Add the five z-scores. The baselines are inlined as literals, so this needs no join and works on streams."""
    zscore_exprs = {
        name: zscore(
            measure,
            double(baselines.means[measure]),
            double(baselines.deviations[measure]),
        )
        for measure, name in ZSCORE_COLUMN_BY_MEASURE.items()
    }
    return project(clean_trips, "*", **zscore_exprs)


def build_feature_mart(
    clean_trips: DataFrame, baselines: Baselines | None = None
) -> DataFrame:
    """Return every cleaned trip with its z-scores. By default, the baselines are computed from the same trips."""
    return project(
        with_zscores(clean_trips, baselines or Baselines.of(clean_trips)),
        *_MART_COLUMNS,
        *ZSCORES,
    )


def largest_zscore(columns: Sequence[str] = ZSCORES) -> str:
    """Build a SQL expression for a row's largest absolute z-score, ignoring nulls."""
    return f"greatest({', '.join(f'abs({column})' for column in columns)})"


def find_outliers(
    features: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return trips whose largest absolute z-score exceeds ``threshold``, with that score and its column name."""
    outliers = with_columns_evaluated_once(
        features, max_abs_zscore=largest_zscore()
    ).filter(f"max_abs_zscore > {double(threshold)}")
    when_clauses = " ".join(f"WHEN abs({name}) THEN '{name}'" for name in ZSCORES)
    output_columns = (KEY_COLUMN, "trip_date", "company", *ZSCORES, "max_abs_zscore")
    return project(
        outliers,
        *output_columns,
        worst_feature=f"CASE max_abs_zscore {when_clauses} END",
    )


def find_route_outliers(
    clean_trips: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return trips whose fare, distance or duration is a z-score outlier among trips between the same two areas."""
    measures = ("fare", "trip_miles", "trip_seconds")
    trips_with_route = project(
        clean_trips, KEY_COLUMN, "trip_date", *ROUTE_COLUMNS, *measures
    ).dropna(subset=list(ROUTE_COLUMNS))
    route_stats = aggregate(
        trips_with_route,
        *ROUTE_COLUMNS,
        route_trips="count(*)",
        **{f"{name}_mean": f"avg({name})" for name in measures},
        **{f"{name}_deviation": sample_stddev(name) for name in measures},
    )
    zscore_exprs = {
        ZSCORE_COLUMN_BY_MEASURE[name]: zscore(
            name, f"{name}_mean", f"{name}_deviation"
        )
        for name in measures
    }
    joined = join_group_summary(
        trips_with_route, pin(route_stats), ROUTE_COLUMNS, weight="route_trips"
    )
    scored = project(
        joined, KEY_COLUMN, "trip_date", *ROUTE_COLUMNS, "route_trips", **zscore_exprs
    )
    return scored.filter(f"{largest_zscore(list(zscore_exprs))} > {double(threshold)}")


def running_stats(clean_trips: DataFrame) -> DataFrame:
    """Compute each measure's monthly mean and cumulative baselines through each month's end, in a single scan."""
    values = unpivot_measures(
        clean_trips, MEASURES, f"{temporal.month_start('trip_date')} AS month_start"
    )
    monthly_moments = aggregate(
        values, "month_start", "measure", **moment_exprs("value")
    )
    return project(
        with_running_moments(monthly_moments, ["measure"], "month_start"),
        "month_start",
        "measure",
        month_trips="size",
        month_mean="mean",
        history_trips="running_size",
        history_mean="running_mean",
        history_stddev=deviation("running_"),
    )

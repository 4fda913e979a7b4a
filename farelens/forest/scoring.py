"""Score trips with an isolation forest and flag the lowest scores as anomalies."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from farelens.forest.inputs import scorable
from farelens.forest.model import Forest, with_model_column
from farelens.forest.training import DEFAULT_FOREST_SETTINGS
from farelens.frames import create_local_dataframe, project
from farelens.functions import temporal
from farelens.functions.numeric import double
from farelens.kernels.evaluation import PATH_LENGTH_UNIT, total_lengths
from farelens.operators.percentiles import compute_percentiles
from farelens.operators.zscores import Baselines, with_zscores
from farelens.sources.scratch import materialize, staged

# The columns of the results table.
RESULT_COLUMNS = (
    "unique_key",
    "trip_date",
    "fare",
    "trip_miles",
    "avg_speed_mph",
    "fare_per_mile",
    "anomaly_score",
    "is_anomaly",
    "payment_type",
    "company",
    "pickup_community_area",
    "dropoff_community_area",
)
_LABEL_COLUMNS = ("anomaly_score", "is_anomaly")


@dataclass(frozen=True)
class AnomalyDetector:
    """A forest with fixed historical baselines and score threshold, so new trips are scored independently of each other."""

    forest: Forest
    baselines: Baselines
    offset: float | None

    @classmethod
    def calibrate(
        cls,
        forest: Forest,
        history_df: DataFrame,
        contamination_pct: float = DEFAULT_FOREST_SETTINGS.contamination_pct,
    ) -> Self:
        """Compute the baselines and score threshold from cleaned historical trips."""
        baselines = Baselines.of(history_df)
        offset = compute_score_offset(
            scorable(with_zscores(history_df, baselines)), forest, contamination_pct
        )
        return cls(forest, baselines, offset)

    def label(self, clean_df: DataFrame) -> DataFrame:
        """Add scores and labels to cleaned trips, row by row."""
        return with_labels(
            with_scores(with_zscores(clean_df, self.baselines), self.forest),
            double(self.offset),
        )


def with_total_path_lengths(
    features_df: DataFrame, forests: Sequence[Forest]
) -> DataFrame:
    """Add ``total_lengths``, an array with the trip's total path length in each forest as an exact fixed-point integer."""
    forest_nodes = [forest.nodes for forest in forests]
    return with_model_column(
        features_df, "total_lengths", "array<bigint>", total_lengths, forest_nodes
    )


def path_length(total_length: str, num_trees: int) -> str:
    """Return a SQL expression for the mean path length, given the fixed-point total over ``num_trees`` trees."""
    return f"({total_length}) * {double(PATH_LENGTH_UNIT)} / {num_trees}"


def raw_score(mean_length: str, expected_length: float = 1.0) -> str:
    """Return a SQL expression that maps a mean path length to a score from -1 to 0. Lower is more anomalous."""
    return f"-pow(2D, -({mean_length}) / {double(expected_length)})"


def with_scores(features_df: DataFrame, forest: Forest) -> DataFrame:
    """Add the ``path_length`` and ``raw_score`` columns."""
    length_expr = path_length("total_lengths[0]", forest.trees)
    score_expr = raw_score(length_expr, forest.typical_length)
    lengths_df = with_total_path_lengths(features_df, [forest])
    return project(
        lengths_df,
        "* EXCEPT (total_lengths)",
        path_length=length_expr,
        raw_score=score_expr,
    )


def with_labels(scored_df: DataFrame, offset: str) -> DataFrame:
    """Add ``anomaly_score`` (raw score minus offset) and ``is_anomaly`` (1 if that is negative, otherwise 0)."""
    return project(
        scored_df,
        "*",
        anomaly_score=f"raw_score - {offset}",
        is_anomaly=f"if(raw_score < {offset}, 1L, 0L)",
    )


def compute_score_offset(
    features_df: DataFrame, forest: Forest, contamination_pct: float
) -> float | None:
    """Return the raw score at the contamination percentile, or ``None`` if there are no trips."""
    with staged(with_scores(features_df, forest).select("raw_score")) as scores_df:
        return score_offset(scores_df, contamination_pct)


def label_trips(
    features_df: DataFrame,
    forest: Forest,
    *columns: str,
    contamination_pct: float = DEFAULT_FOREST_SETTINGS.contamination_pct,
) -> DataFrame:
    """Return ``columns`` with scores and labels, flagging trips strictly below the exact contamination percentile.

    Scores are computed once and materialized, so the percentile search reads only the stored score column.
    """
    scored_df = materialize(
        project(with_scores(features_df, forest), *columns, "raw_score")
    )
    return with_labels(scored_df, double(score_offset(scored_df, contamination_pct)))


def anomaly_results(
    features_df: DataFrame,
    forest: Forest,
    contamination_pct: float = DEFAULT_FOREST_SETTINGS.contamination_pct,
) -> DataFrame:
    """Return all trips, including normal ones, in the results table schema, with ``trip_date`` as a midnight timestamp."""
    input_columns = (name for name in RESULT_COLUMNS if name not in _LABEL_COLUMNS)
    labelled_df = label_trips(
        features_df, forest, *input_columns, contamination_pct=contamination_pct
    )
    return project(
        labelled_df,
        **{name: name for name in RESULT_COLUMNS}
        | {"trip_date": temporal.start_of_day("trip_date")},
    )


def thresholds(
    scored_df: DataFrame, contamination_pcts: list[int], rank_error: float = 0.0
) -> DataFrame:
    """Return the trip count, score threshold and exact anomaly count for each contamination percentage."""
    percentiles_df = compute_percentiles(
        scored_df, "raw_score", contamination_pcts, rank_error=rank_error
    )
    settings_df = create_local_dataframe(
        scored_df.sparkSession, [[pct] for pct in contamination_pcts], {"pct": "bigint"}
    )
    return project(
        settings_df.join(percentiles_df, "pct", "left"),
        contamination_pct="pct",
        trips="coalesce(row_count, 0)",
        score_offset="percentile",
        anomalies="coalesce(rows_below, 0)",
    )


def score_offset(scored_df: DataFrame, contamination_pct: float) -> float | None:
    """Return the same threshold as ``compute_score_offset`` from already materialized raw scores."""
    row = compute_percentiles(scored_df, "raw_score", [contamination_pct]).first()
    return row.percentile if row else None

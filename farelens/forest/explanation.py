"""Explain anomaly scores with exact Shapley values of each trip's mean path length (Lundberg, Erion and Lee, 2018).

A split on an excluded feature averages both children, weighted by their training row counts. A negative Shapley value
shortens the path, making the trip more anomalous.
"""

from pyspark.sql import DataFrame

from farelens.forest.inputs import FEATURE_EXPRS
from farelens.forest.model import Forest, with_model_column
from farelens.frames import aggregate, over, project
from farelens.functions.numeric import double, round_half_away
from farelens.kernels import shapley
from farelens.schema import FEATURES

EXPLAINED_TRIPS = 10_000

_SHAPLEY_EXPRS = {name: f"phi[{position}]" for position, name in enumerate(FEATURES)}


def compute_shapley_values(
    features: DataFrame, forest: Forest, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols``, ``path_length``, and the ``base_value`` and per-feature ``phi_`` columns that sum to it."""
    base_value = double(forest.base_value)
    return project(
        _with_shapley_values(features, forest),
        *passthrough_cols,
        base_value=base_value,
        path_length=" + ".join([base_value, *_SHAPLEY_EXPRS.values()]),
        **{f"phi_{name}": phi for name, phi in _SHAPLEY_EXPRS.items()},
    )


def feature_importance(sample: DataFrame, forest: Forest) -> DataFrame:
    """Rank features by their mean absolute Shapley value over the given trips."""
    importance_exprs = {
        name: round_half_away(f"avg(abs({phi}))", 4)
        for name, phi in _SHAPLEY_EXPRS.items()
    }
    summary = aggregate(
        _with_shapley_values(sample, forest),
        sampled_trips="count(*)",
        **importance_exprs,
    )
    importances = summary.unpivot(
        "sampled_trips", list(FEATURES), "feature", "importance"
    )
    rank = f"CAST(row_number() {over([], 'importance DESC, feature')} AS BIGINT)"
    return project(
        importances,
        "feature",
        "importance",
        f"{rank} AS importance_rank",
        "sampled_trips",
    )


def find_top_contributors(
    features: DataFrame, forest: Forest, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` and the two features that shorten each trip's path the most."""
    contribution_structs = ", ".join(
        f"struct({phi} AS phi, {position} AS position, '{name}' AS name)"
        for position, (name, phi) in enumerate(_SHAPLEY_EXPRS.items())
    )
    return project(
        project(
            _with_shapley_values(features, forest),
            *passthrough_cols,
            causes=f"sort_array(array({contribution_structs}))",
        ),
        *passthrough_cols,
        first_feature="causes[0].name",
        first_phi="causes[0].phi",
        second_feature="causes[1].name",
        second_phi="causes[1].phi",
    )


def compute_shapley_dependence(features: DataFrame, forest: Forest) -> DataFrame:
    """Compute each feature's mean Shapley value per integer bin of the feature value."""
    effect_structs = ", ".join(
        f"struct('{name}' AS feature, floor({FEATURE_EXPRS[name]}) AS value_bin, {phi} AS effect)"
        for name, phi in _SHAPLEY_EXPRS.items()
    )
    effects = project(
        _with_shapley_values(features, forest), f"inline(array({effect_structs}))"
    )
    return aggregate(
        effects,
        "feature",
        "value_bin",
        trips="count(*)",
        mean_phi="avg(effect)",
        mean_abs_phi="avg(abs(effect))",
    )


def _with_shapley_values(features: DataFrame, forest: Forest) -> DataFrame:
    return with_model_column(
        features, "phi", "array<double>", shapley.shapley_values, forest.nodes
    )

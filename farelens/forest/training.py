"""Train isolation forests (Liu, Ting and Zhou, 2008).

A single pool of trips is sampled from the table. Trees are trained in batches, one per task, and each task draws its
trees' independent samples from the pool. Once the pool is sampled, training cost is independent of the table size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from farelens.forest.inputs import build_feature_matrix
from farelens.frames import project
from farelens.kernels.growth import grow_trees, draw_tree_samples
from farelens.operators.sampling import SEED, sample_exact, oversampled_size
from farelens.schema import FEATURES, NODE_SCHEMA, to_ddl

TREES_PER_TASK = 25


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters, including the percentage of training trips to flag."""

    trees: int = 100
    sample_size: int = 256
    seed: int = SEED
    contamination_pct: float = 5

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 2:
            raise ValueError(
                "A forest needs at least one tree, and at least two trips for each."
            )
        if self.seed < 0:
            raise ValueError("The seed must not be negative.")
        if not 0 < self.contamination_pct <= 50:
            raise ValueError(
                "The contamination must be above 0 and at most 50 percent."
            )

    @property
    def pool_size(self) -> int:
        """The number of rows needed to give every tree a disjoint sample."""
        return self.trees * self.sample_size


DEFAULT_FOREST_SETTINGS = ForestSettings()


def fit_forest(
    features_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Train a forest and return its node table. The result is independent of row order and partitioning."""
    trip_count = count_training_trips(features_df)
    pool_df = sample_exact(
        build_feature_matrix(features_df), settings.pool_size, settings.seed, trip_count
    )
    return fit_forest_from_pool(pool_df, trip_count, settings)


def count_training_trips(features_df: DataFrame) -> int:
    """Return the trip count, raising ``ValueError`` if there are fewer than two trips."""
    trip_count = features_df.count()
    if trip_count < 2:
        raise ValueError(
            f"An isolation forest needs at least two trips with z-scores, but there are {trip_count}."
        )
    return trip_count


def fit_forest_from_pool(
    pool_df: DataFrame,
    trip_count: int,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train a forest on a sample of ``pool_size`` out of ``trip_count`` trips and return its node table.

    ``pool_df`` must include the sampling hash column ``ticket``.
    """
    return _fit_forests_from_pools(pool_df, [], f"{trip_count}L", settings)


def fit_forest_per_group(
    features_df: DataFrame,
    keys: Sequence[str],
    size_column: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train one forest per group, all in a single job, and return the node tables with their grouping ``keys``.

    ``features_df`` is a feature matrix with the sampling columns ``draw`` and ``ticket``, and the size of each row's
    group in ``size_column``.
    """
    pools_df = features_df.filter(
        f"draw * {size_column} < {oversampled_size(settings.pool_size)}"
    )
    # Rehash, because the hashes that pass the sampling filter are not uniformly distributed.
    return _fit_forests_from_pools(
        project(pools_df, "* EXCEPT (ticket)", ticket="xxhash64(ticket)"),
        keys,
        size_column,
        settings,
    )


def _fit_forests_from_pools(
    pools_df: DataFrame,
    keys: Sequence[str],
    population_expr: str,
    settings: ForestSettings,
) -> DataFrame:
    num_trees = settings.trees
    sample_size = settings.sample_size
    seed = settings.seed
    first_tree_expr = f"explode(sequence(0, {num_trees - 1}, {TREES_PER_TASK}))"
    replicated_df = project(
        pools_df,
        *keys,
        "ticket",
        *FEATURES,
        population=population_expr,
        first_tree=first_tree_expr,
    )
    tree_batches = replicated_df.groupBy(*keys, "first_tree")

    def fit_tree_batch(pool: pa.Table) -> pa.Table:
        first_tree = pool["first_tree"][0].as_py()
        sample_indices = draw_tree_samples(
            pool["population"][0].as_py(), num_trees, sample_size, seed
        )
        nodes = grow_trees(
            pool,
            sample_indices,
            range(first_tree, min(first_tree + TREES_PER_TASK, num_trees)),
            seed,
        )
        for name in keys:
            nodes = nodes.append_column(name, pa.repeat(pool[name][0], nodes.num_rows))
        return nodes

    return tree_batches.applyInArrow(
        fit_tree_batch,
        to_ddl(NODE_SCHEMA | {c: dtype for c, dtype in pools_df.dtypes if c in keys}),
    )

"""Train one forest per company so that each fleet is scored against its own baseline.

A few large fleets account for most trips, so their forests are broadcast and their trips are scored without a shuffle.
The number of remaining forests grows with the data, so they stay in a table and are co-partitioned with their trips.
Those trips are split into shards of bounded size, and each company's forest is replicated to all of its shards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, desc, lit

from farelens.forest.inputs import build_feature_matrix
from farelens.forest.model import Forest, with_model_column
from farelens.forest.scoring import raw_score, with_labels
from farelens.forest.training import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    fit_forest_per_group,
)
from farelens.frames import aggregate, project, union_all
from farelens.kernels.dispatch import chosen_lengths
from farelens.kernels.shards import SHARD_COLUMNS, relative_lengths
from farelens.operators.joins import join_group_summary, pin
from farelens.operators.percentiles import compute_percentiles
from farelens.operators.sampling import (
    filter_sample_candidates,
    with_random_draws,
    oversampled_size,
    worth_narrowing,
)
from farelens.schema import FEATURES, KEY_COLUMN, NODE_SCHEMA
from farelens.sources.scratch import materialize, staged

FLEETS_SCORED_IN_PLACE = 8
TRIPS_PER_SHARD = 100_000

_SHOWN = (KEY_COLUMN, "trip_date", "company")
_POOL = "'pool'"


def label_per_company(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Score and label trips per company. Companies with fewer than ``sample_size`` trips share one ``pooled`` forest."""
    company_models = _assign_company_models(features, settings.sample_size)
    trip_counts = company_models.select("model", "model_trips").distinct()
    largest_fleets = dict(
        trip_counts.orderBy(desc("model_trips"), "model").take(FLEETS_SCORED_IN_PLACE)
    )
    trips = join_group_summary(
        build_feature_matrix(features, *_SHOWN),
        company_models,
        ["company"],
        weight="trips",
    ).drop("trips")
    is_sharded = ~col("model").isin(*largest_fleets)
    with staged(
        _fit_company_forests(trips, max(largest_fleets.values(), default=0), settings)
    ) as nodes:
        with staged(trips.filter(is_sharded)) as staged_trips:
            scored = _score_in_shards(staged_trips, nodes.filter(is_sharded))
        if largest_fleets:
            scored = scored.unionByName(
                materialize(_score_without_shuffle(trips, nodes, list(largest_fleets)))
            )
    thresholds = compute_percentiles(
        scored, "raw_score", [settings.contamination_pct], by=["model"]
    )
    labelled = with_labels(
        join_group_summary(scored, thresholds, ["model"], weight="row_count"),
        "percentile",
    )
    model_exprs = (f"model = {_POOL} AS pooled", "row_count AS model_trips")
    return project(labelled, *_SHOWN, *model_exprs, "anomaly_score", "is_anomaly")


def _assign_company_models(features: DataFrame, min_trips: int) -> DataFrame:
    companies = pin(
        aggregate(
            features, "company", trips="count(*)", pooled=f"count(*) < {min_trips}"
        )
    )
    pooled_trip_count = (
        aggregate(companies.filter("pooled"), trips="coalesce(sum(trips), 0)")
        .first()
        .trips
    )
    return project(
        companies,
        "company",
        "trips",
        model=f"if(pooled, {_POOL}, coalesce(concat(company, '#'), 'unnamed'))",
        model_trips=f"if(pooled, {pooled_trip_count}, trips)",
    )


def _fit_company_forests(
    trips: DataFrame, max_model_trips: int, settings: ForestSettings
) -> DataFrame:
    """Fit one forest per model, pre-filtering large fleets so that only sample candidates are shuffled."""
    candidates = project(trips, "model", "model_trips", *FEATURES)
    if worth_narrowing(settings.pool_size, max_model_trips):
        candidates = filter_sample_candidates(
            candidates,
            f"{oversampled_size(settings.pool_size)} / model_trips",
            settings.seed,
        )
    with_draws = with_random_draws(candidates, settings.pool_size, settings.seed)
    return fit_forest_per_group(
        with_draws, ["model", "model_trips"], "model_trips", settings
    )


def _score_without_shuffle(
    trips: DataFrame, nodes: DataFrame, models: list[str]
) -> DataFrame:
    forests = [
        Forest.load(nodes.filter(nodes.model == model)).nodes for model in models
    ]
    with_forest_index = trips.withColumn(
        "forest", array_position(lit(models), trips.model) - 1
    ).filter("forest >= 0")
    with_lengths = with_model_column(
        with_forest_index,
        "length",
        "double",
        chosen_lengths,
        forests,
        ["forest", *FEATURES],
    )
    return project(with_lengths, *_SHOWN, "model", raw_score=raw_score("length"))


def _score_in_shards(staged_trips: DataFrame, nodes: DataFrame) -> DataFrame:
    num_shards = f"ceil(model_trips / {TRIPS_PER_SHARD})"
    # Hashing the file name and row index spreads even exact duplicates, and is deterministic across task retries.
    trips = project(
        staged_trips,
        "*",
        shard=f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {num_shards})",
    )
    # Repartition by tree first to parallelize replicating a large company's forest.
    replicated_nodes = project(
        nodes.repartition("model", "tree_id"),
        "model",
        *NODE_SCHEMA,
        shard=f"explode(sequence(0, {num_shards} - 1))",
    )

    nodes_and_trips = project(
        union_all([replicated_nodes, trips]), "*", is_trip="node_id IS NULL"
    )
    sorted_rows = nodes_and_trips.repartition("model", "shard").sortWithinPartitions(
        "model", "shard", "is_trip"
    )
    with_section = project(sorted_rows, "*", section="xxhash64(model, shard, is_trip)")
    with_lengths = with_section.withColumn(
        "length", arrow_udf(relative_lengths, "double")(*SHARD_COLUMNS)
    )
    # Drop the node rows only after materializing. Otherwise, predicate pushdown would remove them before the UDF runs.
    return materialize(
        project(with_lengths, *_SHOWN, "model", raw_score=raw_score("length"))
    ).filter("raw_score IS NOT NULL")

"""Model registry of versioned forests, each stored with the metadata needed to score trips."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, Row

from farelens.forest.inputs import scorable
from farelens.forest.model import Forest
from farelens.forest.scoring import (
    RESULT_COLUMNS,
    AnomalyDetector,
    compute_score_offset,
)
from farelens.forest.training import DEFAULT_FOREST_SETTINGS, ForestSettings, fit_forest
from farelens.frames import (
    aggregate,
    collect_distinct_dates,
    create_local_dataframe,
    project,
)
from farelens.functions import temporal
from farelens.operators.cleaning import clean_trips
from farelens.operators.zscores import Baselines, with_zscores
from farelens.schema import FEATURES, MEASURES, VERSIONED_NODE_SCHEMA
from farelens.sources.scratch import staged
from farelens.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Means and standard deviations are stored in the same order as the z-score features.
MODEL_CARD_SCHEMA = {
    "features": "array<string>",
    "trips": "bigint",
    "means": "array<double>",
    "deviations": "array<double>",
    "score_offset": "double",
    "model_version": "bigint",
}


@dataclass(frozen=True)
class ModelStore:
    """Forest node and model card tables, both partitioned by version so that writes do not affect other versions."""

    nodes: Table
    cards: Table

    @classmethod
    def open(cls, warehouse: Warehouse) -> Self:
        """Open the warehouse's model store, creating its tables if missing."""
        nodes_table = warehouse.table(
            "forest_nodes", partition_by="model_version"
        ).create(VERSIONED_NODE_SCHEMA)
        return cls(
            nodes_table,
            warehouse.table("model_cards", partition_by="model_version").create(
                MODEL_CARD_SCHEMA
            ),
        )

    def newest_version(self) -> int:
        """Return the latest model version, or 0 if the store is empty."""
        return (
            aggregate(self.nodes.read(), newest="coalesce(max(model_version), 0)")
            .first()
            .newest
        )

    def retrain(
        self,
        training_trips: DataFrame,
        version: int,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> bool:
        """Train a forest on cleaned trips and register it as ``version``. Skip and return False if that version exists."""
        if not self._nodes_of(version).isEmpty():
            log.info("Model version %d is registered already", version)
            return False
        baselines = Baselines.of(training_trips)
        features = scorable(with_zscores(training_trips, baselines))
        with staged(fit_forest(features, settings)) as nodes:
            score_offset = compute_score_offset(
                features, Forest.load(nodes), settings.contamination_pct
            )
            baseline_stats = (
                [values[measure] for measure in MEASURES]
                for values in (baselines.means, baselines.deviations)
            )
            model_card = (
                FEATURES,
                baselines.trips,
                *baseline_stats,
                score_offset,
                version,
            )
            # Write the model card first: a version only exists once its nodes are written, so an earlier crash is safe to retry.
            self.cards.replace_partitions(
                create_local_dataframe(
                    training_trips.sparkSession, [model_card], MODEL_CARD_SCHEMA
                )
            )
            self.nodes.append(project(nodes, "*", model_version=f"{version}L"))
        log.info("Registered model version %d with offset %s", version, score_offset)
        return True

    def detector(self, version: int) -> AnomalyDetector:
        """Load a detector from the version's saved forest, training baselines and score threshold."""
        model_card = self._card(version)
        return AnomalyDetector(
            Forest.load(self._nodes_of(version)),
            _baselines_from_card(model_card),
            model_card.score_offset,
        )

    def baselines(self, version: int) -> Baselines:
        """Return the baselines computed from the version's training data."""
        return _baselines_from_card(self._card(version))

    def _card(self, version: int) -> Row:
        model_card = self.cards.read().filter(f"model_version = {version}").first()
        if model_card is None or tuple(model_card.features) != FEATURES:
            raise LookupError(
                f"Model version {version} has no card for the features {FEATURES}."
            )
        return model_card

    def _nodes_of(self, version: int) -> DataFrame:
        return self.nodes.read().filter(f"model_version = {version}")


def score_days(
    raw_table: Table,
    days: Collection[date],
    model_store: ModelStore,
    results_table: Table,
) -> None:
    """Score the given days' raw trips with the latest model and overwrite those day partitions in the results table.

    Baselines and the score threshold are stored with the model, so the cost depends only on those days, not on the full history.
    """
    version = model_store.newest_version()
    trips = clean_trips(
        raw_table.read().filter(temporal.date_partition_filter("trip_date", days))
    )
    labelled_trips = project(
        model_store.detector(version).label(trips),
        *RESULT_COLUMNS,
        model_version=f"{version}L",
    )
    results_table.replace_partitions(labelled_trips)
    stored_results = results_table.read().filter(
        temporal.date_partition_filter("trip_date", days)
    )
    results_table.clear_days(
        collect_distinct_dates(stored_results) - collect_distinct_dates(trips)
    )


def _baselines_from_card(model_card: Row) -> Baselines:
    return Baselines(
        model_card.trips,
        dict(zip(MEASURES, model_card.means)),
        dict(zip(MEASURES, model_card.deviations)),
    )

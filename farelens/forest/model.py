"""In-memory representation of a trained forest, small enough to broadcast."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from farelens.forest.inputs import FEATURE_EXPRS
from farelens.frames import project
from farelens.kernels import evaluation
from farelens.schema import NODE_SCHEMA

# Forest size depends on the settings, not the data volume: the default forest has at most 51,100 nodes.
MAX_NODES = 500_000


@dataclass(frozen=True, eq=False)
class Forest:
    """A single forest's node table, stored as column arrays."""

    nodes: evaluation.Nodes

    @classmethod
    def load(cls, nodes: DataFrame) -> Self:
        """Collect a node table to the driver. Raise ``ValueError`` if it is empty or too large to broadcast."""
        nodes = project(nodes, *NODE_SCHEMA).limit(MAX_NODES + 1).toArrow()
        if not 0 < nodes.num_rows <= MAX_NODES:
            raise ValueError(f"A forest must have between 1 and {MAX_NODES} nodes.")
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
        return cls({name: nodes[name].to_numpy() for name in NODE_SCHEMA})

    @classmethod
    def newest(cls, store: DataFrame) -> Self:
        """Load only the forest with the highest ``model_version`` from a model store."""
        return cls.load(
            store.filter(
                col("model_version") == store.select(F.max("model_version")).scalar()
            )
        )

    @property
    def trees(self) -> int:
        """The number of trees."""
        return evaluation.count_trees(self.nodes)

    @property
    def typical_length(self) -> float:
        """The path length used to normalize scores."""
        return evaluation.typical_length(self.nodes)

    @property
    def base_value(self) -> float:
        """The mean path length of the training rows, i.e. the expected value when no features are known."""
        is_leaf = self.nodes["feature"] < 0
        leaf_sizes = self.nodes["n_rows"][is_leaf]
        return float(
            np.average(
                self.nodes["node_depth"][is_leaf]
                + evaluation.average_path_length(leaf_sizes),
                weights=leaf_sizes,
            )
        )

    def part(self, tree_ids: range) -> Self:
        """Return the subforest containing only the given trees."""
        mask = np.isin(self.nodes["tree_id"], tree_ids)
        return type(self)({name: values[mask] for name, values in self.nodes.items()})


def with_model_column(
    features: DataFrame,
    name: str,
    kind: str,
    kernel: Callable,
    model: object,
    input_exprs: Iterable[str] = FEATURE_EXPRS.values(),
) -> DataFrame:
    """Add ``kernel(model, batches)`` as a column without a shuffle. Only ``input_exprs`` are sent to Python workers."""
    broadcast_model = features.sparkSession.sparkContext.broadcast(model)

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return kernel(broadcast_model.value, batches)

    return features.withColumn(name, arrow_udf(evaluate, kind)(*map(expr, input_exprs)))

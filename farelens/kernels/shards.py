"""Score a sorted partition in which each shard of trips is preceded by its forest's nodes."""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from farelens.kernels.evaluation import Batches, make_normalized_length_evaluator
from farelens.schema import FEATURES, NODE_SCHEMA

# Each row populates either the node columns or the features. ``section`` changes at the start of each forest or shard.
SHARD_COLUMNS = ("section", *NODE_SCHEMA, *FEATURES)


def relative_lengths(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Yield each trip's normalized path length, and null for node rows. Only one forest is held in memory at a time."""
    for (_, is_forest), chunks in groupby(
        _split_by_section(batches),
        lambda b: (b["section"][0], b["node_id"][0].is_valid),
    ):
        if is_forest:
            node_table = pa.Table.from_batches(chunks)
            evaluate = make_normalized_length_evaluator(
                {name: node_table[name].to_numpy() for name in NODE_SCHEMA}
            )
            yield pa.nulls(node_table.num_rows, pa.float64())
        else:
            for trip_batch in chunks:
                yield pa.array(evaluate(np.stack(trip_batch.select(FEATURES).columns)))


def _split_by_section(batches: Batches) -> Iterator[pa.RecordBatch]:
    for columns in batches:
        batch = pa.record_batch(list(columns), names=SHARD_COLUMNS)
        boundaries = np.flatnonzero(np.diff(batch["section"].to_numpy())) + 1
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            yield batch.slice(start, stop - start)

"""Score a batch with multiple forests, each applied to a subset of the rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from farelens.kernels.evaluation import (
    Batches,
    Nodes,
    matrix_to_list_array,
    make_normalized_length_evaluator,
)


def chosen_lengths(forests: Sequence[Nodes], batches: Batches) -> Iterator[pa.Array]:
    """Yield each row's normalized path length in its assigned forest. Columns are the forest index, then the features."""
    evaluators = [make_normalized_length_evaluator(nodes) for nodes in forests]
    for forest_ids, *features in batches:
        matrix, forest_ids, lengths = (
            np.stack(features),
            forest_ids.to_numpy(),
            np.empty(len(forest_ids)),
        )
        for forest_id in np.unique(forest_ids):
            lengths[forest_ids == forest_id] = evaluators[forest_id](
                matrix[:, forest_ids == forest_id]
            )
        yield pa.array(lengths)


def fold_lengths(
    folds: Sequence[tuple[Nodes, np.ndarray, np.ndarray]], batches: Batches
) -> Iterator[pa.Array]:
    """Yield each row's normalized path length per fold, with NaN for folds before the row's first fold.

    Each fold has its own forest, means and standard deviations. The input columns are the row's first fold index, the
    unstandardized measures, the hour and the weekday.
    """
    evaluators = [make_normalized_length_evaluator(nodes) for nodes, _, _ in folds]
    for first_folds, *columns in batches:
        matrix = np.stack(columns)
        lengths = np.full((len(first_folds), len(folds)), np.nan)
        for fold_idx, (_, means, stddevs) in enumerate(folds):
            in_fold = first_folds.to_numpy() <= fold_idx
            if in_fold.any():
                features = matrix[:, in_fold]
                features[: len(means)] = _zscores(
                    features[: len(means)].T, means, stddevs
                ).T
                lengths[in_fold, fold_idx] = evaluators[fold_idx](features)
        yield matrix_to_list_array(lengths)


def _zscores(values: np.ndarray, means: np.ndarray, stddevs: np.ndarray) -> np.ndarray:
    """Return z-scores rounded to four decimals with ties away from zero; 0 for a measure with zero variance."""
    scaled = (values - means) / np.where(stddevs > 0, stddevs, np.inf) * 1e4
    return np.sign(scaled) * np.floor(np.abs(scaled) + np.nextafter(0.5, 0)) / 1e4

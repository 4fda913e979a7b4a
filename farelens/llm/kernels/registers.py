"""SetSketch registers and joint estimation of Jaccard similarity (Ertl, VLDB 2021)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from farelens.llm.kernels.ragged import iter_chunks, to_list_array
from farelens.llm.kernels.shingles import Words, compute_minhashes

# With a base this close to 1, 15-bit registers are nearly as sensitive to similarity as full MinHash values.
BASE = 1.001
RATE = 20
MAX_REGISTER_VALUE = 32767


def compute_registers(
    elements: np.ndarray, bounds: np.ndarray, count: int
) -> np.ndarray:
    """Compute each set's registers: minima of exponentially distributed hashes, quantized to powers of ``BASE``."""
    exponential_minima = (
        -np.log1p(-(compute_minhashes(elements, bounds, count) + 0.5) / 2**32) / RATE
    )
    registers = np.clip(
        np.floor(1 - np.log(exponential_minima) / np.log(BASE)), 0, MAX_REGISTER_VALUE
    )
    return registers.astype(np.int16)


def sketch_rows(
    batches: Iterable[pa.RecordBatch], shingle_words: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Sketch each document's ``text``, yielding ``doc_id``, the word ``digest``, ``n_shingles`` and ``registers``."""
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        start_indices = words.bounds[:-1]
        stop_indices = words.bounds[1:]
        shingles, bounds = words.shingle_sets(
            start_indices, stop_indices, shingle_words
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "digest": words.digests(start_indices, stop_indices),
                "n_shingles": np.diff(bounds),
                "registers": to_list_array(
                    compute_registers(shingles, bounds, count).ravel(),
                    count * np.arange(len(bounds)),
                ),
            }
        )


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of sketches with known set cardinalities."""

    def __init__(
        self,
        registers: np.ndarray,
        others: np.ndarray,
        sizes: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self.tallies = [
            (registers > others).sum(1),
            (registers < others).sum(1),
            (registers == others).sum(1),
        ]
        self.share = sizes / (sizes + other_sizes)
        self.ceiling = np.minimum(sizes, other_sizes) / np.maximum(sizes, other_sizes)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed higher, lower and equal register counts at ``similarity``."""
        p_higher, p_lower = (
            -np.log1p(-(fraction - (1 - fraction) * similarity) * (BASE - 1) / BASE)
            / np.log(BASE)
            for fraction in (self.share, 1 - self.share)
        )
        probs = np.maximum([p_higher, p_lower, 1 - p_higher - p_lower], 1e-300)
        return (self.tallies * np.log(probs)).sum(0)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity. The log-likelihood is concave, so ternary search finds it."""
        low = np.zeros_like(self.ceiling)
        high = self.ceiling
        for _ in range(24):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_at(left) < self.log_at(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2


def plausible_pairs(
    batches: Iterable[pa.RecordBatch], count: int, threshold: float, miss_chance: float
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs for which a likelihood-ratio test cannot rule out a similarity of at least ``threshold``."""
    for batch in batches:
        likelihood = JointLikelihood(
            *(
                batch[name].flatten().to_numpy().reshape(-1, count)
                for name in ("registers", "other_registers")
            ),
            *(batch[name].to_numpy() for name in ("n_shingles", "other_n_shingles")),
        )
        mle = likelihood.estimate()
        is_plausible = likelihood.log_at(
            np.maximum(mle, threshold)
        ) - likelihood.log_at(mle) >= np.log(miss_chance)
        yield batch.select(["id", "other"]).filter(
            is_plausible & (likelihood.ceiling >= threshold)
        )

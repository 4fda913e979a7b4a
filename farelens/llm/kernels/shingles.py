"""Word tokenization, shingling and MinHash signatures."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from farelens.llm.kernels.ragged import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    SpanHasher,
    to_binary_array,
    lengths_to_bounds,
    changes,
    iter_chunks,
    flatten_bytes,
    to_list_array,
    mix64,
    parent_indices,
    concat_ranges,
)


class Words:
    """Word offsets and hashes for a batch of texts, indexed consecutively across the batch.

    Texts are split on ASCII whitespace, and A-Z is lowercased before hashing.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = flatten_bytes(texts)
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.hashes = SpanHasher(np.frombuffer(self.data.tobytes().lower(), np.uint8))(
            self.starts, self.stops
        )
        self.hash_of = SpanHasher(self.hashes)

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return a 16-byte digest for each word range ``[start, stop)``."""
        halves = [
            self.hash_of(starts, stops),
            SpanHasher(self.hashes, MIX_MULTIPLIERS[0])(starts, stops),
        ]
        return to_binary_array(
            np.column_stack(halves).ravel(), 16 * np.arange(len(starts) + 1)
        )

    def shingle_sets(
        self, starts: np.ndarray, stops: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each word range, as a flat array and its bounds.

        A non-empty range with fewer than ``size`` words counts as a single shingle.
        """
        counts = np.maximum(stops - starts - size + 1, stops > starts)
        range_idx = parent_indices(counts)
        shingle_starts = concat_ranges(starts, counts)
        hashes = self.hash_of(
            shingle_starts, np.minimum(shingle_starts + size, stops[range_idx])
        )
        keys = hashes + range_idx.astype(np.uint64) * np.uint64(GOLDEN_GAMMA)
        order = np.argsort(keys)
        is_distinct = np.empty(len(keys), bool)
        is_distinct[order] = changes(keys[order])
        return hashes[is_distinct], lengths_to_bounds(
            np.bincount(range_idx[is_distinct], minlength=len(counts))
        )


def compute_minhashes(
    elements: np.ndarray, bounds: np.ndarray, count: int
) -> np.ndarray:
    """Return each set's MinHash signature under ``count`` 32-bit hash functions. Empty sets get the maximum value."""
    is_nonempty = np.diff(bounds) > 0
    starts = bounds[:-1][is_nonempty]
    odd_hashes = (elements >> 32).astype(np.uint32) | 1
    multipliers = mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1
    signatures = np.full((len(is_nonempty), count), 0xFFFFFFFF, np.uint32)
    signatures[is_nonempty] = np.column_stack(
        [np.minimum.reduceat(odd_hashes * m, starts) for m in multipliers]
    )
    return signatures


def shingle_rows(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Map batches of ``id`` and ``text`` to ``id`` and ``elements``, the hashes of each text's distinct shingles."""
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        elements, bounds = words.shingle_sets(words.bounds[:-1], words.bounds[1:], size)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "elements": to_list_array(elements.view(np.int64), bounds),
            }
        )

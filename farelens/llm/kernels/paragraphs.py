"""Extract paragraphs with their MinHash LSH band keys, plus excerpts, for paragraph-level deduplication."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from farelens.llm.kernels.ragged import (
    lengths_to_bounds,
    changes,
    iter_chunks,
    to_list_array,
    mix64,
    concat_ranges,
    sliding_minimum,
)
from farelens.llm.kernels.shingles import Words, compute_minhashes


def unit_rows(
    batches: Iterable[pa.RecordBatch],
    min_words: int,
    passage_words: int,
    shingle_words: int,
    bands: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Convert batches of ``doc_id`` and ``text`` to one row per paragraph or excerpt.

    The output columns are ``doc_id``, ``start`` and ``stop`` (byte offsets), ``digest`` and ``buckets``.
    """
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        start_indices, stop_indices = _find_paragraphs(words, min_words)
        signatures = compute_minhashes(
            *words.shingle_sets(start_indices, stop_indices, shingle_words),
            bands * width
        )
        # A paragraph's span includes its trailing whitespace.
        byte_stops = np.append(words.starts, len(words.data))[stop_indices]
        yield _build_record_batch(
            chunk,
            words,
            start_indices,
            stop_indices,
            byte_stops,
            _compute_band_keys(signatures, bands, width),
        )
        if passage_words:
            start_indices, stop_indices = _select_excerpts(words, passage_words)
            yield _build_record_batch(
                chunk,
                words,
                start_indices,
                stop_indices,
                words.stops[stop_indices - 1],
                np.empty((len(start_indices), 0), np.uint64),
            )


def _find_paragraphs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.union1d(
        words.bounds,
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
    )
    has_min_words = np.diff(bounds) >= min_words
    return bounds[:-1][has_min_words], bounds[1:][has_min_words]


def _select_excerpts(words: Words, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Select each passage's minimum-hash half-length n-gram (winnowing), plus the text's first and last n-grams."""
    excerpt_words = passage_words // 2
    hashes = words.hash_of.sliding(excerpt_words)
    indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    passage_counts = np.maximum(np.diff(words.bounds) - passage_words + 1, 0)
    minimizers = sliding_minimum(indexed_hashes, passage_words - excerpt_words + 1)[
        concat_ranges(words.bounds[:-1], passage_counts)
    ]
    boundary_starts = np.concatenate(
        [
            words.bounds[:-1][passage_counts > 0],
            words.bounds[1:][passage_counts > 0] - excerpt_words,
        ]
    )
    start_indices = np.union1d(
        (minimizers[changes(minimizers)] & 0xFFFFFFFF).astype(np.int64), boundary_starts
    )
    return start_indices, start_indices + excerpt_words


def _compute_band_keys(signatures: np.ndarray, bands: int, width: int) -> np.ndarray:
    keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for row in range(width):
        keys = mix64(keys + signatures[:, row::width])
    return keys


def _build_record_batch(
    chunk: pa.RecordBatch,
    words: Words,
    start_indices: np.ndarray,
    stop_indices: np.ndarray,
    byte_stops: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.bounds, start_indices, "right") - 1
    doc_starts = words.text_bounds[row_indices]
    doc_stops = words.text_bounds[row_indices + 1]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row_indices),
            "start": (words.starts[start_indices] - doc_starts).astype(np.int32),
            "stop": (np.minimum(byte_stops, doc_stops) - doc_starts).astype(np.int32),
            "digest": words.digests(start_indices, stop_indices),
            "buckets": to_list_array(
                keys.ravel().view(np.int64),
                lengths_to_bounds(np.full(len(keys), keys.shape[1])),
            ),
        }
    )

"""Batched byte-level BPE that encodes each distinct group of pre-tokens once and caches the result."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast

from farelens.llm.kernels.ragged import (
    to_binary_array,
    lengths_to_bounds,
    iter_chunks,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)

CHUNK_BYTES = 1 << 22
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_SEGMENT_LENGTH = 10

# Cannot occur within a segment, because its space would start a new one.
SEPARATOR = "! !"

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class EncodedTexts:
    """Token ids for a batch of texts, split into segments that can be tokenized independently.

    A pre-token never crosses from non-whitespace into whitespace, so segments start at those boundaries.
    """

    def __init__(self, texts: pa.Array, vocabulary: Broadcast):
        self.data, self.text_bounds = flatten_bytes(texts)
        self.byte_bounds = _find_segment_bounds(self.data, self.text_bounds)
        segments = (
            to_binary_array(self.data, self.byte_bounds)
            .view(pa.string())
            .dictionary_encode()
        )
        encoded = _encode_distinct(segments.dictionary, *vocabulary.value).take(
            segments.indices
        )
        self.id_bytes, id_bounds = flatten_bytes(encoded)
        self.token_bounds = id_bounds // 4
        self.first_segments = np.searchsorted(self.byte_bounds, self.text_bounds)


def _find_segment_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _encode_distinct(
    segments: pa.Array, encoding: tiktoken.Encoding, cache: dict[str, bytes]
) -> pa.Array:
    """Return each segment's token ids as packed 32-bit integers, encoding only the cache misses."""
    texts = segments.to_numpy(zero_copy_only=False)
    cached = pa.array(list(map(cache.get, texts)), pa.binary())
    is_miss = cached.is_null()
    misses = texts[np.asarray(is_miss)]
    ids = encoding.encode_to_numpy(
        SEPARATOR.join(["", *misses, ""]), allowed_special="all"
    )
    is_separator = ids == encoding.encode_single_token(SEPARATOR)
    encoded = to_binary_array(
        ids[~is_separator],
        4 * (np.flatnonzero(is_separator) - np.arange(len(misses) + 1)),
    )
    if len(cache) > MAX_CACHE_ENTRIES:
        cache.clear()
    is_cacheable = (
        np.diff(flatten_bytes(segments.filter(is_miss))[1]) <= MAX_CACHED_SEGMENT_LENGTH
    )
    cache.update(
        zip(
            misses[is_cacheable],
            encoded.filter(is_cacheable).to_numpy(zero_copy_only=False),
            strict=True,
        )
    )
    return pc.replace_with_mask(cached, is_miss, encoded)


def piece_rows(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize ``doc_id`` and ``text`` rows into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``."""
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        encoded = EncodedTexts(chunk["text"], vocabulary)
        bounds = encoded.token_bounds[encoded.first_segments]
        ids = np.insert(encoded.id_bytes.view("<u4"), bounds[1:], end_id)
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = parent_indices(piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stops = token_counts[doc_idx] - capacity * (
            piece_counts[doc_idx] - 1 - piece_idx
        )
        starts = np.maximum(stops - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": stops - starts,
                "ids": to_binary_array(ids, 4 * lengths_to_bounds(stops - starts)),
            }
        )

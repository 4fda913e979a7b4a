"""Per-shard suffix arrays over document fragments.

Suffixes are sorted only by their window: the first ``depth`` bytes, where ``depth`` is the minimum match length.
"""

from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from farelens.llm.kernels.fragments import (
    SHARD_PAYLOAD_SCHEMA,
    SPAN_DTYPE,
    partition_by_document,
    split_into_fragments,
    pack_payloads,
    unpack_records,
    spans,
)
from farelens.llm.kernels.ragged import (
    SpanHasher,
    to_binary_array,
    lengths_to_bounds,
    changes,
    iter_chunks,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)


class SuffixArray:
    """A text and a subset of its suffixes, stored as offsets sorted by window."""

    def __init__(self, text: np.ndarray, offsets: np.ndarray, depth: int):
        self.text = text
        self.offsets = offsets
        self.depth = depth

    def windows(self) -> np.ndarray:
        """Return the first ``depth`` bytes of each suffix."""
        all_windows = np.ndarray(
            max(len(self.text) - self.depth + 1, 0),
            f"S{self.depth}",
            self.text,
            strides=(1,),
        )
        return all_windows[self.offsets]

    def sort(self) -> np.ndarray:
        """Sort the suffixes by window and return the permutation. The sort is stable and merges presorted runs."""
        order = np.argsort(self.windows(), kind="stable")
        self.offsets = self.offsets[order]
        return order

    def holds(self, queries: np.ndarray) -> np.ndarray:
        """Return a mask of which sorted query windows are present in this suffix array."""
        if not len(self.offsets):
            return np.zeros(len(queries), bool)
        windows = self.windows()
        return windows.take(np.searchsorted(windows, queries), mode="clip") == queries

    @classmethod
    def merged(cls, arrays: list[Self]) -> Self:
        """Merge several suffix arrays into one over their concatenated texts."""
        shifts = lengths_to_bounds(np.array([len(array.text) for array in arrays]))
        offsets = np.concatenate(
            [
                array.offsets + shift
                for array, shift in zip(arrays, shifts[:-1], strict=True)
            ]
        )
        combined = cls(
            np.concatenate([array.text for array in arrays]), offsets, arrays[0].depth
        )
        combined.sort()
        return combined

    def stored(self, shard: int) -> pa.Table:
        """Serialize to one row of an index level. Offset bytes are grouped by significance for better compression."""
        byte_planes = self.offsets.astype("<i4").view(np.uint8).reshape(-1, 4).T
        records, text = (
            zstandard.compress(part.tobytes(), 1) for part in (byte_planes, self.text)
        )
        return pa.table([[shard], [records], [text]], schema=SHARD_PAYLOAD_SCHEMA)

    @classmethod
    def restored(cls, row: dict, depth: int) -> Self:
        """Deserialize a row produced by ``stored``."""
        byte_planes, text = (
            np.frombuffer(zstandard.decompress(row[name]), np.uint8)
            for name in ("records", "text")
        )
        return cls(text, byte_planes.reshape(4, -1).T.ravel().view("<i4"), depth)


class IndexedBatch:
    """A suffix array over new fragments that tracks which of their windows occur in earlier documents."""

    def __init__(self, fragments: np.ndarray, text: np.ndarray, depth: int):
        self.fragments = fragments
        self.bounds = lengths_to_bounds(fragments["length"])
        window_counts = fragments["length"] - depth + 1
        self.array = SuffixArray(
            text, concat_ranges(self.bounds[:-1], window_counts), depth
        )
        self.owner = parent_indices(window_counts)[self.array.sort()]
        windows = self.array.windows()
        is_first = changes(windows)
        self.distinct = windows[is_first]
        self.leaders = np.flatnonzero(is_first)
        self.group = np.cumsum(is_first) - 1
        self.known = np.zeros(len(self.leaders), bool)

    def scan(self, level: SuffixArray) -> None:
        """Mark the windows that occur in an index level of earlier documents as known."""
        self.known |= level.holds(self.distinct)

    def matches(self) -> np.ndarray:
        """Return the spans covered by windows that also occur in a scanned level or a document with a smaller id."""
        is_matched = np.zeros(len(self.array.text) + 1, bool)
        is_matched[self.array.offsets[self._is_matched()]] = True
        run_bounds = np.flatnonzero(np.diff(is_matched, prepend=False))
        return self.spans_at(run_bounds[::2], run_bounds[1::2] - run_bounds[::2])

    def unmatched(self) -> np.ndarray:
        """Return the offsets of the windows that have no match."""
        return self.array.offsets[~self._is_matched()]

    def novel(self) -> SuffixArray:
        """Return one suffix per window absent from all scanned levels, keeping only the fragments they refer to."""
        unseen = self.leaders[~self.known]
        lengths = self.fragments["length"]
        is_referenced = np.bincount(self.owner[unseen], minlength=len(lengths)) > 0
        offsets = (
            self.array.offsets[unseen]
            - lengths_to_bounds(lengths * ~is_referenced)[self.owner[unseen]]
        )
        return SuffixArray(
            self.array.text[np.repeat(is_referenced, lengths)],
            offsets,
            self.array.depth,
        )

    def spans_at(self, offsets: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        """Convert runs of consecutive windows to spans in their source documents."""
        fragment_idx = np.searchsorted(self.bounds, offsets, "right") - 1
        starts = (
            self.fragments["start"][fragment_idx] + offsets - self.bounds[fragment_idx]
        )
        return spans(
            self.fragments["doc_id"][fragment_idx],
            starts,
            window_counts + self.array.depth - 1,
        )

    def _is_matched(self) -> np.ndarray:
        doc_ids = self.fragments["doc_id"][self.owner]
        return self.known[self.group] | (
            doc_ids > np.minimum.reduceat(doc_ids, self.leaders)[self.group]
        )


def route(
    batches: Iterable[pa.RecordBatch], depth: int, shards: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Partition fragments into shard payloads by anchor.

    Fragments with a hot anchor are first matched against each other locally. Their matches are emitted as payloads
    without text, and each unmatched window is routed individually by the hash of the whole window.
    """
    for chunk in iter_chunks(batches, 1 << 20):
        fragments, anchors, offsets = split_into_fragments(chunk, depth)
        texts = _extract_substrings(
            flatten_bytes(chunk["text"])[0], offsets, fragments["length"]
        )
        is_hot = np.isin(anchors, hot)
        yield from pack_payloads(
            anchors[~is_hot] % shards, fragments[~is_hot], texts.filter(~is_hot)
        ).to_batches()
        if is_hot.any():
            text, _ = flatten_bytes(texts.filter(is_hot))
            hot_batch = IndexedBatch(fragments[is_hot], text, depth)
            offsets = hot_batch.unmatched()
            windows = hot_batch.spans_at(offsets, np.ones_like(offsets))
            shard_ids = (
                SpanHasher(text)(offsets, offsets + depth).view(np.int64) % shards
            )
            yield from pack_payloads(
                shard_ids,
                windows,
                _extract_substrings(text, offsets, windows["length"]),
            ).to_batches()
            yield from _pack_match_payloads(hot_batch, shards).to_batches()


def absorb(
    routed: pa.Table, levels: pa.Table, depth: int, shards: int, keep: bool
) -> pa.Table:
    """Scan one shard of a batch against all index levels and return its matches as payloads partitioned by document.

    If ``keep`` is set, an extra row contains the union of the batch and the levels flagged as ``merging``.
    """
    fragments = routed.filter(routed["text"].is_valid())
    batch = IndexedBatch(
        unpack_records(fragments, SPAN_DTYPE),
        flatten_bytes(fragments["text"].combine_chunks())[0],
        depth,
    )
    arrays_to_merge = []
    for level in levels.to_pylist():
        array = SuffixArray.restored(level, depth)
        batch.scan(array)
        if level["merging"]:
            arrays_to_merge.append(array)
    tables = [
        routed.filter(routed["text"].is_null()).cast(SHARD_PAYLOAD_SCHEMA),
        _pack_match_payloads(batch, shards),
    ]
    if keep:
        shard = (routed if len(routed) else levels)["shard"][0].as_py()
        tables.append(
            SuffixArray.merged([*arrays_to_merge, batch.novel()]).stored(shard)
        )
    return pa.concat_tables(tables)


def _pack_match_payloads(batch: IndexedBatch, shards: int) -> pa.Table:
    """Pack matches by document. Spans are far smaller than their suffixes, so use fewer shards with larger payloads."""
    return partition_by_document(batch.matches(), shards // 16 + 1)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = lengths.max(initial=1)
    padded = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    return to_binary_array(
        padded[np.arange(max_length) < lengths[:, None]], lengths_to_bounds(lengths)
    )

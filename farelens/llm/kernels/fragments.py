"""Split texts into fragments so that identical substrings can be co-located without one row per substring.

A window is a substring of ``depth`` bytes. Its anchor (minimizer) is the minimum hash of its half-length substrings,
so identical windows have the same anchor. A fragment is the text covered by consecutive windows with the same anchor.
Fragments are small, so a task packs those for the same shard into the ``records`` column of a single payload row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from farelens.llm.kernels.ragged import (
    SpanHasher,
    to_binary_array,
    lengths_to_bounds,
    changes,
    iter_chunks,
    flatten_bytes,
    to_list_array,
    mix64,
    concat_ranges,
    sliding_minimum,
)

MAX_WINDOWS = 64

SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")])
OCCURRENCE_DTYPE = np.dtype([("span", SPAN_DTYPE), ("anchor", "<u4")])
SHARD_PAYLOAD_SCHEMA = pa.schema(
    {"shard": pa.int64(), "records": pa.binary(), "text": pa.binary()}
)

# Sentinel for an anchor that is already known to occur in multiple documents.
_SHARED = 0


def split_into_fragments(
    passages: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's document span, anchor and byte offset in the concatenated passages."""
    parts, chunk_offset = [], 0
    for chunk in iter_chunks([passages], 1 << 16):
        data, bounds = flatten_bytes(chunk["text"])
        offsets, window_counts, anchors = _find_fragments(data, bounds, depth)
        row_indices = np.searchsorted(bounds, offsets, "right") - 1
        starts = (chunk["start"].to_numpy() - bounds[:-1])[row_indices] + offsets
        parts.append(
            (
                spans(
                    chunk["doc_id"].to_numpy()[row_indices],
                    starts,
                    window_counts + depth - 1,
                ),
                anchors,
                chunk_offset + offsets,
            )
        )
        chunk_offset += len(data)
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _find_fragments(
    data: np.ndarray, bounds: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    window_counts = np.maximum(np.diff(bounds) - depth + 1, 0)
    anchor_length = (depth + 1) // 2
    offsets = concat_ranges(bounds[:-1], window_counts)
    anchors = sliding_minimum(
        SpanHasher(data).sliding(anchor_length), depth - anchor_length + 1
    )[offsets]
    is_run_start = changes(anchors)
    is_run_start[lengths_to_bounds(window_counts)[:-1][window_counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    fragment_counts = -(-np.diff(run_starts, append=len(anchors)) // MAX_WINDOWS)
    fragment_starts = np.repeat(
        run_starts, fragment_counts
    ) + MAX_WINDOWS * concat_ranges(np.zeros_like(fragment_counts), fragment_counts)
    return (
        offsets[fragment_starts],
        np.diff(fragment_starts, append=len(anchors)),
        mix64(anchors[fragment_starts]).view(np.int64),
    )


def spans(doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a structured array of document byte ranges."""
    return np.rec.fromarrays([doc_ids, starts, lengths], SPAN_DTYPE).view(
        SPAN_DTYPE, np.ndarray
    )


def pack_payloads(
    shards: np.ndarray, records: np.ndarray, texts: pa.Array | None = None
) -> pa.Table:
    """Pack records and their texts into one row per shard, preserving input order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    bounds = np.append(np.flatnonzero(changes(shards[order])), len(order))
    packed_texts = pa.nulls(len(bounds) - 1, pa.binary())
    if texts is not None:
        data, text_bounds = flatten_bytes(texts.take(order))
        packed_texts = to_binary_array(data, text_bounds[bounds])
    packed_records = to_binary_array(
        records.take(order).view(np.uint8), records.itemsize * bounds
    )
    return pa.table(
        [shards[order[bounds[:-1]]], packed_records, packed_texts],
        schema=SHARD_PAYLOAD_SCHEMA,
    )


def unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records in a table of shard payloads."""
    return flatten_bytes(table["records"].combine_chunks())[0].view(dtype)


def partition_by_document(doc_spans: np.ndarray, shards: int) -> pa.Table:
    """Pack spans into shard payloads, hash-partitioned by ``doc_id``."""
    return pack_payloads(_document_shard_ids(doc_spans, shards), doc_spans)


def sightings(
    batches: Iterable[pa.RecordBatch], depth: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield shard payloads of anchor occurrences, partitioned by anchor.

    Once an anchor occurs in two documents of a chunk it is known to be shared, so its remaining spans are partitioned
    by document instead.
    """
    for chunk in iter_chunks(batches, 1 << 22):
        doc_spans, anchors, _ = split_into_fragments(chunk, depth)
        records = np.empty(len(doc_spans), OCCURRENCE_DTYPE)
        shard_ids = anchors % shards
        records["span"], records["anchor"] = doc_spans, anchors >> 32
        order = np.argsort(anchors)
        is_group_start = changes(anchors[order])
        doc_changes = np.cumsum(changes(doc_spans["doc_id"][order]))
        known_shared = order[
            doc_changes - np.maximum.accumulate(doc_changes * is_group_start) >= 2
        ]
        records["anchor"][known_shared], shard_ids[known_shared] = (
            _SHARED,
            _document_shard_ids(doc_spans[known_shared], shards),
        )
        yield from pack_payloads(shard_ids, records).to_batches()


def find_shared_spans(table: pa.Table, shards: int) -> pa.Table:
    """Return the spans in one shard whose anchor occurs in multiple documents, partitioned by document."""
    records = unpack_records(table, OCCURRENCE_DTYPE)
    records = records.take(np.argsort(records["anchor"].copy()))
    doc_ids = records["span"]["doc_id"]
    group_starts = np.flatnonzero(changes(records["anchor"]))
    is_shared = np.minimum.reduceat(doc_ids, group_starts) != np.maximum.reduceat(
        doc_ids, group_starts
    )
    mask = np.repeat(is_shared, np.diff(group_starts, append=len(records))) | (
        records["anchor"] == _SHARED
    )
    return partition_by_document(records["span"][mask], shards)


def merged_runs(table: pa.Table) -> pa.Table:
    """Merge one shard's overlapping or adjacent spans into a sorted ``runs`` array per ``doc_id``."""
    doc_spans = unpack_records(table, SPAN_DTYPE)
    doc_ids, doc_indices = np.unique(doc_spans["doc_id"], return_inverse=True)
    starts = doc_indices << 32 | doc_spans["start"]
    starts, stops = np.sort(starts), np.sort(starts + doc_spans["length"])
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]
    runs = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "runs": to_list_array(runs, lengths_to_bounds(np.bincount(starts >> 32))),
        }
    )


def frequent_anchors(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``anchor`` and ``occurrences`` for anchors that are frequent within a chunk, as any hot key will be."""
    for chunk in iter_chunks(batches, 1 << 22):
        anchors, occurrences = np.unique(
            split_into_fragments(chunk, depth)[1], return_counts=True
        )
        yield pa.record_batch({"anchor": anchors, "occurrences": occurrences}).filter(
            occurrences >= 8
        )


def _document_shard_ids(doc_spans: np.ndarray, shards: int) -> np.ndarray:
    return mix64(doc_spans["doc_id"].astype(np.uint64)).view(np.int64) % shards

"""Segment trees of character and token counts, where each leaf covers a run of whole pre-tokens."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from farelens.llm.kernels.ragged import (
    lengths_to_bounds,
    changes,
    iter_chunks,
    to_list_array,
    parent_indices,
)
from farelens.llm.kernels.tokens import CHUNK_BYTES, EncodedTexts

LEAF_BYTES = 256


class SegmentTree:
    """Array-backed segment tree. Node 1 is the root, and the children of node i are 2i and 2i + 1.

    ``sums`` has one row of character counts and one row of token counts.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        """Build a tree from the given leaves, padding with empty leaves to a power of two."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * width), np.int32))
        tree.replace(0, width, leaves)
        return tree

    @property
    def width(self) -> int:
        """The number of leaves."""
        return self.sums.shape[1] // 2

    def leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and stop of the leaf containing a character offset. Empty text has only leaf 0."""
        char_sums, node, start = self.sums[0], 1, 0
        offset = min(max(offset, 0), char_sums[1] - 1)
        while node < self.width:
            node *= 2
            if offset >= start + char_sums[node]:
                start += int(char_sums[node])
                node += 1
        return node - self.width, start, start + int(char_sums[node])

    def replace(self, start: int, stop: int, leaves: np.ndarray) -> None:
        """Replace the leaves in ``[start, stop)`` and update their ancestors, or rebuild if the new ones do not fit."""
        low, high = self.width + start, self.width + stop
        if leaves.shape[1] > stop - start:
            suffix = self.sums[:, high:]
            self.sums = self.over(
                np.hstack(
                    [self.sums[:, self.width : low], leaves, suffix[:, suffix[0] > 0]]
                )
            ).sums
            return
        self.sums[:, low:high] = 0
        self.sums[:, low : low + leaves.shape[1]] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[:, low:high] = (
                self.sums[:, 2 * low : 2 * high : 2]
                + self.sums[:, 2 * low + 1 : 2 * high : 2]
            )


@dataclass
class EditRegion:
    """A contiguous range of leaves affected by edits.

    ``parts`` holds the edited text for offsets ``[start, done)`` of the original text.
    """

    first: int
    last: int
    start: int
    stop: int
    done: int
    parts: list[str]


def tree_rows(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Build a segment tree per ``text``, yielding ``doc_id``, ``n_tokens``, ``char_sums`` and ``token_sums``."""
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        trees = [
            SegmentTree.over(leaves) for leaves in _leaves(chunk["text"], vocabulary)
        ]
        yield pa.record_batch({"doc_id": chunk["doc_id"], **_trees_to_columns(trees)})


def edited_rows(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Apply each row's sorted ``edits`` to its text and tree. Adds ``text``, ``n_edits`` and ``n_reencoded``."""
    for chunk in iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        sums = zip(chunk["char_sums"], chunk["token_sums"], strict=True)
        trees = [
            SegmentTree(np.vstack([char_sums.values, token_sums.values]))
            for char_sums, token_sums in sums
        ]
        regions_by_doc = [
            _find_edit_regions(*row)
            for row in zip(texts, trees, chunk["edits"].to_pylist(), strict=True)
        ]
        leaves = _leaves(
            pa.array(
                [
                    "".join(region.parts)
                    for regions in regions_by_doc
                    for region in regions
                ],
                pa.string(),
            ),
            vocabulary,
        )
        # Apply regions in reverse so that earlier leaf indices stay valid when a tree grows.
        for tree, regions in zip(
            reversed(trees), reversed(regions_by_doc), strict=True
        ):
            for region in reversed(regions):
                tree.replace(region.first, region.last, leaves.pop())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                **_trees_to_columns(trees),
                "text": [
                    _splice_regions(*row)
                    for row in zip(texts, regions_by_doc, strict=True)
                ],
                "n_edits": [
                    sum(len(region.parts) // 2 for region in regions)
                    for regions in regions_by_doc
                ],
                "n_reencoded": [
                    sum(len(part) for region in regions for part in region.parts)
                    for regions in regions_by_doc
                ],
            }
        )


def _leaves(texts: pa.Array, vocabulary: Broadcast) -> list[np.ndarray]:
    """Return the per-leaf character and token counts for each text."""
    encoded = EncodedTexts(texts, vocabulary)
    row_indices = parent_indices(np.diff(encoded.first_segments))
    block_ids = (
        encoded.byte_bounds[:-1] - encoded.text_bounds[row_indices]
    ) // LEAF_BYTES
    leaf_bounds = np.append(
        np.flatnonzero(changes(row_indices) | changes(block_ids)), len(row_indices)
    )
    byte_bounds = encoded.byte_bounds[leaf_bounds]
    continuation_bytes = np.searchsorted(
        np.flatnonzero(encoded.data >> 6 == 0b10), byte_bounds
    )
    leaves = np.diff(
        [byte_bounds - continuation_bytes, encoded.token_bounds[leaf_bounds]]
    )
    return np.split(
        leaves, np.searchsorted(leaf_bounds, encoded.first_segments[1:]), axis=1
    )[:-1]


def _find_edit_regions(
    text: str, tree: SegmentTree, edits: list[dict]
) -> list[EditRegion]:
    """Group edits into regions, including one character on each side of an edit so region boundaries stay valid."""
    regions: list[EditRegion] = []
    for edit in edits:
        start = min(edit["start"], len(text))
        stop = min(edit["stop"], len(text))
        if regions and start < regions[-1].done:
            continue
        first_leaf, region_start, _ = tree.leaf_at(start - 1)
        last_leaf, _, region_stop = tree.leaf_at(stop)
        if not regions or first_leaf >= regions[-1].last:
            regions.append(
                EditRegion(
                    first_leaf,
                    last_leaf + 1,
                    region_start,
                    region_stop,
                    region_start,
                    [],
                )
            )
        region = regions[-1]
        region.parts += [text[region.done : start], edit["replacement"]]
        region.last, region.stop, region.done = last_leaf + 1, region_stop, stop
    for region in regions:
        region.parts.append(text[region.done : region.stop])
    return regions


def _splice_regions(text: str, regions: list[EditRegion]) -> str:
    parts, cursor = [], 0
    for region in regions:
        parts += [text[cursor : region.start], *region.parts]
        cursor = region.stop
    return "".join([*parts, text[cursor:]])


def _trees_to_columns(trees: list[SegmentTree]) -> dict[str, pa.Array | np.ndarray]:
    char_sums, token_sums = np.hstack([tree.sums for tree in trees])
    bounds = lengths_to_bounds(np.array([2 * tree.width for tree in trees]))
    return {
        "n_tokens": token_sums[bounds[:-1] + 1].astype(np.int64),
        "char_sums": to_list_array(char_sums, bounds),
        "token_sums": to_list_array(token_sums, bounds),
    }

"""Exact substring deduplication across documents, using a log-structured index of suffix arrays.

Documents arrive in batches of increasing IDs. Each batch is built into a suffix array, scanned against the existing
levels, and added as a new level. Equal-sized levels merge like carries in a binary counter, so log2(n) + 1 bounds both
the number of levels and the merges per suffix after n batches. All arrays use the same sharding, and equal substrings
always map to the same shard, so each task processes one shard independently.

The index takes passages: a ``doc_id``, a ``start`` offset in the document's UTF-8 bytes, and the ``text`` from there.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import from_arrow_schema

from farelens.frames import aggregate, create_local_dataframe, project, union_all
from farelens.llm.excision import remove_spans
from farelens.llm.kernels.fragments import (
    SHARD_PAYLOAD_SCHEMA,
    frequent_anchors,
    merged_runs,
    find_shared_spans,
    sightings,
)
from farelens.llm.kernels.suffixes import absorb, route
from farelens.llm.text import let, texts
from farelens.sources import paths
from farelens.sources.scratch import keeps_only_result, materialize

# Index shards store one suffix per byte, whereas prefilter shards store only one record per fragment.
BYTES_PER_INDEX_SHARD = 600_000
BYTES_PER_SCREEN_SHARD = 8_000_000

HOT_OCCURRENCES = 4_000
MOST_HOT_ANCHORS = 100_000

_PARCEL = from_arrow_schema(SHARD_PAYLOAD_SCHEMA)
_MANIFEST = {
    "depth": "int",
    "shards": "int",
    "hot_anchors": "array<bigint>",
    "batches": "int",
    "last_doc_id": "bigint",
}


@dataclass(frozen=True)
class SuffixIndex:
    """An immutable index of the distinct ``depth``-byte substrings in all batches added so far.

    ``levels`` has one table per set bit in ``batches``, oldest and largest first. Substrings with one of the
    ``hot_anchors`` are distributed across all shards to avoid skew.
    """

    depth: int = 50
    shards: int = 1
    hot_anchors: tuple[int, ...] = ()
    batches: int = 0
    last_doc_id: int | None = None
    levels: tuple[DataFrame, ...] = ()

    def __post_init__(self) -> None:
        if self.depth < 2 or self.shards < 1:
            raise ValueError(
                "An index needs a depth of at least two bytes, and at least one shard."
            )

    @classmethod
    def sized_for(
        cls, passages: DataFrame, depth: int = 50, growth_factor: float = 1
    ) -> Self:
        """Create an empty index sized for ``growth_factor`` times the input, using the input's hot anchors."""
        anchor_counts = passages.mapInArrow(
            partial(frequent_anchors, depth=depth), "anchor bigint, occurrences bigint"
        )
        anchor_totals = aggregate(
            anchor_counts, "anchor", total="sum(occurrences)"
        ).where(f"total > {HOT_OCCURRENCES}")
        hot_anchors = tuple(
            row.anchor
            for row in anchor_totals.orderBy(desc("total"), "anchor").take(
                MOST_HOT_ANCHORS
            )
        )
        return cls(
            depth,
            _compute_shard_count(passages, BYTES_PER_INDEX_SHARD / growth_factor),
            hot_anchors,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the index from the latest manifest at ``location``."""
        manifest = (
            spark.read.parquet(f"{location}/manifests").orderBy(desc("batches")).first()
        )
        levels = tuple(
            spark.read.parquet(f"{location}/{name}")
            for name in _level_names(manifest.batches)
        )
        return cls(
            manifest.depth,
            manifest.shards,
            tuple(manifest.hot_anchors),
            manifest.batches,
            manifest.last_doc_id,
            levels,
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write any levels missing from ``location``, then a manifest. Levels superseded by a merge are not deleted."""
        for name, level in zip(_level_names(self.batches), self.levels, strict=True):
            if not paths.exists(spark.sparkContext, f"{location}/{name}/_SUCCESS"):
                level.write.mode("append").parquet(f"{location}/{name}")
        manifest = create_local_dataframe(
            spark, [[getattr(self, name) for name in _MANIFEST]], _MANIFEST
        )
        manifest.write.mode("append").parquet(f"{location}/manifests")

    def add(self, passages: DataFrame) -> tuple[Self, DataFrame]:
        """Return a new index including this batch, and the batch's ``matches``. IDs must exceed all earlier IDs."""
        id_range = aggregate(passages, low="min(doc_id)", high="max(doc_id)").first()
        if (
            None not in (id_range.low, self.last_doc_id)
            and id_range.low <= self.last_doc_id
        ):
            raise ValueError(
                f"A batch must hold only ids above {self.last_doc_id}, but this one has {id_range.low}."
            )
        num_unmerged_levels = (self.batches + 1).bit_count() - 1
        scan_result = materialize(self._scan(passages, num_unmerged_levels))
        updated_index = replace(
            self,
            batches=self.batches + 1,
            last_doc_id=self.last_doc_id if id_range.high is None else id_range.high,
            levels=(
                *self.levels[:num_unmerged_levels],
                scan_result.where("text IS NOT NULL"),
            ),
        )
        return updated_index, _merge_span_payloads(scan_result.where("text IS NULL"))

    def matches(self, passages: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``runs`` covered by substrings also in the index or a passage with a lower ID."""
        return _merge_span_payloads(self._scan(passages, None))

    def _scan(self, passages: DataFrame, num_unmerged_levels: int | None) -> DataFrame:
        """Scan a batch against the index and return its match payloads.

        Unless ``num_unmerged_levels`` is None, the result also holds a new level: the batch merged with all but the
        first ``num_unmerged_levels`` levels.
        """
        route_to_shards = partial(
            route,
            depth=self.depth,
            shards=self.shards,
            hot=np.array(self.hot_anchors, np.int64),
        )
        scan_shard = partial(
            absorb,
            depth=self.depth,
            shards=self.shards,
            keep=num_unmerged_levels is not None,
        )
        routed = passages.mapInArrow(route_to_shards, _PARCEL)
        levels = [
            project(level, "*", merging=str(i >= (num_unmerged_levels or 0)))
            for i, level in enumerate(self.levels)
        ]
        existing = (
            union_all(levels)
            if levels
            else create_local_dataframe(passages.sparkSession, [], dict(routed.dtypes))
        )
        by_shard = routed.groupBy("shard").cogroup(existing.groupBy("shard"))
        return by_shard.applyInArrow(
            lambda incoming, indexed: scan_shard(incoming, indexed), _PARCEL
        )


def documents_to_passages(documents: DataFrame) -> DataFrame:
    """Convert each document with a non-null ID to a single passage."""
    return project(
        texts(documents).where("doc_id IS NOT NULL"),
        "doc_id",
        start="0",
        text="binary(text)",
    )


@keeps_only_result
def shared_passages(documents: DataFrame, depth: int) -> DataFrame:
    """Prefilter the corpus to passages covering every ``depth``-byte substring that occurs in multiple documents.

    A shared substring always has a shared anchor, so grouping occurrences by anchor is sufficient. The passages may
    also include a small amount of unshared text.
    """
    passages = documents_to_passages(documents)
    num_shards = _compute_shard_count(passages, BYTES_PER_SCREEN_SHARD)
    anchor_occurrences = passages.mapInArrow(
        partial(sightings, depth=depth, shards=num_shards), _PARCEL
    )
    shared_spans = materialize(
        _merge_span_payloads(
            anchor_occurrences.groupBy("shard").applyInArrow(
                lambda shard: find_shared_spans(shard, num_shards), _PARCEL
            )
        )
    )
    slices_expr = let(
        "transform(runs, run -> struct(run.start, substring(bytes, run.start + 1, run.stop - run.start)))",
        bytes="text",
    )
    return passages.join(shared_spans, "doc_id").selectExpr(
        "doc_id", f"inline({slices_expr}) AS (start, text)"
    )


@keeps_only_result
def repeated_strings(
    documents: DataFrame, min_bytes: int = 50, batches: int = 4
) -> DataFrame:
    """Return ``doc_id`` and the ``runs`` covered by ``min_bytes``-byte substrings also in a document with a lower ID.

    The corpus is split into ``batches`` ID ranges and run through a new index; the batch count does not affect the
    result. Since the index is not reused, only shared passages are indexed and the last batch is only scanned.
    """
    passages = shared_passages(documents, min_bytes)
    index = SuffixIndex.sized_for(passages, min_bytes)
    batch_matches = []
    *earlier_batches, last_batch = _split_into_batches(passages, batches)
    for batch in earlier_batches:
        index, spans = index.add(batch)
        batch_matches.append(spans)
    return union_all([*batch_matches, index.matches(last_batch)])


def remove_repeated_strings(
    documents: DataFrame, min_bytes: int = 50, batches: int = 4
) -> DataFrame:
    """Remove the duplicate spans found by ``repeated_strings``.

    Returns ``doc_id``, ``n_bytes``, ``runs`` (the removed spans) and ``kept`` (the remaining bytes) for each row.

    Texts are compared as UTF-8 bytes, so a span may end inside a character. Matching uses the original input, and
    repeats within a single document are preserved. Rows with a null ID are excluded from matching. Rows with the same
    ID are treated as copies of one document.
    """
    return remove_spans(documents, repeated_strings(documents, min_bytes, batches))


def _compute_shard_count(passages: DataFrame, bytes_per_shard: float) -> int:
    return math.ceil(
        (aggregate(passages, size="sum(length(text))").first().size or 1)
        / bytes_per_shard
    )


def _merge_span_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.groupBy("shard").applyInArrow(
        merged_runs, "doc_id bigint, runs array<struct<start: int, stop: int>>"
    )


def _split_into_batches(passages: DataFrame, count: int) -> list[DataFrame]:
    quantiles = ", ".join(f"{i / count}D" for i in range(1, count + 1))
    upper_bounds = (
        aggregate(passages, ends=f"approx_percentile(doc_id, array({quantiles}), 100)")
        .first()
        .ends
        or []
    )
    predicates = [
        "false",
        *(f"doc_id <= {bound}" for bound in sorted(set(upper_bounds))[:-1]),
        "true",
    ]
    return [
        passages.where(f"NOT ({previous}) AND {current}")
        for previous, current in pairwise(predicates)
    ]


def _level_names(batches: int) -> list[str]:
    sizes = [
        1 << bit for bit in reversed(range(batches.bit_length())) if batches >> bit & 1
    ]
    return [
        f"batches-{start + 1}-to-{end}"
        for start, end in pairwise(accumulate(sizes, initial=0))
    ]

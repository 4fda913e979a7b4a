"""Near-duplicate detection using LSH banding of SetSketch registers, verified against the full word shingle sets."""

import math
from functools import partial

from pyspark.sql import DataFrame

from farelens.frames import aggregate, project
from farelens.llm.kernels.registers import BASE, RATE, plausible_pairs, sketch_rows
from farelens.llm.kernels.shingles import shingle_rows
from farelens.llm.linking import similarity_classes, tune_bands, join_pair_items
from farelens.llm.text import semi_join, texts, total
from farelens.operators.joins import split_by_keys
from farelens.sources.scratch import keeps_only_result, materialize

NUM_REGISTERS = 128


def sketch_documents(
    documents: DataFrame, shingle_words: int = 5, registers: int = NUM_REGISTERS
) -> DataFrame:
    """Return each row's ``doc_id``, word ``digest``, ``n_shingles`` and ``registers`` (all zero if it has no words)."""
    return texts(documents).mapInArrow(
        partial(sketch_rows, shingle_words=shingle_words, count=registers),
        "doc_id bigint, digest binary, n_shingles bigint, registers array<smallint>",
    )


def merge_sketches(sketches: DataFrame, key: str) -> DataFrame:
    """Merge sketches by ``key``, returning the union's ``registers`` and its cardinality as ``estimated_shingles``."""
    exploded = sketches.selectExpr(key, "posexplode(registers) AS (place, level)")
    max_levels = aggregate(exploded, key, "place", level="max(level)")
    merged = aggregate(
        max_levels,
        key,
        registers="sort_array(collect_list(struct(place, level))).level",
    )
    scale = (1 - 1 / BASE) / (RATE * math.log(BASE))
    denominator = total(f"transform(registers, level -> pow({BASE}D, -level))")
    return project(
        merged, "*", estimated_shingles=f"{scale}D * size(registers) / {denominator}"
    )


@keeps_only_result
def near_duplicate_components(
    documents: DataFrame,
    threshold_pct: int = 80,
    shingle_words: int = 5,
    registers: int = NUM_REGISTERS,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and ``kept`` (whether that
    is the row's own id) for each row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold_pct`` percent. LSH
    banding and the likelihood test each miss a pair exactly at the threshold with probability at most ``miss_chance``.
    A text shorter than a shingle counts as one shingle. Rows with no words or a null id are never linked and are
    always kept. Rows with the same id get the same component.
    """
    bands, width = tune_bands(registers, threshold_pct, miss_chance)
    sketches = materialize(
        sketch_documents(documents, shingle_words, registers).withColumnRenamed(
            "doc_id", "id"
        )
    )

    def assign_buckets(items: DataFrame) -> DataFrame:
        band_hash = f"xxhash64(band, slice(registers, band * {width} + 1, {width}))"
        return project(
            items,
            "id",
            bucket=f"explode(transform(sequence(0, {bands - 1}), band -> {band_hash}))",
        )

    def prefilter_pairs(pairs: DataFrame) -> DataFrame:
        pair_filter = partial(
            plausible_pairs,
            count=registers,
            threshold=threshold_pct / 100,
            miss_chance=miss_chance,
        )
        return join_pair_items(pairs, sketches.drop("digest")).mapInArrow(
            pair_filter, "id bigint, other bigint"
        )

    def compute_shingle_sets(ids: DataFrame) -> DataFrame:
        candidates = semi_join(
            texts(documents).withColumnRenamed("doc_id", "id"), ids, "id"
        )
        return candidates.mapInArrow(
            partial(shingle_rows, size=shingle_words),
            "id bigint, elements array<bigint>",
        )

    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    classes = similarity_classes(
        valid_sketches,
        assign_buckets,
        compute_shingle_sets,
        threshold_pct,
        prefilter_pairs,
    )
    return project(
        sketches.join(classes, "id", "left"),
        "id AS doc_id",
        "n_shingles",
        component_id="coalesce(class_id, id)",
        kept="class_id IS NULL",
    )


def drop_near_duplicates(documents: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Keep the lowest-id document of each component, with all its columns, and deduplicate rows by id and text."""
    components = near_duplicate_components(documents, threshold_pct)
    doc_flags = aggregate(
        components, "doc_id", kept="bool_and(kept)", repeated="count(*) > 1"
    )
    affected = materialize(doc_flags.filter("repeated OR NOT kept"))
    candidates, unaffected = split_by_keys(documents, affected, "bigint(doc_id)")
    retained = candidates.join(affected.filter("NOT kept"), "doc_id", "left_anti")
    return unaffected.unionByName(retained.dropDuplicates(["doc_id", "text"]))

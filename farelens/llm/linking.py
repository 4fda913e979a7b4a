"""Cluster LSH candidates into verified similarity classes without enumerating every pair in a bucket.

Identical sets are deduplicated first. Each bucket member is then compared with the bucket's pivot, which resolves
groups of near-duplicates in linear time. Only buckets that still span several classes get a further, exact search,
so the result includes every link that an all-pairs comparison within each bucket would find.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from farelens.frames import aggregate, over, project
from farelens.llm.components import connected_components
from farelens.llm.text import find_duplicate_keys, join_duplicate_keys
from farelens.operators.joins import salted_join, split_by_keys
from farelens.sources.scratch import keeps_only_result, materialize

ELEMENTS_PER_BLOCK = 100_000

type Step = Callable[[DataFrame], DataFrame]


def tune_bands(hashes: int, threshold_pct: int, miss_chance: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands that meet the false negative target.

    A pair exactly at the similarity threshold is missed with probability at most ``miss_chance``.
    """
    for width in range(hashes, 0, -1):
        if (1 - (threshold_pct / 100) ** width) ** (hashes // width) <= miss_chance:
            return hashes // width, width
    raise ValueError(
        f"{hashes} hashes are too few to find pairs of {threshold_pct}% similarity that reliably."
    )


@keeps_only_result
def similarity_classes(
    items: DataFrame,
    buckets_of: Step,
    sets_of: Step,
    threshold_pct: int,
    screen: Step | None = None,
    has_buckets: str = "true",
) -> DataFrame:
    """Return ``id`` and ``class_id`` (the minimum id in the class) for each item where the two differ.

    Two items are linked if they have the same ``digest``, or share a bucket and have a Jaccard similarity of at least
    ``threshold_pct`` percent. ``items`` must be materialized, with non-null ``id`` and ``digest``. The callbacks are:

    - ``buckets_of`` maps rows of ``items`` to ``id`` and ``bucket``.
    - ``sets_of`` maps an ``id`` column to ``id`` and ``elements``, the item's full set as an array.
    - ``screen`` optionally prefilters candidate pairs (``id``, ``other``) before their sets are compared.

    If many items have no buckets, the ``has_buckets`` predicate filters them out early to avoid shuffling them.
    """
    duplicate_keys = find_duplicate_keys(items, "digest", original="min(id)")
    duplicates = join_duplicate_keys(
        items.select("id", "digest"), duplicate_keys, "digest", spread_by="id"
    ).filter("id != original")
    duplicates = materialize(duplicates.select("id", "original"))
    possible_duplicates, unaffected = split_by_keys(
        items.filter(has_buckets), duplicates, "id"
    )
    deduplicated = unaffected.unionByName(
        materialize(possible_duplicates.join(duplicates, "id", "left_anti"))
    )

    members = _pair_members_with_pivots(buckets_of(deduplicated))
    pairs = materialize(project(members, "id", other="pivot").distinct())
    sets = materialize(sets_of(project(pairs, id="explode(array(id, other))")))
    candidates = materialize(screen(pairs)) if screen else pairs
    classes = connected_components(
        _verify_candidate_pairs(candidates, sets, threshold_pct)
    )

    unresolved = _find_unresolved_members(members, classes)
    if unresolved.count():
        new_links = materialize(
            _find_links_blockwise(
                unresolved,
                _prune_candidate_sets(unresolved, sets, threshold_pct),
                threshold_pct,
            )
        )
        if new_links.count():
            classes = connected_components(
                new_links.unionByName(project(classes, "id", other="class_id"))
            )

    original_classes = _with_class_id(
        duplicate_keys.select("original", "occurrences"), classes, "original"
    )
    duplicate_classes = salted_join(
        duplicates, original_classes, "original", "occurrences", spread_by="id"
    ).select("id", "class_id")
    return aggregate(
        classes.unionByName(duplicate_classes), "id", class_id="min(class_id)"
    )


def join_pair_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join materialized pairs to ``items`` on both ``id`` and ``other``, prefixing the latter's columns with ``other_``.

    Each side is prefiltered by join key, so few unreferenced items are shuffled.
    """
    left_items, _ = split_by_keys(items, pairs, "id")
    column_mapping = {
        name: "other" if name == "id" else f"other_{name}" for name in items.columns
    }
    right_items, _ = split_by_keys(
        items.withColumnsRenamed(column_mapping), pairs, "other"
    )
    right_with_counts = aggregate(pairs, "other", partners="count(*)").join(
        right_items, "other"
    )
    return salted_join(
        pairs.join(left_items, "id"),
        right_with_counts,
        "other",
        "partners",
        spread_by="id",
    ).drop("partners")


def _meets_jaccard_threshold(common: str, size_sum: str, threshold_pct: int) -> str:
    return f"{100 + threshold_pct}L * {common} >= {threshold_pct}L * ({size_sum})"


def _with_class_id(rows: DataFrame, classes: DataFrame, item: str) -> DataFrame:
    labelled = rows.join(classes.withColumnRenamed("id", item), item, "left")
    return project(labelled, *rows.columns, class_id=f"coalesce(class_id, {item})")


def _pair_members_with_pivots(memberships: DataFrame) -> DataFrame:
    """Pair each bucket's pivot with its other members.

    The pivot is the member whose shared buckets have the largest total size, as it is most likely the original.
    """
    collisions = join_duplicate_keys(
        memberships,
        find_duplicate_keys(memberships, "bucket"),
        "bucket",
        spread_by="id",
    )
    members = materialize(
        project(collisions, "id", "bucket", company=f"sum(occurrences) {over(['id'])}")
    )
    pivots = materialize(
        aggregate(
            members, "bucket", pivot="min_by(id, struct(-company, id))", size="count(*)"
        )
    )
    return materialize(
        salted_join(members, pivots, "bucket", "size", spread_by="id").filter(
            "id != pivot"
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    overlap = "size(array_intersect(elements, other_elements))"
    size_sum = "size(elements) + size(other_elements)"
    return (
        join_pair_items(pairs, sets)
        .filter(_meets_jaccard_threshold(overlap, size_sum, threshold_pct))
        .select("id", "other")
    )


def _find_unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the members of buckets that span several classes, flagging those outside the bucket's largest class.

    The same items tend to collide in many buckets. Buckets with the same minimum class id and the same largest class
    are therefore merged, which limits how often an item's set is replicated.
    """
    labelled = materialize(
        _with_class_id(members.filter("size > 2").select("id", "bucket"), classes, "id")
    )
    class_sizes = aggregate(labelled, "bucket", "class_id", part="count(*)")
    bucket_stats = aggregate(
        class_sizes,
        "bucket",
        first="min(class_id)",
        main="min_by(class_id, struct(-part, class_id))",
        parts="count(*)",
        size="sum(part)",
    )
    unresolved = salted_join(
        labelled,
        materialize(bucket_stats.filter("parts > 1")),
        "bucket",
        "size",
        spread_by="id",
    )
    merged = project(
        unresolved,
        "id",
        "class_id",
        bucket="xxhash64(first, main)",
        outside="class_id != main",
    )
    return materialize(merged.distinct())


def _prune_candidate_sets(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Drop elements that occur in only one class, then drop sets with too few left to reach the threshold."""
    candidate_sets, _ = split_by_keys(sets, members, "id")
    member_sets = materialize(
        aggregate(members, "id", class_id="min(class_id)").join(candidate_sets, "id")
    )
    postings = project(
        member_sets,
        "id",
        "class_id",
        size="size(elements)",
        element="explode(elements)",
    )
    element_stats = aggregate(
        postings,
        "element",
        holders="count(*)",
        contested="min(class_id) != max(class_id)",
    )
    shared = salted_join(
        postings,
        materialize(element_stats.filter("contested")),
        "element",
        "holders",
        spread_by="id",
    )
    pruned = aggregate(
        shared, "id", "class_id", "size", elements="collect_set(element)"
    )
    eligible = pruned.filter(f"100L * size(elements) >= {threshold_pct}L * size")
    return project(eligible, "id", item="struct(class_id, size, elements)")


def _find_links_blockwise(
    members: DataFrame, candidate_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find links between classes by comparing pairs of bounded-size blocks and emitting only the matches.

    Blocks of a bucket's largest class are never compared with each other, so a bucket with many duplicates and a few
    outliers takes linear time.
    """
    blocks = _split_into_blocks(materialize(members.join(candidate_sets, "id")))
    row_blocks = project(
        blocks.filter("block < outer_blocks"),
        "bucket",
        "block",
        "items",
        column="explode(sequence(block, blocks - 1))",
    )
    column_blocks = project(
        blocks.withColumnRenamed("block", "column"),
        "bucket",
        "column",
        others="items",
        block="explode(sequence(0, least(column, outer_blocks - 1)))",
    )
    is_match = " AND ".join(
        [
            "if(block = column, a.class_id < b.class_id, a.class_id != b.class_id)",
            _meets_jaccard_threshold(
                "least(size(a.elements), size(b.elements))",
                "a.size + b.size",
                threshold_pct,
            ),
            _meets_jaccard_threshold(
                "size(array_intersect(a.elements, b.elements))",
                "a.size + b.size",
                threshold_pct,
            ),
        ]
    )
    links_expr = f"transform(filter(others, b -> {is_match}), b -> struct(a.class_id AS id, b.class_id AS other))"
    block_pairs = row_blocks.join(column_blocks, ["bucket", "block", "column"])
    return block_pairs.selectExpr(
        f"inline(array_distinct(flatten(transform(items, a -> {links_expr}))))"
    )


def _split_into_blocks(members: DataFrame) -> DataFrame:
    """Split each bucket's members into bounded-size blocks, numbering those outside its largest class first."""
    block_counts = aggregate(
        members,
        "bucket",
        size="count(*)",
        outer_blocks=f"ceil(sum(if(outside, size(item.elements), 0)) / {ELEMENTS_PER_BLOCK})",
        inner_blocks=f"ceil(sum(if(outside, 0, size(item.elements))) / {ELEMENTS_PER_BLOCK})",
    )
    block_counts = materialize(block_counts.filter("size > 1 AND outer_blocks > 0"))
    assigned = project(
        salted_join(members, block_counts, "bucket", "size", spread_by="id"),
        "*",
        blocks="outer_blocks + inner_blocks",
        block="if(outside, pmod(xxhash64(id), outer_blocks), outer_blocks + pmod(xxhash64(id), inner_blocks))",
    )
    return materialize(
        aggregate(
            assigned,
            "bucket",
            "block",
            "blocks",
            "outer_blocks",
            items="collect_list(item)",
        )
    )

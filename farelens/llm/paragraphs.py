"""Remove paragraphs that exactly or nearly duplicate one in an earlier document, using MinHash LSH."""

from functools import partial

from pyspark.sql import DataFrame

from farelens.frames import aggregate, project
from farelens.llm.excision import remove_spans, merge_spans
from farelens.llm.kernels.paragraphs import unit_rows
from farelens.llm.kernels.shingles import shingle_rows
from farelens.llm.linking import similarity_classes, tune_bands
from farelens.llm.text import semi_join, let, texts
from farelens.operators.joins import salted_join, split_by_keys
from farelens.sources.scratch import keeps_only_result, materialize


def remove_repeated_paragraphs(documents: DataFrame, **options: float) -> DataFrame:
    """Remove the spans found by ``repeated_paragraphs``.

    Returns ``doc_id``, ``n_bytes``, the removed ``runs`` and the remaining ``text`` for each row.
    """
    deduplicated = remove_spans(documents, repeated_paragraphs(documents, **options))
    return project(deduplicated, "doc_id", "n_bytes", "runs", text="string(kept)")


@keeps_only_result
def repeated_paragraphs(
    documents: DataFrame,
    threshold_pct: int = 80,
    min_words: int = 20,
    passage_words: int = 50,
    shingle_words: int = 5,
    hashes: int = 80,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id`` and the byte ranges to remove (``runs``) for documents that repeat an earlier one's paragraphs.

    A paragraph is a line of at least ``min_words`` words. Two paragraphs are linked if their shingle sets have a
    Jaccard similarity of at least ``threshold_pct`` percent; LSH banding misses a pair exactly at the threshold with
    probability at most ``miss_chance``. Each connected component is kept only in its lowest-id document.

    Paragraph similarity does not detect a passage quoted inside a longer paragraph. Excerpts of half ``passage_words``
    words are therefore selected by a sliding minimum hash (winnowing) and linked to their exact duplicates. They cover
    every repeated passage of ``passage_words`` words, except for less than one excerpt at each end. Set
    ``passage_words`` to 0 to disable this.

    Rows with a null id are ignored. Rows with the same id are treated as copies of one document.
    """
    bands, width = tune_bands(hashes, threshold_pct, miss_chance)
    valid_docs = texts(documents).filter("doc_id IS NOT NULL")
    split_into_units = partial(
        unit_rows,
        min_words=min_words,
        passage_words=passage_words,
        shingle_words=shingle_words,
        bands=bands,
        width=width,
    )
    units = valid_docs.mapInArrow(
        split_into_units,
        "doc_id bigint, start int, stop int, digest binary, buckets array<bigint>",
    )
    units = materialize(project(units, "*", id="monotonically_increasing_id()"))
    spans = units.select("id", "doc_id", "start", "stop")

    def assign_buckets(items: DataFrame) -> DataFrame:
        return project(items, "id", bucket="explode(buckets)")

    def compute_shingle_sets(ids: DataFrame) -> DataFrame:
        candidates = _extract_span_texts(valid_docs, semi_join(spans, ids, "id"))
        return candidates.mapInArrow(
            partial(shingle_rows, size=shingle_words),
            "id bigint, elements array<bigint>",
        )

    hashed = units.select("id", "digest", "buckets")
    classes = similarity_classes(
        hashed,
        assign_buckets,
        compute_shingle_sets,
        threshold_pct,
        has_buckets="size(buckets) > 0",
    )
    return merge_spans(_exclude_first_document(spans, classes))


def _extract_span_texts(documents: DataFrame, spans: DataFrame) -> DataFrame:
    doc_spans = materialize(
        aggregate(spans, "doc_id", places="collect_list(struct(id, start, stop))")
    )
    candidates, _ = split_by_keys(documents, doc_spans, "doc_id")
    texts_expr = "transform(places, p -> struct(p.id, substring(bytes, p.start + 1, p.stop - p.start)))"
    return candidates.join(doc_spans, "doc_id").selectExpr(
        f"inline({let(texts_expr, bytes='binary(text)')}) AS (id, text)"
    )


def _exclude_first_document(spans: DataFrame, classes: DataFrame) -> DataFrame:
    members = materialize(
        classes.unionByName(project(classes, "class_id", id="class_id").distinct())
    )
    candidates, _ = split_by_keys(spans, members, "id")
    clustered = materialize(candidates.join(members, "id"))
    clusters = materialize(
        aggregate(clustered, "class_id", first_doc_id="min(doc_id)", size="count(*)")
    )
    return salted_join(clustered, clusters, "class_id", "size", spread_by="id").filter(
        "doc_id > first_doc_id"
    )

"""Exact token counts, updated incrementally after edits without re-encoding entire documents.

A document's segment tree is a few percent of the size of its text. Store the trees in a table alongside the corpus,
and upsert the rows returned by ``apply_edits`` into both tables by ``doc_id``.
"""

from functools import partial

from pyspark.sql import DataFrame

from farelens.frames import aggregate, project
from farelens.llm.kernels.segment_trees import edited_rows, tree_rows
from farelens.llm.text import texts
from farelens.llm.vocabulary import broadcast_vocabulary
from farelens.operators.joins import split_by_keys
from farelens.sources.scratch import materialize

_TREE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, char_sums array<int>, token_sums array<int>"
)


def build_segment_trees(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and segment tree (``char_sums`` and ``token_sums`` in heap order)."""
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_file)
    return texts(documents).mapInArrow(
        partial(tree_rows, vocabulary=vocabulary), _TREE_SCHEMA
    )


def apply_edits(
    documents: DataFrame,
    trees: DataFrame,
    edits: DataFrame,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return each edited document's updated tree and ``text``, ``n_edits`` and ``n_reencoded`` (in characters).

    An edit has a ``doc_id`` and replaces code points ``[start, stop)`` of the original text with ``replacement`` (null
    deletes them). Offsets past the end are clamped to the text length. Edits are deduplicated. An edit is ignored if it
    has a null ID or offset, has a negative offset or length, or overlaps an edit that sorts before it. Rows with the
    same ID are treated as copies of one document and produce one output row.
    """
    typed_edits = project(
        edits.filter("start BETWEEN 0 AND stop"),
        doc_id="bigint(doc_id)",
        edit="struct(bigint(start) AS start, bigint(stop) AS stop, coalesce(string(replacement), '') AS replacement)",
    )
    edits_by_doc = materialize(
        aggregate(typed_edits, "doc_id", edits="sort_array(collect_set(edit))")
    )
    old_texts, _ = split_by_keys(texts(documents), edits_by_doc, "doc_id")
    old_trees, _ = split_by_keys(
        trees.select("doc_id", "char_sums", "token_sums"), edits_by_doc, "doc_id"
    )
    docs_to_edit = (
        edits_by_doc.join(old_texts, "doc_id")
        .join(old_trees, "doc_id")
        .filter("char_sums[1] = length(text)")
    )
    return docs_to_edit.dropDuplicates(["doc_id"]).mapInArrow(
        partial(
            edited_rows,
            vocabulary=broadcast_vocabulary(documents.sparkSession, tokenizer_file),
        ),
        f"{_TREE_SCHEMA}, text string, n_edits bigint, n_reencoded bigint",
    )

"""Remove byte ranges from document text."""

from pyspark.sql import DataFrame

from farelens.frames import aggregate, over, project, union_all
from farelens.llm.text import let, texts
from farelens.operators.joins import split_by_keys


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` spans into a sorted ``runs`` array per ``doc_id``."""
    prev_max_stop = f"max(stop) {over(['doc_id'], 'start, stop', 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    flagged = project(
        spans,
        "doc_id",
        "start",
        "stop",
        opens=f"coalesce(start > {prev_max_stop}, true)",
    )
    with_run_ids = project(
        flagged, "*", run=f"count_if(opens) {over(['doc_id'], 'start, stop')}"
    )
    runs = aggregate(
        with_run_ids, "doc_id", "run", start="int(min(start))", stop="int(max(stop))"
    )
    return aggregate(
        runs, "doc_id", runs="sort_array(collect_list(struct(start, stop)))"
    )


def remove_spans(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``runs`` and ``kept`` (the remaining bytes, in order) per document.

    ``runs`` must be a materialized result of ``merge_spans``. Most documents with nothing to remove avoid the shuffle.
    """
    affected, unaffected = split_by_keys(texts(documents), runs, "doc_id")
    with_runs = project(
        union_all([affected.join(runs, "doc_id", "left"), unaffected]),
        "doc_id",
        "text",
        runs="coalesce(runs, array())",
    )
    gaps_expr = (
        "zip_with(array_prepend(runs.stop, 0), array_append(runs.start, length(bytes)), "
        "(first, last) -> string(substring(bytes, first + 1, last - first)))"
    )
    remaining_expr = let(f"binary(array_join({gaps_expr}, ''))", bytes="binary(text)")
    return project(
        with_runs,
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "runs",
        kept=remaining_expr,
    )

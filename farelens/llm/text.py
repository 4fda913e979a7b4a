"""SQL expression builders and DataFrame helpers shared by the text operators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from farelens.frames import aggregate
from farelens.operators.joins import salted_join, split_by_keys
from farelens.sources.scratch import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls replaced by empty strings, and any ``extra_exprs``."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text", *extra_exprs
    )


def words(text: str) -> str:
    """Return SQL that splits ``text`` into words on ASCII whitespace."""
    return f"regexp_extract_all({text}, r'[^{WHITESPACE_CHARS}]+', 0)"


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_array_literal(values: Iterable[float]) -> str:
    """Return ``values`` as a SQL array of double literals."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def total(array_expr: str) -> str:
    """Return SQL that sums an array as a double."""
    return f"aggregate({array_expr}, 0D, (so_far, term) -> so_far + term)"


def let(body: str, /, **bindings: str) -> str:
    """Return SQL for ``body`` with each named binding evaluated once. Later bindings may reference earlier ones.

    A projected column is not enough: the optimizer may inline it into a lambda, re-evaluating it for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``. Most unmatched rows are dropped before the shuffle."""
    candidates, _ = split_by_keys(df, keys_df, key)
    return candidates.join(keys_df.select(key).distinct(), key, "left_semi")


def find_duplicate_keys(df: DataFrame, key: str, **aggregations: str) -> DataFrame:
    """Return a materialized table of duplicate keys with their ``occurrences`` and any extra ``aggregations``."""
    return materialize(
        aggregate(df, key, occurrences="count(*)", **aggregations).filter(
            "occurrences > 1"
        )
    )


def join_duplicate_keys(
    df: DataFrame, duplicate_keys: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join ``df`` to the output of ``find_duplicate_keys``. Most unmatched rows are dropped before the shuffle."""
    candidates, _ = split_by_keys(df, duplicate_keys, key)
    return salted_join(candidates, duplicate_keys, key, "occurrences", spread_by)

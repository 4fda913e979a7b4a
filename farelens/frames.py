"""Helpers for building DataFrames from named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.schema import Schema, to_ddl


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def project(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the ``kept`` columns (``"*"`` for all), followed by the ``derived`` columns."""
    return df.selectExpr(*kept, *alias_expressions(derived))


def with_columns_evaluated_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns through a single-row generator, so predicate pushdown cannot duplicate expensive expressions."""
    return project(
        df,
        "*",
        f"inline_outer(array(struct({', '.join(alias_expressions(expressions))})))",
    )


def aggregate(df: DataFrame, /, *keys: str, **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute ``aggregations``. With no keys, return a single global aggregate row."""
    if not keys:
        return project(df, **aggregations)
    return df.groupBy(*keys).agg(*map(expr, alias_expressions(aggregations)))


def over(keys: Sequence[str], order_by: str = "", window_frame: str = "") -> str:
    """Build a SQL ``OVER`` clause partitioned by ``keys``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''} {window_frame})"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_distinct_dates(
    df: DataFrame, date_expr: str = "trip_date"
) -> set[date | None]:
    """Collect the distinct values of a date expression. The result size is bounded by the date range, not the row count."""
    return {row.day for row in project(df, day=date_expr).distinct().collect()}


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small parameter or metadata DataFrame via Arrow, so it has a known size and needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)

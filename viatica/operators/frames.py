"""Helpers for creating, combining and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.simpleString()
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS {row_type}) AS row) WHERE false"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), frames)


def with_columns_computed_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns for expensive, reused SQL expressions, evaluating each only once.

    Predicate pushdown inlines a regular column's expression into every filter on it. These
    columns come from a single-row generator instead, which blocks that pushdown.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return add_codegen_barrier(rows.selectExpr("*", f"inline(array(struct({fields})))"))


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Split upstream and downstream operators into separate generated methods, leaving the rows unchanged.

    The JVM recompiles a method whenever a rare branch is first taken, which is common with dirty data,
    and a long method runs slowly for seconds each time. A single-row generator starts a new method.
    """
    return rows.selectExpr("*", "explode(array(0)) AS _once").drop("_once")


def summarize(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute each named SQL aggregate. A key may be ``expr AS name``."""
    aggregates = (expr(f"{sql} AS {name}") for name, sql in measures.items())
    return rows.groupBy(*map(expr, keys)).agg(*aggregates)


def rollup_with_depth(
    rows: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Roll up by ``keys`` and add a ``depth`` column. The grand total (depth 0) is returned even for empty input.

    The measures must ignore an all-null row, as ``sum(x)`` and ``count(x)`` do.
    """
    dummy_row = rows.sparkSession.sql("SELECT false AS _real")
    padded = rows.selectExpr("*", "true AS _real").unionByName(
        dummy_row, allowMissingColumns=True
    )
    columns = {
        "depth": f"{len(keys)} - bit_count(grouping_id())",
        "_any_real": "any(_real)",
        **measures,
    }
    groups = padded.rollup(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in columns.items())
    )
    return groups.filter("_any_real OR depth = 0").selectExpr("depth", *keys, *measures)


def count_rows_per_frame(**frames: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword."""
    tagged = union_all(
        rows.selectExpr(f"{index} AS _frame")
        for index, rows in enumerate(frames.values())
    )
    return summarize(
        tagged,
        [],
        **{name: f"count_if(_frame = {index})" for index, name in enumerate(frames)},
    )


def unpivot_text(
    rows: DataFrame, columns: Sequence[str], value_column: str
) -> DataFrame:
    """Unpivot text columns into (``column_name``, ``value_column``) rows, keeping nulls."""
    structs = ", ".join(
        f"struct('{name}' AS column_name, {name} AS {value_column})" for name in columns
    )
    return rows.selectExpr(f"inline(array({structs}))")


def get_latest_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per ``key`` by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    latest = summarize(
        rows, [key], _latest=f"max_by(struct(*), struct({', '.join(order_by)}))"
    )
    return latest.selectExpr("_latest.*")

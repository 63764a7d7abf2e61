"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from viatica.sources.scratch import delete_materialized, materialize


def materialize_with_row_ids(
    rows: DataFrame, /, **named_exprs: Column | str
) -> DataFrame:
    """Materialize ``named_exprs`` for each row, with a unique row id in ``tag``.

    The ids distinguish duplicate rows, and materializing them keeps them stable across task retries.
    """
    return materialize(
        _select_named_values(rows, named_exprs).withColumn(
            "tag", monotonically_increasing_id()
        ),
        compression="zstd",
    )


def materialize_document_metrics(
    docs_df: DataFrame, /, **named_exprs: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized ``named_exprs`` and the documents as ``original`` structs, both keyed by ``tag``.

    If ``doc_id`` is unique and non-null, it serves as ``tag`` and the documents are re-read instead of
    copied. Otherwise the documents are also materialized, with generated row ids.
    """
    metrics_df = materialize(
        _select_named_values(docs_df, {**named_exprs, "tag": "doc_id"})
    )
    if metrics_df.groupBy("tag").count().filter("count > 1 OR tag IS NULL").isEmpty():
        return metrics_df, _select_named_values(
            docs_df, {"original": row_as_struct(), "tag": "doc_id"}
        )
    delete_materialized(metrics_df)
    materialized_df = materialize_with_row_ids(
        docs_df, original=row_as_struct(), **named_exprs
    )
    return materialized_df.drop("original"), materialized_df.select("original", "tag")


def row_as_struct() -> Column:
    return struct("*")


def restore_original_columns(rows: DataFrame, /, *result_cols: str) -> DataFrame:
    """Expand the ``original`` struct into columns and add ``result_cols``, replacing any columns of the same name."""
    row_struct = reduce(
        lambda acc, name: acc.withField(name, col(name)), result_cols, col("original")
    )
    return rows.select(row_struct.alias("original")).select("original.*")


def _select_named_values(
    rows: DataFrame, named_exprs: dict[str, Column | str]
) -> DataFrame:
    columns = (
        col(expr) if isinstance(expr, str) else expr for expr in named_exprs.values()
    )
    return rows.select(
        *(column.alias(name) for name, column in zip(named_exprs, columns))
    )

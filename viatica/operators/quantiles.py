"""Exact quantiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from viatica.operators.frames import summarize
from viatica.operators.ordered import with_running_totals


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, **measures: str
) -> DataFrame:
    """Return counts and any additional ``measures`` for each group and distinct value of ``value_col``.

    ``occurrences`` is the value's frequency, ``running`` the cumulative count within the group
    and ``total`` the group's overall count. Null values keep their row for the measures, but are
    not counted. Aggregate the result by ``keys`` with ``percentile_expr``.
    """
    counts = summarize(
        df, [*keys, value_col], occurrences=f"count({value_col})", **measures
    )
    return with_running_totals(counts, keys, [value_col], "occurrences")


def percentile_expr(value_col: str, percent: int) -> str:
    """Build a SQL aggregate over ``cumulative_counts`` for the value at rank ceil(n * percent / 100)."""
    return f"min({value_col}) FILTER (WHERE running * 100 >= total * {percent})"

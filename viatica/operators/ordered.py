"""Row numbers, running totals and lag/lead that scale to arbitrarily large groups.

A plain window sorts each group in a single task. These operators instead range-partition the
rows into roughly equal partitions, so a large group spans many of them. Windows run within
each partition, and the carry-over from a group's other partitions is joined on afterwards.
Only the last group in a partition can continue into the next, so the carry-over has at most
two rows per partition and can be broadcast.

In every function, ``order_by`` must uniquely order the rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    desc_nulls_last,
    expr,
    row_number,
    spark_partition_id,
)

from viatica.operators.frames import summarize
from viatica.sources.scratch import materialize

_PARTITION_GROUP_KEYS = ["_slice", "_group"]
_CROSS_PARTITION_WINDOW = "PARTITION BY _group ORDER BY _slice"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_ranking(
    df: DataFrame, measure: str, label: str, top: int | None = None
) -> DataFrame:
    """Prepend a ``ranking`` column, ordered by ``measure`` descending (nulls last), then ``label`` ascending.

    Intended for the ``top`` N rows of any input, or for all rows of a small reference table. Use
    ``with_row_numbers`` to rank a result that grows with the data.
    """
    order_by = [desc_nulls_last(measure), asc(label)]
    top_rows = df if top is None else df.orderBy(*order_by).limit(top)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("ranking"), "*"
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Set ``output_col`` to consecutive row numbers starting at 1, ordered by ``order_by``."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _mark",
        )
    )
    offsets = summarize(
        partitioned, ["_slice"], size="count(*)", last_mark="max(_mark)"
    ).selectExpr("_slice", "sum(size) OVER (ORDER BY _slice) - last_mark AS _shift")
    joined = partitioned.join(broadcast(offsets), "_slice")
    return joined.withColumn(output_col, expr("_mark + _shift")).drop(
        "_slice", "_mark", "_shift"
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: str
) -> DataFrame:
    """Add each group's inclusive cumulative sum of ``amount`` (``running``) and its overall sum (``total``)."""
    partitioned = _range_partition(df, keys, order_by)
    window_spec = _partition_window_spec(keys, order_by)
    carry_over = summarize(
        _filter_boundary_groups(partitioned),
        _PARTITION_GROUP_KEYS,
        _sum=f"sum({amount})",
    ).selectExpr(
        *_PARTITION_GROUP_KEYS,
        f"sum(_sum) OVER ({_CROSS_PARTITION_WINDOW}) - _sum AS _before",
        f"sum(_sum) OVER ({_CROSS_PARTITION_WINDOW} {_UNBOUNDED_FRAME}) - _sum AS _elsewhere",
    )
    windowed = partitioned.selectExpr(
        "*",
        f"sum({amount}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _running",
        f"sum({amount}) OVER ({window_spec} {_UNBOUNDED_FRAME}) AS _total",
    )
    return windowed.join(
        broadcast(carry_over), _PARTITION_GROUP_KEYS, "left"
    ).selectExpr(
        *df.columns,
        "_running + nvl(_before, 0) AS running",
        "_total + nvl(_elsewhere, 0) AS total",
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the row's ``position`` in its group, and structs of the ``previous`` and ``next`` row's values."""
    partitioned = _range_partition(df, keys, order_by)
    window_spec = _partition_window_spec(keys, order_by)
    value_struct = f"struct({', '.join(value_cols)})"
    sort_key = f"struct({', '.join(order_by)})"
    boundaries = summarize(
        _filter_boundary_groups(partitioned),
        _PARTITION_GROUP_KEYS,
        _size="count(*)",
        _first=f"min_by({value_struct}, {sort_key})",
        _last=f"max_by({value_struct}, {sort_key})",
    )
    carry_over = boundaries.selectExpr(
        *_PARTITION_GROUP_KEYS,
        f"sum(_size) OVER ({_CROSS_PARTITION_WINDOW}) - _size AS _rows_before",
        f"lag(_last) OVER ({_CROSS_PARTITION_WINDOW}) AS _before",
        f"lead(_first) OVER ({_CROSS_PARTITION_WINDOW}) AS _after",
    )
    windowed = partitioned.selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS _position",
        f"lag({value_struct}) OVER ({window_spec}) AS _previous",
        f"lead({value_struct}) OVER ({window_spec}) AS _next",
    )
    return windowed.join(
        broadcast(carry_over), _PARTITION_GROUP_KEYS, "left"
    ).selectExpr(
        *df.columns,
        "_position + nvl(_rows_before, 0) AS position",
        "nvl(_previous, _before) AS previous",
        "nvl(_next, _after) AS next",
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add their partition id (``_slice``) and group key (``_group``).

    Range bounds come from a sample, so the partitions are materialized to keep them stable.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    return partitioned.selectExpr("*", f"struct({', '.join(keys)}) AS _group")


def _filter_boundary_groups(partitioned: DataFrame) -> DataFrame:
    """Return all rows of the groups that come last in a partition. There is one such group per partition."""
    return partitioned.join(
        broadcast(summarize(partitioned, ["_slice"], _group="max(_group)")),
        "_group",
        "left_semi",
    )


def _partition_window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build the per-partition window spec. The leading hash avoids comparing long, similar keys in the sort."""
    keys_sql = ", ".join(keys)
    return f"PARTITION BY hash({keys_sql}), _slice, {keys_sql} ORDER BY {', '.join(order_by)}"

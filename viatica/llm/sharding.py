"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), in pure Spark SQL.

Each shard has many virtual nodes on a 64-bit hash ring. A key hashes to the arc ending at one of
these nodes and is assigned to that node's shard. If the shard is full, the key overflows
clockwise to the first node whose shard has spare capacity.

All keys on an arc share a probe sequence, so overflow is computed on runs of consecutive keys.
There are at most ``num_shards * (replicas + 1)`` runs regardless of data size. Only the runs and
the ring are broadcast or sorted in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from viatica.llm.rows import (
    restore_original_columns,
    materialize_with_row_ids,
    row_as_struct,
)
from viatica.operators.frames import summarize
from viatica.operators.ordered import with_row_numbers
from viatica.sources.scratch import materialize, replace_materialized

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    replicas: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Each shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack,
    row counts differ by at most one; more slack means fewer rows are reassigned when rows or shards
    are added. Null is treated as a regular key. Rows with the same key are adjacent, in unspecified
    order, and overflow like any others. Existing ``shard`` and ``slot`` columns are overwritten.
    Empty input returns an empty DataFrame.
    """
    if num_shards < 1 or replicas < 1 or slack < 0:
        raise ValueError(
            "shards and replicas must be positive, and slack must not be negative"
        )
    ring_df = _build_hash_ring(rows.sparkSession, num_shards, replicas)
    materialized_df = materialize_with_row_ids(
        rows, original=row_as_struct(), point=xxhash64(key)
    )
    key_arcs_df = _with_arcs(
        materialized_df.select("tag", "point"),
        ring_df,
        cell_bits=(num_shards * replicas).bit_length(),
    )
    # Range partitioning handles skew by splitting even a single hot key across partitions.
    keys_df = with_row_numbers(key_arcs_df, ["arc", "point", "tag"], "number")

    base_capacity, remainder = divmod(
        math.ceil(materialized_df.count() * (1 + slack)), num_shards
    )
    nodes_df = ring_df.selectExpr(
        "*", f"{base_capacity}L + CAST(owner < {remainder} AS int) AS capacity"
    )
    runs_df = _allocate_shard_slots(
        summarize(keys_df, ["arc"], first="min(number)", size="count(*)"), nodes_df
    )
    assignments_df = (
        keys_df.join(broadcast(runs_df), "arc")
        .filter("number >= first AND number < first + size")
        .selectExpr("tag", "shard", "slot + number - first AS slot")
    )
    return restore_original_columns(
        materialized_df.join(assignments_df, "tag"), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and with rows sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_hash_ring(spark: SparkSession, num_shards: int, replicas: int) -> DataFrame:
    """Build the virtual nodes, numbered clockwise by ``arc``. Each arc covers the hash range ``(low, high]``."""
    nodes_df = spark.range(num_shards * replicas, numPartitions=1).selectExpr(
        f"CAST(id div {replicas} AS int) AS owner", f"id % {replicas} AS replica"
    )
    return nodes_df.selectExpr(
        "*", "xxhash64('node', owner, replica) AS high"
    ).selectExpr(
        "*",
        "row_number() OVER (ORDER BY high) AS arc",
        "lag(high) OVER (ORDER BY high) AS low",
    )


def _with_arcs(keys_df: DataFrame, ring_df: DataFrame, cell_bits: int) -> DataFrame:
    """Add the ``arc`` containing each ``point``, using equal-width bins to turn the range join into an equi-join."""
    shift = 64 - cell_bits
    ranges_df = ring_df.selectExpr(
        "arc", f"nvl(low + 1, {_LOWEST}L) AS low", "high"
    ).unionByName(
        ring_df.selectExpr("1 AS arc", "max(high) + 1 AS low", f"{_HIGHEST}L AS high")
    )
    cells_df = ranges_df.selectExpr(
        "*", f"explode(sequence(low >> {shift}, high >> {shift})) AS cell"
    )
    candidates_df = keys_df.selectExpr("*", f"point >> {shift} AS cell").join(
        broadcast(cells_df), "cell"
    )
    return candidates_df.filter("point BETWEEN low AND high").select(
        *keys_df.columns, "arc"
    )


def _allocate_shard_slots(arc_counts_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Split each arc's keys into runs, each with a ``shard`` and the ``slot`` of its ``first`` key.

    Any iteration that leaves keys unassigned fills a shard, so the shard count bounds the iterations.
    In practice, each iteration fills about half of the remaining shards.
    """
    runs_df = materialize(
        arc_counts_df.selectExpr(
            "*", "CAST(NULL AS int) AS shard", "0L AS slot"
        ).repartition(1)
    )
    while not runs_df.filter("shard IS NULL").isEmpty():
        runs_df = replace_materialized(
            runs_df, _assign_to_next_shard(runs_df.coalesce(1), nodes_df)
        )
    return runs_df


def _assign_to_next_shard(runs_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Assign each pending run to the next shard with spare capacity, leaving any overflow unassigned."""
    assigned_df = runs_df.filter("shard IS NOT NULL")
    loads_df = summarize(assigned_df, ["shard AS owner"], load="sum(size)")
    ring_state_df = (
        nodes_df.join(broadcast(loads_df), "owner", "left")
        .fillna(0, ["load"])
        .join(
            broadcast(runs_df.filter("shard IS NULL").select("arc", "first", "size")),
            "arc",
            "left",
        )
        .selectExpr(
            "*", "if(load < capacity, struct(arc, owner, load, capacity), NULL) AS open"
        )
    )
    allocations_df = (
        ring_state_df.selectExpr(
            "*", "nvl(min(open) OVER (ORDER BY arc DESC), min(open) OVER ()) AS host"
        )
        .filter("size > 0")
        # Allocate in a fixed order so that the same arcs overflow after a small input change.
        .selectExpr(
            "*",
            "host.load + sum(size) OVER (PARTITION BY host.owner ORDER BY replica, high) - size AS slot",
        )
        .selectExpr("*", "greatest(0, least(size, host.capacity - slot)) AS taken")
    )
    split_runs_df = allocations_df.selectExpr(
        "arc",
        "stack(2, first, taken, host.owner, first + taken, size - taken, NULL) AS (first, size, shard)",
        "slot",
    )
    return assigned_df.unionByName(split_runs_df.filter("size > 0"))

"""Connected components of a graph with 64-bit node ids, by contracting bounded partitions of edges inside tasks.

Edges are hash-partitioned on both endpoints, so high-degree nodes cause no skew. Each task finds
the components of its own edges, every node takes the lowest-hash leader proposed by any task, and
the edges between leaders form a much smaller graph for the next iteration.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viatica.llm.arrays import mix64
from viatica.operators.frames import summarize
from viatica.operators.skew import lookup_join
from viatica.shipping import ship_package
from viatica.sources.scratch import (
    delete_materialized,
    materialize,
    replace_materialized,
)

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` that appears as ``src`` or ``dst`` to its component's ``leader``, ignoring self-loops."""
    ship_package(edges.sparkSession)
    mappings: list[DataFrame] = []
    edges = materialize(_deduplicate_edges(edges))
    while num_edges := edges.count():
        num_partitions = math.ceil(num_edges / edges_per_task)
        mappings.append(
            materialize(
                _contract_within_partitions(edges, num_partitions, seed=len(mappings))
            )
        )
        if num_partitions == 1:
            break
        remapped = lookup_join(edges, mappings[-1].toDF("src", "new_src"), ["src"])
        remapped = lookup_join(
            remapped,
            mappings[-1].toDF("dst", "new_dst"),
            ["dst"],
            spread_by="src",
            source=edges,
        )
        edges = replace_materialized(
            edges,
            _deduplicate_edges(remapped.selectExpr("new_src AS src", "new_dst AS dst")),
        )
    if not mappings:
        return edges.toDF("node", "leader")
    leaders = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, leaders.toDF("leader", "later"), ["leader"], "left"
        )
        leaders = replace_materialized(
            leaders, resolved.selectExpr("node", "nvl(later, leader) AS leader")
        )
    delete_materialized(edges, *mappings)
    return leaders


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each ``left`` and ``right`` index pair. Each set is labelled with its lowest index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        roots = labels[left], labels[right]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _contract_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map each node to a leader, randomized per iteration so that even a long chain shrinks by a constant factor."""

    def contract(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["src"].to_numpy(), partition["dst"].to_numpy()]
        )
        hashes, first_idx, inverse_idx = np.unique(
            mix64(endpoints.view(np.uint64) + np.uint64(seed)).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        labels = union_labels(np.arange(len(hashes)), *np.split(inverse_idx, 2))
        return pa.table(
            {
                "node": endpoints[first_idx],
                "leader": endpoints[first_idx][labels],
                "draw": hashes[labels],
            }
        )

    partitioned = edges.selectExpr(
        "*", f"pmod(xxhash64({seed}, src, dst), {num_partitions}) AS lot"
    )
    candidates = partitioned.groupBy("lot").applyInArrow(
        contract, "node long, leader long, draw long"
    )
    return summarize(candidates, ["node"], leader="min_by(leader, draw)")

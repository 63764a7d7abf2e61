"""Graph algorithms implemented as iterative joins and aggregations over an edge DataFrame.

Edges have the columns ``src`` and ``dst``, of any orderable type. Each iteration checkpoints its
state to shared storage, replacing the previous checkpoint, so lineage stays short and a lost
executor costs one iteration. Every algorithm runs to convergence, with no iteration limit.
The edges of high-degree nodes are salted in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.operators.frames import union_all, summarize
from viatica.operators.skew import join_with_salts, salted_join, build_salt_count_expr
from viatica.sources.scratch import (
    delete_materialized,
    materialize,
    replace_materialized,
)

STEPS_PER_PASS = 5
_RELAY_NODE_ID = -1


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank over edges with a ``weight`` column.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. The scores are the solution of
    ``visits = 1 + damping * inflow(visits)``, normalized to sum to 1. If a step changes every
    node's visits by between ``low`` and ``high``, each node has between ``1 - high`` and
    ``1 - low`` times its final visits. Iteration stops once this bound guarantees that the
    relative error of every score is within ``tolerance``.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, src, 0L, weight, dst, weight, 0L) AS (node, arriving, leaving)"
    )
    degrees = summarize(
        endpoints, ["node"], weight_in="sum(arriving)", weight_out="sum(leaving)"
    )
    nodes = materialize(degrees.selectExpr("*", "monotonically_increasing_id() AS id"))
    transitions = materialize(_build_transitions(edges, nodes))
    salts = build_salt_count_expr(transitions, ["id"])

    state = (
        transitions.filter("id = target")
        .selectExpr("id", f"1 / (1 - {damping}D) AS visits")
        .distinct()
    )
    while True:
        previous_state = state
        for _ in range(STEPS_PER_PASS):
            # Without hot keys a step needs one shuffle: the state is already partitioned for the unsalted join.
            state = state.hint("shuffle_hash")
            state = summarize(
                (
                    join_with_salts(
                        transitions, state, ["id"], salts, spread_by="target"
                    )
                    if salts
                    else transitions.join(state, "id")
                ),
                ["target"],
                arrived=f"1 + {damping}D * sum(share * visits)",
                before="max(visits) FILTER (WHERE id = target)",
            ).selectExpr(
                "target AS id", "arrived AS visits", "arrived - before AS change"
            )
        state = replace_materialized(previous_state, state)
        low, high, total_visits = state.selectExpr(
            "least(min(change), 0)",
            "greatest(max(change), 0)",
            f"sum(visits) FILTER (WHERE id <> {_RELAY_NODE_ID})",
        ).first()
        if 1 - low <= (1 + tolerance) * (1 - high):
            delete_materialized(edges, transitions)
            scores = state.select("id", (state.visits / total_visits).alias("score"))
            return nodes.join(scores, "id").drop("id")


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from each node ``id`` to each ``target``.

    Dangling nodes link to one extra relay node, which links uniformly to every node. This
    preserves probability mass and greatly speeds up convergence. A zero-probability self-loop
    carries each node and its previous value through a step.
    """
    out_edges = salted_join(
        edges, nodes.selectExpr("node AS src", "id", "weight_out"), ["src"]
    )
    targets = nodes.selectExpr("node AS dst", "id AS target")
    indexed_edges = salted_join(
        out_edges, targets, ["dst"], spread_by="id", source=edges
    )
    return union_all(
        [
            indexed_edges.selectExpr("id", "target", "weight / weight_out AS share"),
            nodes.filter("weight_out = 0").selectExpr(
                "id", f"{_RELAY_NODE_ID}L AS target", "1D AS share"
            ),
            nodes.selectExpr(
                f"{_RELAY_NODE_ID}L AS id",
                "id AS target",
                f"1D / {max(nodes.count(), 1)} AS share",
            ),
            nodes.selectExpr("id", "id AS target", "0D AS share"),
            nodes.sparkSession.sql(
                f"SELECT {_RELAY_NODE_ID}L AS id, {_RELAY_NODE_ID}L AS target, 0D AS share"
            ),
        ]
    )


def shortest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the lowest ``cost``, and its ``hops``, from any ``node`` in ``starts`` to each reachable ``node``.

    Edges must have a non-negative ``weight``. Ties in cost are broken by fewest hops. Each
    iteration extends only the paths that improved in the previous one.
    """
    cost_type = edges.selectExpr("sum(weight)").dtypes[0][1]
    distances = starts.selectExpr(
        "node", f"CAST(0 AS {cost_type}) AS cost", "0 AS hops", "true AS improved"
    )
    salts = build_salt_count_expr(edges, ["src"])
    while True:
        frontier = distances.filter("improved").selectExpr(
            f"CAST(node AS {dict(edges.dtypes)['src']}) AS src", "cost", "hops"
        )
        candidates = join_with_salts(
            edges, frontier, ["src"], salts, spread_by="dst"
        ).selectExpr(
            "dst AS node",
            f"CAST(cost + weight AS {cost_type}) AS cost",
            "hops + 1 AS hops",
            "true AS improved",
        )
        paths = candidates.unionByName(
            distances.selectExpr("node", "cost", "hops", "false AS improved")
        )
        best_paths = summarize(
            paths, ["node"], path="min(struct(cost, hops, improved))"
        )
        distances = replace_materialized(
            distances, best_paths.selectExpr("node", "path.*")
        )
        if distances.filter("improved").isEmpty():
            return distances.drop("improved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, the id of one member node.

    Nodes are iteratively contracted with their neighbours until no edges remain (based on
    Bögeholz, Brand and Todor, 2020, "In-database connected component analysis").
    """
    mappings: list[DataFrame] = []
    edges = materialize(_symmetrize_edges(edges))
    while not edges.isEmpty():
        mapping = _merge_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        remapped = salted_join(edges, mapping.toDF("src", "new_src"), ["src"])
        remapped = salted_join(
            remapped,
            mapping.toDF("dst", "new_dst"),
            ["dst"],
            spread_by="src",
            source=edges,
        )
        edges = replace_materialized(
            edges,
            _symmetrize_edges(remapped.selectExpr("new_src AS src", "new_dst AS dst")),
        )
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, components.toDF("component", "later"), ["component"], "left"
        )
        components = joined.selectExpr("node", "nvl(later, component) AS component")
    return components


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Elect a leader among each node and its neighbours, then map the node to that leader's leader.

    The highest-degree node is elected, so a star graph contracts in one iteration. Ties are
    broken by a seeded hash, so a long chain shrinks by a constant fraction.
    """
    priorities = summarize(
        edges, ["src"], claim=f"struct(count(*), xxhash64({seed}, src), src AS node)"
    )
    candidates = (
        salted_join(edges, priorities, ["src"])
        .selectExpr("dst AS node", "claim")
        .union(priorities)
    )
    leaders = materialize(summarize(candidates, ["node"], leader="max(claim).node"))
    return replace_materialized(
        leaders,
        salted_join(leaders, leaders.toDF("leader", "component"), ["leader"]).drop(
            "leader"
        ),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return each distinct edge once in each direction."""
    return (
        edges.filter("src <> dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        .distinct()
    )

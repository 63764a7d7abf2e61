"""Test the generic operators against reference implementations, on data with a hot key and null keys."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import desc

from tests.brute_force import dijkstra, exact_pagerank, merge_overlapping_groups
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    largest_task_share,
    count_shuffled_rows,
)
from viatica.operators import graph, skew
from viatica.operators.frames import (
    rollup_with_depth,
    get_latest_per_key,
    summarize,
    count_rows_per_frame,
)
from viatica.operators.graph import shortest_paths, connected_components, pagerank
from viatica.operators.names import sum_by_name
from viatica.operators.ordered import (
    with_lag_and_lead,
    with_row_numbers,
    with_ranking,
    with_running_totals,
)
from viatica.operators.quantiles import cumulative_counts, percentile_expr
from viatica.operators.skew import (
    lookup_join,
    salted_join,
    build_salt_count_expr,
    sparse_join,
)

pytestmark = pytest.mark.usefixtures("spread_out")

NUM_ROWS = 24_000
GROUP_WINDOW = "OVER (PARTITION BY key ORDER BY place)"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key. ``place`` is unique."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN concat('k', id % 1009) END AS key",
        f"id * 7919 % {NUM_ROWS} AS place",
        "nullif(id * 31 % 97, 5) AS amount",
    )


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", -1),
        ("hot", -2),
        (None, -3),
        *((f"k{i}", i) for i in range(0, 1200, 2)),
    ]
    return spark.createDataFrame(rows, "key string, found int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how):
    plain_df = skewed.join(lookup, "key", how)
    salted_df = salted_join(skewed, lookup, ["key"], how)
    assert salted_df.dtypes == plain_df.dtypes
    assert_rows_equal(salted_df, plain_df.collect())


def test_salted_join_distributes_hot_and_null_keys_across_tasks(skewed, lookup):
    assert largest_task_share(skewed.join(lookup, "key", "left")) > 0.5
    assert largest_task_share(salted_join(skewed, lookup, ["key"], "left")) < 0.25


def test_salt_count_scales_with_key_frequency(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2000"})
    df = spark.range(24_000_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, -1, id div 2 % 1200) AS key"
    )
    salt_counts = dict(
        spark.range(-1, 1201)
        .toDF("key")
        .selectExpr("key", build_salt_count_expr(df, ["key"]))
        .collect()
    )
    assert salt_counts.pop(-1) == 4096 and salt_counts.pop(1200) == 1
    assert set(salt_counts.values()) <= {2, 4, 8}


@pytest.mark.parametrize("limit, broadcast", [(1 << 20, True), (1 << 10, False)])
def test_lookup_join_broadcasts_only_below_size_threshold(
    skewed, lookup, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    joined_df = lookup_join(skewed, lookup, ["key"], "left")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert_rows_equal(joined_df, skewed.join(lookup, "key", "left").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join_and_filters_before_shuffle(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "FILTER_WORDS", 2)
    df = spark.range(0, 2000, 1, 2).selectExpr("nullif(id, 0) AS key", "id")
    lookup_df = spark.range(0, 2000, 50, 1).selectExpr(
        "nullif(id - id % 100, 0) AS key", "id AS label"
    )
    joined_df = sparse_join(df, lookup_df, ["key"], how)
    assert 20 < count_shuffled_rows(joined_df, "id") < 300
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how).collect())


def test_row_numbers_are_consecutive(skewed):
    numbered_df = with_row_numbers(skewed, ["key", desc("place")], "number")
    assert_rows_equal(
        numbered_df,
        skewed.selectExpr(
            "*", "row_number() OVER (ORDER BY key, place DESC)"
        ).collect(),
    )


def test_running_totals_span_partitions(skewed):
    df = skewed.fillna(0)
    expected_df = df.selectExpr(
        "*", f"sum(amount) {GROUP_WINDOW}", "sum(amount) OVER (PARTITION BY key)"
    )
    assert_rows_equal(
        with_running_totals(df, ["key"], ["place"], "amount"), expected_df.collect()
    )


def test_lag_and_lead_span_partitions(skewed):
    actual_df = with_lag_and_lead(skewed, ["key"], ["place"], ["amount"])
    expected_df = skewed.selectExpr(
        "place",
        *(
            f"{expr} {GROUP_WINDOW}"
            for expr in ("rank()", "lag(amount)", "lead(amount)")
        ),
    )
    assert_rows_equal(
        actual_df.select("place", "position", "previous.amount", "next.amount"),
        expected_df.collect(),
    )


def test_percentiles_are_exact(skewed):
    amounts_by_key = defaultdict(list)
    for row in skewed.dropna(subset="amount").collect():
        amounts_by_key[row.key].append(row.amount)
    counts_df = cumulative_counts(skewed, ["key"], "amount")
    assert_rows_equal(
        summarize(
            counts_df,
            ["key"],
            **{
                f"p{percent}": percentile_expr("amount", percent)
                for percent in (1, 50, 90, 100)
            },
        ),
        [
            (
                key,
                *(
                    sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                    for percent in (1, 50, 90, 100)
                ),
            )
            for key, values in amounts_by_key.items()
        ],
    )


def test_get_latest_per_key_returns_last_row_in_order(skewed):
    expected_df = (
        skewed.selectExpr("*", f"lead(place) {GROUP_WINDOW} AS later")
        .filter("later IS NULL")
        .drop("later")
    )
    assert_rows_equal(
        get_latest_per_key(skewed, "key", ["place"]), expected_df.collect()
    )


def test_ranking_puts_nulls_last_and_breaks_ties_by_label(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', NULL), ('c', 5), ('B', 5), ('d', -1) AS t(label, figure)"
    )
    assert [
        row.label
        for row in with_ranking(df, "figure", "label").orderBy("ranking").collect()
    ] == ["B", "c", "d", "a"]
    assert_rows_equal(with_ranking(df, "figure", "label", top=1), [(1, "B", 5)])


def test_sum_by_name_groups_spelling_variants_under_min_name(spark):
    df = spark.sql(
        "VALUES ('São', 1, 7), ('SAO', 2, 3), ('sao', 4, 1), ('S ao', 8, 2) AS t(name, n, top)"
    )
    assert_rows_equal(
        sum_by_name(df, "name", maxima=("top",)), [("SAO", 7, 7), ("S ao", 8, 2)]
    )


def test_rollup_distinguishes_null_groups_from_subtotals_and_always_has_grand_total(
    spark,
):
    df = spark.sql("SELECT * FROM VALUES ('a', 1), (NULL, 2) AS t(key, amount)")
    assert_rows_equal(
        rollup_with_depth(df, ["key"], total="sum(amount)"),
        [(0, None, 3), (1, None, 2), (1, "a", 1)],
    )
    assert_rows_equal(
        rollup_with_depth(df.filter("false"), ["key"], rows="count(amount)"),
        [(0, None, 0)],
    )


def test_count_rows_per_frame_includes_empty_frames(spark):
    assert count_rows_per_frame(
        some=spark.range(3), none=spark.range(0)
    ).first().asDict() == {"some": 3, "none": 0}


def random_graph(num_nodes: int, num_edges: int) -> dict[tuple[int, int], int]:
    rng = random.Random(num_nodes)
    return {
        tuple(rng.sample(range(num_nodes), 2)): rng.randint(1, 4)
        for _ in range(num_edges)
    }


def create_edges_df(spark, weights: dict[tuple[int, int], int]):
    return spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "src int, dst int, weight long",
    )


@pytest.mark.parametrize(
    "weights",
    [
        random_graph(60, 90),
        {(0, 1): 1, (1, 0): 1, **{(leaf, 0): 1 for leaf in range(2, 40)}},
    ],
    ids=["dead ends", "trap"],
)
def test_pagerank_scores_are_within_tolerance(spark, weights):
    scores = {
        row.node: row.score
        for row in pagerank(create_edges_df(spark, weights)).collect()
    }
    assert scores == pytest.approx(exact_pagerank(weights), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_shortest_paths_minimize_cost_then_hops(spark):
    chain = {(i, i + 1): 1 for i in range(100, 112)}
    weights = {
        **random_graph(40, 120),
        **chain,
        (0, 100): 1,
        (0, 112): 14,
        (0, 102): 3,
        (200, 0): 1,
    }
    paths_df = shortest_paths(
        create_edges_df(spark, weights), spark.sql("SELECT 0 AS node")
    )
    assert {row.node: (row.cost, row.hops) for row in paths_df.collect()} == dijkstra(
        weights, 0
    )


def test_hub_edges_are_distributed_across_tasks(spark, monkeypatch):
    num_leaves, task_shares = 8000, {}

    def spy_join(df, lookup_df, keys, salts, **kwargs):
        joined_df = skew.join_with_salts(df, lookup_df, keys, salts, **kwargs)
        if keys[0] not in task_shares:
            task_shares[keys[0]] = largest_task_share(joined_df)
        return joined_df

    monkeypatch.setattr(graph, "join_with_salts", spy_join)
    star_df = spark.range(1, num_leaves + 1, numPartitions=4).selectExpr(
        "0L AS src", "id AS dst", "2L AS weight"
    )
    paths_df = shortest_paths(star_df, spark.sql("SELECT 0 AS node"))
    assert_rows_equal(
        paths_df, [(0, 0, 0), *((leaf + 1, 2, 1) for leaf in range(num_leaves))]
    )
    hub_score, *leaf_scores = (
        row.score * (num_leaves + 1.85)
        for row in pagerank(star_df).orderBy("node").collect()
    )
    assert [hub_score, min(leaf_scores), max(leaf_scores)] == pytest.approx(
        [1, 1 + 0.85 / num_leaves, 1 + 0.85 / num_leaves], rel=1e-5
    )
    assert (
        len(leaf_scores) == num_leaves
        and len(task_shares) == 2
        and max(task_shares.values()) < 1 / 3
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    chain = {(i, i + 1): 1 for i in range(1000, 1300)}
    star = {(leaf, 2000): 1 for leaf in range(2001, 2300)}
    weights = {**random_graph(300, 140), **chain, **star}
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_edges_df(spark, {**weights, (5000, 5000): 1})
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == merge_overlapping_groups(
        weights
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())

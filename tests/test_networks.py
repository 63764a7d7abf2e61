"""Tests for the city and traveller graph reports, compared against reference algorithms on the same silver rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.brute_force import exact_pagerank, merge_overlapping_groups
from tests.support import assert_rows_equal, get_reference_rows
from viatica.reports.queries import (
    cheapest_fares_from_hub,
    city_hub_rank,
    co_traveller_groups,
)


def is_valid_edge(origin: tuple, destination: tuple) -> bool:
    return origin != destination and None not in (origin[1], destination[1])


def test_hub_scores_are_within_one_percent_of_exact_pagerank(spark, data_dir):
    endpoints = (
        (
            (leg["origem_uf"], leg["origem_cidade"]),
            (leg["destino_uf"], leg["destino_cidade"]),
        )
        for leg in get_reference_rows("silver_legs", data_dir)
    )
    edges = [edge for edge in endpoints if is_valid_edge(*edge)]
    departures = Counter(origin for origin, _ in edges)
    arrivals = Counter(destination for _, destination in edges)
    expected_scores = exact_pagerank(Counter(edges))

    ranks_df = city_hub_rank(spark, data_dir)
    assert ranks_df.columns == ["uf", "cidade", "legs_in", "legs_out", "score"]
    assert_rows_equal(
        ranks_df.drop("score"),
        [(*city, arrivals[city], departures[city]) for city in expected_scores],
    )
    assert {
        (row.uf, row.cidade): row.score for row in ranks_df.collect()
    } == pytest.approx(expected_scores, rel=0.01)


def test_co_traveller_groups_match_connected_components(spark, data_dir):
    cost_by_traveller = Counter()
    travellers_by_mission = defaultdict(set)
    for trip in get_reference_rows("silver_trips", data_dir):
        mission_key = tuple(
            trip[c]
            for c in (
                "cod_orgao_superior",
                "data_inicio",
                "data_fim",
                "destinos",
                "motivo",
            )
        )
        if name := trip["nome_viajante"]:
            cost_by_traveller[name] += trip["valor_total"]
            travellers_by_mission[name if None in mission_key else mission_key].add(
                name
            )

    assert_rows_equal(
        co_traveller_groups(spark, data_dir),
        [
            (name, *totals)
            for component in merge_overlapping_groups(travellers_by_mission.values())
            for totals in [
                (
                    min(component),
                    len(component),
                    sum(cost_by_traveller[name] for name in component),
                )
            ]
            for name in component
        ],
    )

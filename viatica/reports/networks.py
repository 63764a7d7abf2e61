"""Graph analysis of the route networks built from legs and tickets. Each node is a (state, city) location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viatica.operators.frames import summarize
from viatica.operators.graph import shortest_paths, pagerank
from viatica.reports.fares import filter_priced_city_tickets
from viatica.sources.scratch import materialize


def hub_scores(legs: DataFrame) -> DataFrame:
    """Return each location's PageRank in the graph of trip legs, with its arrival and departure counts."""
    legs_with_cities = legs.dropna(subset=["origem_cidade", "destino_cidade"])
    edges = _build_edges(
        legs_with_cities,
        "origem_uf",
        "origem_cidade",
        "destino_uf",
        "destino_cidade",
        weight="count(*)",
    )
    return pagerank(edges).selectExpr(
        "node.*", "weight_in AS legs_in", "weight_out AS legs_out", "score"
    )


def cheapest_from_hub(tickets: DataFrame) -> DataFrame:
    """Compute fare-weighted shortest paths from the busiest origin to each reachable location, with any direct fare."""
    endpoint_columns = (
        "uf_origem_ida",
        "cidade_origem_ida",
        "uf_destino_ida",
        "cidade_destino_ida",
    )
    routes = materialize(
        _build_edges(
            filter_priced_city_tickets(tickets),
            *endpoint_columns,
            weight="min(valor_passagem)",
            sold="count(*)",
        )
    )
    origins = summarize(routes, ["src AS node"], sold="sum(sold)")
    hub = materialize(
        origins.orderBy(desc("sold"), "node.cidade", "node.uf").limit(1).select("node")
    )
    direct_fares = routes.join(hub.toDF("src"), "src").selectExpr(
        "dst AS node", "weight AS direct_fare"
    )
    return (
        shortest_paths(routes, hub)
        .filter("hops > 0")
        .join(direct_fares, "node", "left")
        .selectExpr("node.*", "cost AS cheapest_fare", "hops", "direct_fare")
    )


def _build_edges(
    df: DataFrame,
    from_uf: str,
    from_city: str,
    to_uf: str,
    to_city: str,
    **aggregations: str,
) -> DataFrame:
    """Build one directed edge per origin-destination pair with the given aggregations, excluding self-loops."""
    pairs = summarize(df, [from_uf, from_city, to_uf, to_city], **aggregations)
    return pairs.selectExpr(
        f"struct({from_uf} AS uf, {from_city} AS cidade) AS src",
        f"struct({to_uf} AS uf, {to_city} AS cidade) AS dst",
        *aggregations,
    ).filter("src <> dst")

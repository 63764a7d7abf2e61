"""Traveller reports. Travellers are identified by exact name match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viatica.functions.amounts import money_sum, safe_divide
from viatica.model import TRIP_ID, Table
from viatica.operators.frames import rollup_with_depth, summarize
from viatica.operators.graph import connected_components
from viatica.operators.skew import salted_join
from viatica.sources.scratch import materialize

TRAVELLER_SKETCHES = Table("gold_viajantes_por_mes")
# 2^15 registers give a standard error of about 0.6% in at most 32 KB per sketch.
SKETCH_PRECISION = 15
MISSION_KEY_COLUMNS = (
    "cod_orgao_superior",
    "data_inicio",
    "data_fim",
    "destinos",
    "motivo",
)


def get_top_travellers_by_cost(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each body's top travellers by cost, with their share of its total spending.

    The body's subtotal comes from the same aggregation and ranks first. Spark applies the rank
    limit before the shuffle, so only a large body's top rows are sent to a single task.
    """
    body_col = "cod_orgao_superior"
    name_col = "nome_viajante"
    totals = trips.groupingSets(
        [[body_col, name_col], [body_col]], body_col, name_col
    ).agg(
        expr(f"grouping({name_col}) = 1 AS whole_body"),
        expr("count(*) AS qtd_viagens"),
        expr("sum(valor_total) AS custo_total"),
    )
    window = f"OVER (PARTITION BY {body_col} ORDER BY whole_body DESC, custo_total DESC, {name_col})"
    top_rows = (
        totals.filter(f"whole_body OR {name_col} IS NOT NULL")
        .selectExpr("*", f"row_number() {window} AS place")
        .filter(f"place <= {top_n + 1}")
        .selectExpr(
            "*",
            f"{safe_divide('custo_total', f'first(custo_total) {window}')} AS body_share",
        )
    )
    return top_rows.filter("NOT whole_body").selectExpr(
        body_col,
        "place - 1 AS ranking",
        name_col,
        "qtd_viagens",
        "custo_total",
        "body_share",
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that overlap other trips by the same traveller, with the overlap count.

    Avoids a pairwise self-join. A trip's overlap count is the number of trips that started before
    its end minus those that ended by its start. Both are running counts per traveller, ordered by day.
    """
    name_col = "nome_viajante"
    valid_trips = trips.filter(f"{name_col} IS NOT NULL AND duracao_dias >= 0")
    intervals = materialize(
        valid_trips.select(TRIP_ID, name_col, "data_inicio", "data_fim")
    )
    events = intervals.selectExpr(
        name_col,
        "stack(2, data_inicio, 1, 0, data_fim, 0, 1) AS (day, starts, ends)",
        "data_inicio = data_fim AS brief",
    )
    window = f"OVER (PARTITION BY {name_col} ORDER BY day)"
    per_day = summarize(
        events,
        [name_col, "day"],
        starts="sum(starts)",
        ends="sum(ends)",
        day_trips="sum(if(brief, ends, 0))",
    )
    counts_at_start = per_day.selectExpr(
        name_col, "day AS data_inicio", f"sum(ends) {window} AS ended", "day_trips"
    )
    counts_at_end = per_day.selectExpr(
        name_col, "day AS data_fim", f"sum(starts) {window} - starts AS started"
    )
    # A multi-day trip counts itself as started, so subtract one. For a same-day trip, all same-day trips
    # on that date count as ended but not as started, so add them back.
    overlap_expr = "started - ended + if(data_inicio = data_fim, day_trips, -1)"
    joined = salted_join(intervals, counts_at_start, [name_col, "data_inicio"])
    joined = salted_join(
        joined,
        counts_at_end,
        [name_col, "data_fim"],
        spread_by=TRIP_ID,
        source=intervals,
    )
    return joined.selectExpr(
        *intervals.columns, f"{overlap_expr} AS overlap_count"
    ).filter("overlap_count > 0")


def find_co_traveller_groups(trips: DataFrame) -> DataFrame:
    """Group travellers into connected components, linked directly or transitively by shared missions.

    Each mission's members are linked to one representative member rather than pairwise, so a
    mission with n travellers produces n edges.
    """
    name_col = "nome_viajante"
    # Length-prefix each field so the concatenation is unambiguous. Any null field makes the hash null.
    key_parts = ", ".join(
        f"octet_length(string({column})), ':', string({column})"
        for column in MISSION_KEY_COLUMNS
    )
    mission_key_expr = f"unhex(sha2(concat({key_parts}), 256)) AS mission"
    members = materialize(
        trips.filter(f"{name_col} IS NOT NULL").selectExpr(
            name_col, "valor_total", mission_key_expr
        )
    )
    representatives = summarize(
        members,
        ["mission"],
        anchor=f"min({name_col})",
        shared=f"min({name_col}) < max({name_col})",
    )
    edges = salted_join(
        members, representatives.filter("shared"), ["mission"]
    ).selectExpr(f"{name_col} AS src", "anchor AS dst")

    travellers = materialize(
        summarize(members, [name_col], cost="sum(valor_total)")
        .join(connected_components(edges).toDF(name_col, "component"), name_col, "left")
        .selectExpr(name_col, "cost", f"nvl(component, {name_col}) AS circle")
    )
    groups = summarize(
        travellers,
        ["circle"],
        group_label=f"min({name_col})",
        group_size="count(*)",
        group_cost=money_sum("cost", 22),
    )
    return salted_join(travellers, groups, ["circle"]).select(
        name_col, "group_label", "group_size", "group_cost"
    )


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Count trips and build a HyperLogLog sketch of travellers per body and start month."""
    return summarize(
        trips.dropna(subset=["nome_viajante", "data_inicio"]),
        ["cod_orgao_superior", "trunc(data_inicio, 'month') AS start_month"],
        trips="count(*)",
        sketch=f"hll_sketch_agg(nome_viajante, {SKETCH_PRECISION})",
    )


def estimate_distinct_travellers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct travellers overall, per body, and per body and month from ``build_monthly_sketches``."""
    return rollup_with_depth(
        sketches,
        ["cod_orgao_superior", "start_month"],
        qtd_viagens="nvl(sum(trips), 0)",
        travellers="hll_sketch_estimate(hll_union_agg(sketch, true))",
    )

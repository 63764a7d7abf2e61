"""Route reports: flows between states, frequent routes, itineraries and per diems by state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.functions.amounts import money_sum, safe_divide
from viatica.layers.silver import semi_join_trips
from viatica.model import TRIP_ID
from viatica.operators.frames import summarize
from viatica.sources.scratch import materialize

# Leg numbers are unique within a trip, so this also caps the number of legs per bucket.
LEG_NUMBERS_PER_BUCKET = 4096
# Leg scope: 0 for intrastate, 1 for interstate, 2 for international (foreign locations have a null state).
LEG_SCOPE = "nvl(int(origem_uf <> destino_uf), 2)"


def compute_state_flows(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Count legs and trips per state pair, with the share of the origin's legs and the most common mode."""
    flow_keys = ["origem_uf", "destino_uf"]
    per_trip = summarize(
        legs.dropna(subset=flow_keys),
        [TRIP_ID, *flow_keys, "meio_transporte"],
        legs="count(*)",
    )
    numbered_modes = semi_join_trips(per_trip, trips).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {TRIP_ID}, origem_uf, destino_uf ORDER BY meio_transporte) AS nth_mode",
    )
    per_mode = summarize(
        numbered_modes,
        [*flow_keys, "meio_transporte"],
        legs="sum(legs)",
        trips="count_if(nth_mode = 1)",
    )
    flows = summarize(
        per_mode,
        flow_keys,
        qtd_trechos="sum(legs)",
        qtd_viagens="sum(trips)",
        main_mode="min_by(meio_transporte, (-legs, meio_transporte)) FILTER (WHERE meio_transporte IS NOT NULL)",
    )
    share_expr = safe_divide(
        "qtd_trechos", "sum(qtd_trechos) OVER (PARTITION BY origem_uf)"
    )
    return flows.selectExpr(
        *flow_keys,
        "qtd_trechos",
        "qtd_viagens",
        f"{share_expr} AS origin_share",
        "main_mode",
    )


def find_frequent_routes(legs: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return city-to-city routes that account for at least ``1 / support_denominator`` of legs.

    Route cardinality is far lower than the leg count, so a count with partial aggregation costs
    no more than a sketch and is exact.
    """
    route_keys = ["origem_uf", "origem_cidade", "destino_uf", "destino_cidade"]
    counts = materialize(
        summarize(
            legs.dropna(subset=route_keys[1::2]), route_keys, estimated_legs="count(*)"
        )
    )
    total = counts.selectExpr("sum(estimated_legs)").scalar()
    return counts.withColumn("total_legs", total).filter(
        f"estimated_legs * {support_denominator} >= total_legs"
    )


def build_itineraries(legs: DataFrame) -> DataFrame:
    """Summarize each trip's numbered legs: first and last city, and counts of discontinuities.

    Aggregation runs in two stages, first within buckets of leg numbers and then across buckets,
    so no task has to sort all the legs of a very long trip.
    """
    segments = legs.filter("sequencia_trecho IS NOT NULL").selectExpr(
        TRIP_ID,
        f"xxhash64({TRIP_ID}) ^ (sequencia_trecho DIV {LEG_NUMBERS_PER_BUCKET}) AS stretch",
        "sequencia_trecho AS first_number",
        "sequencia_trecho AS last_number",
        "struct(origem_uf AS uf, origem_cidade AS city, origem_data AS day) AS departure",
        "struct(destino_uf AS uf, destino_cidade AS city, destino_data AS day) AS arrival",
        "1L AS leg_count",
        "0L AS jumps",
        "0L AS date_reversals",
    )
    # The bucket key (stretch) includes the trip id's hash, making it a much faster leading sort key than the id.
    itineraries = _merge_segments(
        _merge_segments(segments, ["stretch", TRIP_ID]), [TRIP_ID]
    )
    return itineraries.selectExpr(
        TRIP_ID,
        "leg_count",
        "departure.city AS first_city",
        "arrival.city AS last_city",
        "bigint(last_number) - first_number + 1 - leg_count AS missing_legs",
        "jumps",
        "date_reversals",
        f"{_same_location_expr('departure', 'arrival')} AS round_trip",
    )


def allocate_per_diems_by_state(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Allocate each trip's per-diem spending to states in proportion to the days spent in each.

    Spending that cannot be attributed, because the state or all legs are missing, is grouped under a null state.
    """
    days_by_state = summarize(
        legs.filter("numero_diarias > 0"),
        [TRIP_ID, "destino_uf AS uf"],
        days="sum(numero_diarias)",
    )
    shares = days_by_state.selectExpr(
        "*",
        f"{safe_divide('days', f'sum(days) OVER (PARTITION BY {TRIP_ID})')} AS share",
    )
    return summarize(
        trips.filter("valor_diarias > 0").join(shares, TRIP_ID, "left"),
        ["uf"],
        qtd_viagens="count(*)",
        per_diem_days=money_sum("days"),
        allocated="sum(double(valor_diarias) * nvl(share, 1))",
    )


def _merge_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's consecutive route segments into one, counting location jumps and date reversals."""
    with_previous_arrival = segments.selectExpr(
        "*",
        f"lag(arrival) OVER (PARTITION BY {', '.join(keys)} ORDER BY first_number) AS came_from",
    )
    return summarize(
        with_previous_arrival,
        keys,
        first_number="min(first_number)",
        last_number="max(last_number)",
        departure="min_by(departure, first_number)",
        arrival="max_by(arrival, last_number)",
        leg_count="sum(leg_count)",
        jumps=f"sum(jumps) + count_if(NOT {_same_location_expr('came_from', 'departure')})",
        date_reversals="sum(date_reversals) + count_if(departure.day < came_from.day)",
    )


def _same_location_expr(left: str, right: str) -> str:
    """Build SQL that checks whether two stops have the same state and city; null if either city is null."""
    return f"if({left}.city = {right}.city, {left}.uf <=> {right}.uf, {left}.city = {right}.city)"

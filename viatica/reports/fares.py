"""Ticket fare reports: route benchmarks, booking lead times and overpriced tickets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from viatica.functions.amounts import money_sum, safe_divide
from viatica.functions.display import bucket_label
from viatica.model import TRIP_ID
from viatica.operators.frames import summarize
from viatica.operators.quantiles import cumulative_counts, percentile_expr
from viatica.operators.skew import salted_join
from viatica.sources.scratch import materialize

ROUTE_KEYS = [
    "uf_origem_ida",
    "cidade_origem_ida",
    "uf_destino_ida",
    "cidade_destino_ida",
    "meio_transporte",
]
PEER_GROUP_KEYS = ["uf_origem_ida", "uf_destino_ida", "meio_transporte"]
LEAD_TIME_BAND_STARTS = (0, 3, 10, 30)


def filter_priced_city_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets with a positive fare and non-null origin and destination cities."""
    return tickets.filter(
        "valor_passagem > 0 AND cidade_origem_ida IS NOT NULL AND cidade_destino_ida IS NOT NULL"
    )


def route_benchmarks(tickets: DataFrame) -> DataFrame:
    """Return the minimum, exact median and maximum fare, plus fare and fee totals, per route and transport mode."""
    fare_distribution = cumulative_counts(
        filter_priced_city_tickets(tickets),
        ROUTE_KEYS,
        "valor_passagem",
        fares="sum(valor_passagem)",
        fees="sum(taxa_servico)",
    )
    return summarize(
        fare_distribution,
        ROUTE_KEYS,
        ticket_count="sum(occurrences)",
        min_fare="min(valor_passagem)",
        median_fare=percentile_expr("valor_passagem", 50),
        max_fare="max(valor_passagem)",
        fare_total=money_sum("fares"),
        fee_total=money_sum("fees"),
    )


def find_overpriced_tickets(
    tickets: DataFrame, min_peers: int = 5, factor: Decimal | int = 3
) -> DataFrame:
    """Return tickets priced above ``factor`` times the median for their origin state, destination state and mode."""
    eligible_tickets = tickets.filter("valor_passagem > 0").dropna(
        subset=PEER_GROUP_KEYS
    )
    eligible_tickets = materialize(
        eligible_tickets.select(
            TRIP_ID, *PEER_GROUP_KEYS, "data_emissao", "valor_passagem"
        )
    )
    medians = summarize(
        cumulative_counts(eligible_tickets, PEER_GROUP_KEYS, "valor_passagem"),
        PEER_GROUP_KEYS,
        median_fare=percentile_expr("valor_passagem", 50),
        peer_count="sum(occurrences)",
    )
    tickets_with_median = salted_join(
        eligible_tickets, medians.filter(f"peer_count >= {min_peers}"), PEER_GROUP_KEYS
    )
    return tickets_with_median.filter(f"valor_passagem > {factor} * median_fare")


def fares_by_lead_time(trips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the ticket count, share and mean fare per government body and lead time band (days from issue to departure)."""
    ticket_totals = summarize(
        tickets,
        [TRIP_ID, "data_emissao"],
        tickets="count(*)",
        priced="count(valor_passagem)",
        fares="sum(valor_passagem)",
    )
    band_expr = bucket_label(
        "datediff(data_inicio, data_emissao)",
        LEAD_TIME_BAND_STARTS,
        below="after_start",
    )
    band_stats = summarize(
        ticket_totals.join(trips, TRIP_ID),
        ["cod_orgao_superior", f"{band_expr} AS band"],
        ticket_count="sum(tickets)",
        mean_fare=safe_divide("sum(fares)", "sum(priced)"),
    )
    share_expr = safe_divide(
        "ticket_count", "sum(ticket_count) OVER (PARTITION BY cod_orgao_superior)"
    )
    return band_stats.selectExpr(
        "cod_orgao_superior",
        "band",
        "ticket_count",
        f"{share_expr} AS body_share",
        "mean_fare",
    )

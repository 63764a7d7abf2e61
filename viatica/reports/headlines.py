"""Headline reports: rankings by spending, destination, trip duration and transport mode.

Name grouping is case- and accent-insensitive, and ties are broken by label in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from viatica.functions.amounts import decimal_mean, money
from viatica.functions.display import currency_text, days_label, in_millions
from viatica.model import TRIP_ID
from viatica.operators.names import sum_by_name
from viatica.operators.ordered import with_ranking

# Below this sample size, one or two expensive trips dominate a destination's mean.
MIN_TRIPS_PER_DESTINATION = 30


def costliest_bodies(trips: DataFrame, top: int = 5) -> DataFrame:
    """Return the top-level government bodies with the highest total net cost."""
    costs = trips.selectExpr(
        "nome_orgao_superior AS orgao", "valor_total", "1L AS qtd_viagens"
    )
    totals_by_body = sum_by_name(costs, "orgao").selectExpr(
        "orgao", f"{money('valor_total', 22)} AS custo_total", "qtd_viagens"
    )
    return with_ranking(totals_by_body, "custo_total", "orgao", top).selectExpr(
        "*", _currency_expr("custo_total"), _millions_expr("custo_total")
    )


def costliest_destinations(
    trips: DataFrame, top: int = 3, min_trips: int = MIN_TRIPS_PER_DESTINATION
) -> DataFrame:
    """Return the destinations with the highest mean net cost. Multi-destination strings are not split."""
    costs = trips.filter("destinos IS NOT NULL").selectExpr(
        "destinos AS destino", "valor_total", "1L AS qtd_viagens"
    )
    top_destinations = with_ranking(
        mean_cost_by_destination(costs, min_trips), "custo_medio", "destino", top
    )
    return top_destinations.selectExpr("*", _currency_expr("custo_medio"))


def mean_cost_by_destination(costs: DataFrame, min_trips: int) -> DataFrame:
    """Compute the mean cost from ``valor_total`` and ``qtd_viagens`` per ``destino`` with at least ``min_trips`` trips."""
    totals = sum_by_name(costs, "destino")
    return totals.filter(f"qtd_viagens >= {min_trips}").selectExpr(
        "destino",
        f"{decimal_mean('valor_total', 'qtd_viagens', 16)} AS custo_medio",
        "qtd_viagens",
    )


def longest(trips: DataFrame) -> DataFrame:
    """Return the details of the longest trip by duration, regardless of cost."""
    details = trips.selectExpr(
        TRIP_ID,
        "nome_orgao_superior",
        "nome_viajante",
        "destinos",
        "data_inicio",
        "data_fim",
        "duracao_dias",
        "valor_diarias",
        "valor_passagens",
        "valor_outros_gastos",
        "valor_devolucao",
        "valor_total",
    )
    return details.orderBy(desc_nulls_last("duracao_dias"), TRIP_ID).limit(1)


def longest_with_cost(trips: DataFrame, top: int = 3) -> DataFrame:
    """Return the longest trips among those with a positive net cost."""
    trips_with_cost = trips.filter("valor_total > 0").select(
        TRIP_ID, "duracao_dias", "valor_total"
    )
    return with_ranking(trips_with_cost, "duracao_dias", TRIP_ID, top).selectExpr(
        "*", _currency_expr("valor_total"), f"{days_label('duracao_dias')} AS rotulo"
    )


def rank_payers(payments_by_body: DataFrame, top: int | None = None) -> DataFrame:
    """Rank the gold ``payments_by_body`` rows by total paid, in descending order."""
    return with_ranking(payments_by_body, "total_pago", "orgao", top).selectExpr(
        "ranking", "orgao", "qtd_pagamentos", "total_pago", _currency_expr("total_pago")
    )


def biggest_payers(payments_by_body: DataFrame, top: int = 10) -> DataFrame:
    """Return the top government bodies by total paid, with the total also expressed in millions."""
    return rank_payers(payments_by_body, top).selectExpr(
        "*", _millions_expr("total_pago")
    )


def mean_by_payment_type(payments: DataFrame) -> DataFrame:
    """Return the mean amount per payment type. Null amounts are counted but excluded from the mean."""
    amounts = payments.selectExpr(
        "tipo_pagamento AS tipo", "valor", "nvl2(valor, 1L, 0L) AS priced", "1L AS qtd"
    )
    means_by_type = sum_by_name(amounts, "tipo").selectExpr(
        "tipo", f"{decimal_mean('valor', 'priced', 14)} AS valor_medio", "qtd"
    )
    return with_ranking(means_by_type, "valor_medio", "tipo").selectExpr(
        "*", _currency_expr("valor_medio")
    )


def transport_modes(legs: DataFrame) -> DataFrame:
    """Rank transport modes by leg count."""
    return _rank_leg_counts(legs, "meio_transporte", "meio", top=None)


def busiest_states(legs: DataFrame, top: int = 10) -> DataFrame:
    """Return the top destination states by leg count."""
    return _rank_leg_counts(legs, "destino_uf", "uf", top)


def format_display_values(trips: DataFrame) -> DataFrame:
    """Every trip's cost as currency text and in millions, and its duration as a label."""
    return trips.selectExpr(
        TRIP_ID,
        "valor_total",
        _currency_expr("valor_total"),
        _millions_expr("valor_total"),
        f"{days_label('duracao_dias')} AS rotulo",
    )


def _rank_leg_counts(
    legs: DataFrame, column: str, alias: str, top: int | None
) -> DataFrame:
    non_null_legs = legs.filter(f"{column} IS NOT NULL").selectExpr(
        f"{column} AS {alias}", "1L AS qtd_trechos"
    )
    return with_ranking(sum_by_name(non_null_legs, alias), "qtd_trechos", alias, top)


def _currency_expr(column: str) -> str:
    return f"{currency_text(column)} AS {column}_formatado"


def _millions_expr(column: str) -> str:
    return f"{in_millions(column)} AS {column}_mi"

"""Reconciliation of reported trip costs against posted payments and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viatica.functions.amounts import money, safe_divide
from viatica.functions.text import collate_insensitive
from viatica.layers.gold import payments_per_trip, tickets_per_trip
from viatica.model import TRIP_ID
from viatica.operators.frames import summarize
from viatica.operators.names import sum_by_name


def reconcile_by_body(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare reported net cost with total paid per superior body, including their difference and ratio."""
    per_trip = trips.join(payments_per_trip(payments), TRIP_ID, "left").selectExpr(
        "nome_orgao_superior AS orgao",
        "1L AS qtd_viagens",
        "valor_total",
        "qtd_pagamentos",
        "total_pago",
    )
    per_body = sum_by_name(per_trip, "orgao").selectExpr(
        "orgao",
        "qtd_viagens",
        f"{money('valor_total', 22)} AS custo_total",
        "nvl(qtd_pagamentos, 0) AS qtd_pagamentos",
        f"{money('total_pago')} AS total_pago",
    )
    return per_body.selectExpr(
        "*",
        f"{money('total_pago - custo_total', 22)} AS difference",
        f"{safe_divide('total_pago', 'custo_total')} AS paid_ratio",
    )


def reconcile_by_trip(
    trips: DataFrame, payments: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return trips whose payments differ from their net cost, or whose ticket total differs from reported fares."""
    totals = trips.join(payments_per_trip(payments), TRIP_ID, "left").join(
        tickets_per_trip(tickets), TRIP_ID, "left"
    )
    paid_expr = money("total_pago")
    ticket_total_expr = f"{money('fare_total')} + {money('fee_total')}"
    differences = totals.selectExpr(
        TRIP_ID,
        "valor_total",
        f"{paid_expr} AS total_pago",
        f"{money(f'{paid_expr} - valor_total', 22)} AS payment_gap",
        f"{money(ticket_total_expr, 22)} AS ticket_total",
        f"{money(f'{ticket_total_expr} - nvl(valor_passagens, 0)', 22)} AS ticket_gap",
        "valor_devolucao",
    )
    return differences.filter("payment_gap <> 0 OR ticket_gap <> 0").selectExpr(
        "* EXCEPT (valor_devolucao)",
        "payment_gap <> 0 AND payment_gap <=> valor_devolucao AS refund_explains",
    )


def find_unrefunded_cancelled_trips(
    trips: DataFrame, payments: DataFrame, status: str = "Cancelada"
) -> DataFrame:
    """Return trips matching ``status`` under an insensitive collation whose payments exceed their refunds."""
    return (
        trips.filter(expr(collate_insensitive("situacao")) == status)
        .join(payments_per_trip(payments).filter("total_pago > 0"), TRIP_ID)
        .select(
            TRIP_ID,
            "nome_orgao_superior",
            "qtd_pagamentos",
            "total_pago",
            "valor_devolucao",
        )
        .selectExpr(
            "*", f"{money('total_pago - nvl(valor_devolucao, 0)', 22)} AS unrefunded"
        )
        .filter("unrefunded > 0")
    )


def find_trips_without_costs(
    trips: DataFrame, payments: DataFrame, tickets: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return trips with zero net cost and no payments or tickets, along with their leg counts."""
    charged_trip_ids = (
        payments.select(TRIP_ID).union(tickets.select(TRIP_ID)).distinct()
    )
    return (
        trips.filter("valor_total = 0")
        .join(charged_trip_ids, TRIP_ID, "left_anti")
        .join(summarize(legs, [TRIP_ID], legs="count(*)"), TRIP_ID, "left")
        .selectExpr(
            TRIP_ID,
            "nome_orgao_superior",
            "situacao",
            "data_fim",
            "duracao_dias",
            "nvl(legs, 0) AS leg_count",
        )
    )

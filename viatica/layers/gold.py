"""The gold layer: payment totals per parent agency, as a table and a view, and the trip fact table.

Child tables are pre-aggregated to one row per trip before being joined to the trips. This avoids
skew from trips with many child rows, and the join drops orphans.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viatica.functions.amounts import money
from viatica.functions.text import collate_insensitive
from viatica.model import PAYMENTS, TRIP_ID, TRIPS, Table
from viatica.operators.frames import summarize
from viatica.operators.names import sum_by_name
from viatica.sources.warehouse import Warehouse

PAYMENTS_BY_BODY = Table("gold_pagamentos_por_orgao")
PAYMENTS_BY_BODY_SCHEMA = (
    "orgao string, qtd_pagamentos bigint, total_pago decimal(20,2)"
)
PAYMENTS_BY_BODY_VIEW = f"vw_{PAYMENTS_BY_BODY.name}"
TRIP_FACTS = Table("gold_fato_viagem")

_VIEW_SQL = f"""
    WITH per_trip AS (
        SELECT id_viagem, count(*) AS payments, sum(valor) AS paid FROM {{payments}} GROUP BY id_viagem
    ), per_spelling AS (
        SELECT nome_orgao_superior AS spelling, sum(payments) AS payments, sum(paid) AS paid
        FROM per_trip JOIN {{trips}} USING (id_viagem)
        GROUP BY nome_orgao_superior
    )
    SELECT min(spelling) AS orgao,
           sum(payments) AS qtd_pagamentos,
           CAST(sum(paid) AS decimal(20,2)) AS total_pago
    FROM per_spelling
    GROUP BY {collate_insensitive("spelling")}
"""
_view_lock = threading.Lock()


def payments_per_trip(payments: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate ``qtd_pagamentos`` and ``total_pago`` per trip. The total is null if all amounts are null."""
    return summarize(
        payments,
        [TRIP_ID],
        qtd_pagamentos="count(*)",
        total_pago="sum(valor)",
        **extra_aggs,
    )


def tickets_per_trip(tickets: DataFrame) -> DataFrame:
    return summarize(
        tickets,
        [TRIP_ID],
        ticket_count="count(*)",
        fare_total="sum(valor_passagem)",
        fee_total="sum(taxa_servico)",
    )


def legs_per_trip(legs: DataFrame) -> DataFrame:
    return summarize(
        legs,
        [TRIP_ID],
        leg_count="count(*)",
        per_diem_days="sum(numero_diarias)",
        states_visited="count(DISTINCT destino_uf)",
    )


def payments_by_body(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Count and sum payments by the trip's parent agency, regardless of which agency paid."""
    return merge_agency_totals(join_agency_name(payments_per_trip(payments), trips))


def join_agency_name(per_trip: DataFrame, trips: DataFrame) -> DataFrame:
    """Replace the trip id with the name of the trip's parent agency, ``orgao``."""
    return (
        trips.selectExpr(TRIP_ID, "nome_orgao_superior AS orgao")
        .join(per_trip, TRIP_ID)
        .drop(TRIP_ID)
    )


def merge_agency_totals(
    partial_totals: DataFrame, max_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Merge partial aggregates, from trips or from earlier totals, into one row per agency."""
    totals = sum_by_name(partial_totals, "orgao", maxima=max_columns)
    return totals.withColumn("total_pago", expr("CAST(total_pago AS decimal(20,2))"))


def publish_view(warehouse: Warehouse) -> None:
    """Create or replace the ``payments_by_body`` view, which reads the stored silver tables at query time."""
    trips = warehouse.attach(TRIPS.silver)
    payments = warehouse.attach(PAYMENTS.silver)
    query = _VIEW_SQL.format(trips=trips, payments=payments)
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.qualified(PAYMENTS_BY_BODY_VIEW)} AS {query}"
    )


def publish_temporary_view(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Register and return the same view in ``global_temp``, over the given DataFrames. Nothing is written."""
    spark = trips.sparkSession
    with _view_lock:
        spark.sql(
            _VIEW_SQL, trips=trips, payments=payments
        ).createOrReplaceGlobalTempView(PAYMENTS_BY_BODY_VIEW)
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{PAYMENTS_BY_BODY_VIEW}"
        )


def read_view(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.table(warehouse.qualified(PAYMENTS_BY_BODY_VIEW))


def build_trip_facts(
    trips: DataFrame, payments: DataFrame, tickets: DataFrame, legs: DataFrame
) -> DataFrame:
    """Build one fact row per trip with counts and totals from its child tables, defaulting to zero."""
    return (
        trips.join(payments_per_trip(payments), TRIP_ID, "left")
        .join(tickets_per_trip(tickets), TRIP_ID, "left")
        .join(legs_per_trip(legs), TRIP_ID, "left")
        .selectExpr(
            TRIP_ID,
            "nome_orgao_superior",
            "trunc(data_inicio, 'month') AS start_month",
            "duracao_dias",
            "valor_total",
            "nvl(qtd_pagamentos, 0) AS qtd_pagamentos",
            f"{money('total_pago')} AS total_pago",
            "nvl(ticket_count, 0) AS ticket_count",
            f"{money('fare_total')} AS fare_total",
            f"{money('fee_total')} AS fee_total",
            "nvl(leg_count, 0) AS leg_count",
            f"{money('per_diem_days')} AS per_diem_days",
            "nvl(states_visited, 0) AS states_visited",
        )
    )


def overview_by_body(
    trips: DataFrame, payments: DataFrame, tickets: DataFrame, legs: DataFrame
) -> DataFrame:
    """Aggregate trip count, total cost, child row counts and amount paid per parent agency."""
    per_trip = (
        trips.join(payments_per_trip(payments), TRIP_ID, "left")
        .join(tickets_per_trip(tickets), TRIP_ID, "left")
        .join(legs_per_trip(legs), TRIP_ID, "left")
        .selectExpr(
            "nome_orgao_superior AS orgao",
            "1L AS qtd_viagens",
            "valor_total AS custo_total",
            "nvl(qtd_pagamentos, 0) AS qtd_pagamentos",
            "total_pago",
            "nvl(ticket_count, 0) AS ticket_count",
            "nvl(leg_count, 0) AS leg_count",
        )
    )
    return merge_agency_totals(per_trip).withColumn(
        "custo_total", expr("CAST(custo_total AS decimal(22,2))")
    )

"""Incremental aggregation of raw payment and ticket streams, joined to a static set of trips.

Each micro-batch is pre-aggregated per trip, joined to the trips and merged into the stored totals. The
totals tables are small and serve as the aggregation state, so these streams need no state store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viatica.concurrency import run_concurrently
from viatica.functions.amounts import money_sum
from viatica.layers import gold
from viatica.layers.rules import filter_valid_rows
from viatica.layers.screening import get_rejected_rows
from viatica.layers.silver import semi_join_trips
from viatica.model import PAYMENTS, TICKETS, TRIP_ID, Table
from viatica.operators.frames import summarize
from viatica.sources.warehouse import Warehouse
from viatica.streaming.runner import start_stream

# Separate target for warehouses shared with the batch pipeline, which overwrites the gold table.
LIVE_PAYMENTS_BY_BODY = Table(f"{gold.PAYMENTS_BY_BODY.name}_ao_vivo")
LIVE_REJECTED_PAYMENTS = Table(f"{PAYMENTS.refused.name}_ao_vivo")

DAILY_TICKETS = Table("gold_passagens_por_dia")
_DAILY_TICKETS_SCHEMA = (
    "data_emissao date, meio_transporte string, ticket_count bigint,"
    " fare_total decimal(20,2), fee_total decimal(20,2), max_fare decimal(10,2)"
)


def start_payment_totals(
    warehouse: Warehouse,
    raw_payments: DataFrame,
    trips: DataFrame,
    every: str | None = None,
    target: Table = gold.PAYMENTS_BY_BODY,
) -> StreamingQuery:
    """Start a stream that merges payments into the per-agency totals in ``target`` and stores rejected rows."""

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        deltas = gold.join_agency_name(
            gold.payments_per_trip(filter_valid_rows(batch_df, PAYMENTS)), trips
        )
        totals = gold.merge_agency_totals(
            deltas.unionByName(payment_totals(warehouse, target))
        )
        write_tasks = [
            partial(warehouse.replace, target, totals, batch),
            partial(
                warehouse.append,
                LIVE_REJECTED_PAYMENTS,
                get_rejected_rows(batch_df, PAYMENTS, trips),
                batch,
            ),
        ]
        run_concurrently(warehouse.spark, write_tasks)

    return start_stream(
        warehouse, "payment_totals", raw_payments, write_batch, every=every
    )


def payment_totals(
    warehouse: Warehouse, target: Table = gold.PAYMENTS_BY_BODY
) -> DataFrame:
    """Return the current payment totals per agency."""
    return warehouse.read_or_empty(target, gold.PAYMENTS_BY_BODY_SCHEMA).select(
        "orgao", "qtd_pagamentos", "total_pago"
    )


def start_daily_tickets(
    warehouse: Warehouse,
    raw_tickets: DataFrame,
    trips: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates tickets by issue date and transport mode, including all late-arriving data."""
    keys = ["data_emissao", "meio_transporte"]
    aggs = {
        "ticket_count": "sum(ticket_count)",
        "fare_total": money_sum("fare_total"),
        "fee_total": money_sum("fee_total"),
        "max_fare": "max(max_fare)",
    }
    issued_tickets = (
        filter_valid_rows(raw_tickets, TICKETS)
        .filter("data_emissao IS NOT NULL")
        .selectExpr(
            TRIP_ID,
            *keys,
            "1L AS ticket_count",
            "valor_passagem AS fare_total",
            "taxa_servico AS fee_total",
            "valor_passagem AS max_fare",
        )
    )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        deltas = semi_join_trips(
            summarize(batch_df, [TRIP_ID, *keys], **aggs), trips
        ).drop(TRIP_ID)
        warehouse.replace(
            DAILY_TICKETS,
            summarize(deltas.unionByName(daily_tickets(warehouse)), keys, **aggs),
            batch,
        )

    return start_stream(
        warehouse, "daily_tickets", issued_tickets, write_batch, every=every
    )


def daily_tickets(warehouse: Warehouse) -> DataFrame:
    """Return the current ticket totals per issue date and transport mode."""
    return warehouse.read_or_empty(DAILY_TICKETS, _DAILY_TICKETS_SCHEMA)

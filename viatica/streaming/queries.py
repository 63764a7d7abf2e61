"""Entry points that run each stream against a new warehouse until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.layers.silver import open_silver
from viatica.model import PAYMENTS, TICKETS, TRIP_ID
from viatica.sources.inputs import ARCHIVES, POSTINGS, RAW_INPUTS, REVISIONS
from viatica.sources.scratch import materialize
from viatica.sources.warehouse import Warehouse
from viatica.streaming import ingest, overpayments, totals, trip_state, withdrawals


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archives into the raw tables and return record counts for each distinct archive loaded."""
    warehouse = Warehouse.fresh(spark)
    ingest.start_archive_ingest(
        warehouse, ARCHIVES.stream(spark, data_dir)
    ).awaitTermination()
    return ingest.loaded_contents(warehouse)


def stream_gold_payments_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw payments and return the gold totals per parent agency."""
    warehouse = Warehouse.fresh(spark)
    trips = materialize(
        open_silver(spark, data_dir).trips.select(TRIP_ID, "nome_orgao_superior")
    )
    totals.start_payment_totals(
        warehouse, RAW_INPUTS[PAYMENTS].stream(spark, data_dir), trips
    ).awaitTermination()
    return totals.payment_totals(warehouse)


def stream_daily_ticket_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw tickets and return totals per issue date and transport mode."""
    warehouse = Warehouse.fresh(spark)
    trips = materialize(open_silver(spark, data_dir).trips.select(TRIP_ID))
    totals.start_daily_tickets(
        warehouse, RAW_INPUTS[TICKETS].stream(spark, data_dir), trips
    ).awaitTermination()
    return totals.daily_tickets(warehouse)


def stream_latest_trip_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream revisions and return the latest state of each revised trip."""
    warehouse = Warehouse.fresh(spark)
    trip_state.start_trip_states(
        warehouse, REVISIONS.stream(spark, data_dir)
    ).awaitTermination()
    return trip_state.trip_states(warehouse)


def stream_overpayment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream late payments and return the trips where they push the total paid above the net cost."""
    warehouse = Warehouse.fresh(spark)
    silver = open_silver(spark, data_dir)
    postings = POSTINGS.stream(spark, data_dir)
    query = overpayments.start_overpayment_alerts(
        warehouse, postings, silver.trips, silver.unlinked(PAYMENTS)
    )
    query.awaitTermination()
    return overpayments.current_alerts(warehouse)


def stream_payments_after_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream revisions and postings and return payments posted within a week after their trip was withdrawn."""
    warehouse = Warehouse.fresh(spark)
    streams = REVISIONS.stream(spark, data_dir), POSTINGS.stream(spark, data_dir)
    withdrawals.start_withdrawal_monitor(
        warehouse, *streams, typical=POSTINGS.read(spark, data_dir)
    ).awaitTermination()
    return withdrawals.payments_after_withdrawal(warehouse)

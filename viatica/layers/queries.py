"""Queries that build silver and gold tables from a directory of raw tables and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.layers import gold
from viatica.layers.destinations import TRIP_DESTINATIONS, split_destinations
from viatica.layers.silver import open_silver, with_surrogate_keys
from viatica.model import CHILD_ENTITIES, LEGS, PAYMENTS, TICKETS, TRIPS, Entity
from viatica.plans.transformation import load_table, rebuild_quarantine
from viatica.sources.warehouse import Warehouse


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed trips, deduplicated by id, with net cost and duration."""
    return load_table(
        Warehouse.fresh(spark), open_silver(spark, data_dir).raw(TRIPS), TRIPS
    )


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed payments for valid trips, each with a surrogate key."""
    return _load_child_table(spark, data_dir, PAYMENTS)


def silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed tickets for valid trips, each with a surrogate key."""
    return _load_child_table(spark, data_dir, TICKETS)


def silver_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed legs for valid trips, with sequence numbers unique within each trip."""
    return _load_child_table(spark, data_dir, LEGS)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row excluded from silver, with the rejection reason and the offending value."""
    return rebuild_quarantine(Warehouse.fresh(spark), open_silver(spark, data_dir))


def stable_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver payments with consecutive surrogate keys that are deterministic across rebuilds."""
    return with_surrogate_keys(open_silver(spark, data_dir).payments, PAYMENTS)


def trip_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each trip's free-text destination list."""
    trips = open_silver(spark, data_dir).trips
    return Warehouse.fresh(spark).replace(TRIP_DESTINATIONS, split_destinations(trips))


def gold_payments_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum payments by the trip's parent agency."""
    silver = open_silver(spark, data_dir)
    totals = gold.payments_by_body(silver.trips, silver.unlinked(PAYMENTS))
    return Warehouse.fresh(spark).replace(gold.PAYMENTS_BY_BODY, totals)


def trip_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per trip with its payment, ticket and leg totals."""
    silver = open_silver(spark, data_dir)
    facts = gold.build_trip_facts(silver.trips, *map(silver.unlinked, CHILD_ENTITIES))
    return Warehouse.fresh(spark).replace(gold.TRIP_FACTS, facts)


def _load_child_table(spark: SparkSession, data_dir: str, child: Entity) -> DataFrame:
    silver = open_silver(spark, data_dir)
    return load_table(Warehouse.fresh(spark), silver.raw(child), child, silver.trips)

"""Warehouse job entry points, each reading a directory of input tables into a fresh warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.layers.silver import open_silver
from viatica.model import LEGS, PAYMENTS, TICKETS, TRIPS, Entity
from viatica.plans.analysis import run_analysis, run_sql
from viatica.plans.extraction import find_malformed_records, load_archives
from viatica.plans.full_run import run_all_phases
from viatica.plans.setup import create_tables
from viatica.plans.strict import run_strict_load
from viatica.plans.transformation import rebuild_silver, create_warehouse_with_silver
from viatica.sources.archives import unpack
from viatica.sources.csv_extract import read_extract, write_extract
from viatica.sources.inputs import ARCHIVES, RAW_INPUTS
from viatica.sources.warehouse import Warehouse

COST_BY_SITUATION_SQL = """
    SELECT situacao,
           count(*) AS qtd_viagens,
           sum(valor_total) AS custo_total,
           count(paid.id_viagem) AS trips_with_payments,
           count(ticketed.id_viagem) AS trips_with_tickets,
           count(travelled.id_viagem) AS trips_with_legs
    FROM silver_viagem
    LEFT JOIN (SELECT DISTINCT id_viagem FROM silver_pagamento) AS paid USING (id_viagem)
    LEFT JOIN (SELECT DISTINCT id_viagem FROM silver_passagem) AS ticketed USING (id_viagem)
    LEFT JOIN (SELECT DISTINCT id_viagem FROM silver_trecho) AS travelled USING (id_viagem)
    GROUP BY situacao
"""


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw inputs have the declared columns, create the eight tables and list their columns."""
    for table in RAW_INPUTS.values():
        table.verify_columns(spark, data_dir)
    return create_tables(Warehouse.fresh(spark))


def archive_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each downloaded archive is readable, complete, intact and not a duplicate."""
    return unpack(ARCHIVES.read(spark, data_dir), entities=()).intake.drop(
        "content_sha256"
    )


def raw_load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid archives into the four raw tables and report the row counts."""
    return load_archives(Warehouse.fresh(spark), ARCHIVES.read(spark, data_dir))


def raw_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' trip records and return the stored raw table."""
    return _load_one_table(spark, data_dir, TRIPS)


def raw_load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' payment records and return the stored raw table."""
    return _load_one_table(spark, data_dir, PAYMENTS)


def raw_load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' ticket records and return the stored raw table."""
    return _load_one_table(spark, data_dir, TICKETS)


def raw_load_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' leg records and return the stored raw table."""
    return _load_one_table(spark, data_dir, LEGS)


def raw_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV records and return their location and rejection reason."""
    return find_malformed_records(
        Warehouse.fresh(spark), ARCHIVES.read(spark, data_dir)
    ).drop("record", "is_abridged")


def csv_folder_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw trips in the source format and read the export back."""
    export_root = Warehouse.fresh(spark).root.path("exports")
    return read_extract(
        spark,
        TRIPS,
        write_extract(RAW_INPUTS[TRIPS].read(spark, data_dir), TRIPS, export_root),
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and verify the four silver tables, and reconcile their row counts with the raw layer."""
    return rebuild_silver(Warehouse.fresh(spark), open_silver(spark, data_dir).raw)


def silver_rebuild_relinked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver, also loading child rows whose trip id differs only in case, accents or trailing spaces."""
    return rebuild_silver(
        Warehouse.fresh(spark), open_silver(spark, data_dir).raw, relink=True
    )


def silver_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archive independently; one invalid row fails its table and skips the subsequent tables."""
    warehouse = Warehouse.fresh(spark)
    load_archives(warehouse, ARCHIVES.read(spark, data_dir))
    return run_strict_load(warehouse)


def analysis_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold from the silver tables, write the eight headline reports and return their summary."""
    warehouse = create_warehouse_with_silver(spark, data_dir, [PAYMENTS, LEGS])
    return run_analysis(warehouse, warehouse.root.path("reports"))


def archives_to_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every phase, from the archives to the reports, and return the report summary."""
    warehouse = Warehouse.fresh(spark)
    return run_all_phases(
        warehouse, ARCHIVES.read(spark, data_dir), warehouse.root.path("reports")
    )


def adhoc_sql_over_layers(
    spark: SparkSession, data_dir: str, text: str = COST_BY_SITUATION_SQL
) -> DataFrame:
    """Run ad hoc SQL against the silver tables. The default query returns cost by trip status."""
    return run_sql(create_warehouse_with_silver(spark, data_dir), text)


def _load_one_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    load_archives(warehouse, ARCHIVES.read(spark, data_dir), entities=[entity])
    return warehouse.read(entity.raw)

"""Analysis phase: publish the gold layer, write the headline reports and run ad hoc SQL."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viatica.concurrency import run_concurrently
from viatica.layers import gold
from viatica.model import LEGS, PAYMENTS, TRIPS, Table, get_table_by_name
from viatica.operators.frames import union_all
from viatica.reports import headlines
from viatica.sources.folders import Folder
from viatica.sources.warehouse import MissingTableError, Warehouse

_REPORT_VERSIONS_DIR = "headlines"


@dataclass(frozen=True)
class Report:
    """A headline report definition, with its source table and the two columns shown in the summary."""

    name: str
    source: Table
    build: Callable[[DataFrame], DataFrame]
    label: str
    figure: str


REPORTS = (
    Report(
        "top_bodies_by_cost",
        TRIPS.silver,
        headlines.costliest_bodies,
        "orgao",
        "custo_total",
    ),
    Report(
        "top_destinations_by_mean_cost",
        TRIPS.silver,
        headlines.costliest_destinations,
        "destino",
        "custo_medio",
    ),
    Report(
        "longest_trip", TRIPS.silver, headlines.longest, "id_viagem", "duracao_dias"
    ),
    Report(
        "longest_trips_with_cost",
        TRIPS.silver,
        headlines.longest_with_cost,
        "id_viagem",
        "valor_total",
    ),
    Report(
        "top_paying_bodies",
        gold.PAYMENTS_BY_BODY,
        headlines.biggest_payers,
        "orgao",
        "total_pago",
    ),
    Report(
        "mean_payment_by_type",
        PAYMENTS.silver,
        headlines.mean_by_payment_type,
        "tipo",
        "valor_medio",
    ),
    Report(
        "legs_by_mode", LEGS.silver, headlines.transport_modes, "meio", "qtd_trechos"
    ),
    Report(
        "top_destination_states",
        LEGS.silver,
        headlines.busiest_states,
        "uf",
        "qtd_trechos",
    ),
)


def run_analysis(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Replace the gold table, the gold view and the reports under ``output_dir``; return the report summary.

    The silver tables are opened once, so all reports use the same snapshot. The reports are
    published together, as ``<output_dir>/headlines/<version>/<report>``.
    """
    spark = warehouse.spark
    silver = {
        entity.silver.name: warehouse.read(entity.silver)
        for entity in (TRIPS, PAYMENTS, LEGS)
    }

    def publish_gold() -> DataFrame:
        totals = gold.payments_by_body(
            silver[TRIPS.silver.name], silver[PAYMENTS.silver.name]
        )
        return warehouse.replace(gold.PAYMENTS_BY_BODY, totals)

    def write_report(report: Report, reports_dir: str) -> None:
        source = (
            publish_gold()
            if report.source is gold.PAYMENTS_BY_BODY
            else silver[report.source.name]
        )
        report.build(source).write.parquet(f"{reports_dir}/{report.name}")

    def write_all(reports_dir: str) -> None:
        write_tasks = (partial(write_report, report, reports_dir) for report in REPORTS)
        run_concurrently(spark, [partial(gold.publish_view, warehouse), *write_tasks])

    Folder(spark, output_dir).add_edition(_REPORT_VERSIONS_DIR, write_all)
    return read_summary(spark, output_dir)


def get_latest_reports_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the latest reports directory, which holds each report as Parquet under its name."""
    output = Folder(spark, output_dir)
    version = output.newest_edition(_REPORT_VERSIONS_DIR)
    if version is None:
        raise MissingTableError(f"{output.location} holds no reports")
    return output.path(f"{_REPORT_VERSIONS_DIR}/{version}")


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the label and main metric for each report and ranking in the latest version."""
    reports_dir = get_latest_reports_dir(spark, output_dir)

    def summarize_report(report: Report) -> DataFrame:
        df = spark.read.parquet(f"{reports_dir}/{report.name}")
        return df.selectExpr(
            f"'{report.name}' AS report",
            "ranking" if "ranking" in df.columns else "1 AS ranking",
            f"{report.label} AS label",
            f"CAST({report.figure} AS decimal(26,6)) AS figure",
        )

    return union_all(
        run_concurrently(
            spark, (partial(summarize_report, report) for report in REPORTS)
        )
    )


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a SQL query against any stored table or the gold view.

    A session without a metastore starts with an empty catalog, so the tables and view are registered first.
    """
    table_names = warehouse.table_names()
    for name in table_names:
        warehouse.attach(get_table_by_name(name))
    if TRIPS.silver.name in table_names and PAYMENTS.silver.name in table_names:
        gold.publish_view(warehouse)
    return warehouse.sql(query)

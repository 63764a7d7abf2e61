"""End-to-end pipeline that runs all phases in order, from downloaded archives to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.model import DEFAULT_YEAR, Table
from viatica.plans.analysis import read_summary, run_analysis
from viatica.plans.extraction import load_archives
from viatica.plans.setup import create_tables
from viatica.plans.transformation import rebuild_silver
from viatica.sources.warehouse import Warehouse

RUN_LOG = Table("run_log")


def run_all_phases(
    warehouse: Warehouse,
    archives: DataFrame,
    output_dir: str,
    year: int = DEFAULT_YEAR,
    run_id: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Create the tables, load the archives, build silver, publish gold and write the reports.

    A failed phase aborts the run. With a ``run_id``, each completed phase is logged, and a
    rerun with the same id resumes at the failed phase. Without one, a rerun starts from the
    first phase and gives the same result. In ``strict`` mode, a single invalid row fails the
    transformation. Returns the report summary.
    """
    spark = warehouse.spark
    phases = {
        "setup": lambda: create_tables(warehouse),
        "extraction": lambda: load_archives(warehouse, archives, year),
        "transformation": lambda: rebuild_silver(warehouse, strict=strict),
        "analysis": lambda: run_analysis(warehouse, output_dir),
    }
    for phase, run_phase in phases.items():
        if run_id is None:
            run_phase()
        elif not warehouse.holds(RUN_LOG, f"{run_id}-{phase}"):
            run_phase()
            log_entry = spark.sql(
                "SELECT ? AS run_id, ? AS phase, now() AS finished_at", [run_id, phase]
            )
            warehouse.append(RUN_LOG, log_entry, batch=f"{run_id}-{phase}")
    return read_summary(spark, output_dir)

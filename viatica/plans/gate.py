"""Transformation and analysis with a strict quality gate: any violation aborts the run before publishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from viatica.layers.gold import PAYMENTS_BY_BODY
from viatica.model import ENTITIES, Entity, Table
from viatica.operators.frames import empty_frame, union_all, count_rows_per_frame
from viatica.plans.analysis import run_analysis
from viatica.plans.transformation import BreachError, rebuild_silver
from viatica.sources.warehouse import Warehouse

GATE_OUTCOMES = Table("gate_outcomes")
STAGES = (*(entity.silver.name for entity in ENTITIES), "gold", "reports")


def run_with_quality_gate(
    warehouse: Warehouse,
    output_dir: str,
    read_raw: Callable[[Entity], DataFrame] | None = None,
) -> DataFrame:
    """Make one attempt to rebuild silver in strict mode and then publish gold and the reports.

    On a violation, the failing table and subsequent ones stay empty, the invalid rows are
    quarantined, and the existing gold table and reports are unchanged. Each stage is logged under
    the next ``attempt`` number as done, failed or skipped, and those log rows are returned.
    """
    try:
        rebuild_silver(warehouse, read_raw, strict=True)
    except BreachError as error:
        loaded, published, violation_count = (
            ENTITIES[: ENTITIES.index(error.entity)],
            [],
            error.breaches,
        )
    else:
        summary = run_analysis(warehouse, output_dir)
        loaded, published, violation_count = (
            ENTITIES,
            [warehouse.read(PAYMENTS_BY_BODY), summary],
            0,
        )
    stage_outputs = [*(warehouse.read(entity.silver) for entity in loaded), *published]
    previous_outcomes = warehouse.read_or_empty(GATE_OUTCOMES, "attempt int")
    attempt = previous_outcomes.selectExpr("nvl(max(attempt), 0) + 1").first()[0]

    def build_outcome(index: int, stage: str) -> DataFrame:
        if index < len(stage_outputs):
            df = stage_outputs[index]
            status = "done"
            violations = 0
        else:
            df = empty_frame(warehouse.spark, "nothing int")
            status, violations = (
                ("failed", violation_count)
                if index == len(stage_outputs)
                else ("skipped", "NULL")
            )
        return count_rows_per_frame(rows_written=df).selectExpr(
            f"{attempt} AS attempt",
            f"'{stage}' AS stage",
            f"'{status}' AS status",
            f"bigint({violations}) AS breaches",
            "*",
        )

    outcomes = union_all(
        build_outcome(index, stage) for index, stage in enumerate(STAGES)
    )
    return warehouse.append(GATE_OUTCOMES, outcomes).filter(f"attempt = {attempt}")

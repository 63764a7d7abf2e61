"""Transformation phase: build the silver and quarantine tables from raw rows.

Each table is replaced atomically and derived only from the raw rows, so the phase is
idempotent: an interrupted run can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viatica.concurrency import run_concurrently
from viatica.layers.rules import DROPPED, REJECTED, DUPLICATE
from viatica.layers.screening import (
    CLEAN_PARTITION,
    ERROR_COLUMNS,
    filter_strict_violations,
    get_rejected_rows,
    validate_table,
)
from viatica.layers.silver import Silver, open_silver
from viatica.model import CHILD_ENTITIES, ENTITIES, TRIP_ID, TRIPS, Entity
from viatica.operators.frames import empty_frame, union_all, count_rows_per_frame
from viatica.quality.integrity import verify_silver
from viatica.quality.orphans import find_recoverable_orphans, relink_orphans
from viatica.sources.scratch import materialize, scratch_scope
from viatica.sources.warehouse import Warehouse


class BreachError(ValueError):
    """Raised when a strict load finds rows that violate validation rules."""

    def __init__(self, entity: Entity, violation_count: int) -> None:
        super().__init__(
            f"{violation_count} rows breach the rules of {entity.silver.name}; see {entity.refused.name}"
        )
        self.entity = entity
        self.breaches = violation_count


def rebuild_silver(
    warehouse: Warehouse,
    read_raw: Callable[[Entity], DataFrame] | None = None,
    *,
    relink: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Replace the silver and quarantine tables, verify integrity and return a row count reconciliation.

    Raw rows are read from the warehouse unless ``read_raw`` is provided. With ``relink``, an orphan is
    linked to a trip if their ids match unambiguously, ignoring case, accents and trailing spaces.
    A ``strict`` run truncates the silver tables, loads them sequentially and stops at the first with a violation.
    """
    spark = warehouse.spark
    raw_tables = {
        entity: read_raw(entity) if read_raw else warehouse.read(entity.raw)
        for entity in ENTITIES
    }
    if strict:
        run_concurrently(
            spark,
            (
                partial(
                    warehouse.replace, e.silver, empty_frame(spark, e.silver_schema)
                )
                for e in raw_tables
            ),
        )
    trips = load_table(warehouse, raw_tables[TRIPS], TRIPS, strict=strict)
    with scratch_scope():
        recoverable_orphans = (
            materialize(find_recoverable_orphans(raw_tables.get, trips))
            if relink
            else None
        )

        def load_child(child: Entity) -> None:
            child_rows = (
                materialize(
                    relink_orphans(raw_tables[child], child, recoverable_orphans)
                )
                if relink
                else raw_tables[child]
            )
            load_table(warehouse, child_rows, child, trips, strict=strict)

        if strict:
            for child in CHILD_ENTITIES:
                load_child(child)
        else:
            run_concurrently(
                spark, (partial(load_child, child) for child in CHILD_ENTITIES)
            )
    reconciliation_tasks = (
        partial(_reconcile_row_counts, warehouse, raw_tables[entity], entity)
        for entity in ENTITIES
    )
    return union_all(
        run_concurrently(
            spark, [partial(verify_silver, warehouse), *reconciliation_tasks]
        )[1:]
    )


def load_table(
    warehouse: Warehouse,
    raw: DataFrame,
    entity: Entity,
    trips: DataFrame | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Replace one silver table and its quarantine table, and return the stored silver table.

    Child tables require the validated ``trips``. The quarantine table keeps all raw columns so
    that rows can be fixed and reloaded. On a violation, a ``strict`` load writes only the
    quarantine table and raises ``BreachError``.
    """
    with scratch_scope(), warehouse.staging(entity.refused) as staging_dir:
        validation = validate_table(
            raw, entity, trips, folder=warehouse.root.path(staging_dir)
        )
        write_silver = partial(
            warehouse.adopt,
            entity.silver,
            f"{staging_dir}/{CLEAN_PARTITION}",
            validation.settled,
        )
        write_quarantine = partial(
            warehouse.replace, entity.refused, validation.refused
        )
        if not strict:
            return run_concurrently(warehouse.spark, [write_silver, write_quarantine])[
                0
            ]
        if violation_count := filter_strict_violations(write_quarantine()).count():
            raise BreachError(entity, violation_count)
        return write_silver()


def create_warehouse_with_silver(
    spark: SparkSession, location: str, children: Sequence[Entity] = CHILD_ENTITIES
) -> Warehouse:
    """Create a warehouse for reading the silver trips and ``children``.

    Silver tables already stored at ``location`` are referenced rather than copied.
    """
    warehouse = Warehouse.fresh(spark)
    source_warehouse = Warehouse(spark, location)
    if source_warehouse.version(TRIPS.silver):
        for entity in TRIPS, *children:
            warehouse.borrow(entity.silver, source_warehouse)
    else:
        store_silver(warehouse, open_silver(spark, location), children)
    return warehouse


def store_silver(
    warehouse: Warehouse, silver: Silver, children: Sequence[Entity] = CHILD_ENTITIES
) -> None:
    """Replace the silver trips and then the given child tables, without writing quarantine tables."""
    trips = warehouse.replace(TRIPS.silver, silver.trips)

    def write_child(child: Entity) -> None:
        warehouse.replace(child.silver, silver.linked(child, trips.select(TRIP_ID)))

    run_concurrently(
        warehouse.spark, (partial(write_child, child) for child in children)
    )


def rebuild_quarantine(warehouse: Warehouse, silver: Silver) -> DataFrame:
    """Replace all four quarantine tables and return the error details of each quarantined row."""

    def write_quarantine(entity: Entity, trips: DataFrame | None = None) -> None:
        warehouse.replace(
            entity.refused, get_rejected_rows(silver.raw(entity), entity, trips)
        )

    def write_child_quarantines() -> None:
        trip_ids = materialize(silver.trips.select(TRIP_ID))
        run_concurrently(
            warehouse.spark,
            (partial(write_quarantine, child, trip_ids) for child in CHILD_ENTITIES),
        )

    with scratch_scope():
        run_concurrently(
            warehouse.spark, [write_child_quarantines, partial(write_quarantine, TRIPS)]
        )
    return union_all(
        warehouse.read(entity.refused).selectExpr(
            f"'{entity.raw.name}' AS table_name", TRIP_ID, *ERROR_COLUMNS
        )
        for entity in ENTITIES
    )


def _reconcile_row_counts(
    warehouse: Warehouse, raw: DataFrame, entity: Entity
) -> DataFrame:
    quarantined = warehouse.read(entity.refused)
    return count_rows_per_frame(
        rows_read=raw,
        rows_dropped=quarantined.filter(quarantined.reason.isin(*DROPPED)),
        rows_rejected=quarantined.filter(quarantined.reason.isin(*REJECTED)),
        rows_repeated=quarantined.filter(quarantined.reason == DUPLICATE),
        rows_loaded=warehouse.read(entity.silver),
    ).selectExpr(f"'{entity.silver.name}' AS table_name", "*")

"""Strict transformation: all-or-nothing loads per extract and table.

Each archive is an independent extract, within which keys and trip references are validated.
Out-of-scope rows are still dropped, but any other violation fails the table and skips the
extract's remaining tables. All extracts are processed in the same Spark jobs, with the archive
id as part of every key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from viatica.concurrency import run_concurrently
from viatica.layers.screening import (
    ValidationResult,
    filter_strict_violations,
    validate_table,
)
from viatica.model import (
    ARCHIVE_ID,
    CHILD_ENTITIES,
    ENTITIES,
    TRIP_ID,
    TRIPS,
    Entity,
    Table,
)
from viatica.operators.frames import union_all, summarize
from viatica.operators.skew import salted_join
from viatica.plans.extraction import ARCHIVE_INTAKE
from viatica.sources.archives import admitted
from viatica.sources.scratch import materialize, scratch_scope
from viatica.sources.warehouse import Warehouse

STRICT_OUTCOMES = Table("strict_outcomes")

_OUTCOME_KEY = [ARCHIVE_ID, "table_name"]


def strict_table(entity: Entity) -> Table:
    """Return the table for silver rows that passed the strict load. Keys are unique only within an archive."""
    return Table(f"strict_{entity.silver.name}", entity.silver.limits)


def run_strict_load(warehouse: Warehouse) -> DataFrame:
    """Validate the stored raw rows per extract, write the tables that pass, and return the load outcomes."""
    with scratch_scope():
        validations = _validate_extracts(warehouse)
        violations = union_all(
            _select_outcome_key(filter_strict_violations(validation.refused), entity)
            for entity, validation in validations.items()
        )
        outcomes = warehouse.replace(
            STRICT_OUTCOMES,
            _compute_outcomes(admitted(warehouse.read(ARCHIVE_INTAKE)), violations),
        )

        def write_table(entity: Entity) -> DataFrame:
            passed_archives = outcomes.filter(
                f"table_name = '{entity.silver.name}' AND status = 'loaded'"
            )
            valid_rows = validations[entity].loaded
            raw = warehouse.read(entity.raw)
            rows_to_write = salted_join(
                valid_rows,
                passed_archives,
                [ARCHIVE_ID],
                "left_semi",
                spread_by=entity.primary_key,
                source=raw,
            )
            return _select_outcome_key(
                warehouse.replace(strict_table(entity), rows_to_write), entity
            )

        written_rows = union_all(
            run_concurrently(
                warehouse.spark, (partial(write_table, entity) for entity in ENTITIES)
            )
        )
    return outcomes.join(
        summarize(written_rows, _OUTCOME_KEY, stored_rows="count(*)"),
        _OUTCOME_KEY,
        "left",
    ).selectExpr(
        *_OUTCOME_KEY, "status", "breaches", "nvl(stored_rows, 0) AS rows_loaded"
    )


def _validate_extracts(warehouse: Warehouse) -> dict[Entity, ValidationResult]:
    def validate_entity(
        entity: Entity, trips: DataFrame | None = None
    ) -> ValidationResult:
        return validate_table(
            warehouse.read(entity.raw), entity, trips, scope=[ARCHIVE_ID]
        )

    trip_validation = validate_entity(TRIPS)
    valid_trip_keys = materialize(trip_validation.loaded.select(ARCHIVE_ID, TRIP_ID))
    child_validations = run_concurrently(
        warehouse.spark,
        (partial(validate_entity, child, valid_trip_keys) for child in CHILD_ENTITIES),
    )
    return dict(zip(ENTITIES, [trip_validation, *child_validations]))


def _select_outcome_key(df: DataFrame, entity: Entity) -> DataFrame:
    return df.selectExpr(ARCHIVE_ID, f"'{entity.silver.name}' AS table_name")


def _compute_outcomes(archives: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the status (loaded, failed or skipped) and violation count per archive and table."""
    table_names = ", ".join(f"'{entity.silver.name}'" for entity in ENTITIES)
    return (
        archives.selectExpr(
            ARCHIVE_ID, f"posexplode(array({table_names})) AS (step, table_name)"
        )
        .join(
            summarize(violations, _OUTCOME_KEY, found="count(*)"), _OUTCOME_KEY, "left"
        )
        .selectExpr(
            "*",
            f"min(if(found > 0, step, NULL)) OVER (PARTITION BY {ARCHIVE_ID}) AS failure",
        )
        .selectExpr(
            *_OUTCOME_KEY,
            "CASE WHEN step = failure THEN 'failed' WHEN step > failure THEN 'skipped' ELSE 'loaded' END AS status",
            "if(step > failure, NULL, nvl(found, 0)) AS breaches",
        )
    )

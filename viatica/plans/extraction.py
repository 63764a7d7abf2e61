"""Extraction phase: load downloaded archives into the raw tables.

Each table is replaced atomically using only the archives, so an interrupted run can be
completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from viatica.concurrency import run_concurrently
from viatica.model import ARCHIVE_ID, DEFAULT_YEAR, ENTITIES, Entity, Table
from viatica.operators.frames import union_all, count_rows_per_frame
from viatica.sources.archives import (
    UnpackedArchives,
    admitted,
    malformed,
    unpack,
    well_formed,
)
from viatica.sources.csv_extract import first_oversized_field_expr, read_extract
from viatica.sources.scratch import scratch_scope
from viatica.sources.warehouse import Warehouse

ARCHIVE_INTAKE = Table("archive_intake")


def load_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    year: int = DEFAULT_YEAR,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Overwrite the raw tables with the records from all valid archives, and return the counts.

    Each archive's status is written to ``archive_intake``, and malformed records are
    quarantined in ``malformed_<entity>``.
    """
    with scratch_scope():
        unpacked = unpack(archives, entities, year)
        write_intake = partial(warehouse.replace, ARCHIVE_INTAKE, unpacked.intake)
        intake, *_ = run_concurrently(
            warehouse.spark,
            [write_intake, *build_write_tasks(unpacked, warehouse.replace)],
        )
    return union_all(
        count_rows_per_frame(
            archives_read=admitted(intake),
            rows_loaded=warehouse.read(entity.raw),
            rows_set_aside=warehouse.read(entity.malformed),
        ).selectExpr(
            f"'{entity.raw.name}' AS table_name",
            f"'{entity.member_name(year)}' AS member_name",
            "*",
        )
        for entity in entities
    )


def build_write_tasks(
    unpacked: UnpackedArchives, write: Callable[[Table, DataFrame], object]
) -> Iterator[Callable[[], object]]:
    """Yield independent tasks that ``write`` the well-formed and malformed records of each entity."""

    def write_records(
        entity: Entity,
        table: Table,
        select_records: Callable[[DataFrame, Entity], DataFrame],
    ) -> object:
        return write(table, select_records(unpacked.records[entity], entity))

    for entity in unpacked.records:
        yield partial(write_records, entity, entity.raw, well_formed)
        yield partial(write_records, entity, entity.malformed, malformed)


def add_csv_files(warehouse: Warehouse, entity: Entity, path: str) -> DataFrame:
    """Append standalone CSV files to a raw table, with a null archive id, and return the table.

    Records that exceed a length limit are quarantined. A batch with exactly the same rows as an
    earlier one is skipped, so the job is idempotent.
    """
    records = read_extract(warehouse.spark, entity, path)
    batch_name = compute_batch_name(records)
    valid_records, _ = quarantine_overlong_records(
        warehouse, entity, records, batch_name
    )
    return warehouse.append(
        entity.raw,
        valid_records.selectExpr(f"bigint(NULL) AS {ARCHIVE_ID}", "*"),
        batch_name,
    )


def compute_batch_name(records: DataFrame) -> str:
    """Derive a batch name from an order-independent hash of the CSV records."""
    return f"csv-{records.selectExpr('sum(CAST(xxhash64(*) AS decimal(20,0)))').first()[0]}"


def quarantine_overlong_records(
    warehouse: Warehouse, entity: Entity, records: DataFrame, batch_name: str
) -> tuple[DataFrame, DataFrame]:
    """Append records that exceed a length limit to ``overlong_<entity>``; return the valid and overlong records."""
    checked = records.selectExpr(
        *entity.raw_columns, f"{first_oversized_field_expr(entity)} AS column_name"
    )
    overlong = checked.filter("column_name IS NOT NULL")
    warehouse.append(entity.overlong, overlong, batch_name)
    return records.filter(f"{first_oversized_field_expr(entity)} IS NULL"), overlong


def find_malformed_records(
    warehouse: Warehouse, archives: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Store and return the records that a load would quarantine, without modifying the raw tables."""
    with scratch_scope():
        entity_records = unpack(archives, ENTITIES, year).records
        write_tasks = (
            partial(warehouse.replace, e.malformed, malformed(df, e))
            for e, df in entity_records.items()
        )
        return union_all(run_concurrently(warehouse.spark, write_tasks))

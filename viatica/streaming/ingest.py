"""Streaming ingestion of archives into the raw tables, deduplicated by content hash."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viatica.concurrency import run_concurrently
from viatica.model import ARCHIVE_ID, DEFAULT_YEAR, ENTITIES, Table
from viatica.operators.frames import union_all, summarize
from viatica.plans.extraction import ARCHIVE_INTAKE, build_write_tasks
from viatica.sources.archives import INTAKE_SCHEMA, admitted, unpack
from viatica.sources.warehouse import Warehouse
from viatica.streaming.runner import start_stream


def start_archive_ingest(
    warehouse: Warehouse,
    archives: DataFrame,
    year: int = DEFAULT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends the records of each new, valid archive to the raw tables.

    The intake table tracks the content hashes already loaded, including those from batch loads. It is
    written last, so a micro-batch replayed after a restart accepts the same archives again
    and completes any remaining table writes.
    """

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        unpacked = unpack(
            batch_df, ENTITIES, year, known=_read_loaded_archives(warehouse)
        )
        run_concurrently(
            warehouse.spark,
            build_write_tasks(unpacked, partial(warehouse.append, batch=batch)),
        )
        warehouse.append(ARCHIVE_INTAKE, unpacked.intake, batch)

    return start_stream(warehouse, "archive_ingest", archives, write_batch, every=every)


def loaded_contents(warehouse: Warehouse) -> DataFrame:
    """Return the loaded and malformed record counts per content hash and raw table."""
    keys = [ARCHIVE_ID, "table_name"]

    def read_tagged(table: Table, raw_table: Table) -> DataFrame:
        return warehouse.read_or_empty(table, f"{ARCHIVE_ID} bigint").selectExpr(
            ARCHIVE_ID,
            f"'{raw_table.name}' AS table_name",
            f"{table == raw_table} AS loaded",
        )

    records = union_all(
        read_tagged(table, entity.raw)
        for entity in ENTITIES
        for table in (entity.raw, entity.malformed)
    )
    table_names_sql = ", ".join(f"'{entity.raw.name}'" for entity in ENTITIES)
    return (
        _read_loaded_archives(warehouse)
        .selectExpr(
            ARCHIVE_ID,
            "content_sha256",
            f"explode(array({table_names_sql})) AS table_name",
        )
        .join(
            summarize(
                records, keys, good="count_if(loaded)", bad="count_if(NOT loaded)"
            ),
            keys,
            "left",
        )
        .selectExpr(
            "content_sha256",
            "table_name",
            "nvl(good, 0) AS rows_loaded",
            "nvl(bad, 0) AS rows_set_aside",
        )
    )


def _read_loaded_archives(warehouse: Warehouse) -> DataFrame:
    return admitted(warehouse.read_or_empty(ARCHIVE_INTAKE, INTAKE_SCHEMA))

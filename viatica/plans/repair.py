"""Repair workflow: export rejected rows as CSV files, then replace the originals with their corrections.

An exported record ends with its rejection reason and a reference, which must not be edited. The
reference starts with a digest of the raw row, used to match the correction to its original, and
is unique, so that no correction is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.functions.digests import digest
from viatica.layers.rules import REJECTED
from viatica.model import Entity, Table
from viatica.operators.frames import get_latest_per_key, count_rows_per_frame
from viatica.operators.ordered import with_running_totals
from viatica.operators.skew import ROW_ID_EXPR, sparse_join
from viatica.plans.extraction import compute_batch_name, quarantine_overlong_records
from viatica.sources.csv_extract import read_extract, write_extract
from viatica.sources.scratch import materialize, materialize_with_cleanup
from viatica.sources.warehouse import Warehouse

# Columns appended after the raw columns in both exported and corrected files.
ANNOTATION_COLUMNS = ("reason", "column_name", "reference")


def applied_repairs_table(entity: Entity) -> Table:
    """Return the table that logs each applied correction's reference and batch name (``delivery``)."""
    return Table(f"repairs_{entity.name}")


def export_rejected(warehouse: Warehouse, entity: Entity, export_root: str) -> str:
    """Export the full raw rows rejected by silver, including duplicates, as CSV; return the directory."""
    quarantined = warehouse.read(entity.refused)
    version = warehouse.version(entity.refused)
    reference_expr = f"concat_ws('-', {_row_digest_expr(entity)}, {version}, {ROW_ID_EXPR}) AS reference"
    rejected = quarantined.filter(quarantined.reason.isin(*REJECTED)).selectExpr(
        "*", reference_expr
    )
    return write_extract(rejected, entity, export_root, ANNOTATION_COLUMNS)


def apply_repairs(warehouse: Warehouse, entity: Entity, path: str) -> DataFrame:
    """Replace rows in the raw table with their corrections. The caller should rebuild silver afterwards.

    A correction that exceeds a length limit is quarantined, and its original is kept. One that was
    already applied, or whose original no longer exists, is ignored, so the operation is idempotent.
    Returns the counts of records received, quarantined and applied.
    """
    return materialize_with_cleanup(_apply, warehouse, entity, path)


def _apply(warehouse: Warehouse, entity: Entity, path: str) -> DataFrame:
    records = materialize(
        read_extract(warehouse.spark, entity, path, ANNOTATION_COLUMNS)
    )
    batch_name = compute_batch_name(records)
    valid_records, overlong = quarantine_overlong_records(
        warehouse, entity, records, batch_name
    )
    repair_log = warehouse.read_or_empty(
        applied_repairs_table(entity), "reference string, delivery string"
    )
    # Deduplicate by reference deterministically, so every run picks the same record.
    pending = get_latest_per_key(valid_records, "reference", entity.raw_columns).join(
        repair_log.filter(f"delivery <> '{batch_name}'"), "reference", "left_anti"
    )
    applied = pending.limit(0)
    if not warehouse.holds(entity.raw, batch_name):
        unchanged, applied = _match_corrections(
            warehouse.read(entity.raw), pending, entity
        )
        warehouse.rewrite(entity.raw, unchanged.unionByName(applied), batch_name)
    warehouse.append(
        applied_repairs_table(entity),
        pending.selectExpr("reference", f"'{batch_name}' AS delivery"),
        batch_name,
    )
    return count_rows_per_frame(
        rows_delivered=records, rows_set_aside=overlong, rows_replaced=applied
    )


def _match_corrections(
    raw: DataFrame, corrections: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Return the unchanged and the corrected raw rows. A row's n-th correction replaces its n-th occurrence."""
    corrections = corrections.selectExpr(
        *entity.raw_columns, "substring_index(reference, '-', 1) AS _digest"
    )
    digests = materialize(
        corrections.select("_digest").distinct().selectExpr("*", "true AS _wanted")
    )
    flagged = sparse_join(
        raw.selectExpr("*", f"{_row_digest_expr(entity)} AS _digest"),
        digests,
        ["_digest"],
        "left",
    )
    originals = _number_duplicates(flagged.filter("_wanted"), raw.columns, "original")
    pairs = materialize(
        originals.join(
            _number_duplicates(corrections, entity.raw_columns, "corrected"),
            ["_digest", "running"],
            "left",
        )
    )
    unmatched = pairs.filter("corrected IS NULL").select("original.*")
    output_cols = (
        f"{'corrected' if name in entity.raw_columns else 'original'}.{name}"
        for name in raw.columns
    )
    return (
        flagged.filter("_wanted IS NULL").select(raw.columns).unionByName(unmatched),
        pairs.filter("corrected IS NOT NULL").select(*output_cols),
    )


def _number_duplicates(df: DataFrame, columns: list[str], struct_col: str) -> DataFrame:
    """Pack ``columns`` into ``struct_col`` and add a ``running`` row number within each digest."""
    packed = df.selectExpr(
        "_digest",
        f"struct({', '.join(columns)}) AS {struct_col}",
        f"{ROW_ID_EXPR} AS _copy",
    )
    return with_running_totals(materialize(packed), ["_digest"], ["_copy"], "1").select(
        "_digest", "running", struct_col
    )


def _row_digest_expr(entity: Entity) -> str:
    """Build a SQL expression for a 128-bit hex row digest, wide enough to avoid collisions among trillions of rows."""
    return f"concat({', '.join(f'lpad(hex({digest(entity.raw_columns, seed)}), 16, 0)' for seed in (1, 2))})"

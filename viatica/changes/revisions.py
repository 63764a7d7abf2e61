"""Apply trip updates, inserts and withdrawals published after the extract, using the latest revision per trip."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from viatica.concurrency import run_concurrently
from viatica.functions.amounts import money
from viatica.functions.text import is_blank
from viatica.layers.rules import passes_rules, to_silver_columns, with_typed_values
from viatica.layers.screening import filter_invalid_rows
from viatica.model import CHILD_ENTITIES, TRIP_ID, TRIPS, Entity, Table
from viatica.operators.frames import get_latest_per_key, union_all, count_rows_per_frame
from viatica.operators.ordered import with_lag_and_lead
from viatica.operators.skew import sparse_join
from viatica.quality.integrity import verify_no_orphans
from viatica.sources.warehouse import Warehouse

REVISION_ID = "id_revisao"
PUBLICATION_ORDER = ("publicado_em", REVISION_ID)

LATEST_REVISIONS = Table("silver_viagem_revisao")
REJECTED_REVISIONS = Table("refused_revisao")
TRIP_HISTORY = Table("silver_viagem_historico")

_IS_WITHDRAWAL = f"(operacao = 'D' AND NOT {is_blank(TRIP_ID)})"


def get_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return withdrawals with a trip ID and other revisions that pass trip validation, cast to silver types.

    Does not deduplicate redelivered revisions. Also supports streaming DataFrames.
    """
    valid_df = with_typed_values(revisions, TRIPS).filter(
        f"{_IS_WITHDRAWAL} OR {passes_rules(TRIPS)}"
    )
    silver_df = to_silver_columns(
        valid_df, TRIPS, keep=[*PUBLICATION_ORDER, "operacao = 'D' AS withdrawn"]
    )
    metadata_cols = [*PUBLICATION_ORDER, "withdrawn", TRIP_ID]
    value_exprs = (
        f"if(withdrawn, NULL, {name}) AS {name}"
        for name in silver_df.columns
        if name not in metadata_cols
    )
    return silver_df.selectExpr(*metadata_cols, *value_exprs)


def record_revisions(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Store and return the latest revision per trip, and quarantine invalid revisions.

    Withdrawals are retained as tombstones, so a late-arriving older revision cannot restore a
    withdrawn trip.
    """
    valid_df = get_valid_revisions(revisions)
    combined_df = valid_df.unionByName(
        warehouse.read_or_empty(LATEST_REVISIONS, valid_df.schema)
    )
    rejected_df = filter_invalid_rows(
        revisions.filter(f"NOT {_IS_WITHDRAWAL}"), TRIPS
    ).distinct()
    steps = [
        partial(
            warehouse.replace,
            LATEST_REVISIONS,
            get_latest_per_key(combined_df, TRIP_ID, PUBLICATION_ORDER),
        ),
        partial(warehouse.append_missing, REJECTED_REVISIONS, rejected_df, REVISION_ID),
    ]
    return run_concurrently(warehouse.spark, steps)[0]


def upsert_trips(warehouse: Warehouse, latest_revisions: DataFrame) -> DataFrame:
    """Apply the latest revisions to silver trips as inserts, updates and deletes; return the table.

    Adds an ``id_revisao`` column, which is null for trips that were never revised. Child tables
    are not modified: run ``delete_withdrawn`` first to avoid orphaned rows.
    """
    existing_df = warehouse.read(TRIPS.silver)
    columns = [name for name in existing_df.columns if name != REVISION_ID]
    upserts_df = latest_revisions.filter("NOT withdrawn").select(*columns, REVISION_ID)
    unchanged_df = sparse_join(
        existing_df, latest_revisions.select(TRIP_ID), [TRIP_ID], "left_anti"
    )
    return warehouse.replace(
        TRIPS.silver, upserts_df.unionByName(unchanged_df, allowMissingColumns=True)
    )


def delete_withdrawn(warehouse: Warehouse, latest_revisions: DataFrame) -> DataFrame:
    """Cascade-delete withdrawn trips and their payments, tickets and legs; return row counts per table.

    Child rows are deleted first, so an interrupted run never leaves orphans.
    """
    withdrawn_trip_ids = latest_revisions.filter("withdrawn").select(TRIP_ID)

    def delete_rows(entity: Entity) -> DataFrame:
        before_df = warehouse.read(entity.silver)
        after_df = warehouse.replace(
            entity.silver,
            sparse_join(before_df, withdrawn_trip_ids, [TRIP_ID], "left_anti"),
        )
        return count_rows_per_frame(
            rows_before=before_df, rows_after=after_df
        ).selectExpr(
            f"'{entity.silver.name}' AS table_name",
            "rows_before",
            "rows_before - rows_after AS rows_deleted",
            "rows_after",
        )

    child_counts = run_concurrently(
        warehouse.spark, (partial(delete_rows, child) for child in CHILD_ENTITIES)
    )
    trip_counts = delete_rows(TRIPS)
    verify_no_orphans(warehouse)
    return union_all([trip_counts, *child_counts])


def build_version_history(trips: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each trip, starting from the extract, with validity periods and cost changes."""
    columns = [TRIP_ID, "nome_orgao_superior", "valor_total"]
    revised_df = (
        get_valid_revisions(revisions)
        .select(*columns, "withdrawn", *PUBLICATION_ORDER)
        .distinct()
    )
    versions_df = revised_df.unionByName(
        trips.selectExpr(*columns, "false AS withdrawn"), allowMissingColumns=True
    )
    return with_lag_and_lead(
        versions_df, [TRIP_ID], PUBLICATION_ORDER, ["publicado_em", "valor_total"]
    ).selectExpr(
        TRIP_ID,
        "int(position) AS version_no",
        REVISION_ID,
        "publicado_em AS valid_from",
        "next.publicado_em AS valid_to",
        "withdrawn",
        "nome_orgao_superior",
        "valor_total",
        f"{money('nvl(valor_total, 0) - nvl(previous.valor_total, 0)', 12)} AS cost_change",
    )

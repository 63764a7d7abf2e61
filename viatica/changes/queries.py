"""Queries that run each incremental job in a fresh warehouse or report on the impact of the change feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viatica.changes.effects import posting_delays, revision_effects
from viatica.changes.late_payments import (
    POSTED_AT,
    read_late_payments,
    merge_postings,
    refresh_gold,
    split_by_time,
)
from viatica.changes.refresh import merge_feeds
from viatica.changes.revisions import (
    TRIP_HISTORY,
    delete_withdrawn,
    record_revisions,
    upsert_trips,
    build_version_history,
)
from viatica.concurrency import run_concurrently
from viatica.layers import gold
from viatica.layers.silver import open_silver
from viatica.model import CHILD_ENTITIES, ENTITIES, PAYMENTS, Entity
from viatica.plans.analysis import run_analysis
from viatica.plans.transformation import rebuild_silver, store_silver
from viatica.reports.headlines import rank_payers
from viatica.sources.inputs import POSTINGS, REVISIONS
from viatica.sources.warehouse import Warehouse


def late_payments_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deduplicated late postings into silver payments and return the appended rows."""
    warehouse = _create_payments_warehouse(spark, data_dir)
    merge_postings(warehouse, POSTINGS.read(spark, data_dir))
    return read_late_payments(warehouse)


def gold_payments_by_body_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold view, merge the late postings, and rank the agencies in the updated view."""
    warehouse = _create_payments_warehouse(spark, data_dir)
    gold.publish_view(warehouse)
    merge_postings(warehouse, POSTINGS.read(spark, data_dir))
    return rank_payers(gold.read_view(warehouse))


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build the gold table and refresh it incrementally after merging each batch of late postings."""
    warehouse = _create_payments_warehouse(spark, data_dir)
    totals = refresh_gold(warehouse)
    for postings in split_by_time(POSTINGS.read(spark, data_dir), POSTED_AT, batches):
        merge_postings(warehouse, postings)
        totals = refresh_gold(warehouse)
    return totals


def trip_revisions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge republished, new and withdrawn trips into the silver trips table and return it."""
    return upsert_trips(*_create_revisions_warehouse(spark, data_dir, children=[]))


def withdrawn_trips_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete withdrawn trips and their child rows from silver and return the row counts."""
    return delete_withdrawn(
        *_create_revisions_warehouse(spark, data_dir, CHILD_ENTITIES)
    )


def warehouse_refresh_run(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Merge both change feeds into silver and gold in batches, write the reports, and return totals per agency."""
    warehouse = Warehouse.fresh(spark)
    read_raw = open_silver(spark, data_dir).raw
    rebuild_silver(warehouse, read_raw)
    refresh_gold(warehouse)
    revision_batches = split_by_time(
        REVISIONS.read(spark, data_dir), "publicado_em", batches
    )
    for batch in zip(
        revision_batches,
        split_by_time(POSTINGS.read(spark, data_dir), POSTED_AT, batches),
    ):
        merge_feeds(warehouse, *batch, read_raw)
    run_analysis(warehouse, warehouse.root.path("reports"))
    return gold.overview_by_body(
        *(warehouse.read(entity.silver) for entity in ENTITIES)
    )


def trip_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every published version of each trip."""
    history = build_version_history(
        open_silver(spark, data_dir).trips, REVISIONS.read(spark, data_dir)
    )
    return Warehouse.fresh(spark).replace(TRIP_HISTORY, history)


def late_payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from trip end to late payment posting for each agency."""
    return posting_delays(
        open_silver(spark, data_dir).trips, POSTINGS.read(spark, data_dir)
    )


def revision_effect_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's trip count and net cost before and after revisions."""
    return revision_effects(
        open_silver(spark, data_dir).trips, REVISIONS.read(spark, data_dir)
    )


def _create_payments_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    store_silver(warehouse, open_silver(spark, data_dir), [PAYMENTS])
    return warehouse


def _create_revisions_warehouse(
    spark: SparkSession, data_dir: str, children: Sequence[Entity]
) -> tuple[Warehouse, DataFrame]:
    """Create a warehouse with trips, ``children`` and revisions; return it with the latest revision per trip."""
    warehouse = Warehouse.fresh(spark)
    steps = [
        partial(record_revisions, warehouse, REVISIONS.read(spark, data_dir)),
        partial(store_silver, warehouse, open_silver(spark, data_dir), children),
    ]
    return warehouse, run_concurrently(spark, steps)[0]

"""Merge the revision and posting feeds together to keep all silver tables and gold consistent.

When a trip is withdrawn, added or republished, its child rows are revalidated from the raw
tables and the posting log. Each step computes its table's target state rather than a delta,
so an interrupted or redelivered batch can safely be merged again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viatica.changes.late_payments import (
    POSTING_LOG,
    REJECTED_POSTINGS,
    merge_postings,
    refresh_gold,
)
from viatica.changes.revisions import record_revisions, upsert_trips
from viatica.concurrency import run_concurrently
from viatica.layers.rules import ORPHAN
from viatica.layers.screening import validate_table
from viatica.model import CHILD_ENTITIES, TRIP_ID, Entity
from viatica.operators.skew import sparse_join
from viatica.quality.integrity import verify_no_orphans
from viatica.sources.scratch import materialize, scratch_scope
from viatica.sources.warehouse import Warehouse


def merge_feeds(
    warehouse: Warehouse,
    revisions: DataFrame,
    postings: DataFrame,
    read_raw: Callable[[Entity], DataFrame] | None = None,
) -> DataFrame:
    """Merge one batch of revisions and late payments into silver and quarantine; return the refreshed gold table.

    Raw child tables are read from the warehouse by default. Pass ``read_raw`` if silver was
    built from another source.
    """
    with scratch_scope():
        latest_revisions = record_revisions(warehouse, revisions)
        revised = materialize(
            latest_revisions.join(
                revisions.select(TRIP_ID).distinct(), TRIP_ID, "left_semi"
            )
        )
        if not revised.isEmpty():
            upsert_trips(warehouse, revised)
            raw_dfs = {
                child: read_raw(child) if read_raw else warehouse.read(child.raw)
                for child in CHILD_ENTITIES
            }
            run_concurrently(
                warehouse.spark,
                (
                    partial(_revalidate_children, warehouse, raw_dfs[c], c, revised)
                    for c in CHILD_ENTITIES
                ),
            )
            postings = materialize(
                _with_replayed_postings(warehouse, postings, revised.select(TRIP_ID))
            )
        merge_postings(warehouse, postings)
    return run_concurrently(
        warehouse.spark,
        [partial(refresh_gold, warehouse), partial(verify_no_orphans, warehouse)],
    )[0]


def _revalidate_children(
    warehouse: Warehouse, raw: DataFrame, child: Entity, revised: DataFrame
) -> None:
    """Revalidate the child rows of revised trips that were withdrawn or have quarantined orphans.

    The quarantine table is written last because it identifies the affected trips. Other child rows keep their keys.
    """
    silver_df = warehouse.read(child.silver)
    rejected_df = warehouse.read(child.refused)
    missing_trip_ids = (
        rejected_df.filter(f"reason = '{ORPHAN}'")
        .selectExpr(TRIP_ID, "true AS awaited")
        .distinct()
    )
    affected_trip_ids = materialize(
        revised.join(missing_trip_ids, TRIP_ID, "left")
        .filter("withdrawn OR awaited")
        .select(TRIP_ID)
    )
    if affected_trip_ids.isEmpty():
        return
    affected_df = materialize(
        sparse_join(raw, affected_trip_ids, [TRIP_ID], "left_semi")
    )
    validation = validate_table(affected_df, child, revised.filter("NOT withdrawn"))
    key = child.generated_key
    new_df = validation.loaded.withColumn(
        key, silver_df.selectExpr(f"nvl(max({key}), 0) + 1").scalar() + col(key)
    )
    for table, existing_df, revalidated_df in (child.silver, silver_df, new_df), (
        child.refused,
        rejected_df,
        validation.refused,
    ):
        unchanged_df = sparse_join(
            existing_df, affected_trip_ids, [TRIP_ID], "left_anti"
        )
        warehouse.replace(
            table, unchanged_df.unionByName(revalidated_df, allowMissingColumns=True)
        )


def _with_replayed_postings(
    warehouse: Warehouse, postings: DataFrame, trip_ids: DataFrame
) -> DataFrame:
    """Clear quarantined postings for ``trip_ids`` and return ``postings`` plus all logged postings for those trips."""
    if warehouse.version(REJECTED_POSTINGS):
        rejected_df = warehouse.read(REJECTED_POSTINGS)
        warehouse.replace(
            REJECTED_POSTINGS,
            sparse_join(rejected_df, trip_ids, [TRIP_ID], "left_anti"),
        )
    logged_df = warehouse.read_or_empty(POSTING_LOG, postings.schema)
    return postings.unionByName(
        sparse_join(logged_df, trip_ids, [TRIP_ID], "left_semi")
    )

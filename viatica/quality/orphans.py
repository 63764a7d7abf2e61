"""Classify orphans (child rows with no matching silver trip) and relink the recoverable ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from viatica.functions.amounts import money_sum
from viatica.functions.parsing import parse_money
from viatica.functions.text import is_blank, collate_insensitive
from viatica.model import CHILD_ENTITIES, TRIP_ID, TRIPS, Entity, FieldKind
from viatica.operators.frames import union_all, summarize
from viatica.operators.skew import salted_join
from viatica.sources.scratch import materialize


def classify_orphans(
    read_raw: Callable[[Entity], DataFrame], trips: DataFrame
) -> DataFrame:
    """Return the cause, row count and total amount per child table and orphaned id."""
    raw_trip_ids = read_raw(TRIPS).selectExpr(TRIP_ID, "true AS _published").distinct()
    cause_expr = f"""CASE WHEN {is_blank(TRIP_ID)} THEN 'blank_id'
                     WHEN _published THEN 'trip_refused'
                     ELSE 'unknown_trip' END"""
    orphans = _find_orphaned_ids(read_raw, trips).join(raw_trip_ids, TRIP_ID, "left")
    return orphans.selectExpr(
        "table_name", TRIP_ID, f"{cause_expr} AS cause", "row_count", "amount"
    )


def find_recoverable_orphans(
    read_raw: Callable[[Entity], DataFrame], trips: DataFrame
) -> DataFrame:
    """Return the orphaned ids that match a trip when case, accents and trailing spaces are ignored."""
    collated_id_expr = f"{collate_insensitive(f'rtrim({TRIP_ID})')} AS _loose_id"
    trip_ids = materialize(trips.select(TRIP_ID))
    orphans = materialize(
        _find_orphaned_ids(read_raw, trip_ids)
        .filter(f"NOT {is_blank(TRIP_ID)}")
        .drop("amount")
    )
    orphans = orphans.selectExpr("*", collated_id_expr)
    # Sorting collated strings is slow, so prefilter the trips with a shuffle hash semi join.
    candidate_trips = trip_ids.selectExpr("*", collated_id_expr).join(
        orphans.hint("shuffle_hash"), "_loose_id", "left_semi"
    )
    matches = summarize(
        candidate_trips,
        ["_loose_id"],
        matched_id=f"min({TRIP_ID})",
        candidates="count(*)",
    )
    return orphans.join(matches, "_loose_id").select(
        "table_name", TRIP_ID, "matched_id", "candidates", "row_count"
    )


def relink_orphans(
    raw: DataFrame, child: Entity, recoverable_orphans: DataFrame
) -> DataFrame:
    """Return the raw rows, substituting the matched trip id for ``recoverable_orphans`` with exactly one candidate."""
    unique_matches = recoverable_orphans.filter(
        f"table_name = '{child.raw.name}' AND candidates = 1"
    ).select(TRIP_ID, "matched_id")
    joined = salted_join(raw, unique_matches, [TRIP_ID], "left")
    return joined.withColumn(TRIP_ID, coalesce("matched_id", TRIP_ID)).drop(
        "matched_id"
    )


def _find_orphaned_ids(
    read_raw: Callable[[Entity], DataFrame], trips: DataFrame
) -> DataFrame:
    """Return one row per child table and orphaned id. ``amount`` is the sum of the table's first money column."""
    totals_by_id = union_all(
        summarize(
            read_raw(child),
            [TRIP_ID],
            table_name=f"'{child.raw.name}'",
            row_count="count(*)",
            amount=money_sum(parse_money(child.columns_of(FieldKind.MONEY)[0])),
        )
        for child in CHILD_ENTITIES
    )
    return totals_by_id.join(trips, TRIP_ID, "left_anti")

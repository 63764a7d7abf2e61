"""Detect distinct keys that would collide under a collation that ignores case, accents and trailing spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.functions.parsing import parse_sequence
from viatica.functions.text import is_blank, collate_insensitive
from viatica.model import TRIP_ID
from viatica.operators.frames import union_all, summarize
from viatica.operators.skew import lookup_join
from viatica.sources.scratch import materialize

_SEQUENCE_COLUMN = "sequencia_trecho"
_COLLATED_ID_EXPR = f"{collate_insensitive(f'rtrim({TRIP_ID})')} AS _loose_id"


def find_collated_key_collisions(
    raw_trips: DataFrame, raw_legs: DataFrame, revisions: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return one row per variant of each colliding trip id or leg key, flagging whether that trip id is in silver."""
    upserted_ids = (
        revisions.filter("operacao <> 'D'").select("id_revisao", TRIP_ID).distinct()
    )
    trip_key_exprs = [
        "'primary_key' AS rule_name",
        TRIP_ID,
        f"int(NULL) AS {_SEQUENCE_COLUMN}",
    ]
    leg_keys = raw_legs.selectExpr(
        "'unique' AS rule_name",
        TRIP_ID,
        f"{parse_sequence(_SEQUENCE_COLUMN)} AS {_SEQUENCE_COLUMN}",
    )
    keys = union_all(
        [
            raw_trips.selectExpr(*trip_key_exprs),
            upserted_ids.selectExpr(*trip_key_exprs),
            leg_keys.dropna(subset=_SEQUENCE_COLUMN),
        ]
    )

    candidate_ids = _filter_collision_candidates(
        union_all(df.select(TRIP_ID) for df in (raw_trips, revisions, raw_legs))
    )
    candidate_lookup = materialize(
        candidate_ids.join(
            trips.selectExpr(TRIP_ID, "true AS in_silver"), TRIP_ID, "left"
        )
    )
    candidate_keys = lookup_join(
        keys, candidate_lookup, [TRIP_ID], spread_by=_SEQUENCE_COLUMN, source=raw_legs
    )
    collision_window = f"OVER (PARTITION BY rule_name, {_SEQUENCE_COLUMN}, _loose_id)"
    return (
        summarize(candidate_keys, candidate_keys.columns, row_count="count(*)")
        .selectExpr("*", _COLLATED_ID_EXPR)
        .selectExpr(
            *keys.columns,
            f"min({TRIP_ID}) {collision_window} AS group_label",
            f"count(*) {collision_window} AS group_spellings",
            "row_count",
            "nvl(in_silver, false) AS in_silver",
        )
        .filter("group_spellings > 1")
    )


def _filter_collision_candidates(ids: DataFrame) -> DataFrame:
    """Return the ids that may collide. Distinct ids made up of only 0-9 and A-Z never collide with each other."""
    distinct_ids = materialize(
        ids.filter(f"NOT {is_blank(TRIP_ID)}").distinct()
    ).selectExpr("*", _COLLATED_ID_EXPR)
    nonstandard_ids = distinct_ids.filter(rf"{TRIP_ID} NOT RLIKE r'\A[0-9A-Z]++\z'")
    # Use a shuffle hash join because sorting collated strings is slow.
    return distinct_ids.join(
        nonstandard_ids.hint("shuffle_hash"), "_loose_id", "left_semi"
    ).select(TRIP_ID)

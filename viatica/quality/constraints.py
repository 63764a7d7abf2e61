"""Check raw rows against each silver constraint independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from viatica.functions.parsing import (
    OVERFLOW,
    money_status,
    parse_money,
    parse_sequence,
)
from viatica.functions.text import is_blank
from viatica.model import LEGS, TRIP_ID, TRIPS, Entity, FieldKind
from viatica.operators.frames import summarize
from viatica.operators.skew import salted_join


def count_constraint_violations(
    raw: DataFrame, entity: Entity, trips: DataFrame
) -> DataFrame:
    """Return one row per table constraint, with the number of raw rows that violate it.

    The table is scanned once. Row-level violations are counted while aggregating by key and
    then by trip id, and key constraints are evaluated on those aggregates.
    """
    row_checks = _build_row_checks(entity)
    rules = {f"_rule{index}": rule for index, rule in enumerate(row_checks)}
    sequence_columns = entity.columns_of(FieldKind.SEQUENCE)
    counts = summarize(
        raw,
        [TRIP_ID, *(f"{parse_sequence(name)} AS {name}" for name in sequence_columns)],
        _rows="count(*)",
        **{name: f"count_if({row_checks[rule]})" for name, rule in rules.items()},
    )
    has_id = f"NOT {is_blank(TRIP_ID)}"
    if entity.unique_key:
        rules["_repeated"] = (
            "unique" if entity.is_child else "primary_key"
        ), entity.unique_key[-1]
        is_duplicate = " AND ".join(
            [has_id, "_rows > 1", *(f"{name} IS NOT NULL" for name in sequence_columns)]
        )
        counts = counts.selectExpr("*", f"if({is_duplicate}, _rows, 0) AS _repeated")
    if entity.is_child:
        counts = (
            summarize(
                counts,
                [TRIP_ID],
                **{name: f"sum({name})" for name in ["_rows", *rules]},
            )
            .join(trips.selectExpr(TRIP_ID, "true AS _has_trip"), TRIP_ID, "left")
            .selectExpr(
                "*", f"if({has_id} AND _has_trip IS NULL, _rows, 0) AS _orphaned"
            )
        )
        rules["_orphaned"] = "foreign_key", TRIP_ID
    result_structs = ", ".join(
        f"struct('{rule}' AS rule_name, '{column}' AS column_name,"
        f" nvl(sum(_rows), 0) AS rows_checked, nvl(sum({name}), 0) AS violations)"
        for name, (rule, column) in rules.items()
    )
    totals = counts.selectExpr(f"array({result_structs}) AS findings")
    return totals.selectExpr(f"'{entity.raw.name}' AS table_name", "inline(findings)")


def find_duplicate_trip_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate raw trip ids with their row count, distinct version count and conflicting columns."""
    versions = _get_duplicate_key_versions(
        raw.select(TRIPS.raw_columns).filter(f"NOT {is_blank(TRIP_ID)}"), [TRIP_ID]
    )
    conflict_exprs = ", ".join(
        f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in TRIPS.raw_columns
        if name != TRIP_ID
    )
    return summarize(
        versions,
        [TRIP_ID],
        row_count="sum(_copies)",
        versions="count(*)",
        differing_columns=f"concat_ws(',', {conflict_exprs})",
    )


def find_duplicate_leg_numbers(raw: DataFrame) -> DataFrame:
    """Return duplicate (trip id, leg number) keys in the raw legs, with row and distinct version counts."""
    parsed_legs = raw.selectExpr(
        *LEGS.raw_columns,
        f"explode(array({parse_sequence('sequencia_trecho')})) AS _number",
    )
    versions = _get_duplicate_key_versions(
        parsed_legs.filter(f"NOT {is_blank(TRIP_ID)} AND _number IS NOT NULL"),
        [TRIP_ID, "_number"],
    )
    duplicates = summarize(
        versions, [TRIP_ID, "_number"], row_count="sum(_copies)", versions="count(*)"
    )
    return duplicates.withColumnRenamed("_number", "sequencia_trecho")


def _build_row_checks(entity: Entity) -> dict[tuple[str, str], str]:
    """Map the (rule name, column) of each row-level check to a SQL predicate that matches violations."""
    checks = {
        ("not_null", f.name): is_blank(f.name) for f in entity.fields if f.required
    }
    # Each check starts with a cheap condition that short-circuits parsing for nearly all values.
    for name in (f.name for f in entity.fields if f.non_negative):
        checks["non_negative", name] = (
            f"contains({name}, '-') AND {parse_money(name)} < 0"
        )
    for name in entity.columns_of(FieldKind.MONEY):
        checks["decimal_range", name] = (
            f"octet_length({name}) > 8 AND {money_status(name)} = '{OVERFLOW}'"
        )
    return checks


def _get_duplicate_key_versions(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the distinct rows of each duplicate key, with their occurrence count in ``_copies``.

    A first pass over only the key columns identifies the duplicate keys.
    """
    duplicate_keys = summarize(df, key_columns, _rows="count(*)").filter("_rows > 1")
    return summarize(
        salted_join(df, duplicate_keys, key_columns, "left_semi"),
        df.columns,
        _copies="count(*)",
    )

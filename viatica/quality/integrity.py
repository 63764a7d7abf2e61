"""Verification of the stored silver tables. Parquet enforces no constraint, so jobs do."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from viatica.model import CHILD_ENTITIES, ENTITIES, TRIP_ID, TRIPS, Entity
from viatica.operators.frames import union_all, summarize
from viatica.sources.warehouse import Warehouse


class IntegrityError(RuntimeError):
    """Stored tables break a declared constraint."""


def verify_silver(warehouse: Warehouse) -> None:
    """Raise ``IntegrityError`` unless all keys, foreign keys, required columns and ranges hold."""
    own = (
        breach
        for entity in ENTITIES
        for breach in _count_table_violations(warehouse.read(entity.silver), entity)
    )
    _raise_on_violations([*own, _count_orphans(warehouse)])


def verify_no_orphans(warehouse: Warehouse) -> None:
    """Raise ``IntegrityError`` unless every stored child has its trip."""
    _raise_on_violations([_count_orphans(warehouse)])


def _count_table_violations(rows: DataFrame, entity: Entity) -> Iterator[DataFrame]:
    """One aggregate checks the primary key, the required columns and the ranges.

    Generated keys and leg numbers come in runs, so they are counted 64 at a time, as the bits of a number.
    """
    missing = [f"{name} IS NULL" for name in entity.required_columns]
    faulty = " OR ".join(
        missing + [f"{f.name} < 0" for f in entity.fields if f.non_negative]
    )
    key = entity.primary_key
    group, distinct = _bitmap_count_exprs(key) if entity.is_child else (key, "1")
    checked = summarize(
        rows,
        [group],
        faulty=f"count_if({faulty})",
        surplus=f"count({key}) - {distinct}",
    )
    yield _unpivot_violation_counts(
        checked,
        entity,
        faulty="rows with a missing or negative value",
        surplus=f"repeated values of ({key})",
    )
    if entity.is_child and entity.unique_key:
        *owner, number = entity.unique_key
        group, distinct = _bitmap_count_exprs(number)
        complete = rows.dropna(subset=entity.unique_key)
        checked = summarize(complete, [*owner, group], surplus=f"count(*) - {distinct}")
        yield _unpivot_violation_counts(
            checked,
            entity,
            surplus=f"repeated values of ({', '.join(entity.unique_key)})",
        )


def _bitmap_count_exprs(number: str) -> tuple[str, str]:
    """SQL for the group of 64 that a number falls in, and for the count of a group's distinct numbers."""
    return f"{number} >> 6", f"bit_count(bit_or(1L << int({number} & 63)))"


def _count_orphans(warehouse: Warehouse) -> DataFrame:
    """One aggregate over the ids of all four tables, which needs no join and no sort."""
    ids = union_all(
        warehouse.read(e.silver).selectExpr(TRIP_ID, f"{n} AS _table")
        for n, e in enumerate(ENTITIES)
    )
    found_in = summarize(
        ids, [TRIP_ID], **{e.name: f"any(_table = {n})" for n, e in enumerate(ENTITIES)}
    )
    breaches = ", ".join(
        f"'ids without a trip in {child.silver.name}', bigint({child.name})"
        for child in CHILD_ENTITIES
    )
    return found_in.filter(f"NOT {TRIPS.name}").selectExpr(
        f"stack({len(CHILD_ENTITIES)}, {breaches}) AS (breach, found)"
    )


def _unpivot_violation_counts(
    counts: DataFrame, entity: Entity, /, **breaches: str
) -> DataFrame:
    """How many of each ``breach`` were ``found``, from the columns of ``counts`` that the breaches are named after."""
    pairs = ", ".join(
        f"'{breach} in {entity.silver.name}', {column}"
        for column, breach in breaches.items()
    )
    return counts.selectExpr(f"stack({len(breaches)}, {pairs}) AS (breach, found)")


def _raise_on_violations(breaches: list[DataFrame]) -> None:
    found = (
        union_all(breaches).filter("found > 0").groupBy("breach").sum("found").collect()
    )
    if found:
        raise IntegrityError(
            "; ".join(f"{count} {breach}" for breach, count in sorted(found))
        )

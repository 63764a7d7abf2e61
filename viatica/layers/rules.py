"""Row-level validation rules and type conversions for the silver layer.

None of these transformations shuffle, so they work on batches, streams and change feeds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from viatica.functions.parsing import PARSERS
from viatica.functions.text import clean_text, is_blank, longer_than
from viatica.model import Entity, Field, FieldKind
from viatica.operators.frames import add_codegen_barrier, with_columns_computed_once

# Reasons for excluding a raw row from silver, in order of precedence.
MISSING_REQUIRED = "missing_required"
ORPHAN = "orphan"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
NEGATIVE = "negative"
KEY_CONFLICT = "key_conflict"
DUPLICATE = "repeat"

# DROPPED reasons mark rows that are out of scope for silver. REJECTED reasons mark in-scope but invalid rows.
DROPPED = (MISSING_REQUIRED, ORPHAN)
REJECTED = (BAD_VALUE, TOO_LONG, NEGATIVE, KEY_CONFLICT)


@dataclass(frozen=True)
class ValidationRule:
    """A row-level constraint. ``broken`` is a SQL predicate over typed rows, true on violation and never null."""

    reason: str
    column: str | None
    broken: str


def get_validation_rules(entity: Entity) -> list[ValidationRule]:
    """Return the entity's rules, ordered by reason precedence and then by source column order."""
    fields = entity.kept_fields
    return [
        *(
            ValidationRule(MISSING_REQUIRED, f.name, is_blank(f.name))
            for f in fields
            if f.required
        ),
        *(
            ValidationRule(
                BAD_VALUE,
                f.name,
                f"({silver_value_expr(f)} IS NULL AND NOT {is_blank(f.name)})",
            )
            for f in fields
            if not f.stays_text
        ),
        *(
            ValidationRule(
                TOO_LONG,
                f.name,
                longer_than(f.name, f.limit, trimmed=f.kind is FieldKind.TEXT),
            )
            for f in fields
            if f.stays_text
        ),
        *(
            ValidationRule(NEGATIVE, f.name, f"({silver_value_expr(f)} < 0) IS TRUE")
            for f in fields
            if f.non_negative
        ),
    ]


def with_typed_values(raw: DataFrame, entity: Entity) -> DataFrame:
    """Add parsed amount, date and sequence number columns alongside the raw text columns."""
    typed_fields = (f for f in entity.kept_fields if not f.stays_text)
    return with_columns_computed_once(
        raw, **{silver_value_expr(f): PARSERS[f.kind](f.name) for f in typed_fields}
    )


def silver_value_expr(field: Field) -> str:
    """Return the SQL expression for a field's silver value over the output of ``with_typed_values``."""
    if field.kind is FieldKind.IDENTIFIER:
        return field.name
    return (
        clean_text(field.name)
        if field.kind is FieldKind.TEXT
        else f"_typed_{field.name}"
    )


def passes_rules(entity: Entity) -> str:
    """Return a predicate matching the rows from ``with_typed_values`` that pass every rule."""
    return f"NOT ({' OR '.join(rule.broken for rule in get_validation_rules(entity))})"


def to_silver_columns(
    typed: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns from typed rows, followed by the converted and derived columns."""
    converted = typed.selectExpr(
        *keep, *(f"{silver_value_expr(f)} AS {f.name}" for f in entity.kept_fields)
    )
    derived_exprs = [
        f"CAST({d.expression} AS {d.sql_type}) AS {d.name}" for d in entity.derived
    ]
    return add_codegen_barrier(
        converted.selectExpr("*", *derived_exprs) if derived_exprs else converted
    )


def filter_valid_rows(
    raw: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Return rows that pass every rule, with the ``keep`` columns or expressions before the silver columns."""
    return to_silver_columns(
        with_typed_values(raw, entity).filter(passes_rules(entity)), entity, keep
    )

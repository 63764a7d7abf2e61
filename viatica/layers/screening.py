"""Split raw rows into valid rows for silver and rejected rows with a rejection reason.

Orphan and duplicate keys are detected first, using only the key columns. That list is broadcast if
it is small; otherwise only the rows that may match it are shuffled. Full rows are parsed and
written once, without sorting, and only the few that share a key are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from viatica.functions.parsing import PARSERS
from viatica.layers.rules import (
    DROPPED,
    KEY_CONFLICT,
    MISSING_REQUIRED,
    ORPHAN,
    DUPLICATE,
    ValidationRule,
    get_validation_rules,
    to_silver_columns,
    with_typed_values,
)
from viatica.model import TRIP_ID, Entity
from viatica.operators.frames import with_columns_computed_once, summarize
from viatica.operators.skew import ROW_ID_EXPR, salted_join, sparse_join
from viatica.session import CONCURRENT_WRITER_CONFIG, session_defaults
from viatica.sources.scratch import materialize

ERROR_COLUMNS = ("reason", "column_name", "raw_value")
# Partition directory holding the clean rows, relative to the folder passed to ``validate_table``.
CLEAN_PARTITION = "_doubtful=false"


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a raw table. Every raw row is in exactly one of the three DataFrames.

    ``clean`` holds rows that passed every check, and ``settled`` holds one row per set of exact duplicates.
    Both are converted to silver types. ``refused`` holds the unmodified rejected rows plus ``ERROR_COLUMNS``.
    """

    clean: DataFrame
    settled: DataFrame
    refused: DataFrame

    @property
    def loaded(self) -> DataFrame:
        return self.clean.unionByName(self.settled)


def validate_table(
    raw: DataFrame,
    entity: Entity,
    trips: DataFrame | None = None,
    scope: Sequence[str] = (),
    folder: str | None = None,
) -> ValidationResult:
    """Validate all rows of a raw table. Child tables require the silver ``trips`` to detect orphans.

    If ``scope`` columns are given, such as the archive id, uniqueness and orphan checks apply within
    each group, and those columns are prepended to the loaded rows. Rows are materialized as an
    intermediate result, or written to a new ``folder``, if given, so that a table can reuse the files.
    """
    columns = [
        *scope,
        *([entity.generated_key] if entity.is_child else []),
        *entity.value_columns,
    ]
    validated = _with_validation_flags(raw, entity, trips, scope).selectExpr(
        *(
            f"_row AS {name}" if name == entity.generated_key else name
            for name in columns
        ),
        "if(_doubtful, struct(_row, reason, column_name, _raw), NULL) AS _doubt",
        "_doubtful",
    )
    with session_defaults(raw.sparkSession, CONCURRENT_WRITER_CONFIG):
        if folder is None:
            validated = materialize(validated, "_doubtful")
        else:
            validated.write.partitionBy("_doubtful").parquet(folder)
            validated = raw.sparkSession.read.schema(validated.schema).parquet(folder)
    flagged = _resolve_duplicate_keys(
        validated.filter("_doubtful").selectExpr(*columns, "_doubt.*"), entity, scope
    )
    return ValidationResult(
        validated.filter("NOT _doubtful").selectExpr(*columns),
        flagged.filter("reason IS NULL" if entity.unique_key else "false").selectExpr(
            *columns
        ),
        _select_rejected(flagged, entity),
    )


def get_rejected_rows(
    raw: DataFrame, entity: Entity, trips: DataFrame | None = None
) -> DataFrame:
    """Return only the rows that ``validate_table`` rejects, without materializing the clean rows."""
    flagged = _with_validation_flags(raw, entity, trips, scope=()).filter("_doubtful")
    return _select_rejected(
        (
            _resolve_duplicate_keys(materialize(flagged), entity, scope=())
            if entity.unique_key
            else flagged
        ),
        entity,
    )


def filter_strict_violations(rejected: DataFrame) -> DataFrame:
    """Return the rejected rows that fail a strict load: all except those dropped as out of scope."""
    return rejected.filter(~col("reason").isin(*DROPPED))


def filter_invalid_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that fail row-level validation, with ``ERROR_COLUMNS`` appended."""
    validated = _with_first_violation(raw, entity, get_validation_rules(entity))
    return _select_rejected(validated.withColumn("_raw", struct(*raw.columns)), entity)


def _with_validation_flags(
    raw: DataFrame, entity: Entity, trips: DataFrame | None, scope: Sequence[str]
) -> DataFrame:
    """Convert rows and add their first violation.

    Rows with a violation or a duplicate key are flagged ``_doubtful`` and keep their original values in ``_raw``.
    """
    rules = get_validation_rules(entity)
    if entity.is_child:
        orphan_rule_index = sum(rule.reason == MISSING_REQUIRED for rule in rules)
        rules.insert(orphan_rule_index, ValidationRule(ORPHAN, None, "_orphan"))
    # Row ids come from the scan position, so they are stable across task retries.
    numbered = raw.selectExpr("*", f"{ROW_ID_EXPR} AS _row")
    validated = _with_first_violation(
        _with_key_checks(numbered, entity, trips, scope), entity, rules
    )
    is_flagged = "(_rule IS NOT NULL OR _repeated)"
    validation_exprs = [
        "reason",
        "column_name",
        f"{is_flagged} AS _doubtful",
        f"if({is_flagged}, struct({', '.join(raw.columns)}), NULL) AS _raw",
    ]
    return to_silver_columns(
        validated, entity, keep=[*scope, "_row", *validation_exprs]
    )


def _with_key_checks(
    raw: DataFrame, entity: Entity, trips: DataFrame | None, scope: Sequence[str]
) -> DataFrame:
    """Add the flags ``_orphan`` (no matching trip) and ``_repeated`` (duplicate unique key)."""
    key_columns = entity.unique_key or (TRIP_ID,)
    key_exprs = [
        f.name if f.stays_text else f"{PARSERS[f.kind](f.name)} AS {f.name}"
        for f in entity.fields
        if f.name in key_columns
    ]
    join_keys = [*scope, TRIP_ID]
    key_struct = f"struct({', '.join([*scope, *key_exprs])}) AS _key"
    flagged_keys = materialize(
        _find_suspect_trip_ids(
            raw.selectExpr(*scope, *key_exprs), entity, trips, join_keys
        )
    )
    if len(key_columns) > 1:
        keyed_by_trip = raw.selectExpr(
            *scope, *key_columns, f"struct({', '.join(join_keys)}) AS _key"
        )
        candidates = sparse_join(keyed_by_trip, flagged_keys, ["_key"]).selectExpr(
            key_struct, "_orphan"
        )
        is_duplicate = " AND ".join(
            ["_rows > 1", *(f"_key.{name} IS NOT NULL" for name in key_columns)]
        )
        key_counts = summarize(candidates, ["_key", "_orphan"], _rows="count(*)")
        checked_keys = key_counts.selectExpr(
            "_key", "_orphan", f"{is_duplicate} AS _repeated"
        )
        flagged_keys = materialize(checked_keys.filter("_orphan OR _repeated"))
    keyed = raw.selectExpr("*", key_struct)
    return sparse_join(keyed, flagged_keys, ["_key"], "left", spread_by="_row").fillna(
        False, ["_orphan", "_repeated"]
    )


def _find_suspect_trip_ids(
    keys: DataFrame, entity: Entity, trips: DataFrame | None, join_keys: Sequence[str]
) -> DataFrame:
    """Return trip ids, as ``_key``, that are unmatched (``_orphan``) or may have duplicate keys (``_repeated``).

    Each trip is shuffled as one row, with its child sequence numbers encoded in a 64-bit mask. Numbers
    that are equal modulo 64 collide, so ``_repeated`` can be a false positive for those child rows.
    """
    if len(entity.unique_key) > 1:
        sequence_column = entity.unique_key[-1]
        may_have_duplicates = f"count({sequence_column}) > bit_count(nvl(bit_or(1L << ({sequence_column} & 63)), 0))"
    else:
        may_have_duplicates = f"count({TRIP_ID}) > 1" if entity.unique_key else "false"
    per_trip = summarize(keys, join_keys, _repeated=may_have_duplicates)
    if entity.is_child:
        per_trip = per_trip.join(
            trips.selectExpr(*join_keys, "true AS _has_trip"), join_keys, "left"
        )
    return per_trip.selectExpr(
        f"struct({', '.join(join_keys)}) AS _key",
        f"{'_has_trip IS NULL' if entity.is_child else 'false'} AS _orphan",
        "_repeated",
    ).filter("_orphan OR _repeated")


def _with_first_violation(
    raw: DataFrame, entity: Entity, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return typed rows with the index (``_rule``), ``reason`` and ``column_name`` of the first violated rule."""
    rule_cases = " ".join(
        f"WHEN {rule.broken} THEN {index}" for index, rule in enumerate(rules)
    )
    reasons = ", ".join(f"'{rule.reason}'" for rule in rules)
    column_names = ", ".join(
        f"'{rule.column}'" if rule.column else "NULL" for rule in rules
    )
    return with_columns_computed_once(
        with_typed_values(raw, entity), _rule=f"CASE {rule_cases} END"
    ).selectExpr(
        "*",
        f"get(array({reasons}), _rule) AS reason",
        f"get(array({column_names}), _rule) AS column_name",
    )


def _resolve_duplicate_keys(
    flagged: DataFrame, entity: Entity, scope: Sequence[str]
) -> DataFrame:
    """Set the rejection reason for otherwise valid rows that share a key.

    If their values differ, all are marked as key conflicts. Otherwise all but the first are marked as duplicates.
    """
    if not entity.unique_key:
        return flagged
    key_columns = [*scope, *entity.unique_key]
    value_struct = f"struct({', '.join(entity.value_columns)})"
    valid = flagged.filter("reason IS NULL")
    invalid = flagged.filter("reason IS NOT NULL")
    key_stats = summarize(
        valid,
        key_columns,
        _conflict=f"min({value_struct}) <> max({value_struct})",
        _first="min(_row)",
    )
    reason_expr = f"CASE WHEN _conflict THEN '{KEY_CONFLICT}' WHEN _row <> _first THEN '{DUPLICATE}' END"
    joined = salted_join(valid, key_stats, key_columns, "left", spread_by="_row")
    return (
        joined.withColumn("reason", expr(reason_expr))
        .selectExpr(*flagged.columns)
        .unionByName(invalid)
    )


def _select_rejected(validated: DataFrame, entity: Entity) -> DataFrame:
    raw_value_cases = " ".join(
        f"WHEN '{f.name}' THEN _raw.{f.name}" for f in entity.kept_fields
    )
    return validated.filter("reason IS NOT NULL").selectExpr(
        "_raw.*",
        "reason",
        "column_name",
        f"CASE column_name {raw_value_cases} END AS raw_value",
    )

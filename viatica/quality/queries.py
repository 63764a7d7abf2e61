"""Entry points for the data quality reports. Each runs on a directory of raw tables or on a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.layers.screening import get_rejected_rows
from viatica.layers.silver import open_silver
from viatica.model import ENTITIES, LEGS, PAYMENTS, TRIPS, FieldKind
from viatica.operators.frames import union_all
from viatica.quality.clashes import find_collated_key_collisions
from viatica.quality.constraints import (
    count_constraint_violations,
    find_duplicate_leg_numbers,
    find_duplicate_trip_ids,
)
from viatica.quality.losses import summarize_quarantined_payments
from viatica.quality.orphans import classify_orphans, find_recoverable_orphans
from viatica.quality.profiles import (
    profile_conversions,
    profile_text_lengths,
    profile_text_columns,
)
from viatica.quality.spellings import group_name_variants
from viatica.sources.inputs import REVISIONS


def parse_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct money string, flagging blank, malformed and overflowing values."""
    return _profile_all_conversions(spark, data_dir, FieldKind.MONEY)


def parse_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string, flagging blanks, malformed values and invalid calendar dates."""
    return _profile_all_conversions(spark, data_dir, FieldKind.DATE)


def parse_leg_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct leg number string, flagging blank, malformed and overflowing values."""
    return _profile_all_conversions(spark, data_dir, FieldKind.SEQUENCE).drop(
        "table_name", "column_name"
    )


def raw_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how trimming and converting blanks to nulls would affect each raw column."""
    silver = open_silver(spark, data_dir)
    return union_all(
        profile_text_columns(silver.raw(entity), entity) for entity in ENTITIES
    )


def dq_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw column against its declared maximum length."""
    silver = open_silver(spark, data_dir)
    return union_all(
        profile_text_lengths(silver.raw(entity), entity) for entity in ENTITIES
    )


def dq_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each silver constraint."""
    silver = open_silver(spark, data_dir)
    return union_all(
        count_constraint_violations(silver.raw(entity), entity, silver.trips)
        for entity in ENTITIES
    )


def dq_duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip ids that violate primary key uniqueness, with their conflicting columns."""
    return find_duplicate_trip_ids(open_silver(spark, data_dir).raw(TRIPS))


def dq_duplicate_leg_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (trip id, leg number) keys."""
    return find_duplicate_leg_numbers(open_silver(spark, data_dir).raw(LEGS))


def dq_collated_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip ids and leg keys that collide when case, accents and trailing spaces are ignored."""
    silver = open_silver(spark, data_dir)
    return find_collated_key_collisions(
        silver.raw(TRIPS),
        silver.raw(LEGS),
        REVISIONS.read(spark, data_dir),
        silver.trips,
    )


def dq_orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payments, tickets and legs excluded from silver for having no matching trip, with the cause."""
    silver = open_silver(spark, data_dir)
    return classify_orphans(silver.raw, silver.trips)


def refused_payments_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined payments by paying body and reason, including the amount excluded from reports."""
    silver = open_silver(spark, data_dir)
    return summarize_quarantined_payments(
        get_rejected_rows(silver.raw(PAYMENTS), PAYMENTS, silver.trips)
    )


def collated_trip_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned ids that match a trip when case, accents and trailing spaces are ignored."""
    silver = open_silver(spark, data_dir)
    return find_recoverable_orphans(silver.raw, silver.trips)


def collated_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spelling variant of the report grouping keys, with its case- and accent-insensitive group."""
    silver = open_silver(spark, data_dir)
    return group_name_variants(silver.trips, silver.payments, silver.legs)


def _profile_all_conversions(
    spark: SparkSession, data_dir: str, kind: FieldKind
) -> DataFrame:
    silver = open_silver(spark, data_dir)
    return union_all(
        profile_conversions(silver.raw(entity), entity, kind)
        for entity in ENTITIES
        if entity.columns_of(kind)
    )

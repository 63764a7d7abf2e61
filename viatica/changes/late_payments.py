"""Idempotently merge payments posted after the extract into silver, and refresh gold incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from viatica.concurrency import run_concurrently
from viatica.layers import gold
from viatica.layers.rules import filter_valid_rows
from viatica.layers.screening import get_rejected_rows
from viatica.model import PAYMENTS, TRIP_ID, TRIPS, Table
from viatica.operators.skew import salted_join
from viatica.sources.warehouse import Warehouse

POSTING_ID = "id_lancamento"
POSTED_AT = "lancado_em"
POSTING_LOG = Table("raw_lancamento")
REJECTED_POSTINGS = Table("refused_lancamento")

_PAYMENT_KEY = PAYMENTS.generated_key


def get_valid_postings(postings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return valid postings, cast to silver types, deduplicated and joined to their trips."""
    valid_df = filter_valid_rows(
        postings, PAYMENTS, keep=[POSTING_ID, POSTED_AT]
    ).distinct()
    return salted_join(
        valid_df, trips, [TRIP_ID], spread_by=POSTING_ID, source=postings
    )


def merge_postings(warehouse: Warehouse, postings: DataFrame) -> None:
    """Append new valid postings to silver payments, log all postings, and quarantine rejected ones.

    Late payments store their posting ID and timestamp in two extra columns, so the table itself
    tracks what has been merged. New surrogate keys are greater than all existing ones.
    """
    trips = warehouse.read(TRIPS.silver).select(TRIP_ID)
    existing_df = read_stored_payments(warehouse)
    merged_df = existing_df.filter(f"{POSTING_ID} IS NOT NULL")
    next_key = existing_df.selectExpr(f"nvl(max({_PAYMENT_KEY}), 0) + 1").scalar()
    new_df = (
        get_valid_postings(postings, trips)
        .join(merged_df, POSTING_ID, "left_anti")
        .withColumn(_PAYMENT_KEY, next_key + monotonically_increasing_id())
        .select(*existing_df.columns)
    )
    rejected_df = get_rejected_rows(postings, PAYMENTS, trips).distinct()
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.append(PAYMENTS.silver, new_df),
            lambda: warehouse.append_missing(
                REJECTED_POSTINGS, rejected_df, POSTING_ID
            ),
            lambda: warehouse.append_missing(
                POSTING_LOG, postings.distinct(), POSTING_ID
            ),
        ],
    )


def read_stored_payments(warehouse: Warehouse) -> DataFrame:
    """Read silver payments with posting ID and timestamp, both null for rows from the initial extract."""
    payments = warehouse.read(PAYMENTS.silver)
    if POSTING_ID in payments.columns:
        return payments
    return payments.selectExpr(
        "*",
        f"bigint(NULL) AS {POSTING_ID}",
        f"CAST(NULL AS timestamp_ntz) AS {POSTED_AT}",
    )


def read_late_payments(warehouse: Warehouse) -> DataFrame:
    """Read the silver payments that came from the postings feed."""
    value_cols = [f.name for f in PAYMENTS.kept_fields]
    return (
        read_stored_payments(warehouse)
        .filter(f"{POSTING_ID} IS NOT NULL")
        .select(POSTING_ID, POSTED_AT, *value_cols)
    )


def refresh_gold(warehouse: Warehouse) -> DataFrame:
    """Incrementally aggregate new silver payments into the gold table and return it.

    Gold stores a high-water mark (the highest payment key processed) and its source silver
    versions atomically with the totals. Only rows above the mark are read, and older files are
    skipped using their statistics. If silver has since been replaced, gold is fully recomputed.
    """
    silver_versions = (
        f"{warehouse.version(TRIPS.silver)}/{warehouse.version(PAYMENTS.silver)}"
    )
    payments = read_stored_payments(warehouse)
    gold_df = _read_gold_for_versions(warehouse, silver_versions)
    high_water_mark = (
        gold_df.selectExpr("max(last_key)").first()[0] if gold_df else None
    )
    trip_totals = gold.payments_per_trip(
        (
            payments
            if high_water_mark is None
            else payments.filter(f"{_PAYMENT_KEY} > {high_water_mark}")
        ),
        late_payments=f"count({POSTING_ID})",
        last_posted_at=f"max({POSTED_AT})",
        last_key=f"max({_PAYMENT_KEY})",
    )
    new_df = gold.join_agency_name(trip_totals, warehouse.read(TRIPS.silver))
    totals = gold.merge_agency_totals(
        new_df.unionByName(gold_df) if gold_df else new_df,
        ("last_posted_at", "last_key"),
    )
    return warehouse.replace(
        gold.PAYMENTS_BY_BODY, totals.withColumn("basis", lit(silver_versions))
    ).drop("last_key", "basis")


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into equal-width ranges of ``time_col`` so that it can be merged in batches."""
    min_ts, max_ts = df.selectExpr(f"min({time_col})", f"max({time_col})").first()
    if min_ts is None:
        return [df] * num_batches
    bounds = [
        f"TIMESTAMP_NTZ '{min_ts + (max_ts - min_ts) * i / num_batches}'"
        for i in range(1, num_batches)
    ]
    lower_filters = ["true", *(f"{time_col} >= {bound}" for bound in bounds)]
    upper_filters = [*(f"{time_col} < {bound}" for bound in bounds), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def _read_gold_for_versions(
    warehouse: Warehouse, silver_versions: str
) -> DataFrame | None:
    """Return the gold rows computed from ``silver_versions``, or None if gold does not track versions."""
    gold_df = warehouse.read_or_empty(
        gold.PAYMENTS_BY_BODY, gold.PAYMENTS_BY_BODY_SCHEMA
    )
    return (
        gold_df.filter(f"basis = '{silver_versions}'").drop("basis")
        if "basis" in gold_df.columns
        else None
    )

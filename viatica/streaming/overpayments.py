"""Detect overpaid trips in the late payments stream.

Each trip has an account that tracks its cost, the amount paid and the posting that first exceeded the cost.
The table is append-only: each micro-batch adds a new state row for every affected account. Posting
history is re-read only when a trip has just become overpaid, or when an out-of-order posting
precedes the one that triggered its alert.

Accounts and postings are sorted by a hash bucket of the trip ID, so Parquet statistics let
a micro-batch skip the files and pages of unaffected buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from viatica.changes.late_payments import POSTED_AT, POSTING_ID
from viatica.functions.amounts import money
from viatica.layers.gold import payments_per_trip
from viatica.layers.rules import filter_valid_rows
from viatica.model import PAYMENTS, TRIP_ID, Table
from viatica.operators.frames import get_latest_per_key, summarize
from viatica.operators.ordered import with_running_totals
from viatica.operators.skew import lookup_join
from viatica.sources.scratch import materialize
from viatica.sources.warehouse import Warehouse
from viatica.streaming.runner import start_stream

ACCOUNTS = Table("overpayment_accounts", order=("bucket", TRIP_ID))
TRACKED_POSTINGS = Table("overpayment_postings", order=("bucket", POSTING_ID))

NUM_BUCKETS = 1 << 14

_POSTING_STRUCT = f"struct({POSTED_AT}, {POSTING_ID})"
_POSTING_TYPE = f"struct<{POSTED_AT}: timestamp_ntz, {POSTING_ID}: bigint>"
_ACCOUNT_SCHEMA = (
    f"{TRIP_ID} string, valor_total decimal(12,2), paid_before decimal(20,2), paid_after decimal(20,2),"
    f" postings bigint, crossing {_POSTING_TYPE}"
)
_BUCKET_EXPR = f"pmod(hash({TRIP_ID}), {NUM_BUCKETS}) AS bucket"


def start_overpayment_alerts(
    warehouse: Warehouse,
    postings: DataFrame,
    trips: DataFrame,
    payments: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains one alert per trip whose postings push its total paid above its net cost.

    The alert identifies the first posting, by posting time, to exceed that threshold, so a late-arriving
    posting can change it. Opening balances are computed only on the first run.
    """
    if warehouse.version(ACCOUNTS) is None:
        opening_balances = trips.join(
            payments_per_trip(payments), TRIP_ID, "left"
        ).selectExpr(
            TRIP_ID,
            "valor_total",
            f"{money('total_pago')} AS paid_before",
            f"{money('total_pago')} AS paid_after",
            "0L AS postings",
            f"CAST(NULL AS {_POSTING_TYPE}) AS crossing",
            _BUCKET_EXPR,
        )
        warehouse.replace(
            ACCOUNTS, opening_balances.filter("paid_before <= valor_total")
        )
    amounts = filter_valid_rows(
        postings, PAYMENTS, keep=[POSTING_ID, POSTED_AT]
    ).selectExpr(TRIP_ID, POSTING_ID, POSTED_AT, f"{money('valor', 10)} AS amount")

    def write_batch(arrived: DataFrame, batch: str) -> None:
        arrived = materialize(arrived)
        tracked_postings = warehouse.append(
            TRACKED_POSTINGS, arrived.selectExpr("*", _BUCKET_EXPR), batch
        )
        if not warehouse.holds(ACCOUNTS, batch):
            updated_accounts = _update_accounts(
                warehouse.read(ACCOUNTS), tracked_postings, arrived
            )
            warehouse.append(
                ACCOUNTS, updated_accounts.selectExpr("*", _BUCKET_EXPR), batch
            )

    return start_stream(
        warehouse,
        "overpayment_alerts",
        amounts.dropDuplicates([POSTING_ID]),
        write_batch,
        every=every,
    )


def current_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the latest alert for each overpaid trip. Amounts are never negative, so alerts are never retracted."""
    overpaid = warehouse.read_or_empty(ACCOUNTS, _ACCOUNT_SCHEMA).filter(
        "crossing IS NOT NULL"
    )
    return get_latest_per_key(overpaid, TRIP_ID, ["postings"]).select(
        TRIP_ID,
        "valor_total",
        "paid_before",
        "paid_after",
        f"crossing.{POSTING_ID}",
        f"crossing.{POSTED_AT}",
    )


def in_buckets_of(stored: DataFrame, trips: DataFrame) -> DataFrame:
    """Filter ``stored`` to the hash buckets of ``trips``, using a predicate that is pushed down to the scan."""
    buckets = [
        str(bucket) for (bucket,) in trips.selectExpr(_BUCKET_EXPR).distinct().collect()
    ]
    return stored.filter(
        f"bucket IN ({', '.join(buckets)})" if buckets else "false"
    ).drop("bucket")


def _update_accounts(
    accounts: DataFrame, tracked_postings: DataFrame, arrived: DataFrame
) -> DataFrame:
    """Return the updated state of each account that has new postings in ``arrived``."""
    deltas = summarize(
        arrived,
        [TRIP_ID],
        added="sum(amount)",
        more="count(*)",
        earliest=f"min({_POSTING_STRUCT})",
    )
    account_states = in_buckets_of(accounts, arrived).join(deltas, TRIP_ID)
    updated_accounts = materialize(
        get_latest_per_key(account_states, TRIP_ID, ["postings"]).selectExpr(
            TRIP_ID,
            "valor_total",
            "paid_before",
            f"{money('paid_after + added')} AS paid_after",
            "postings + more AS postings",
            "if(crossing < earliest, crossing, NULL) AS crossing",
        )
    )
    to_recompute = updated_accounts.filter(
        "paid_after > valor_total AND crossing IS NULL"
    )
    thresholds = to_recompute.selectExpr(TRIP_ID, "valor_total - paid_before AS leeway")
    history = lookup_join(
        in_buckets_of(tracked_postings, to_recompute),
        thresholds,
        [TRIP_ID],
        spread_by=POSTING_ID,
    )
    alert_postings = (
        with_running_totals(history, [TRIP_ID], [POSTED_AT, POSTING_ID], "amount")
        .filter("running > leeway AND running - amount <= leeway")
        .selectExpr(TRIP_ID, f"{_POSTING_STRUCT} AS found")
    )
    joined_df = updated_accounts.join(alert_postings, TRIP_ID, "left")
    return joined_df.withColumn("crossing", coalesce("crossing", "found")).drop("found")

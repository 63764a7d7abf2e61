"""Detect payments for withdrawn trips with a stream-stream join of revisions and postings."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from viatica.changes.late_payments import POSTED_AT, POSTING_ID
from viatica.changes.revisions import REVISION_ID
from viatica.functions.parsing import parse_money
from viatica.functions.text import is_blank
from viatica.model import TRIP_ID, Table
from viatica.operators.frames import empty_frame, summarize
from viatica.operators.skew import SALTS_PER_PARTITION
from viatica.session import get_shuffle_partitions
from viatica.sources.warehouse import Warehouse
from viatica.streaming.runner import start_stream

SKEWED_TRIPS = Table("withdrawal_watch_busy_trips")
PAID_AFTER_WITHDRAWAL = Table("payments_after_withdrawal")
_PAID_AFTER_WITHDRAWAL_SCHEMA = (
    "id_revisao bigint, id_lancamento bigint, id_viagem string,"
    " publicado_em timestamp_ntz, lancado_em timestamp_ntz, valor decimal(10,2)"
)


def start_withdrawal_monitor(
    warehouse: Warehouse,
    revisions: DataFrame,
    postings: DataFrame,
    window_hours: int = 168,
    every: str | None = None,
    *,
    typical: DataFrame | None = None,
    lanes: int | None = None,
) -> StreamingQuery:
    """Start a stream that stores each pair of a withdrawal and a posting up to ``window_hours`` later.

    The join key is the trip ID, the week index and a salt. Each withdrawal is replicated to
    every week it can match, so it is compared only with postings close to its event time.

    Only skewed trips have more than one salt. ``lanes`` is the total number of salt buckets and
    defaults to a few per shuffle partition. Each skewed trip gets buckets in proportion to its
    share of ``typical``, a representative set of payments such as the history to date. Salts are
    part of the streaming state, so they are fixed when the query first starts.
    """
    if warehouse.version(SKEWED_TRIPS) is None:
        spark = warehouse.spark
        typical = (
            empty_frame(spark, f"{TRIP_ID} string") if typical is None else typical
        )
        warehouse.replace(
            SKEWED_TRIPS,
            _find_skewed_trips(
                typical, lanes or SALTS_PER_PARTITION * get_shuffle_partitions(spark)
            ),
        )
    # Small enough to broadcast: there are fewer skewed trips than salt buckets.
    skewed_trips = broadcast(warehouse.read(SKEWED_TRIPS))
    weeks_ahead = math.ceil(window_hours / (7 * 24))
    has_trip_id = f"NOT {is_blank(TRIP_ID)}"
    withdrawals = (
        revisions.filter(f"operacao = 'D' AND {has_trip_id}")
        .select(REVISION_ID, TRIP_ID, "publicado_em")
        .dropDuplicates([REVISION_ID])
        .selectExpr(
            "*",
            f"explode(sequence({_week_index_expr('publicado_em')}, {_week_index_expr('publicado_em')} + {weeks_ahead})) AS week",
        )
        .join(skewed_trips, TRIP_ID, "left")
        .selectExpr("*", "explode(sequence(0, nvl(salts, 1) - 1)) AS salt")
    )
    payments = (
        postings.filter(has_trip_id)
        .selectExpr(POSTING_ID, TRIP_ID, POSTED_AT, f"{parse_money('valor')} AS valor")
        .dropDuplicates([POSTING_ID])
        .join(skewed_trips, TRIP_ID, "left")
        .selectExpr(
            "*",
            f"{_week_index_expr(POSTED_AT)} AS week",
            f"pmod(hash({POSTING_ID}), nvl(salts, 1)) AS salt",
        )
    )
    matches = (
        withdrawals.join(payments, [TRIP_ID, "week", "salt"])
        .filter(
            f"{POSTED_AT} BETWEEN publicado_em AND publicado_em + INTERVAL {window_hours} HOURS"
        )
        .select(REVISION_ID, POSTING_ID, TRIP_ID, "publicado_em", POSTED_AT, "valor")
    )
    write_batch = partial(warehouse.append, PAID_AFTER_WITHDRAWAL)
    return start_stream(
        warehouse, "withdrawal_watch", matches, write_batch, every=every
    )


def payments_after_withdrawal(warehouse: Warehouse) -> DataFrame:
    """Return the withdrawal-posting pairs matched so far."""
    return warehouse.read_or_empty(PAID_AFTER_WITHDRAWAL, _PAID_AFTER_WITHDRAWAL_SCHEMA)


def _find_skewed_trips(payments: DataFrame, lanes: int) -> DataFrame:
    """Return trips whose share of payments needs multiple salt buckets, with the bucket count in ``salts``."""
    salt_count_expr = f"int(ceil(count(*) * {lanes} / {max(payments.count(), lanes)}))"
    return summarize(payments, [TRIP_ID], salts=salt_count_expr).filter("salts > 1")


def _week_index_expr(timestamp_column: str) -> str:
    return f"floor(unix_date(date({timestamp_column})) / 7)"

"""Track the current state of each revised trip from a stream with duplicate and out-of-order events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viatica.changes.revisions import (
    PUBLICATION_ORDER,
    REVISION_ID,
    get_valid_revisions,
)
from viatica.model import TRIP_ID, Table
from viatica.operators.frames import get_latest_per_key, summarize
from viatica.sources.warehouse import Warehouse
from viatica.streaming.runner import start_stream

TRIP_STATES = Table("silver_viagem_estado")
_TRIP_STATES_SCHEMA = (
    "id_viagem string, revisions bigint, id_revisao bigint, publicado_em timestamp_ntz,"
    " withdrawn boolean, valor_total decimal(12,2), duracao_dias int"
)


def start_trip_states(
    warehouse: Warehouse, revisions: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stateful aggregation that counts each trip's valid revisions and tracks the latest.

    Each micro-batch appends state only for the trips it updated, so its cost does not grow with
    the total number of trips. Read the table with ``trip_states``.
    """
    state_columns = [
        REVISION_ID,
        "publicado_em",
        "withdrawn",
        "valor_total",
        "duracao_dias",
    ]
    updates = summarize(
        get_valid_revisions(revisions)
        .select(TRIP_ID, *state_columns)
        .dropDuplicates([REVISION_ID]),
        [TRIP_ID],
        revisions="count(*)",
        latest=f"max_by(struct({', '.join(state_columns)}), struct({', '.join(PUBLICATION_ORDER)}))",
    ).select(TRIP_ID, "revisions", "latest.*")
    write_batch = partial(warehouse.append, TRIP_STATES)
    return start_stream(
        warehouse,
        "trip_states",
        updates,
        write_batch,
        output_mode="update",
        every=trigger_interval,
    )


def trip_states(warehouse: Warehouse) -> DataFrame:
    """Return each trip's latest stored state, which is the row with the highest revision count."""
    return get_latest_per_key(
        warehouse.read_or_empty(TRIP_STATES, _TRIP_STATES_SCHEMA),
        TRIP_ID,
        ["revisions"],
    )

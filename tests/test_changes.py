"""Test that CDC jobs produce the same tables regardless of batching, ordering, replays or interruptions."""

from __future__ import annotations

import pytest

from tests.support import (
    Crash,
    assert_matches_reference,
    assert_rows_equal,
    create_input_df,
    payment,
    posting,
    revision,
    trip,
    track_shuffled_rows,
    write_inputs,
)
from viatica.changes.late_payments import (
    REJECTED_POSTINGS,
    read_late_payments,
    merge_postings,
    refresh_gold,
)
from viatica.changes.refresh import _revalidate_children, merge_feeds
from viatica.changes.revisions import (
    REJECTED_REVISIONS,
    delete_withdrawn,
    record_revisions,
    upsert_trips,
)
from viatica.layers.silver import open_silver
from viatica.model import LEGS, PAYMENTS, TRIPS
from viatica.operators import skew
from viatica.plans.transformation import load_table, rebuild_silver, store_silver
from viatica.quality.integrity import verify_no_orphans, verify_silver
from viatica.sources.inputs import POSTINGS, RAW_INPUTS, REVISIONS


@pytest.fixture
def two_trips(spark, warehouse, tmp_path):
    """Return a warehouse with trip 1 (agency A) and trip 2 (agency B), each with one payment of 10."""
    input_dir = write_inputs(
        tmp_path / "inputs",
        raw_viagem=[
            trip("1", nome_orgao_superior="A"),
            trip("2", nome_orgao_superior="B"),
        ],
        raw_pagamento=[payment("1", "10"), payment("2", "10")],
    )
    store_silver(warehouse, open_silver(spark, input_dir))
    return warehouse


def test_rejected_postings_are_recorded_once_with_reason(spark, two_trips):
    postings_df = create_input_df(
        spark,
        POSTINGS,
        *[posting(1, 1, "1", "-5"), posting(2, 1, "9"), posting(3, 1, "2")] * 2,
    )
    for _ in range(2):
        merge_postings(two_trips, postings_df)
    assert_rows_equal(
        two_trips.read(REJECTED_POSTINGS).select("id_lancamento", "reason"),
        [(1, "negative"), (2, "orphan")],
    )
    assert_rows_equal(read_late_payments(two_trips).select("id_lancamento"), [(3,)])


def test_gold_is_rebuilt_when_revision_changes_trip_agency(spark, two_trips):
    refresh_gold(two_trips)
    revisions_df = create_input_df(
        spark, REVISIONS, revision(1, 1, "2", nome_orgao_superior="a")
    )
    upsert_trips(two_trips, record_revisions(two_trips, revisions_df))
    assert_rows_equal(refresh_gold(two_trips), [("A", 2, 20, 0, None)])


def test_upsert_handles_out_of_order_and_replayed_revisions(
    spark, warehouse, awkward_dir, crash_at
):
    store_silver(warehouse, open_silver(spark, awkward_dir), [])
    revisions_df = REVISIONS.read(spark, awkward_dir)

    def apply_revisions(day_filter: str):
        return upsert_trips(
            warehouse,
            record_revisions(
                warehouse, revisions_df.filter(f"day(publicado_em) {day_filter}")
            ),
        )

    apply_revisions("> 15")
    crash_at(TRIPS.silver.name)
    with pytest.raises(Crash):
        apply_revisions("BETWEEN 5 AND 20")
    assert_matches_reference(
        apply_revisions("< 10"), "trip_revisions_upsert", awkward_dir
    )


def test_stale_or_invalid_revision_does_not_restore_deleted_trip(spark, two_trips):
    for event in (
        revision(5, 10, "1", "D"),
        revision(6, 9, "1"),
        revision(7, 11, "1", data_fim="soon"),
    ):
        trips_df = upsert_trips(
            two_trips,
            record_revisions(two_trips, create_input_df(spark, REVISIONS, event)),
        )
        assert_rows_equal(trips_df.select("id_viagem"), [("2",)])
    assert_rows_equal(
        two_trips.read(REJECTED_REVISIONS).select("id_revisao", "reason"),
        [(7, "bad_value")],
    )


def test_interrupted_delete_leaves_no_orphans_and_can_be_retried(
    spark, two_trips, crash_at
):
    expected_payments = (
        two_trips.read(PAYMENTS.silver).filter("id_viagem = '2'").collect()
    )
    events = (
        revision(1, 1, "1", "D"),
        revision(2, 1, "2", "D"),
        revision(3, 2, "2"),
        revision(4, 1, "9", "D"),
    )
    latest_revisions_df = record_revisions(
        two_trips, create_input_df(spark, REVISIONS, *events)
    )

    crash_at(TRIPS.silver.name)
    with pytest.raises(Crash):
        delete_withdrawn(two_trips, latest_revisions_df)
    verify_no_orphans(two_trips)

    delete_withdrawn(two_trips, latest_revisions_df)
    assert_rows_equal(two_trips.read(TRIPS.silver).select("id_viagem"), [("2",)])
    assert_rows_equal(two_trips.read(PAYMENTS.silver), expected_payments)


def test_child_rows_are_revalidated_on_trip_insert_delete_and_reinsert(
    spark, warehouse, tmp_path, crash_at
):
    child_tables = {
        "raw_pagamento": [payment(trip_id, "10") for trip_id in ("old", "new", "calm")]
    }
    child_tables["raw_trecho"] = [
        {"id_viagem": "new", "sequencia_trecho": leg_number}
        for leg_number in ("1", "1", "x")
    ]
    read_raw = open_silver(
        spark,
        write_inputs(
            tmp_path / "in", raw_viagem=[trip("old"), trip("calm")], **child_tables
        ),
    ).raw
    rebuild_silver(warehouse, read_raw)
    unchanged_payment_id = (
        warehouse.read(PAYMENTS.silver)
        .filter("id_viagem = 'calm'")
        .first()
        .id_pagamento
    )

    def merge_batch(revisions: list[dict], postings: list[dict]) -> dict[str, int]:
        feeds = create_input_df(spark, REVISIONS, *revisions), create_input_df(
            spark, POSTINGS, *postings
        )
        return {
            row.orgao: row.total_pago
            for row in merge_feeds(warehouse, *feeds, read_raw).collect()
        }

    assert merge_batch(
        [revision(1, 1, "old", "D")],
        [posting(1, 1, "old", "1"), posting(2, 1, "new", "2")],
    ) == {"Órgão": 10}
    batch = [revision(2, 2, "old"), revision(3, 2, "new", nome_orgao_superior="B")], [
        posting(3, 3, "new", "4")
    ]
    crash_at(PAYMENTS.refused.name)
    with pytest.raises(Crash):
        merge_batch(*batch)
    for _ in range(2):
        assert merge_batch(*batch) == {"Órgão": 21, "B": 16}

    verify_silver(warehouse)
    assert (
        warehouse.read(PAYMENTS.silver)
        .filter("id_viagem = 'calm'")
        .first()
        .id_pagamento
        == unchanged_payment_id
    )
    assert (
        warehouse.read(PAYMENTS.refused).isEmpty()
        and warehouse.read(REJECTED_POSTINGS).isEmpty()
    )
    assert_rows_equal(
        warehouse.read(LEGS.refused).select("reason"), [("repeat",), ("bad_value",)]
    )


def test_batch_too_large_to_broadcast_shuffles_only_affected_rows(
    spark, warehouse, monkeypatch
):
    trip_ids = [str(i) for i in range(300)]
    payments_df = create_input_df(
        spark, RAW_INPUTS[PAYMENTS], *map(payment, trip_ids)
    ).coalesce(1)
    trips_df = load_table(
        warehouse,
        create_input_df(spark, RAW_INPUTS[TRIPS], *map(trip, trip_ids)).coalesce(1),
        TRIPS,
    )
    load_table(warehouse, payments_df, PAYMENTS, trips_df)
    latest_revisions_df = record_revisions(
        warehouse,
        create_input_df(
            spark, REVISIONS, revision(1, 1, "0", "D"), revision(2, 1, "1")
        ),
    )

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    shuffled_row_counts = track_shuffled_rows(monkeypatch, "num_proposta")
    upsert_trips(warehouse, latest_revisions_df)
    _revalidate_children(warehouse, payments_df, PAYMENTS, latest_revisions_df)
    assert 0 < sum(shuffled_row_counts) < 10
    for entity in TRIPS, PAYMENTS:
        assert_rows_equal(
            warehouse.read(entity.silver).select("id_viagem"),
            [(trip_id,) for trip_id in trip_ids[1:]],
        )

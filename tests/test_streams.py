"""Test that streaming results match batch results when input arrives incrementally and a micro-batch fails midway."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.awkward import SKEWED_TRIP_ID
from tests.brute_force import unpack_archives
from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    append_input_file,
    read_input_rows,
    posting,
    count_scanned_rows,
    trip,
    write_inputs,
)
from viatica.layers.silver import open_silver
from viatica.model import ENTITIES, PAYMENTS, Table
from viatica.operators.frames import empty_frame
from viatica.plans.extraction import ARCHIVE_INTAKE
from viatica.sources.inputs import ARCHIVES, POSTINGS, REVISIONS, Input
from viatica.sources.scratch import materialize
from viatica.streaming import ingest, overpayments, trip_state, withdrawals
from viatica.streaming.queries import stream_archive_ingest

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def trips(spark, awkward_dir):
    return materialize(open_silver(spark, awkward_dir).trips)


@pytest.fixture
def run_in_deliveries(spark, awkward_dir, tmp_path, crash_at):
    """Return a runner that restarts a stream for each batch of edge-case rows, failing one write in the second batch."""

    def run(
        start_query: Callable[..., StreamingQuery],
        *sources: Input,
        failing_table: Table,
    ) -> None:
        def process_available() -> None:
            start_query(
                *(source.stream(spark, str(tmp_path)) for source in sources)
            ).awaitTermination()

        for batch_index in range(NUM_BATCHES):
            for source in sources:
                append_input_file(
                    tmp_path,
                    source,
                    read_input_rows(awkward_dir, source)[batch_index::NUM_BATCHES],
                )
            if batch_index == 1:
                crash_at(failing_table.name)
                with pytest.raises(StreamingQueryException, match="Crash"):
                    process_available()
            process_available()

    return run


def expected_loaded_rows(data_dir: str) -> list[tuple]:
    archives = {row["id_arquivo"]: row for row in read_input_rows(data_dir, ARCHIVES)}
    unpacked = unpack_archives(archives.values())
    rows = []
    for entity in ENTITIES:
        loaded, rejected = (
            Counter(row[0] for row in tables[entity])
            for tables in (unpacked.loaded, unpacked.set_aside)
        )
        for archive_id in unpacked.admitted:
            checksum = hashlib.sha256(archives[archive_id]["conteudo"]).hexdigest()
            rows.append(
                (checksum, entity.raw.name, loaded[archive_id], rejected[archive_id])
            )
    return rows


def test_archive_ingest_deduplicates_by_content(spark, data_dir):
    assert_rows_equal(
        stream_archive_ingest(spark, data_dir), expected_loaded_rows(data_dir)
    )


def test_archive_ingest_recovers_from_failure(
    warehouse, awkward_dir, run_in_deliveries
):
    run_in_deliveries(
        lambda df: ingest.start_archive_ingest(warehouse, df),
        ARCHIVES,
        failing_table=ARCHIVE_INTAKE,
    )
    assert_rows_equal(
        ingest.loaded_contents(warehouse), expected_loaded_rows(awkward_dir)
    )
    assert warehouse.read(ARCHIVE_INTAKE).count() == len(
        read_input_rows(awkward_dir, ARCHIVES)
    )


def test_trip_states_recover_from_failure(warehouse, awkward_dir, run_in_deliveries):
    run_in_deliveries(
        lambda df: trip_state.start_trip_states(warehouse, df),
        REVISIONS,
        failing_table=trip_state.TRIP_STATES,
    )
    assert_matches_reference(
        trip_state.trip_states(warehouse), "stream_latest_trip_revision", awkward_dir
    )


def test_withdrawal_monitor_recovers_from_failure_and_salts_skewed_trip(
    spark, warehouse, awkward_dir, run_in_deliveries
):
    sample_df = POSTINGS.read(spark, awkward_dir)
    run_in_deliveries(
        lambda *streams: withdrawals.start_withdrawal_monitor(
            warehouse, *streams, typical=sample_df, lanes=30
        ),
        REVISIONS,
        POSTINGS,
        failing_table=withdrawals.PAID_AFTER_WITHDRAWAL,
    )
    pairs_df = withdrawals.payments_after_withdrawal(warehouse)
    assert_matches_reference(pairs_df, "stream_payments_after_withdrawal", awkward_dir)
    ((trip_id, salt_count),) = warehouse.read(withdrawals.SKEWED_TRIPS).collect()
    assert trip_id == SKEWED_TRIP_ID and 8 <= salt_count <= 13


def test_running_stream_updates_alert_on_late_arriving_posting(
    spark, warehouse, tmp_path
):
    silver = open_silver(
        spark,
        write_inputs(tmp_path / "inputs", raw_viagem=[trip("1", valor_diarias="10")]),
    )
    append_input_file(
        tmp_path, POSTINGS, [posting(1, 10, "1", "6"), posting(2, 20, "1", "6")]
    )
    postings_stream = POSTINGS.stream(spark, str(tmp_path))
    query = overpayments.start_overpayment_alerts(
        warehouse, postings_stream, silver.trips, silver.payments, "0 seconds"
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(
            overpayments.current_alerts(warehouse).select(
                "id_lancamento", "paid_after"
            ),
            [(2, 12)],
        )
        append_input_file(tmp_path, POSTINGS, [posting(3, 1, "1", "5")])
        query.processAllAvailable()
        assert_rows_equal(
            overpayments.current_alerts(warehouse).select(
                "id_lancamento", "paid_after"
            ),
            [(1, 17)],
        )
    finally:
        query.stop()


def test_small_batch_reads_only_affected_buckets_and_writes_only_changed_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    trips_df = spark.range(400_000).selectExpr(
        "string(id) AS id_viagem", "CAST(10 AS decimal(12,2)) AS valor_total"
    )
    payments_df = empty_frame(spark, PAYMENTS.silver_schema)
    tables = (overpayments.ACCOUNTS, overpayments.TRACKED_POSTINGS)
    prune_buckets = overpayments.in_buckets_of
    reads = []

    def process_batch(*postings: dict) -> list[tuple]:
        append_input_file(tmp_path, POSTINGS, postings)
        postings_stream = POSTINGS.stream(spark, str(tmp_path))
        overpayments.start_overpayment_alerts(
            warehouse, postings_stream, trips_df, payments_df
        ).awaitTermination()
        return [
            (warehouse.version(table), warehouse.read(table).count())
            for table in tables
        ]

    baseline = process_batch(*(posting(i, 5, str(i), "6") for i in range(200_000)))
    monkeypatch.setattr(
        overpayments,
        "in_buckets_of",
        lambda *args: reads.append(prune_buckets(*args)) or reads[-1],
    )
    assert process_batch(posting(-1, 9, "77", "6")) == [
        (version, row_count + 1) for version, row_count in baseline
    ]
    assert_rows_equal(
        overpayments.current_alerts(warehouse).select("id_viagem", "id_lancamento"),
        [("77", -1)],
    )
    assert all(
        count_scanned_rows(df) < row_count / 5
        for df, (_, row_count) in zip(reads, baseline, strict=True)
    )

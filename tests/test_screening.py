"""Test that validation shuffles few rows regardless of the number of suspect keys. The test rows are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_rows_equal,
    create_input_df,
    count_shuffled_rows,
    trip,
    track_shuffled_rows,
)
from viatica.layers import screening
from viatica.layers.screening import get_rejected_rows, validate_table
from viatica.model import LEGS, TRIPS
from viatica.operators import skew
from viatica.session import session_defaults
from viatica.sources.inputs import RAW_INPUTS
from viatica.sources.scratch import materialize

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def leg(trip_id: str, sequence: object) -> dict:
    return {"id_viagem": trip_id, "sequencia_trecho": str(sequence)}


@pytest.fixture
def trips(spark):
    return spark.range(0, 40, 1, 1).selectExpr("string(id) AS id_viagem")


@pytest.fixture
def legs(spark):
    """Return 50 legs per trip, plus a duplicate, a sequence number 64 above another, two blank ones and an orphan."""
    rows = [leg(str(i // 50), i % 50) for i in range(2000)]
    rows += [
        leg("1", "01"),
        leg("2", 65),
        leg("3", ""),
        leg("3", ""),
        leg("unknown", 1),
    ]
    return materialize(create_input_df(spark, RAW_INPUTS[LEGS], *rows).coalesce(2))


def test_valid_rows_are_not_shuffled_when_suspect_keys_exceed_broadcast_threshold(
    legs, trips, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    shuffled_counts = track_shuffled_rows(monkeypatch, "destino_cidade")
    result = validate_table(legs, LEGS, trips)
    assert sum(shuffled_counts) == 3
    keys = [row.id_trecho for row in result.loaded.collect()]
    assert len(keys) == len(set(keys)) == 2003
    assert_rows_equal(
        result.refused.select("id_viagem", "reason"),
        [("1", "repeat"), ("unknown", "orphan")],
    )


def test_leg_sequence_numbers_are_shuffled_only_for_trips_with_possible_duplicates(
    legs, trips, monkeypatch
):
    shuffled_counts = []

    def spy_materialize(df):
        shuffled_counts.extend(
            count_shuffled_rows(df, column) for column in ("id_viagem", "_key")
        )
        return materialize(df)

    monkeypatch.setattr(screening, "materialize", spy_materialize)
    get_rejected_rows(legs, LEGS, trips)
    assert 0 < sum(shuffled_counts) < 200


def test_valid_and_suspect_rows_use_concurrent_writers_by_default(
    spark, monkeypatch, tmp_path
):
    original_parquet = DataFrameWriter.parquet
    max_writers_by_path = {}

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        max_writers_by_path[path] = int(spark.conf.get(MAX_WRITERS_KEY))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    validate_table(
        create_input_df(spark, RAW_INPUTS[TRIPS], trip("1")),
        TRIPS,
        folder=str(tmp_path / "screened"),
    )
    # Spark falls back to a sort-based write as soon as it reaches the concurrent writer limit.
    assert max_writers_by_path[str(tmp_path / "screened")] > 2
    assert spark.conf.get(MAX_WRITERS_KEY, None) is None


def test_session_defaults_apply_until_last_context_exits_and_respect_explicit_config(
    spark, configure
):
    first_context = session_defaults(spark, {MAX_WRITERS_KEY: "4"})
    first_context.__enter__()
    with session_defaults(spark, {MAX_WRITERS_KEY: "4"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_WRITERS_KEY) == "4"
    assert spark.conf.get(MAX_WRITERS_KEY, None) is None

    configure({MAX_WRITERS_KEY: "0"})
    with session_defaults(spark, {MAX_WRITERS_KEY: "4"}):
        assert spark.conf.get(MAX_WRITERS_KEY) == "0"
    assert spark.conf.get(MAX_WRITERS_KEY, None) == "0"

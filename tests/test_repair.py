"""Test that corrected records replace their originals exactly once, even after failures and retries.

The test rows are synthetic and intentionally invalid.
"""

from __future__ import annotations

import pytest

from tests.support import (
    Crash,
    assert_rows_equal,
    to_csv_text,
    create_input_df,
    trip,
    track_shuffled_rows,
)
from viatica.model import TRIPS
from viatica.operators import skew
from viatica.plans.repair import (
    ANNOTATION_COLUMNS,
    applied_repairs_table,
    apply_repairs,
    export_rejected,
)
from viatica.plans.transformation import load_table
from viatica.sources.csv_extract import read_extract
from viatica.sources.inputs import RAW_INPUTS


@pytest.fixture
def exported(spark, warehouse, tmp_path):
    """Load raw trips tagged as archive 7 and return the exported rejected records."""
    rows = [
        trip("fine"),
        *[trip("thrice", data_fim="x", motivo='€; "a"\nb')] * 3,
        trip("long", situacao="s" * 51),
    ]
    rows += [trip("clash", valor_diarias="1"), trip("clash", valor_diarias="2")]
    raw_df = warehouse.replace(
        TRIPS.raw,
        create_input_df(spark, RAW_INPUTS[TRIPS], *rows).selectExpr(
            "7L AS id_arquivo", "*"
        ),
    )
    load_table(warehouse, raw_df, TRIPS)
    rejected_df = read_extract(
        spark,
        TRIPS,
        export_rejected(warehouse, TRIPS, str(tmp_path)),
        ANNOTATION_COLUMNS,
    )
    return [record.asDict() for record in rejected_df.orderBy("id_viagem").collect()]


@pytest.fixture
def deliver(warehouse, tmp_path):
    def write_and_apply_repairs(records: list[dict]) -> tuple:
        (tmp_path / "back.csv").write_text(
            to_csv_text([["header"], *(record.values() for record in records)]),
            "latin-1",
        )
        return apply_repairs(warehouse, TRIPS, str(tmp_path / "back.csv")).first()

    return write_and_apply_repairs


def test_repair_releases_quarantined_rows_unless_too_long(
    warehouse, exported, deliver, crash_at
):
    corrected = [record | {"data_fim": "", "valor_diarias": "5"} for record in exported]
    crash_at(TRIPS.raw.name)
    with pytest.raises(Crash):
        deliver(corrected)
    assert deliver(corrected) == (6, 1, 5)

    raw_df = warehouse.read(TRIPS.raw)
    assert_rows_equal(raw_df.groupBy("id_arquivo").count(), [(7, 7)])
    loaded_df = load_table(warehouse, raw_df, TRIPS).select(
        "id_viagem", "valor_total", "motivo"
    )
    assert_rows_equal(
        loaded_df, [("fine", 0, None), ("thrice", 5, '?; "a"\nb'), ("clash", 5, None)]
    )
    assert_rows_equal(
        warehouse.read(TRIPS.refused).groupBy("reason").count(),
        [("repeat", 3), ("too_long", 1)],
    )
    assert_rows_equal(
        warehouse.read(TRIPS.overlong).select("id_viagem", "column_name"),
        [("long", "situacao")],
    )


def test_repair_is_idempotent_and_replaces_one_duplicate_per_record(
    warehouse, exported, deliver, crash_at
):
    first, second, _ = (record | {"data_fim": "1/1/2025"} for record in exported[-3:])
    crash_at(applied_repairs_table(TRIPS).name)
    with pytest.raises(Crash):
        deliver([first])
    warehouse.compact(TRIPS.raw)
    assert deliver([first]) == (1, 0, 0)
    assert deliver([first, second, second, second | {"reference": "unknown"}]) == (
        4,
        0,
        1,
    )
    assert_rows_equal(
        warehouse.read(TRIPS.raw).groupBy("data_fim").count(),
        [(None, 4), ("x", 1), ("1/1/2025", 2)],
    )


def test_repair_batch_too_large_to_broadcast_shuffles_only_matching_rows(
    spark, warehouse, exported, deliver, monkeypatch
):
    unrelated_df = create_input_df(
        spark, RAW_INPUTS[TRIPS], *(trip(str(i)) for i in range(300))
    )
    warehouse.append(
        TRIPS.raw, unrelated_df.selectExpr("8L AS id_arquivo", "*").coalesce(1)
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    shuffled_counts = track_shuffled_rows(monkeypatch, "motivo")
    assert deliver([exported[-1] | {"data_fim": "1/1/2025"}]) == (1, 0, 1)
    assert sum(shuffled_counts) == 3
    assert_rows_equal(
        warehouse.read(TRIPS.raw).groupBy("data_fim").count(),
        [(None, 304), ("x", 2), ("1/1/2025", 1)],
    )

"""Test the output and restart behavior of setup, transformation, strict load, analysis and the full pipeline."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.brute_force import unpack_archives
from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    get_reference_rows,
    create_input_df,
    read_input_rows,
    payment,
    trip,
    write_inputs,
)
from viatica.catalog import QUERIES
from viatica.layers import gold
from viatica.layers.silver import StoredSilver, open_silver
from viatica.model import ENTITIES, LEGS, PAYMENTS, TICKETS, TRIPS, Table
from viatica.plans import queries
from viatica.plans.analysis import get_latest_reports_dir
from viatica.plans.extraction import load_archives
from viatica.plans.gate import STAGES, run_with_quality_gate
from viatica.plans.setup import create_tables
from viatica.plans.strict import run_strict_load, strict_table
from viatica.plans.transformation import load_table, store_silver
from viatica.quality.integrity import IntegrityError, verify_silver
from viatica.reports.queries import legs_by_mode
from viatica.sources.inputs import ARCHIVES, RAW_INPUTS

DEFINITIONS = {
    TRIPS: "silver_trips",
    PAYMENTS: "silver_payments",
    TICKETS: "silver_tickets",
    LEGS: "silver_legs",
}


def test_setup_returns_schemas_of_all_eight_tables(spark, small_dir):
    columns = queries.create_layer_tables(spark, small_dir).collect()
    assert Counter(column.table_name for column in columns) == {
        **{"raw_viagem": 22, "raw_pagamento": 10, "raw_passagem": 19, "raw_trecho": 14},
        **{
            "silver_viagem": 18,
            "silver_pagamento": 7,
            "silver_passagem": 12,
            "silver_trecho": 11,
        },
    }
    assert [
        column[1:] for column in columns if column.table_name == "silver_pagamento"
    ] == [
        (1, "id_pagamento", "bigint", None, True),
        (2, "id_viagem", "string", 20, True),
        (3, "num_proposta", "string", 20, False),
        (4, "nome_orgao_pagador", "string", 255, False),
        (5, "nome_ug_pagadora", "string", 255, False),
        (6, "tipo_pagamento", "string", 50, True),
        (7, "valor", "decimal(10,2)", None, False),
    ]
    assert sum(column.required for column in columns) == 9


def test_setup_truncates_only_its_own_tables(spark, warehouse):
    warehouse.replace(TRIPS.raw, create_input_df(spark, RAW_INPUTS[TRIPS], trip("1")))
    warehouse.replace(Table("notes"), spark.range(2))
    create_tables(warehouse)
    assert_rows_equal(
        warehouse.sql(
            "SELECT (SELECT count(*) FROM raw_viagem), (SELECT count(*) FROM notes)"
        ),
        [(0, 2)],
    )


def test_load_cleans_trips_and_records_first_rejection_reason(spark, warehouse):
    dates = {"data_inicio": "3/1/2025", "data_fim": "01/01/2025"}
    raw_rows = [
        trip(
            " 1",
            **dates,
            valor_diarias="1.000,00",
            valor_outros_gastos=",5",
            valor_devolucao="2.000",
        ),
        trip("copy", valor_diarias="5", cargo="A"),
        trip("copy", valor_diarias="5,00", cargo=" A ", funcao="never checked" * 99),
        trip("clash", cargo="A"),
        trip("clash", cargo="a"),
        trip("rescued"),
        trip("rescued", valor_diarias="-1"),
        trip("worst", nome_orgao_superior=" ", data_fim="x"),
        trip("worse", viagem_urgente="TALVEZ", valor_passagens="1e3"),
    ]
    loaded_df = load_table(
        warehouse, create_input_df(spark, RAW_INPUTS[TRIPS], *raw_rows), TRIPS
    )
    assert "cpf_viajante" not in loaded_df.columns
    assert_rows_equal(
        loaded_df.select("id_viagem", "data_inicio", "valor_total", "duracao_dias"),
        [
            (" 1", date(2025, 1, 3), Decimal("-999.50"), -2),
            ("copy", None, 5, None),
            ("rescued", None, 0, None),
        ],
    )
    assert_rows_equal(
        warehouse.read(TRIPS.refused).select(
            "id_viagem", "reason", "column_name", "raw_value"
        ),
        [
            ("copy", "repeat", None, None),
            *[("clash", "key_conflict", None, None)] * 2,
            ("rescued", "negative", "valor_diarias", "-1"),
            ("worst", "missing_required", "nome_orgao_superior", " "),
            ("worse", "bad_value", "valor_passagens", "1e3"),
        ],
    )


def test_rows_differing_only_in_null_position_conflict_in_silver_and_reports(
    spark, tmp_path
):
    conflicting_rows = [
        trip("1", data_inicio="09/01/1970"),
        trip("1", data_fim="09/01/1970"),
    ]
    input_dir = write_inputs(
        tmp_path, raw_viagem=conflicting_rows, raw_pagamento=[payment("1")]
    )
    assert open_silver(spark, input_dir).trips.isEmpty()
    for name in "silver_trips", "silver_payments", "top_bodies_by_cost":
        assert QUERIES[name](spark, input_dir).isEmpty(), name


def test_quality_gate_stops_on_violation_and_preserves_previous_reports(
    spark, warehouse, tmp_path
):
    output_dir = str(tmp_path / "reports")

    def run_pipeline(name: str, amount: str, fare: str) -> list[tuple]:
        tables = {
            "raw_viagem": [trip("1"), trip(" ")],
            "raw_pagamento": [payment("1", amount), payment("orphan")],
        }
        input_dir = write_inputs(
            tmp_path / name,
            **tables,
            raw_passagem=[{"id_viagem": "1", "valor_passagem": fare}] * 2,
        )
        outcomes = run_with_quality_gate(
            warehouse, output_dir, open_silver(spark, input_dir).raw
        ).collect()
        return [
            row[2:] for row in sorted(outcomes, key=lambda row: STAGES.index(row.stage))
        ]

    assert run_pipeline("clean", "5", "1") == [
        ("done", 0, row_count) for row_count in (1, 1, 2, 0, 1, 4)
    ]
    published_dir = get_latest_reports_dir(spark, output_dir)
    assert run_pipeline("dirty", "7", "-1") == [
        *[("done", 0, 1)] * 2,
        ("failed", 2, 0),
        *[("skipped", None, 0)] * 3,
    ]
    assert [warehouse.read(entity.silver).count() for entity in ENTITIES] == [
        1,
        1,
        0,
        0,
    ]
    assert_rows_equal(
        warehouse.read(TICKETS.refused).select("reason"), [("negative",)] * 2
    )
    assert warehouse.read(gold.PAYMENTS_BY_BODY).first().total_pago == 5
    assert get_latest_reports_dir(spark, output_dir) == published_dir


def test_verify_silver_reports_each_constraint_violation(spark, warehouse, tmp_path):
    legs = [
        {"id_viagem": "1", "sequencia_trecho": sequence}
        for sequence in ("1", None, None)
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        raw_viagem=[trip("1")],
        raw_pagamento=[payment("1")],
        raw_trecho=legs,
    )
    store_silver(warehouse, open_silver(spark, input_dir))
    verify_silver(warehouse)

    payments = warehouse.read(PAYMENTS.silver)
    legs = warehouse.read(LEGS.silver)
    warehouse.replace(
        PAYMENTS.silver,
        payments.withColumns({"id_viagem": lit("2"), "valor": -payments.valor}),
    )
    warehouse.append(LEGS.silver, legs)
    with pytest.raises(IntegrityError) as exc_info:
        verify_silver(warehouse)
    assert set(str(exc_info.value).split("; ")) == {
        "1 ids without a trip in silver_pagamento",
        "1 rows with a missing or negative value in silver_pagamento",
        "3 repeated values of (id_trecho) in silver_trecho",
        "1 repeated values of (id_viagem, sequencia_trecho) in silver_trecho",
    }


def expected_strict_outcomes(data_dir: str, scratch_dir) -> list[tuple]:
    """Compute each archive's outcomes independently from the reference SQL, skipping tables after the first failure."""
    archives = unpack_archives(read_input_rows(data_dir, ARCHIVES))
    outcomes = []
    for archive_id in archives.admitted:
        extract_dir = write_inputs(
            scratch_dir / str(archive_id), **archives.raw_tables(only=archive_id)
        )
        counts = {
            row["table_name"]: row
            for row in get_reference_rows("silver_rebuild", extract_dir)
        }
        failed = False
        for table in (entity.silver.name for entity in ENTITIES):
            num_violations = (
                counts[table]["rows_rejected"] + counts[table]["rows_repeated"]
            )
            if failed:
                outcomes.append((archive_id, table, "skipped", None, 0))
            elif failed := num_violations > 0:
                outcomes.append((archive_id, table, "failed", num_violations, 0))
            else:
                outcomes.append(
                    (archive_id, table, "loaded", 0, counts[table]["rows_loaded"])
                )
    return outcomes


def test_strict_load_writes_no_rows_for_failed_or_skipped_tables(
    spark, warehouse, awkward_dir
):
    load_archives(warehouse, ARCHIVES.read(spark, awkward_dir))
    outcomes = run_strict_load(warehouse).collect()
    assert {outcome.status for outcome in outcomes} == {"loaded", "failed", "skipped"}
    for entity in ENTITIES:
        loaded_ids = {
            o.id_arquivo
            for o in outcomes
            if (o.table_name, o.status) == (entity.silver.name, "loaded")
        }
        stored_ids = {
            row.id_arquivo for row in warehouse.read(strict_table(entity)).collect()
        }
        assert stored_ids and stored_ids <= loaded_ids


def test_reports_read_stored_silver_when_given_a_warehouse(
    spark, warehouse, awkward_dir
):
    store_silver(warehouse, open_silver(spark, awkward_dir), [LEGS])
    assert isinstance(open_silver(spark, warehouse.root.location), StoredSilver)
    assert_matches_reference(
        legs_by_mode(spark, warehouse.root.location), "legs_by_mode", awkward_dir
    )


def write_unpacked_inputs(data_dir: str, output_dir) -> str:
    return write_inputs(
        output_dir, **unpack_archives(read_input_rows(data_dir, ARCHIVES)).raw_tables()
    )

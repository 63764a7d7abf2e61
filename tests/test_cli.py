"""End-to-end CLI tests: individual pipeline phases, incremental feeds and queries."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from tests.support import (
    archive,
    assert_matches_reference,
    assert_rows_equal,
    to_csv_text,
    payment,
    posting,
    revision,
    trip,
    write_inputs,
    build_zip,
)
from viatica.catalog import QUERIES
from viatica.cli import STREAMS, main
from viatica.model import PAYMENTS, TRIPS, Entity
from viatica.session import SQL_DEFAULTS


def build_member_csv(entity: Entity, *rows: dict) -> str:
    return to_csv_text(
        [
            entity.raw_columns,
            *([row.get(name) for name in entity.raw_columns] for row in rows),
        ]
    )


@pytest.fixture
def inputs(tmp_path):
    zip_bytes = build_zip(
        viagem=build_member_csv(
            TRIPS, trip("1", valor_diarias="12"), trip("2", valor_diarias="30")
        ),
        pagamento=build_member_csv(PAYMENTS, payment("1", "10"), payment("2", "20")),
    )
    (tmp_path / "extract.zip").write_bytes(zip_bytes)
    return write_inputs(
        tmp_path / "inputs",
        arquivos_zip=[archive(1, zip_bytes)],
        raw_pagamento=[payment("1")],
        raw_passagem=[{"id_viagem": "1", "data_emissao": "1/1/2025"}],
        lancamentos_pagamento=[posting(1, 2, "1", "5"), posting(2, 2, "2", "1")],
        revisoes_viagem=[revision(1, 1, "2", "D")],
    )


@pytest.fixture
def viatica(spark, configure, tmp_path):
    """Run a CLI command against the test warehouse and return its saved result."""
    configure(SQL_DEFAULTS)
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--schema",
        f"cli_{uuid.uuid4().hex}",
    ]

    def run_command(*args: object):
        result_path = str(tmp_path / uuid.uuid4().hex)
        main(
            [
                *map(str, args),
                *([] if args[0] == "query" else warehouse_args),
                "--save",
                result_path,
            ]
        )
        return spark.read.parquet(result_path)

    return run_command


def test_runs_pipeline_phases_incremental_feeds_and_queries(viatica, inputs, tmp_path):
    total_paid_sql = "SELECT total_pago FROM vw_gold_pagamentos_por_orgao"
    assert viatica("setup").count() == 113
    viatica("extract", "--zips", tmp_path / "extract.zip")
    assert_rows_equal(
        viatica("vet-archives").select("status").distinct(), [("loaded",)]
    )
    assert_rows_equal(
        viatica("transform", "--strict").select("rows_loaded"), [(2,), (2,), (0,), (0,)]
    )
    summary_df = viatica("analyse", "--output", tmp_path / "reports")
    assert summary_df.filter("report = 'top_paying_bodies'").first().figure == 30

    assert viatica("merge-payments", "--data", inputs).first().total_pago == 36
    viatica("apply-revisions", "--data", inputs)
    assert_rows_equal(viatica("compact", "silver_pagamento"), [(2,)])
    assert_rows_equal(viatica("sql", total_paid_sql), [(15,)])
    assert (
        viatica("query", "reconcile_cost_by_body", "--data", tmp_path / "warehouse")
        .first()
        .difference
        == 3
    )


def test_all_streams_run_after_full_pipeline_run(viatica, inputs, tmp_path):
    viatica("run", "--data", inputs, "--output", tmp_path / "reports")
    for name in STREAMS:
        assert not viatica("stream", name, "--data", inputs).isEmpty(), name
    assert_rows_equal(viatica("sql", "SELECT count(*) FROM raw_viagem"), [(2,)])
    summary_df = viatica("refresh", "--data", inputs, "--output", tmp_path / "reports")
    assert summary_df.filter("report = 'top_paying_bodies'").first().figure == 15


def test_rejected_row_is_exported_repaired_and_loaded(viatica, tmp_path):
    (tmp_path / "trips.csv").write_text(
        build_member_csv(TRIPS, trip("1"), trip("2", data_fim="31/02/2025")), "latin-1"
    )
    viatica("setup")
    viatica("add-csv", "viagem", tmp_path / "trips.csv")
    for command in ["transform", "--strict"], [
        "gate",
        "--output",
        tmp_path / "reports",
    ]:
        with pytest.raises(SystemExit, match="viatica: .*rows"):
            viatica(*command)
    assert not (tmp_path / "reports").exists()

    export_dir = (
        viatica("export-refused", "viagem", "--output", tmp_path / "exports")
        .first()
        .folder
    )
    rejected_csv = max(
        (
            file.read_bytes()
            for file in Path(export_dir.removeprefix("file:")).glob("*.csv")
        ),
        key=len,
    )
    (tmp_path / "repaired.csv").write_bytes(rejected_csv.replace(b"31/02", b"28/02"))
    for replaced_count in 1, 0:
        assert_rows_equal(
            viatica("repair", "viagem", tmp_path / "repaired.csv"),
            [(1, 0, replaced_count)],
        )
    assert_rows_equal(
        viatica("transform").filter("rows_read > 0"), [("silver_viagem", 2, 0, 0, 0, 2)]
    )


def test_strict_run_fails_on_invalid_row_and_writes_no_report(viatica, tmp_path):
    (tmp_path / "a.zip").write_bytes(
        build_zip(viagem=build_member_csv(TRIPS, trip("1", valor_diarias="-1")))
    )
    with pytest.raises(SystemExit, match="1 rows breach the rules of silver_viagem"):
        viatica(
            "run",
            "--strict",
            "--zips",
            tmp_path / "a.zip",
            "--output",
            tmp_path / "reports",
        )
    assert not (tmp_path / "reports").exists()
    with pytest.raises(SystemExit, match="stopped a strict load"):
        viatica("vet-archives")


def test_query_by_name(viatica, small_dir):
    assert_matches_reference(
        viatica("query", "longest_trip", "--data", small_dir), "longest_trip", small_dir
    )


def test_result_is_printed_unless_saved(configure, small_dir, capsys):
    configure(SQL_DEFAULTS)
    main(["query", "top_bodies_by_cost", "--data", small_dir])
    assert capsys.readouterr().out.count("R$ ") == 5


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_out_of_order_phase_exits_with_clear_error(viatica):
    with pytest.raises(SystemExit, match="holds no table raw_viagem"):
        viatica("transform")

"""Tests for archive and CSV ingestion, compared against Python's zip and CSV readers.

The extracts built here are synthetic, and many are deliberately corrupted.
"""

from __future__ import annotations

import csv
import io
import random
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.brute_force import MEMBERS, unpack_archives
from tests.support import (
    Crash,
    archive,
    assert_rows_equal,
    to_csv_text,
    get_executed_plan,
    create_input_df,
    read_input_rows,
    build_zip,
)
from viatica.model import ARCHIVE_ID, ENTITIES, LEGS, PAYMENTS, TICKETS, TRIPS
from viatica.plans import queries
from viatica.plans.extraction import ARCHIVE_INTAKE, add_csv_files, load_archives
from viatica.session import SQL_DEFAULTS
from viatica.sources import unzip
from viatica.sources.archives import decompress_archives, read_zip_files
from viatica.sources.csv_extract import read_extract, write_extract
from viatica.sources.inputs import ARCHIVES, RAW_INPUTS

# Values that a misconfigured CSV reader or writer would alter.
CSV_EDGE_CASES = [
    "",
    " ",
    " a ",
    "007",
    "NA",
    "NULL",
    "#x",
    "a;b",
    '"',
    '""',
    ' "a" ',
    "\\",
    '\\"',
]
CSV_EDGE_CASES += ["a\nb", "\n", "\0", "çÿ\x85"]


@pytest.fixture
def expected(data_dir):
    return unpack_archives(read_input_rows(data_dir, ARCHIVES))


def test_intake_check(spark, data_dir, expected):
    assert_rows_equal(queries.archive_intake_check(spark, data_dir), expected.intake)


@pytest.mark.parametrize(
    ("query", "entity"),
    [
        (queries.raw_load_trips, TRIPS),
        (queries.raw_load_payments, PAYMENTS),
        (queries.raw_load_tickets, TICKETS),
        (queries.raw_load_legs, LEGS),
    ],
)
def test_raw_table_preserves_source_records(spark, data_dir, expected, query, entity):
    raw_df = query(spark, data_dir)
    assert raw_df.dtypes == [
        (ARCHIVE_ID, "bigint"),
        *((name, "string") for name in entity.raw_columns),
    ]
    assert_rows_equal(raw_df, expected.loaded[entity])


def test_quarantine_contains_rejected_records(spark, data_dir, expected):
    assert_rows_equal(
        queries.raw_load_quarantine(spark, data_dir),
        sum(expected.set_aside.values(), []),
    )


def expected_load_report(expected) -> list[tuple]:
    return [
        (
            e.raw.name,
            MEMBERS[e],
            len(expected.admitted),
            len(expected.loaded[e]),
            len(expected.set_aside[e]),
        )
        for e in ENTITIES
    ]


def test_load_report_has_expected_counts(spark, data_dir, expected):
    assert_rows_equal(
        queries.raw_load_archives(spark, data_dir), expected_load_report(expected)
    )


def test_rerun_completes_interrupted_load(spark, warehouse, awkward_dir, crash_at):
    archives_df = ARCHIVES.read(spark, awkward_dir)
    crash_at(LEGS.raw.name)
    with pytest.raises(Crash):
        load_archives(warehouse, archives_df)
    assert_rows_equal(
        load_archives(warehouse, archives_df),
        expected_load_report(unpack_archives(read_input_rows(awkward_dir, ARCHIVES))),
    )


def test_edge_case_archives_cover_all_failure_modes(awkward_dir):
    unpacked = unpack_archives(read_input_rows(awkward_dir, ARCHIVES))
    assert {row[1] for row in unpacked.intake} == {
        "ok",
        "resent",
        "unreadable",
        "missing_member",
        "corrupt_member",
    }
    reasons = {row[4] for rows in unpacked.set_aside.values() for row in rows}
    assert reasons == {"too_few_fields", "too_many_fields", "too_long"}


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_multi_block_member_preserves_values_and_record_numbers(
    spark, warehouse, quoting
):
    values = [*CSV_EDGE_CASES, "a\r\nb"] * 600
    records = [
        [value, str(index), *"abc", "x" * 250, *"def", value]
        for index, value in enumerate(values)
    ]
    member_csv = to_csv_text(
        [["header"], *records, [], ["short", "a;b"]], quoting=quoting
    )
    assert len(member_csv) > 2 * unzip.BLOCK_BYTES

    load_archives(
        warehouse,
        create_input_df(spark, ARCHIVES, archive(1, build_zip(pagamento=member_csv))),
        entities=[PAYMENTS],
    )
    assert_rows_equal(
        warehouse.read(PAYMENTS.raw), [(1, *record) for record in records]
    )
    (malformed_row,) = warehouse.read(PAYMENTS.malformed).collect()
    assert (malformed_row.record_no, malformed_row.field_count) == (len(records) + 1, 2)
    assert malformed_row.record.endswith(';"a;b"')


def test_malformed_records_are_quarantined_without_failing_load(spark, warehouse):
    valid_record = ";".join("abcdefghij")
    member_csv = "\n".join(
        [
            "header",
            ";" * 30_000,
            "x" * 3_000_000,
            valid_record,
            valid_record.replace("j", '"never closed'),
        ]
    )
    load_archives(
        warehouse,
        create_input_df(spark, ARCHIVES, archive(1, build_zip(pagamento=member_csv))),
        entities=[PAYMENTS],
    )
    assert_rows_equal(warehouse.read(PAYMENTS.raw), [(1, *"abcdefghij")])
    assert_rows_equal(
        warehouse.read(PAYMENTS.malformed).select("record_no", "field_count"),
        [(1, 30_001), (2, 1), (4, 10)],
    )


def test_oversized_quoted_field_does_not_split_record_or_shift_numbering(
    spark, warehouse
):
    valid_record = ";".join("abcdefghij")
    oversized_field = f'"{"x" * 990};""\n' + f'{"y" * 990};""\n' * 100_000 + '"'
    member_csv = "\n".join(
        [
            "header",
            valid_record,
            valid_record.replace("c", oversized_field),
            valid_record,
            "short",
        ]
    )
    assert len(oversized_field) > unzip.MAX_RECORD_BYTES
    load_archives(
        warehouse,
        create_input_df(spark, ARCHIVES, archive(1, build_zip(pagamento=member_csv))),
        entities=[PAYMENTS],
    )
    assert_rows_equal(warehouse.read(PAYMENTS.raw), [(1, *"abcdefghij")] * 2)
    assert_rows_equal(
        warehouse.read(PAYMENTS.malformed).select(
            "record_no", "field_count", "reason", "column_name", "is_abridged"
        ),
        [
            (2, 10, "too_long", "cod_orgao_superior", True),
            (4, 1, "too_few_fields", None, False),
        ],
    )


def test_members_are_decompressed_in_separate_tasks_without_shuffle(
    spark, configure, small_dir
):
    configure(SQL_DEFAULTS)
    blocks_df = decompress_archives(ARCHIVES.read(spark, small_dir), ENTITIES)
    assert "Exchange" not in get_executed_plan(blocks_df)
    tasks = (
        blocks_df.filter("size(records) > 0")
        .selectExpr("spark_partition_id() AS task", "part")
        .distinct()
        .collect()
    )
    assert len({row.task for row in tasks}) == len(tasks) == len(ENTITIES)


def test_zip_file_over_two_gigabytes_is_read_in_place(spark, warehouse, tmp_path):
    with (tmp_path / "huge.zip").open("wb") as sparse_file:
        sparse_file.seek(2**31 + 1)
        sparse_file.write(build_zip(pagamento="header\n1;;;;;;;;x;2,00"))
    (tmp_path / "tiny.zip").write_bytes(b"PK")
    load_archives(warehouse, read_zip_files(spark, str(tmp_path)), entities=[PAYMENTS])
    assert_rows_equal(
        warehouse.read(ARCHIVE_INTAKE).select("status"), [("ok",), ("unreadable",)]
    )
    assert_rows_equal(warehouse.read(PAYMENTS.raw).select("valor"), [("2,00",)])


def test_add_csv_files_enforces_length_limits_and_is_idempotent_after_compaction(
    warehouse, tmp_path
):
    for name, amounts in ("first.csv", ["1", "9" * 31]), ("second.csv", ["2"]):
        (tmp_path / name).write_text(
            to_csv_text([["header"], *([*"abcdefghi", amount] for amount in amounts)])
        )
        add_csv_files(warehouse, PAYMENTS, str(tmp_path / name))
    warehouse.compact(PAYMENTS.raw)
    assert_rows_equal(
        add_csv_files(warehouse, PAYMENTS, str(tmp_path / "first.csv")).select("valor"),
        [("1",), ("2",)],
    )
    assert_rows_equal(
        warehouse.read(PAYMENTS.overlong).select("column_name", "valor"),
        [("valor", "9" * 31)],
    )


def test_loads_zip_files_for_given_year_from_directory(spark, warehouse, tmp_path):
    for name, year in (
        ("first.zip", 2024),
        ("the copy, 100%.zip", 2024),
        ("later.zip", 2025),
        ("notes.txt", 2024),
    ):
        (tmp_path / name).write_bytes(
            build_zip(year, pagamento="header\n1;;;;;;;;x;2,00")
        )
    report_df = load_archives(
        warehouse, read_zip_files(spark, str(tmp_path)), year=2024, entities=[PAYMENTS]
    )
    assert_rows_equal(report_df, [("raw_pagamento", "2024_Pagamento.csv", 1, 1, 0)])
    assert_rows_equal(
        warehouse.read(ARCHIVE_INTAKE).select("status"),
        [("ok",), ("resent",), ("missing_member",)],
    )


def split(text: str, *limits: int) -> list[tuple[str, int | None]]:
    blocks = unzip.split_records(io.BytesIO(text.encode()), *limits)
    return [
        (record.decode(), omitted_fields)
        for records, omitted_fields in blocks
        for record in records.to_pylist()
    ]


def test_record_splitting_is_independent_of_block_boundaries():
    text = 'a;"b\r\n""c""\n";d\r\n\r\n\n5" disk;e\n"";"\n"\nlast'
    for block_bytes, max_record_bytes in product(range(1, len(text) + 2), (3, 1000)):
        records = [record for record, _ in split(text, block_bytes, max_record_bytes)]
        assert records == ['a;"b\r\n""c""\n";d', '5" disk;e', '"";"\n"', "last"]


@pytest.mark.parametrize(
    ("record", "fields"),
    [(";" * 300_000, 300_001), ('a;"' + '""' * 300_000 + '\n";b', 3)],
    ids=["fields", "quotes"],
)
def test_truncated_record_preserves_field_count(record, fields):
    (truncated, omitted_fields), next_record = split(f"{record}\nnext", 1001, 50_000)
    assert next_record == ("next", None) and len(truncated) < 100_000
    assert truncated.count(";") + 1 + omitted_fields == fields


def test_corrupted_archives_report_status_without_raising():
    rng = random.Random(3)
    valid_zip = build_zip(viagem="header\n" + "a;b\n" * 50)
    statuses = set()
    for _ in range(3000):
        corrupted_zip = bytearray(valid_zip)
        for _ in range(rng.randint(1, 4)):
            corrupted_zip[rng.randrange(len(corrupted_zip))] = rng.randrange(256)
        for member in MEMBERS.values():
            *_, status_row = unzip.read_member(
                io.BytesIO(corrupted_zip),
                member,
                list(MEMBERS.values()),
                with_records=True,
            )
            statuses.add(status_row["status"])
    assert statuses == {"ok", "unreadable", "missing_member", "corrupt_member"}


def as_exported(row: dict) -> list[str]:
    return [
        (value or "").encode("latin-1", "replace").decode("latin-1")
        for value in row.values()
    ]


def test_export_round_trips(spark, data_dir):
    assert_rows_equal(
        queries.csv_folder_round_trip(spark, data_dir),
        map(as_exported, read_input_rows(data_dir, RAW_INPUTS[TRIPS])),
    )


def test_export_uses_source_format_and_supersedes_previous_export(spark, tmp_path):
    rows = [
        dict.fromkeys(PAYMENTS.raw_columns, value)
        for value in [*CSV_EDGE_CASES, None, "€ 😀", "😀" * 9000]
    ]
    write_extract(
        create_input_df(spark, RAW_INPUTS[PAYMENTS], {"valor": "earlier"}),
        PAYMENTS,
        str(tmp_path),
    )
    export_dir = write_extract(
        create_input_df(spark, RAW_INPUTS[PAYMENTS], *rows).coalesce(1),
        PAYMENTS,
        str(tmp_path),
    )

    assert_rows_equal(read_extract(spark, PAYMENTS, export_dir), map(as_exported, rows))
    (csv_path,) = Path(export_dir.removeprefix("file:")).glob("*.csv")
    with csv_path.open(encoding="latin-1", newline="") as csv_file:
        assert list(csv.reader(csv_file, delimiter=";")) == [
            PAYMENTS.raw_columns,
            *map(as_exported, rows),
        ]


@pytest.mark.parametrize("fields", [9, 11])
def test_read_extract_fails_on_field_count_mismatch(spark, tmp_path, fields):
    (tmp_path / "part.csv").write_text(
        to_csv_text([["header"], ["x"] * 10, ["x"] * fields])
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_extract(spark, PAYMENTS, str(tmp_path)).select("id_viagem").collect()

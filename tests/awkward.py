"""A small dataset of edge cases that are rare in real extracts.

All names and values are synthetic, and many are deliberately corrupted. They are sampled from
short lists, so ties, duplicates and conflicts are frequent. One skewed trip ID accounts for a
third of all child rows, postings and revisions.
"""

from __future__ import annotations

import csv
import random
import zipfile
from datetime import datetime, timedelta

from tests.support import archive, to_csv_text, trip, build_zip
from viatica.model import (
    ENTITIES,
    LEGS,
    PAYMENTS,
    TICKETS,
    TRIP_ID,
    TRIPS,
    Entity,
    Field,
    FieldKind,
)

SKEWED_TRIP_ID = "busy"

VALID_MONEY = [
    "0,00",
    "10",
    "10,00",
    "1.234,50",
    " 99,995 ",
    ",5",
    "7,",
    "+3,1",
    "12.50",
    "-0,004",
    "250,00",
    "80",
]
EDGE_CASE_MONEY = [
    "-5,00",
    "-,005",
    "99.999.999,99",
    "99999999,995",
    "1e3",
    "NaN",
    ".",
    "1,2,3",
    "5\n",
    "\t5",
    "٣",
    "1 0",
]
VALID_DATES = [
    f"{day}/{month:02}/2025" for day in (1, 2, 5, 28) for month in (1, 2, 4)
] + [" 29/02/2024 "]
EDGE_CASE_DATES = [
    "31/02/2025",
    "00/00/0000",
    "1/1/0000",
    "30/06/25",
    "2025-06-30",
    "1/1/2025 x",
    "1/1/2025\n",
    "1/13/2025",
]
EDGE_CASE_SEQUENCES = [
    "0",
    "007",
    " 2 ",
    "2147483647",
    "2147483648",
    "-1",
    "+1",
    "1.0",
    "x",
    "3\n",
]
TEXT_VALUES = {
    "cod_orgao_superior": ["10", "010", "20", " 30 "],
    "nome_orgao_superior": [
        "Educação",
        "EDUCACAO",
        "educação",
        "Saúde",
        " Saúde ",
        "Sa úde",
        "Obras",
    ],
    "nome_viajante": ["ANA LUZ"] * 8
    + ["ANA LUZ\t", "Ana Luz", "ÉDEN 😀", "ÉDEN ￮"]
    + [f"P{n}" for n in range(14)],
    "situacao": ["Concluída", "Concluída", "Cancelada", " CANCELADA "],
    "viagem_urgente": ["SIM", "sim", " Sim ", "NÃO", "SÍM", "😀😀😀😀😀"],
    "destinos": ["São Luís/MA"] * 4
    + ["SAO LUIS/MA", "A/X ,, B/Y, a/x,A/X,", "B/Y,São Luís/MA", " , ,"],
    "motivo": ["Vistoria"] * 5 + ['diz "sim"; e\nsegue \\', "NA", "NULL"],
    "tipo_pagamento": ["DIÁRIA", "diaria", " DIÁRIA ", "BILHETE", "Seguro"],
    "meio_transporte": ["Aéreo", "Aéreo", "AEREO", "Ônibus", "Barco"],
    "uf": ["Pará", "Pará", "PARA", "Acre", "Goiás"],
    "cidade": ["Alfa", "Alfa", "Beta", "Gama", "Delta", "Épsilon"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    trip_ids = [f"T{index:03}" for index in range(400)] + [
        "t001",
        "T002 ",
        " T003",
        "Ç1",
        "x" * 21,
    ]
    edge_case_ids = [
        None,
        "",
        "  ",
        "t005",
        "T006  ",
        " T007",
        "c1",
        "t001 ",
        "unknown",
    ]

    def random_trip_id() -> str | None:
        return rng.choices(
            [SKEWED_TRIP_ID, rng.choice(trip_ids), rng.choice(edge_case_ids)],
            [33, 60, 7],
        )[0]

    def generate_rows(entity: Entity, count: int) -> list[dict]:
        return [_random_row(rng, entity, random_trip_id()) for _ in range(count)]

    def with_duplicates(originals: list[dict]) -> list[dict]:
        all_rows = originals + rng.choices(originals, k=len(originals) // 10)
        return rng.sample(all_rows, len(all_rows))

    def random_timestamp() -> datetime:
        return datetime(2025, 7, 1) + timedelta(
            hours=84 * rng.randrange(8), microseconds=rng.choice([0, 0, 1])
        )

    trips = [
        _random_row(rng, TRIPS, trip_id)
        for trip_id in trip_ids + trip_ids[100:120] + edge_case_ids[:3]
    ]
    trips += [
        {**row, "cargo": f" {row['cargo'] or ''} ", "funcao": "outra"}
        for row in trips[200:220]
    ]
    trips += [
        trip(SKEWED_TRIP_ID, valor_diarias="60.000,00"),
        trip(
            "ancient",
            data_inicio="01/10/1582",
            data_fim="20/10/1582",
            valor_diarias="1",
        ),
        trip("first", data_inicio="1/1/0001", data_fim="2/1/0001"),
        trip(
            "last",
            data_inicio="30/12/9999",
            data_fim="31/12/9999",
            valor_diarias="0,01",
        ),
        trip("shifted", nome_viajante="X"),
        trip("shifted", cargo="X"),
        trip("dated", data_inicio="09/01/1970"),
        trip("dated", data_fim="09/01/1970"),
    ]
    revisions = [
        {
            "id_revisao": index - 5,
            "publicado_em": random_timestamp(),
            "operacao": rng.choice("UUUDd"),
            **row,
        }
        for index, row in enumerate(generate_rows(TRIPS, 300))
    ]
    postings = [
        {"id_lancamento": index - 5, "lancado_em": random_timestamp(), **row}
        for index, row in enumerate(generate_rows(PAYMENTS, 600))
    ]
    return {
        "raw_viagem": with_duplicates(trips),
        "raw_pagamento": with_duplicates(generate_rows(PAYMENTS, 700)),
        "raw_passagem": with_duplicates(generate_rows(TICKETS, 700)),
        "raw_trecho": with_duplicates(generate_rows(LEGS, 1200))
        + [{TRIP_ID: i, "sequencia_trecho": "1"} for i in ("Ç1", "c1 ")],
        "revisoes_viagem": with_duplicates(revisions),
        "lancamentos_pagamento": with_duplicates(postings),
        "arquivos_zip": _generate_archives(rng),
    }


def _random_row(
    rng: random.Random,
    entity: Entity,
    trip_id: str | None,
    corruption_factor: float = 1,
) -> dict:
    row = {
        field.name: _random_value(rng, field, corruption_factor)
        for field in entity.fields
    } | {TRIP_ID: trip_id}
    if entity is LEGS and trip_id == SKEWED_TRIP_ID and rng.random() < 0.8:
        row["sequencia_trecho"] = str(rng.randrange(30_000))
    return row


def _random_value(
    rng: random.Random, field: Field, corruption_factor: float
) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, "", "   "])
    if field.kind is FieldKind.MONEY:
        return rng.choice(
            EDGE_CASE_MONEY if rng.random() < 0.04 * corruption_factor else VALID_MONEY
        )
    if field.kind is FieldKind.DATE:
        return rng.choice(
            EDGE_CASE_DATES if rng.random() < 0.03 * corruption_factor else VALID_DATES
        )
    if field.kind is FieldKind.SEQUENCE:
        return (
            rng.choice(EDGE_CASE_SEQUENCES)
            if rng.random() < 0.1 * corruption_factor
            else str(rng.randint(1, 12))
        )
    if rng.random() < 0.01 * corruption_factor:
        return rng.choice(
            ["é" * field.limit, " " + "é" * field.limit, "x" * (field.limit + 1)]
        )
    choices = next(
        (
            values
            for substring, values in TEXT_VALUES.items()
            if substring in field.name
        ),
        ["a", "b", " b", "#c"],
    )
    return rng.choice(choices)


def _generate_archives(rng: random.Random) -> list[dict]:
    """Generate ZIP extracts of varying data quality, some with overlapping trip IDs, plus invalid downloads."""

    def build_member_csv(
        entity: Entity, trip_ids: list[str], corruption_factor: float
    ) -> str:
        row_trip_ids = rng.choices(trip_ids, k=6) if entity.is_child else trip_ids
        records = [
            list(_random_row(rng, entity, trip_id, corruption_factor).values())
            for trip_id in row_trip_ids
        ]
        if corruption_factor > 1:
            records += [records[0][:-1], [], [*records[0], "extra"], ["  "], records[0]]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        return to_csv_text(
            [["a;b", "c"], *records],
            quoting=quoting,
            lineterminator=rng.choice(["\n", "\r\n"]),
        )

    valid_zips = [
        build_zip(
            **{
                e.name: build_member_csv(
                    e, [f"E{index * 5 + n}" for n in range(6)], index % 4 / 2
                )
                for e in ENTITIES
            }
        )
        for index in range(24)
    ]
    bad_checksum = build_zip(
        method=zipfile.ZIP_STORED, trecho="header\nsound\n"
    ).replace(b"sound", b"wrong")
    invalid_zips = [
        None,
        b"",
        b"<html>Not found</html>",
        valid_zips[0][:-30],
        build_zip(passagem=None),
        bad_checksum,
    ]
    contents = [
        *valid_zips,
        build_zip(),
        *invalid_zips,
        valid_zips[1],
        valid_zips[1],
        bad_checksum,
    ]
    return [
        archive(archive_id, content)
        for archive_id, content in enumerate(rng.sample(contents, len(contents)))
    ]

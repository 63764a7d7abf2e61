"""Test the main reports and band boundaries against hand-computed results on small synthetic datasets."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, payment, trip, write_inputs
from viatica.reports import queries

START = date(2025, 3, 1)


def day(offset: int | None) -> str | None:
    return None if offset is None else f"{START + timedelta(offset):%d/%m/%Y}"


def trip_with_cost(
    trip_id: str, body: str, cost: str | None, days: int | None = None, **overrides: str
) -> dict:
    return trip(
        trip_id,
        nome_orgao_superior=body,
        valor_diarias=cost,
        data_inicio=day(0),
        data_fim=day(days),
        **overrides,
    )


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    trips = [
        trip_with_cost("a1", "Água", "1.000,25", 400, valor_devolucao="1.000,25"),
        trip_with_cost("a2", "AGUA", "1.500.000,50", 9),
        trip_with_cost("b", "B", "70", 9),
        trip_with_cost("c", "C", "70", 400),
        trip_with_cost("d", "D", "5"),
        trip_with_cost("e", "E", None, -2),
        trip_with_cost("f", "F", "1", 1, valor_devolucao="3"),
    ]
    payments = [
        payment("a1", "0,01"),
        payment("a2", "0,01", tipo_pagamento="diaria"),
        payment("b", "0,02"),
    ]
    payments += [
        payment("b", None),
        payment("c", None, tipo_pagamento="Seguro"),
        payment("nobody", "9"),
    ]
    modes = ["Ônibus", "onibus", "Barco", "Barco", "Trem", " ", None]
    legs = [{"id_viagem": "b", "meio_transporte": mode} for mode in modes]
    legs += [{"id_viagem": "c", "destino_uf": state} for state in "ZzABCDEFGHIJ"]
    return write_inputs(
        tmp_path_factory.mktemp("by_hand"),
        raw_viagem=trips,
        raw_pagamento=payments,
        raw_trecho=legs,
    )


def test_top_bodies_merge_spelling_variants_and_break_ties_by_name(spark, inputs):
    assert_rows_equal(
        queries.top_bodies_by_cost(spark, inputs),
        [
            (1, "AGUA", Decimal("1500000.50"), 2, "R$ 1.500.000,50", 1.5000005),
            (2, "B", 70, 1, "R$ 70,00", 0.00007),
            (3, "C", 70, 1, "R$ 70,00", 0.00007),
            (4, "D", 5, 1, "R$ 5,00", 0.000005),
            (5, "E", 0, 1, "R$ 0,00", 0.0),
        ],
    )


def test_top_destinations_require_at_least_thirty_trips(spark, tmp_path):
    visits = (
        [("Belém", "0")] * 15
        + [("BELEM", "0")] * 14
        + [("Belém", "20")]
        + [("Rio", "9")] * 29
        + [(" ", "9")] * 30
    )
    trips = [
        trip_with_cost(str(i), "A", cost, destinos=destination)
        for i, (destination, cost) in enumerate(visits)
    ]
    actual_df = queries.top_destinations_by_mean_cost(
        spark, write_inputs(tmp_path, raw_viagem=trips)
    )
    assert_rows_equal(actual_df, [(1, "BELEM", Decimal("0.666667"), 30, "R$ 0,67")])


def test_zero_cost_trip_appears_in_longest_trip_but_not_longest_trips_with_cost(
    spark, inputs
):
    longest_df = queries.longest_trip(spark, inputs)
    assert_rows_equal(
        longest_df.select("id_viagem", "duracao_dias", "valor_total"), [("a1", 400, 0)]
    )
    assert_rows_equal(
        queries.longest_trips_with_cost(spark, inputs).select(
            "ranking", "id_viagem", "rotulo"
        ),
        [(1, "c", "400 dias"), (2, "a2", "9 dias"), (3, "b", "9 dias")],
    )


def test_paying_bodies_with_null_totals_rank_last(spark, inputs):
    assert_rows_equal(
        queries.top_paying_bodies(spark, inputs).select(
            "ranking", "orgao", "qtd_pagamentos", "total_pago_formatado"
        ),
        [(1, "AGUA", 2, "R$ 0,02"), (2, "B", 2, "R$ 0,02"), (3, "C", 1, None)],
    )


def test_payments_with_null_amount_are_counted_but_not_averaged(spark, inputs):
    assert_rows_equal(
        queries.mean_payment_by_type(spark, inputs),
        [
            (1, "DIÁRIA", Decimal("0.013333"), 4, "R$ 0,01"),
            (2, "Seguro", None, 1, None),
        ],
    )


def test_legs_with_missing_mode_or_state_are_excluded(spark, inputs):
    assert_rows_equal(
        queries.legs_by_mode(spark, inputs),
        [(1, "Barco", 2), (2, "onibus", 2), (3, "Trem", 1)],
    )
    tied_rows = ((rank, state, 1) for rank, state in enumerate("ABCDEFGHI", 2))
    assert_rows_equal(
        queries.top_destination_states(spark, inputs), [(1, "Z", 2), *tied_rows]
    )


def test_band_boundaries_are_inclusive(spark, tmp_path):
    durations = [None, -1, 0, 1, 3, 4, 7, 8, 30, 31, 180, 181]
    lead_times = [None, -1, 0, 2, 3, 9, 10, 29, 30]
    input_dir = write_inputs(
        tmp_path,
        raw_viagem=[
            trip_with_cost(str(i), "A", str(i), days)
            for i, days in enumerate(durations)
        ],
        raw_passagem=[
            {"id_viagem": "0", "data_emissao": day(lead_time and -lead_time)}
            for lead_time in lead_times
        ],
    )
    assert_rows_equal(
        queries.cost_by_duration_band(spark, input_dir).select(
            "band", "median_cost", "p90_cost"
        ),
        [
            ("unknown", None, None),
            ("negative", 1, 1),
            ("0", 2, 2),
            ("1-3", 3, 4),
            ("4-7", 5, 6),
            ("8-30", 7, 8),
        ]
        + [("31-180", 9, 10), ("181+", 11, 11)],
    )
    assert_rows_equal(
        queries.ticket_lead_time_fares(spark, input_dir).select("band", "ticket_count"),
        [
            ("unknown", 1),
            ("after_start", 1),
            ("0-2", 2),
            ("3-9", 2),
            ("10-29", 2),
            ("30+", 1),
        ],
    )

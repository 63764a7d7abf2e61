"""Test that the approximate reports stay within their documented error bounds."""

from __future__ import annotations
from collections import defaultdict

import pytest

from tests.support import get_reference_rows
from viatica.reports.payments import estimate_payment_quantiles
from viatica.reports.queries import approx_payment_quantiles, approx_travellers_by_body
from viatica.reports.travellers import (
    estimate_distinct_travellers,
    build_monthly_sketches,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def test_distinct_traveller_estimates_are_within_five_percent(spark, data_dir):
    names_by_group = defaultdict(list, {(0, None, None): []})
    for trip in get_reference_rows("silver_trips", data_dir):
        if trip["nome_viajante"] and trip["data_inicio"]:
            body = trip["cod_orgao_superior"]
            month = trip["data_inicio"].replace(day=1)
            for group in (0, None, None), (1, body, None), (2, body, month):
                names_by_group[group].append(trip["nome_viajante"])

    estimates = approx_travellers_by_body(spark, data_dir).collect()
    assert len(estimates) == len(names_by_group)
    for row in estimates:
        assert row.qtd_viagens == len(names_by_group[row[:3]])
        assert row.travellers == pytest.approx(
            len(set(names_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_merged_sketches_do_not_double_count_travellers(spark):
    def build_sketches(start: int, end: int):
        trips_df = spark.range(start, end).selectExpr(
            "'body' AS cod_orgao_superior",
            "DATE'2025-03-04' AS data_inicio",
            "string(id) AS nome_viajante",
        )
        return build_monthly_sketches(trips_df)

    total = (
        estimate_distinct_travellers(
            build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
        )
        .filter("depth = 0")
        .first()
    )
    assert (total.qtd_viagens, total.travellers) == (
        400_000,
        pytest.approx(300_000, rel=0.05),
    )


def test_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    num_rows = 2_000_000
    payments_df = spark.range(1, num_rows + 1).selectExpr(
        "if(id % 2 = 0, 'Diária', 'DIARIA') AS tipo_pagamento",
        "CAST(id AS decimal(10,2)) AS valor",
    )
    (estimate,) = estimate_payment_quantiles(payments_df).collect()
    for name, quantile in QUANTILES.items():
        assert float(estimate[name]) == pytest.approx(
            quantile * num_rows, abs=num_rows / 1000
        )

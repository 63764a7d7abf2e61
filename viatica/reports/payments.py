"""Payment reports: payer rollups, payments between government bodies, duplicates and amount quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.functions.amounts import money, money_sum
from viatica.functions.text import clean_text
from viatica.layers.rules import filter_valid_rows
from viatica.layers.silver import semi_join_trips
from viatica.model import PAYMENTS, TRIP_ID
from viatica.operators.frames import rollup_with_depth, summarize
from viatica.operators.names import merge_name_variants

# At this size, a KLL sketch has a rank error below 0.02% with 99% confidence.
SKETCH_SIZE = 20_000


def payer_rollup(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Roll up payments by the trip's government body, paying agency and paying unit, including a grand total."""
    payer_columns = ["nome_orgao_pagador", "nome_ug_pagadora"]
    trip_totals = summarize(
        payments, [TRIP_ID, *payer_columns], payments="count(*)", paid="sum(valor)"
    )
    return rollup_with_depth(
        trip_totals.join(trips.select(TRIP_ID, "cod_orgao_superior"), TRIP_ID),
        ["cod_orgao_superior", *payer_columns],
        qtd_pagamentos="nvl(sum(payments), 0)",
        qtd_viagens=f"count(DISTINCT {TRIP_ID})",
        total_pago=money_sum("paid"),
    )


def payments_between_bodies(trips: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Aggregate each government body's payments for other bodies' trips.

    Takes raw payments because silver omits the paying body.
    """
    payments = filter_valid_rows(
        raw_payments,
        PAYMENTS,
        keep=[f"{clean_text('cod_orgao_superior')} AS paying_body"],
    )
    trip_totals = summarize(
        payments, [TRIP_ID, "paying_body"], payments="count(*)", paid="sum(valor)"
    )
    totals_with_trip_body = trip_totals.join(
        trips.selectExpr(TRIP_ID, "cod_orgao_superior AS trip_body"), TRIP_ID
    )
    return summarize(
        totals_with_trip_body.filter("paying_body <> trip_body"),
        ["paying_body", "trip_body"],
        qtd_pagamentos="sum(payments)",
        qtd_viagens="count(*)",
        total_pago=money_sum("paid"),
    )


def find_duplicate_payments(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Return groups of payments with the same trip, type, paying unit and amount, with the excess paid."""
    payment_counts = summarize(
        payments.filter("valor > 0"),
        [TRIP_ID, "tipo_pagamento", "nome_ug_pagadora", "valor"],
        qtd_pagamentos="count(*)",
    )
    duplicates = semi_join_trips(payment_counts.filter("qtd_pagamentos > 1"), trips)
    return duplicates.selectExpr(
        "*", f"{money('valor * (qtd_pagamentos - 1)')} AS excess"
    )


def estimate_payment_quantiles(payments: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the exact maximum amount per payment type.

    A single pass builds a KLL sketch of the amounts in cents for each spelling variant of the type.
    Sketches of variants that differ only in case or accents are then merged.
    """
    sketches_by_variant = summarize(
        payments.filter("valor IS NOT NULL"),
        ["tipo_pagamento AS tipo"],
        qtd="count(*)",
        max_valor="max(valor)",
        sketch=f"kll_sketch_agg_bigint(bigint(valor * 100), {SKETCH_SIZE})",
    )
    sketches_by_type = merge_name_variants(
        sketches_by_variant,
        "tipo",
        qtd="sum(qtd)",
        max_valor="max(max_valor)",
        sketch=f"kll_merge_agg_bigint(sketch, {SKETCH_SIZE})",
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) * 0.01 AS decimal(10,2)) AS p{percentile}"
        for percentile in (50, 90, 99)
    )
    return sketches_by_type.selectExpr("tipo", "qtd", *quantile_exprs, "max_valor")

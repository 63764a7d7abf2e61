"""Score trips for anomalies and rank them in an audit queue.

Each signal is compared with its empirical distribution over all trips. A value with a tail
probability of 10^-k scores k, and a trip's score is the sum over its signals (after Li et al., 2022,
"ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions"). The
method is unsupervised and non-parametric, handles signals that are nearly always zero, and
makes every score explainable by its contributing signals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viatica.functions.amounts import safe_divide
from viatica.layers.gold import payments_per_trip, tickets_per_trip
from viatica.model import TRIP_ID
from viatica.operators.frames import summarize
from viatica.operators.ordered import with_row_numbers
from viatica.reports.routes import build_itineraries
from viatica.sources.scratch import materialize

_DAYS = "(greatest(duracao_dias, 0) + 1)"
# Amount in reais added to the denominator of a relative excess, so that small excesses have little effect.
_SMOOTHING_AMOUNT = 100


def _relative_excess(amount: str, baseline: str) -> str:
    return safe_divide(
        f"nvl({amount}, 0) - nvl({baseline}, 0)",
        f"abs(nvl({baseline}, 0)) + {_SMOOTHING_AMOUNT}",
    )


# Higher signal values are more anomalous. Null and negative values are treated as zero.
SIGNALS = {
    "cost": "valor_total",
    "per_diem_per_day": f"nvl2(duracao_dias, {safe_divide('valor_diarias', _DAYS)}, NULL)",
    "other_expenses": "valor_outros_gastos",
    "refund_above_cost": "-valor_total",
    "paid_above_cost": _relative_excess("total_pago", "valor_total"),
    "number_of_payments": "qtd_pagamentos",
    "fare_per_ticket": safe_divide("fare_total", "ticket_count"),
    "tickets_above_stated_fares": _relative_excess("fare_total", "valor_passagens"),
    "duration": "duracao_dias",
    "ends_before_start": "-duracao_dias",
    "legs_per_day": f"nvl2(duracao_dias, {safe_divide('leg_count', _DAYS)}, NULL)",
    "breaks_in_route": "jumps + date_reversals + sign(missing_legs)",
}
# Signal histograms use logarithmic bins about 5% wide; no value needs more than 2,000 bins.
BINS_PER_LOG_UNIT = 20
# A signal is listed as a reason if its tail probability is at most 10^-MIN_REASON_SCORE.
MIN_REASON_SCORE = 1.5


def build_audit_queue(
    trips: DataFrame, payments: DataFrame, tickets: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return every trip with its ``anomaly_score``, ``audit_rank`` and ``reasons`` (highest-scoring first)."""
    output_columns = [TRIP_ID, "nome_orgao_superior", "valor_total"]
    bin_exprs = (
        f"int({BINS_PER_LOG_UNIT} * log1p(greatest(double({sql}), 0D))) AS {name}"
        for name, sql in SIGNALS.items()
    )
    binned = materialize(
        trips.join(payments_per_trip(payments), TRIP_ID, "left")
        .join(tickets_per_trip(tickets), TRIP_ID, "left")
        .join(build_itineraries(legs), TRIP_ID, "left")
        .selectExpr(*output_columns, *bin_exprs)
    )
    tail_scores = _tail_scores_by_bin(binned)
    signal_scores = binned.selectExpr(
        *output_columns,
        *(
            f"get(array({', '.join(f'{score}D' for score in tail_scores[name])}), {name}) AS {name}"
            for name in SIGNALS
        ),
    )
    reason_structs = ", ".join(
        f"({name} AS points, if({name} >= {MIN_REASON_SCORE}, '{name}', NULL) AS name)"
        for name in SIGNALS
    )
    scored = signal_scores.selectExpr(
        *output_columns,
        f"{' + '.join(SIGNALS)} AS anomaly_score",
        f"array_join(sort_array(array({reason_structs}), false).name, ', ') AS reasons",
    )
    return with_row_numbers(
        scored, [desc("anomaly_score"), TRIP_ID], "audit_rank"
    ).select("audit_rank", *scored.columns)


def _tail_scores_by_bin(binned: DataFrame) -> dict[str, np.ndarray]:
    """For each signal and bin, return -log10 of the fraction of trips in that bin or a higher one."""
    signal_bins = binned.selectExpr(
        f"posexplode(array({', '.join(SIGNALS)})) AS (signal, bin)"
    )
    histogram = summarize(signal_bins, ["signal", "bin"], trips="count(*)").collect()
    counts = np.zeros(
        (len(SIGNALS), max((row.bin for row in histogram), default=0) + 1)
    )
    for signal_index, bin_index, trip_count in histogram:
        counts[signal_index, bin_index] = trip_count
    tail_counts = np.maximum(counts[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    return dict(zip(SIGNALS, np.log10(tail_counts[:, :1] / tail_counts)))

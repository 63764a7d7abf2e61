"""Trip cost reports by time period, urgency, duration and individual destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viatica.functions.amounts import money, money_sum, safe_divide
from viatica.functions.display import bucket_label
from viatica.functions.text import collate_insensitive
from viatica.layers.destinations import SEPARATOR, with_destination_list
from viatica.operators.frames import summarize
from viatica.operators.ordered import with_row_numbers
from viatica.operators.quantiles import cumulative_counts, percentile_expr
from viatica.reports.headlines import (
    MIN_TRIPS_PER_DESTINATION,
    mean_cost_by_destination,
)

DURATION_BAND_STARTS = (0, 1, 4, 8, 31, 181)
IS_URGENT = "lower(viagem_urgente) <=> 'sim'"


def compute_monthly_costs(trips: DataFrame) -> DataFrame:
    """Sum cost components per body and start month, with running total and month-over-month change."""
    components = ("diarias", "passagens", "outros_gastos", "devolucao")
    monthly_costs = summarize(
        trips.filter("data_inicio IS NOT NULL"),
        ["cod_orgao_superior", "trunc(data_inicio, 'month') AS start_month"],
        qtd_viagens="count(*)",
        **{name: money_sum(f"valor_{name}") for name in components},
        custo_total="sum(valor_total)",
    )
    window = "OVER (PARTITION BY cod_orgao_superior ORDER BY start_month)"
    return monthly_costs.selectExpr(
        "*",
        f"{money(f'sum(custo_total) {window}', 22)} AS running_total",
        f"""CASE WHEN add_months(lag(start_month) {window}, 1) = start_month
                 THEN CAST(custo_total - lag(custo_total) {window} AS decimal(22,2)) END AS month_change""",
    )


def compute_urgency_premium(trips: DataFrame) -> DataFrame:
    """Count urgent trips per body and compare their mean cost with that of regular trips."""
    per_body = summarize(
        trips.selectExpr("*", f"{IS_URGENT} AS urgent"),
        ["cod_orgao_superior"],
        qtd_viagens="count(*)",
        urgent_trips="count_if(urgent)",
        urgent_mean=safe_divide(
            "sum(valor_total) FILTER (WHERE urgent)", "count_if(urgent)"
        ),
        regular_mean=safe_divide(
            "sum(valor_total) FILTER (WHERE NOT urgent)", "count_if(NOT urgent)"
        ),
    )
    return per_body.selectExpr(
        "*", f"{safe_divide('urgent_mean', 'regular_mean')} AS premium"
    )


def aggregate_costs_by_duration(trips: DataFrame) -> DataFrame:
    """Aggregate trips and cost by duration band, with the exact median and 90th percentile of positive costs."""
    bucketed = trips.selectExpr(
        f"{bucket_label('duracao_dias', DURATION_BAND_STARTS, below='negative')} AS band",
        "if(valor_total > 0, valor_total, NULL) AS positive_cost",
        "valor_total",
    )
    return summarize(
        cumulative_counts(
            bucketed,
            ["band"],
            "positive_cost",
            trips="count(*)",
            cost="sum(valor_total)",
        ),
        ["band"],
        qtd_viagens="sum(trips)",
        custo_total=money_sum("cost", 22),
        costed_trips="sum(occurrences)",
        median_cost=percentile_expr("positive_cost", 50),
        p90_cost=percentile_expr("positive_cost", 90),
    )


def rank_destinations_by_mean_cost(
    trips: DataFrame,
    separator: str = SEPARATOR,
    min_trips: int = MIN_TRIPS_PER_DESTINATION,
) -> DataFrame:
    """Rank individual destinations by mean trip cost, counting each trip once per destination."""
    totals_by_text = summarize(
        trips, ["destinos"], valor_total="sum(valor_total)", qtd_viagens="count(*)"
    )
    # Deduplicate within the row to avoid a shuffle. Sorting first keeps the lexicographically smallest spelling.
    sorted_expr = "sort_array(array_distinct(destinations))"
    deduplicated_expr = f"array_distinct(transform({sorted_expr}, piece -> {collate_insensitive('piece')}))"
    exploded = (
        with_destination_list(totals_by_text, separator)
        .selectExpr("*", f"explode({deduplicated_expr}) AS piece")
        .selectExpr(
            "collate(piece, 'UTF8_BINARY') AS destino", "valor_total", "qtd_viagens"
        )
    )
    ranking = with_row_numbers(
        mean_cost_by_destination(exploded, min_trips),
        [desc("custo_medio"), "destino"],
        "ranking",
    )
    return ranking.selectExpr(
        "int(ranking) AS ranking", "destino", "qtd_viagens", "custo_medio"
    )


def compute_daily_activity(trips: DataFrame) -> DataFrame:
    """Compute active trips, departures and evenly prorated cost per body and day.

    Uses a running sum of deltas instead of exploding each trip into days. A trip adds a positive
    delta on its first day and a negative one after its last, so the work is bounded by the date
    range. Daily rates are decimals, so the deltas cancel exactly.
    """
    periods = summarize(
        trips.filter("duracao_dias >= 0"),
        [
            "cod_orgao_superior",
            "unix_date(data_inicio) AS first_day",
            "duracao_dias + 1 AS days",
        ],
        trips="count(*)",
        cost="sum(greatest(valor_total, 0))",
    ).selectExpr(
        "*", "CAST(CAST(cost AS decimal(27,9)) / days AS decimal(36,18)) AS rate"
    )
    deltas = periods.selectExpr(
        "cod_orgao_superior",
        "stack(2, first_day, trips, trips, rate, first_day + days, 0L, -trips, -rate) AS (day, starting, step, rate)",
    )
    window = "OVER (PARTITION BY cod_orgao_superior ORDER BY day)"
    running_totals = summarize(
        deltas,
        ["cod_orgao_superior", "day"],
        starting="sum(starting)",
        step="sum(step)",
        rate="sum(rate)",
    ).selectExpr(
        "*",
        f"sum(step) {window} AS qtd_viagens",
        f"sum(rate) {window} AS accrued",
        f"lead(day) {window} AS next_change",
    )
    days = running_totals.filter("qtd_viagens > 0").selectExpr(
        "*", "explode(sequence(day, next_change - 1)) AS travel_day"
    )
    return days.selectExpr(
        "cod_orgao_superior",
        "date_from_unix_date(travel_day) AS travel_day",
        "qtd_viagens",
        "if(travel_day = day, starting, 0) AS departures",
        "double(accrued) AS accrued_cost",
    )

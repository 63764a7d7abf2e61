"""Reports on late payment delays and the impact of revisions on the extract's totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.changes.late_payments import POSTED_AT, get_valid_postings
from viatica.changes.revisions import PUBLICATION_ORDER, get_valid_revisions
from viatica.functions.amounts import money, money_sum
from viatica.model import TRIP_ID
from viatica.operators.frames import get_latest_per_key, summarize
from viatica.operators.quantiles import cumulative_counts, percentile_expr

_AGENCY_CODE = "cod_orgao_superior"


def posting_delays(trips: DataFrame, postings: DataFrame) -> DataFrame:
    """Summarize late payments per agency, including the delay in days from trip end to posting.

    Payments for a trip without an end date count in the totals only.
    """
    valid_df = get_valid_postings(
        postings, trips.select(TRIP_ID, _AGENCY_CODE, "data_fim")
    )
    delays_df = valid_df.selectExpr(
        "*", f"datediff(date({POSTED_AT}), data_fim) AS days"
    )
    return summarize(
        cumulative_counts(
            delays_df, [_AGENCY_CODE], "days", payments="count(*)", paid="sum(valor)"
        ),
        [_AGENCY_CODE],
        late_payments="sum(payments)",
        total_pago=money_sum("paid"),
        median_days=percentile_expr("days", 50),
        p90_days=percentile_expr("days", 90),
        max_days="max(days)",
    )


def revision_effects(trips: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare each agency's trip count and net cost before and after applying the latest revisions.

    A revision with a different agency code reassigns the trip to that agency.
    """
    latest_revisions = get_latest_per_key(
        get_valid_revisions(revisions).select(
            TRIP_ID, *PUBLICATION_ORDER, "withdrawn", _AGENCY_CODE, "valor_total"
        ),
        TRIP_ID,
        PUBLICATION_ORDER,
    )
    trip_struct = f"struct({_AGENCY_CODE}, valor_total)"
    joined_df = trips.selectExpr(TRIP_ID, f"{trip_struct} AS original").join(
        latest_revisions.selectExpr(TRIP_ID, "withdrawn", f"{trip_struct} AS revised"),
        TRIP_ID,
        "full",
    )
    current_expr = (
        "CASE WHEN withdrawn IS NULL THEN original WHEN NOT withdrawn THEN revised END"
    )
    unpivoted_df = joined_df.selectExpr(
        f"stack(2, false, original, true, {current_expr}) AS (is_current, trip)"
    )
    agency_totals = summarize(
        unpivoted_df.filter("trip IS NOT NULL").select("is_current", "trip.*"),
        [_AGENCY_CODE],
        trips_before="count_if(NOT is_current)",
        trips_after="count_if(is_current)",
        cost_before=money_sum("if(is_current, NULL, valor_total)", 22),
        cost_after=money_sum("if(is_current, valor_total, NULL)", 22),
    )
    return agency_totals.selectExpr(
        "*", f"{money('cost_after - cost_before', 22)} AS cost_change"
    )

"""Spelling variants that the reports merge through case- and accent-insensitive grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.functions.text import collate_insensitive
from viatica.operators.frames import union_all, summarize, unpivot_text


def group_name_variants(
    trips: DataFrame, payments: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return each spelling variant in the report grouping columns, with its group's label and size."""
    unpivoted = union_all(
        [
            unpivot_text(trips, ["nome_orgao_superior", "destinos"], "spelling"),
            unpivot_text(payments, ["tipo_pagamento"], "spelling"),
            unpivot_text(legs, ["meio_transporte", "destino_uf"], "spelling"),
        ]
    )
    variants = summarize(
        unpivoted.filter("spelling IS NOT NULL"),
        ["column_name", "spelling"],
        occurrences="count(*)",
    )
    group_window = "OVER (PARTITION BY _group, column_name)"
    return variants.selectExpr(
        "*", f"{collate_insensitive('spelling')} AS _group"
    ).selectExpr(
        *variants.columns,
        f"min(spelling) {group_window} AS group_label",
        f"count(*) {group_window} AS group_spellings",
        f"sum(occurrences) {group_window} AS group_rows",
    )

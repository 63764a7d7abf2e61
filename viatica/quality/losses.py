"""Payment amounts excluded from the reports because their rows were quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.functions.amounts import money_sum
from viatica.functions.parsing import parse_money
from viatica.functions.text import clean_text
from viatica.operators.frames import summarize


def summarize_quarantined_payments(quarantined_payments: DataFrame) -> DataFrame:
    """Return the payment count, parseable amount count and total amount per paying body and quarantine reason."""
    return summarize(
        quarantined_payments.selectExpr("*", f"{parse_money('valor')} AS amount"),
        [f"{clean_text('cod_orgao_superior')} AS paying_body", "reason"],
        qtd_pagamentos="count(*)",
        with_amount="count(amount)",
        amount=money_sum("amount"),
    )

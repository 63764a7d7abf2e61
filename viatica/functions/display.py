"""Formatting expressions for reports and charts. They propagate nulls and are locale-independent."""

from __future__ import annotations

from collections.abc import Sequence


def currency_text(amount: str) -> str:
    """Format an amount in reais, such as ``R$ -1.234,50``, rounding half to even."""
    return f"concat('R$ ', translate(format_number({amount}, 2), ',.', '.,'))"


def in_millions(amount: str) -> str:
    """Convert an amount to millions without rounding."""
    return f"double({amount}) / 1000000"


def days_label(days: str) -> str:
    """Format a duration in days, such as ``12 dias``."""
    return f"concat(string({days}), ' dias')"


def bucket_label(days: str, lower_bounds: Sequence[int], *, below: str) -> str:
    """Return the bucket label for an integer, given each bucket's inclusive lower bound.

    Bounds 0, 1 and 4 give the buckets ``0``, ``1-3`` and ``4+``. Smaller values are labelled
    with ``below`` and nulls with ``unknown``.
    """
    cases = [
        f"WHEN {days} IS NULL THEN 'unknown'",
        f"WHEN {days} < {lower_bounds[0]} THEN '{below}'",
    ]
    for lower, upper in zip(lower_bounds, lower_bounds[1:]):
        label = f"{lower}-{upper - 1}" if upper - 1 > lower else lower
        cases.append(f"WHEN {days} < {upper} THEN '{label}'")
    return f"CASE {' '.join(cases)} ELSE '{lower_bounds[-1]}+' END"

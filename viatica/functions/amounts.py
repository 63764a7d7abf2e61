"""Exact decimal arithmetic for monetary amounts, with result types independent of intermediate aggregations."""

from __future__ import annotations


def money(amount: str, precision: int = 20) -> str:
    """Cast ``amount`` to a decimal with scale 2, treating null as zero."""
    return f"CAST(nvl({amount}, 0) AS decimal({precision},2))"


def money_sum(amount: str, precision: int = 20) -> str:
    """Sum ``amount`` over a group, returning zero if there are no non-null values."""
    return money(f"sum({amount})", precision)


def decimal_mean(total: str, count: str, precision: int) -> str:
    """Compute ``total / count`` to six decimal places, rounding half away from zero; null if the count is zero.

    Spark's ``avg`` uses a floating-point optimization for low-precision decimals, which can
    cause a rounding error in the last digit.
    """
    return f"CAST(try_divide(CAST({total} AS decimal(24,2)), {count}) AS decimal({precision},6))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator`` as a double; null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"

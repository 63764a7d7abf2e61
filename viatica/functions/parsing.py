"""SQL expressions that parse source text into amounts, dates and sequence numbers.

The ``parse_`` functions return null for invalid input, regardless of the session's
ANSI or time-parser settings. The ``_status`` functions report why parsing failed.
"""

from __future__ import annotations

from viatica.functions.text import is_blank
from viatica.model import FieldKind

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
OVERFLOW = "overflow"
IMPOSSIBLE = "impossible"

# Accepted formats, each allowing surrounding spaces. Dots in an amount are ignored in any position.
_MONEY_PATTERN = r"\A *+\.*+[+-]?+(?=[.,]*+[0-9])[0-9.]*+,?+[0-9.]*+ *+\z"
_DATE_PATTERN = r"\A *+([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *+\z"
_SEQUENCE_PATTERN = r"\A *+[0-9]++ *+\z"


def parse_money(text: str) -> str:
    """``1.234,50`` as ``decimal(10,2)``. Further decimals are rounded half away from zero."""
    decimal_expr = (
        f"try_cast(replace(replace({text}, '.', ''), ',', '.') AS decimal(10,2))"
    )
    # Fast path: most published amounts are zero, so skip the regex and the cast for them.
    return f"CASE WHEN {text} = '0,00' THEN 0.00 WHEN {_matches(text, _MONEY_PATTERN)} THEN {decimal_expr} END"


def parse_date(text: str) -> str:
    """Parse a date such as ``30/06/2025`` or ``1/6/2025``. Supports years 1 to 9999."""
    # Any other format fully matches the second alternative and becomes "--", which casts to null.
    year_first = f"regexp_replace({text}, r'{_DATE_PATTERN}|(?s).+', '$3-$2-$1')"
    return f"if(contains({text}, '/0000'), NULL, try_cast({year_first} AS date))"


def parse_sequence(text: str) -> str:
    """Parse a string of digits as an ``int``. Signs and decimal separators are not allowed."""
    return f"if({_matches(text, _SEQUENCE_PATTERN)}, try_cast({text} AS int), NULL)"


def money_status(text: str) -> str:
    """Return an amount's parse status: ``blank``, ``malformed``, ``overflow`` or ``ok``."""
    return _parse_status(text, _MONEY_PATTERN, parse_money(text), OVERFLOW)


def date_status(text: str) -> str:
    """Return a date's parse status: ``blank``, ``malformed``, ``impossible`` or ``ok``."""
    return _parse_status(text, _DATE_PATTERN, parse_date(text), IMPOSSIBLE)


def sequence_status(text: str) -> str:
    """Return a sequence number's parse status: ``blank``, ``malformed``, ``overflow`` or ``ok``."""
    return _parse_status(text, _SEQUENCE_PATTERN, parse_sequence(text), OVERFLOW)


PARSERS = {
    FieldKind.MONEY: parse_money,
    FieldKind.DATE: parse_date,
    FieldKind.SEQUENCE: parse_sequence,
}
STATUS_FUNCTIONS = {
    FieldKind.MONEY: money_status,
    FieldKind.DATE: date_status,
    FieldKind.SEQUENCE: sequence_status,
}


def _matches(text: str, pattern: str) -> str:
    return f"rlike({text}, r'{pattern}')"


def _parse_status(
    text: str, pattern: str, parsed_expr: str, out_of_range_status: str
) -> str:
    return (
        f"CASE WHEN {is_blank(text)} THEN '{BLANK}'"
        f" WHEN NOT {_matches(text, pattern)} THEN '{MALFORMED}'"
        f" WHEN {parsed_expr} IS NULL THEN '{out_of_range_status}'"
        f" ELSE '{OK}' END"
    )

"""Tests for scalar expressions, using selected values and all short strings of edge-case characters."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pyarrow as pa
import pytest

from viatica.functions.amounts import decimal_mean, safe_divide
from viatica.functions.display import (
    bucket_label,
    currency_text,
    days_label,
    in_millions,
)
from viatica.functions.parsing import PARSERS, STATUS_FUNCTIONS, parse_date, parse_money
from viatica.functions.text import (
    clean_text,
    is_blank,
    longer_than,
    collate_insensitive,
    words,
)
from viatica.model import FieldKind


@pytest.fixture
def evaluate(spark):
    """Evaluate a SQL expression on each value and return a dict of input to result."""

    def evaluate_expression(expression: Callable[[str], str], values: Iterable) -> dict:
        df = spark.createDataFrame(pa.table({"x": list(values)}))
        return dict(df.selectExpr("x", expression("x")).collect())

    return evaluate_expression


def read_money(text: str) -> tuple:
    digits = text.replace(".", "")
    if not re.fullmatch(r"[+-]?([0-9]+,?[0-9]*|,[0-9]+)", digits):
        return "malformed", None
    value = Decimal(digits.replace(",", ".")).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=200)
    )
    return ("ok", value) if abs(value) < 100_000_000 else ("overflow", None)


def read_date(text: str) -> tuple:
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return "malformed", None
    try:
        return "ok", date(*map(int, reversed(text.split("/"))))
    except ValueError:
        return "impossible", None


def read_sequence(text: str) -> tuple:
    if not (text.isascii() and text.isdigit()):
        return "malformed", None
    return ("ok", int(text)) if int(text) < 2**31 else ("overflow", None)


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


LONG_NUMBERS = [
    "9" * 60,
    "0" * 60 + "7",
    "0," + "0" * 60 + "9",
    "1,004" + "9" * 60,
    "2147483647",
    "2147483648",
]
MONEY_TEXTS = [
    *enumerate_strings("05.,- ", 5),
    *enumerate_strings("9,+e\n\t٣", 3),
    *LONG_NUMBERS,
    "99.999.999,994",
    "-99999999,995",
]
DATE_TEXTS = [
    f"{prefix}{day}/{month}/{year}{suffix}"
    for day in ("", "0", "1", "09", "29", "31", "001", "٣")
    for month in ("00", "2", "02", "10", "13", "-1")
    for year in ("0000", "0001", "1582", "1900", "2024", "9999", "25", "20250")
    for prefix, suffix in (("", ""), (" ", "  "), ("\t", ""), ("", "\n"), ("", " x"))
] + ["2025-06-30", "2025", "today", "--", "1/1/2025 1/1/2025", "", " "]
DATE_TEXTS += [
    "11/11/2011"[:start] + typo + "11/11/2011"[start + 2 :]
    for start in range(9)
    for typo in enumerate_strings("0/-+T \né", 2)
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "read", "texts"),
    [
        (FieldKind.MONEY, read_money, MONEY_TEXTS),
        (FieldKind.DATE, read_date, DATE_TEXTS),
        (
            FieldKind.SEQUENCE,
            read_sequence,
            [*enumerate_strings("07+-. \n٣", 4), *LONG_NUMBERS],
        ),
    ],
    ids=["money", "date", "sequence"],
)
def test_parsing_matches_python_reference(evaluate, configure, ansi, kind, read, texts):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        text: read(text.strip(" ")) if (text or "").strip(" ") else ("blank", None)
        for text in [None, *texts]
    }
    assert (
        evaluate(
            lambda text: f"({STATUS_FUNCTIONS[kind](text)}, {PARSERS[kind](text)})",
            expected,
        )
        == expected
    )


def test_formatted_amounts_round_trip(evaluate):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randrange(1 - 10**digits, 10**digits)).scaleb(-2)
        for digits in [*range(1, 11)] * 50
    ]
    parsed = evaluate(
        lambda amount: parse_money(f"substr({currency_text(amount)}, 4)"), amounts
    )
    assert parsed == {amount: amount for amount in amounts}


def test_all_dates_in_leap_cycle_round_trip(evaluate):
    days = map(
        date.fromordinal,
        range(date(2023, 1, 1).toordinal(), date(2027, 1, 1).toordinal()),
    )
    expected = {
        text: day
        for day in days
        for text in (f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}")
    }
    assert evaluate(parse_date, expected) == expected


EXAMPLES = {
    "currency text": (
        currency_text,
        {
            Decimal("1234.5"): "R$ 1.234,50",
            Decimal("-1234567.891"): "R$ -1.234.567,89",
            Decimal("0"): "R$ 0,00",
            Decimal("0.125"): "R$ 0,12",
            Decimal("0.135"): "R$ 0,14",
            Decimal("12345678901234567890.12"): "R$ 12.345.678.901.234.567.890,12",
            None: None,
        },
    ),
    "millions": (in_millions, {Decimal("2500000.00"): 2.5, None: None}),
    "days label": (
        days_label,
        {1: "1 dias", -3: "-3 dias", 1200: "1200 dias", None: None},
    ),
    "bands": (
        lambda days: bucket_label(days, (0, 1, 4), below="early"),
        {-1: "early", 0: "0", 1: "1-3", 3: "1-3", 4: "4+", None: "unknown"},
    ),
    "blank": (
        is_blank,
        {None: True, "": True, "  ": True, "\t": False, " ": False, "NULL": False},
    ),
    "cleaning": (clean_text, {" a b ": "a b", "  ": None, "a\t ": "a\t", None: None}),
    "length in code points": (
        lambda text: longer_than(text, 2),
        {"😀😀": False, "abc": True, " ab": True, None: False},
    ),
    "trimmed length": (
        lambda text: longer_than(text, 2, trimmed=True),
        {" éé ": False, " abc ": True},
    ),
    "loose equality": (
        lambda text: f"{collate_insensitive(text)} = 'São José'",
        {"SAO JOSE": True, "são josé": True, "SaoJose": False, "São-José": False},
    ),
    "words": (
        words,
        {"Ação, 2ª-feira!": ["acao", "ª", "feira"], "São": ["sao"], "12": []},
    ),
    "mean rounds half away from zero": (
        lambda total: decimal_mean(total, "20000L", 14),
        {
            Decimal("0.01"): Decimal("0.000001"),
            Decimal("-0.01"): Decimal("-0.000001"),
            None: None,
        },
    ),
    "ratio to zero": (
        lambda denominator: safe_divide("1", denominator),
        {4: 0.25, 0: None},
    ),
}


@pytest.mark.parametrize(("expression", "expected"), EXAMPLES.values(), ids=EXAMPLES)
def test_expression(evaluate, expression, expected):
    assert evaluate(expression, expected) == expected

"""Test plain PII detection against reference regexes, and obfuscated PII detection against known offsets.

All addresses and numbers are synthetic test data.
"""

from __future__ import annotations

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import assert_rows_equal
from viatica.llm.disguises import PREFILTER_PATTERN, DeobfuscatedText
from viatica.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    find_spans,
    mask_personal_data,
    masked,
)
from viatica.llm.queries import personal_data_spans

OBFUSCATED_PII = [
    ("email", "ana [at] example [dot] org"),
    ("email", "ana dot luz AT mail dot example dot com"),
    ("email", "ana.luz42 at example.org"),
    ("email", "ana(at)example(.)org"),
    ("email", "ana @ example . org"),
    ("email", "ana&#64;example&#46;org"),
    ("email", "ana at museum [dot] invalid"),
    ("email", "аna＠ex​аmple．org"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "١٩٢.٠.٢.٧"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "41l1-1111-111I-1111"),
    ("card", "four " + "one " * 14 + "one"),
    ("card", "4111 1111 eins eins 11 1111"),
    ("card", "4111 1111 one 111 1111"),
    ("phone", "plus one five five five, zero one zero, zero one nine nine"),
    ("phone", "+1 (five five five) O1O-0199"),
    ("phone", "five five five zero one zero zero one nine nine"),
]
NON_PII_TEXTS = [
    "Look at the dot com bubble, or meet at example.org at noon.",
    "One of two or three, 5 @ 3.50, version 1.2.3 and 999.1.1.1.",
    "4111 1111 1111 1112 fails its check, and +1 555 is too short.",
    "Привет, мир. Über zwölf Äpfel.",
]
FRAGMENTS = [
    *"@.+- ()\naZ%_é07１​",
    "255",
    "256",
    "4111111111111111",
    "1.2.3",
    "b.org",
    "one",
    " dot ",
    " at ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(number: str) -> bool:
        return (
            sum(
                sum(divmod(int(digit) << index % 2, 10))
                for index, digit in enumerate(number[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_query_reports_plain_spans_without_false_positives(spark, corpus):
    data_dir, rows = corpus
    expected = []
    for doc_id, text, *_ in rows:
        spans = reference_pii_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(personal_data_spans(spark, data_dir), expected)


@settings(deadline=None, max_examples=1500, database=None)
@given(TEXTS)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span[3]] == reference_pii_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()
    )


def test_obfuscated_pii_spans_map_to_source_offsets(spark):
    prefix = "Ｗrite 😀 to​ ﬁnd: "
    texts = [f"{prefix}{value}; thanks" for _, value in OBFUSCATED_PII] + [
        value for _, value in OBFUSCATED_PII
    ]
    spans = [
        (kind, start, start + len(value), True)
        for start in (len(prefix), 0)
        for kind, value in OBFUSCATED_PII
    ]
    actual = (
        find_personal_data(create_documents_df(spark, enumerate(texts + NON_PII_TEXTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in actual] == [[span] for span in spans] + [[]] * len(
        NON_PII_TEXTS
    )


def test_every_deobfuscated_character_maps_to_source_span():
    deobfuscated = DeobfuscatedText("ﬁ​x (dot) y")
    assert deobfuscated.text == "fix.y"
    assert [deobfuscated.source_span(i, i + 1) for i in range(5)] == [
        (0, 1),
        (0, 1),
        (2, 3),
        (3, 10),
        (10, 11),
    ]


def test_overlapping_spans_are_masked_with_one_placeholder():
    assert (
        masked("ana dot luz@example.org, 192.0.2.7, +1 555 010 0199.")
        == "<EMAIL>, <IP>, <PHONE>."
    )


def test_masking_preserves_schema_and_non_pii_data(odd_docs):
    masked_df = mask_personal_data(odd_docs)
    assert masked_df.dtypes == odd_docs.dtypes
    expected = [
        (i, text and text.replace("ana@example.org", "<EMAIL>"), "spans")
        for i, text, *_ in edge_case_rows()
    ]
    assert_rows_equal(masked_df.select("doc_id", "text", "spans.name"), expected)
    assert find_personal_data(odd_docs).filter("size(spans) > 0").count() == 1


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", "+1 (", "one ", "a at ", "a dot ", "O", " "]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 50_000 + "@")
    assert time.process_time() - start_time < 3

"""Detect and mask plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again on the deobfuscated text. Spans from the second
pass are mapped back to the original offsets, so only the identifier's characters are masked.
All patterns run in linear time, and no shuffle is required.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viatica.llm.batches import as_strings, map_text_column
from viatica.llm.disguises import PREFILTER_PATTERN, DeobfuscatedText

PII_KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row, with spans sorted by kind and start offset.

    Each span has a ``kind``, ``start`` and exclusive ``end`` code point offsets into the original
    text, and a ``disguised`` flag for obfuscated matches. Spans may overlap. Null or empty text has
    no spans. Duplicate rows and null ids are preserved, and all other columns are dropped.
    """
    return docs_df.select(
        "doc_id",
        map_text_column(_find_spans_batch, pa.list_(SPAN_TYPE), "text").alias("spans"),
    )


def mask_personal_data(docs_df: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged under the first span's placeholder. Other text and nulls are unchanged.
    """
    return docs_df.withColumn(
        "text", map_text_column(_mask_texts_batch, pa.string(), "text")
    )


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in ``text`` as tuples matching ``SPAN_TYPE``."""
    obfuscated_by_span = dict.fromkeys(_find_plain_spans(text), False)
    for span in _find_obfuscated_spans(text):
        obfuscated_by_span.setdefault(span, True)
    return sorted(
        ((*span, flag) for span, flag in obfuscated_by_span.items()),
        key=lambda span: (PII_KINDS.index(span[0]), span),
    )


def masked(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        find_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_plain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _find_emails(text))
    yield from (
        ("ip", *match.span())
        for match in _IP_PATTERN.finditer(text)
        if _is_ip(match[0])
    )
    yield from (
        ("card", *match.span())
        for match in _DIGIT_GROUPS_PATTERN.finditer(text)
        if _is_card_number(_extract_digits(match[0]))
    )
    yield from (
        ("phone", *match.span())
        for match in _PHONE_PATTERN.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    )


def _find_obfuscated_spans(source: str) -> Iterator[tuple[str, int, int]]:
    deobfuscated = DeobfuscatedText(source)
    if deobfuscated.text == source:
        return
    for kind, start, end in _find_plain_spans(deobfuscated.text):
        # Require emails to end in a letter, to avoid matching prices such as "3 @ 1.50".
        if kind != "email" or deobfuscated.text[end - 1].isalpha():
            yield kind, *deobfuscated.source_span(start, end)
    # Treat a long spelled-out number as a phone number even without a country code.
    for match in _DIGIT_GROUPS_PATTERN.finditer(deobfuscated.text):
        start, end = deobfuscated.source_span(*match.span())
        if (
            10 <= len(_extract_digits(match[0])) <= 15
            and end - start > 2 * len(match[0])
            and source[start].isalpha()
        ):
            if deobfuscated.text[match.start() - 1 : match.start()] != "+":
                yield "phone", start, end


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning outwards from each ``@`` to avoid testing every word as a local part."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()


def _is_ip(address: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in address.split(".")
    )


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10
        == 0
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _find_spans_batch(texts: pa.Array) -> list:
    return _apply_to_candidates(texts, find_spans, [[]] * len(texts))


def _mask_texts_batch(texts: pa.Array) -> list:
    return _apply_to_candidates(
        texts, masked, texts.cast(pa.large_binary()).to_pylist()
    )


def _apply_to_candidates(
    texts: pa.Array, func: Callable[[str], object], results: list
) -> list:
    """Apply ``func`` to texts that match the cheap PII prefilter, overwriting their entries in ``results``."""
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    )
    for index, text in zip(
        candidate_indices.to_pylist(), as_strings(texts.take(candidate_indices))
    ):
        results[index] = func(text)
    return results

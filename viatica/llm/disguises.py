"""Transducers that deobfuscate identifiers while tracking each character's source offset.

Each transducer rewrites some spans of a text and leaves the rest unchanged. Its list of edits
maps output spans back to input spans, so a match in the fully deobfuscated text can be traced to
the exact characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

# (start, end, replacement), with offsets into the transducer's input.
Edit = tuple[int, int, str]

# Cyrillic and Greek homoglyphs of Latin letters, plus hyphen and full stop variants.
_HOMOGLYPH_MAP = {
    **dict(zip("аеіјкорсѕухАВЕІЈКМНОРСЅТУХ", "aeijkopcsyxABEIJKMHOPCSTYX")),
    **dict(zip("αικνορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopABEZHIKMNOPTYX")),
    **dict(zip("‐‑‒–−。", "-----.")),
}
# The names of the digits 0 to 9 in English, German, French, Spanish and Portuguese.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zero um dois três quatro cinco seis sete oito nove",
)
# Common and reserved top-level domains, excluding those that are everyday English words.
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|mil|info|biz|dev|app|xyz|io|co|eu|uk|de|fr|es|pt|br|ca|ch|nl|ru|cn|jp|au|example|test"

_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGIT_BY_NAME)})"
_OPEN, _CLOSE = r"[\[({<_] ?", r" ?[\])}>_]"
_BRACKETED_DOT = rf"{_OPEN}(?:dot|punkt|point|punto|ponto|\.){_CLOSE}"
_BRACKETED_AT = f"{_OPEN}(?:at|arroba|arobase|@){_CLOSE}"
_DOT = f"(?: ?{_BRACKETED_DOT} ?| (?:dot|punkt|punto|ponto|[.]) |&#46;)"
_AT = f"(?: ?{_BRACKETED_AT} ?| (?:at|arroba|@) |&#64;|%40)"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}"
_SEPARATOR = f"(?:{_DOT}|[ ,.()-]{{1,2}})"

# RE2-compatible prefilter that matches every text a transducer could turn into an identifier.
PREFILTER_PATTERN = rf"(?i)[0-9@]|[^\x00-\x7f\xc0-\xff]|{_DOT}|{_BRACKETED_AT}| (?:at|arroba) [\w-]+\.\w|\b{_DIGIT_NAME_PATTERN}{_SEPARATOR}{_DIGIT_NAME_PATTERN}\b"

_NORMALIZATION_CANDIDATE = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_DIGITS_AND_LOOKALIKES = re.compile(r"\b(?=[OoIl]{0,8}[0-9])[0-9OoIl]++\b")
_LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")
_NUMBER = re.compile(
    rf"\b(?:plus )?(?:{_DIGIT_NAME_PATTERN}|[0-9]++)\b(?:{_SEPARATOR}(?:{_DIGIT_NAME_PATTERN}|[0-9]++)\b)++",
    re.IGNORECASE,
)
_NAMED_DIGIT = re.compile(
    rf"\b({_DIGIT_NAME_PATTERN})\b(?:(?:,? |-)(?={_DIGIT_NAME_PATTERN}\b|[0-9]))?",
    re.IGNORECASE,
)
_OBFUSCATED_DOT = re.compile(rf"(?<=\w){_DOT}(?=\w)", re.IGNORECASE)
_OBFUSCATED_AT = re.compile(rf"(?<=\w){_AT}(?=\w)", re.IGNORECASE)
_DOMAIN = re.compile(
    rf"(?!(?:the|an?|this|that|www)\b)(?:{_DOMAIN_LABEL}(?:\.|{_DOT})){{1,8}}(?:{_TOP_LEVEL_DOMAINS})\b|{_DOMAIN_LABEL} ?{_BRACKETED_DOT} ?\w",
    re.IGNORECASE,
)
_LOCAL_PART_SUFFIX = re.compile(r"(?:[a-z][._+]\w+|[a-z][0-9]+)\Z", re.IGNORECASE)
_MAX_LOCAL_PART_LENGTH = 64


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalize full-width, styled and non-Latin homoglyphs to ASCII, and remove invisible characters."""
    for match in _NORMALIZATION_CANDIDATE.finditer(text):
        if (normalized := _normalize_char(match[0])).isascii():
            yield *match.span(), normalized


def letters_for_digits(text: str) -> Iterator[Edit]:
    """Replace letters used as digits, e.g. ``41l1 O000`` becomes ``4111 0000``."""
    for match in _DIGITS_AND_LOOKALIKES.finditer(text):
        if not match[0].isdigit():
            yield *match.span(), match[0].translate(_LETTER_TO_DIGIT)


def spelled_ats(text: str) -> Iterator[Edit]:
    """Replace ``[at]`` and similar forms with ``@``.

    The bare word is replaced only before a domain, and only if that domain has an obfuscated dot
    or the preceding text looks like an email local part.
    """
    for match in _OBFUSCATED_AT.finditer(text):
        if match[0].strip().isalpha():
            domain = _DOMAIN.match(text, match.end())
            prefix = text[
                max(0, match.start() - _MAX_LOCAL_PART_LENGTH) : match.start()
            ]
            if not (
                domain
                and (
                    _OBFUSCATED_DOT.search(domain[0])
                    or _LOCAL_PART_SUFFIX.search(prefix)
                )
            ):
                continue
        yield *match.span(), "@"


def spelled_digits(text: str) -> Iterator[Edit]:
    """Replace spelled-out digits, e.g. ``plus one five 5`` becomes ``+155``.

    If a number's only spelled-out digit is at either end, it is treated as an ordinary word.
    """
    for number in _NUMBER.finditer(text):
        matches = [
            match
            for match in _NAMED_DIGIT.finditer(text, *number.span())
            if match[1].lower() in _DIGIT_BY_NAME
        ]
        if len(matches) > 1 or number[0][0].isdigit() and number[0][-1].isdigit():
            if number[0].lower().startswith("plus "):
                yield number.start(), number.start() + len("plus "), "+"
            yield from (
                (*match.span(), _DIGIT_BY_NAME[match[1].lower()]) for match in matches
            )


def spelled_dots(text: str) -> Iterator[Edit]:
    """Replace ``dot``, ``(dot)``, ``[.]`` and similar forms between two words with ``.``."""
    return ((*match.span(), ".") for match in _OBFUSCATED_DOT.finditer(text))


TRANSDUCERS: tuple[Callable[[str], Iterator[Edit]], ...] = (
    homoglyphs,
    letters_for_digits,
    spelled_ats,
    spelled_digits,
    spelled_dots,
)


class DeobfuscatedText:
    """The ``text`` produced by applying all transducers, with offset mappings back to the source."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in TRANSDUCERS:
            if edits := list(transducer(self.text)):
                self._apply(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that corresponds to ``text[start:end]``."""
        for alignment in reversed(self._alignments):
            start = _source_span(alignment, start)[0]
            end = _source_span(alignment, end - 1)[1]
        return start, end

    def _apply(self, edits: list[Edit]) -> None:
        """Apply the edits, recording each one's alignment as (output start, output end, input start, input end)."""
        parts, alignment = [], [(0, 0, 0, 0)]
        for start, end, replacement in edits:
            _, output_offset, _, input_offset = alignment[-1]
            parts += self.text[input_offset:start], replacement
            output_offset += start - input_offset
            alignment.append(
                (output_offset, output_offset + len(replacement), start, end)
            )
        self.text = "".join(parts) + self.text[alignment[-1][3] :]
        self._alignments.append(alignment)


def _source_span(
    alignment: list[tuple[int, int, int, int]], offset: int
) -> tuple[int, int]:
    """Map the character at ``offset`` in a transducer's output to its input span."""
    _, output_end, start, end = alignment[
        bisect_right(alignment, offset, key=lambda edit: edit[0]) - 1
    ]
    return (
        (start, end)
        if offset < output_end
        else (end + offset - output_end, end + offset - output_end + 1)
    )


@cache
def _normalize_char(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    return _HOMOGLYPH_MAP.get(character) or unicodedata.normalize("NFKC", character)

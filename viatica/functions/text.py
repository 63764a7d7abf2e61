"""Text cleaning expressions. Only ASCII spaces are trimmed; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

# Western European accented letters and their unaccented equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"
# The same accents as combining marks: grave, acute, circumflex, tilde, diaeresis, ring, cedilla.
_COMBINING_MARKS = "\u0300\u0301\u0302\u0303\u0308\u030a\u0327"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces. Never evaluates to null."""
    return f"({text} IS NULL OR trim({text}) = '')"


def clean_text(text: str) -> str:
    """Trim the text and convert empty strings to null."""
    return f"nullif(trim({text}), '')"


def longer_than(text: str, limit: int, *, trimmed: bool = False) -> str:
    """Check whether the text has more than ``limit`` code points. Never evaluates to null.

    The cheap byte-length check short-circuits for nearly every value, so code points are
    counted only when the byte length exceeds the limit.
    """
    text_expr = f"trim({text})" if trimmed else text
    return f"({text} IS NOT NULL AND octet_length({text}) > {limit} AND length({text_expr}) > {limit})"


def collate_insensitive(text: str) -> str:
    """Apply a collation that ignores case, accents and Unicode composition."""
    return f"collate({text}, 'UNICODE_CI_AI')"


def fold_case_and_accents(text: str) -> str:
    """Lowercase the text and strip Western European accents."""
    return f"translate(lower({text}), '{_ACCENTED}{_COMBINING_MARKS}', '{_UNACCENTED}')"


def words(text: str) -> str:
    """Tokenize the text into an array of lowercase, unaccented words. Digits and punctuation are delimiters."""
    return rf"regexp_extract_all({fold_case_and_accents(text)}, r'\p{{L}}+', 0)"

"""Look up a letter's Unicode script by code point range."""

from __future__ import annotations

import numpy as np

# The first code point of each range and its script. A range ends where the next begins.
_SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "Other"),
    (0x0750, "Arabic"),
    (0x0780, "Other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "Other"),
    (0x1780, "Khmer"),
    (0x1800, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3400, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xF900, "Han"),
    (0xFB00, "Other"),
    (0x20000, "Han"),
)
SCRIPTS = tuple(dict.fromkeys(script for _, script in _SCRIPT_RANGES))

_RANGE_STARTS = np.array([start for start, _ in _SCRIPT_RANGES])
_RANGE_SCRIPT_INDICES = np.array(
    [SCRIPTS.index(script) for _, script in _SCRIPT_RANGES], np.int8
)


def get_script_indices(code_points: np.ndarray) -> np.ndarray:
    """Return the index into ``SCRIPTS`` for each code point."""
    return _RANGE_SCRIPT_INDICES[
        np.searchsorted(_RANGE_STARTS, code_points, "right") - 1
    ]

"""Extract word features for language identification: Unicode scripts and character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np

from viatica.llm.arrays import combine_hashes, segment_sums
from viatica.llm.scripts import SCRIPTS, get_script_indices

MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
NUM_FEATURES = 2**_FEATURE_BITS
NO_FEATURE = 0

_NO_SCRIPT = len(SCRIPTS)
_SPACE = ord(" ")


class NormalizedWords:
    """Lowercased words concatenated into one character array, each preceded by a space.

    Characters other than letters and combining marks are also treated as spaces.
    """

    def __init__(self, words: list[bytes]) -> None:
        joined_text = (
            b" ".join([b"", *words, b" " * MAX_NGRAM_LENGTH])
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        self.edges = np.flatnonzero(code_points == _SPACE)[: len(words) + 1]

        unique_code_points = np.flatnonzero(np.bincount(code_points))
        categories = np.array(
            [
                unicodedata.category(chr(code_point))[0]
                for code_point in unique_code_points.tolist()
            ]
        )
        char_lookup = np.zeros(unique_code_points[-1] + 1, np.uint64)
        script_lookup = np.zeros(unique_code_points[-1] + 1, np.int8)
        char_lookup[unique_code_points] = np.where(
            np.isin(categories, ["L", "M"]), unique_code_points, _SPACE
        )
        script_lookup[unique_code_points] = np.where(
            categories == "L", get_script_indices(unique_code_points), _NO_SCRIPT
        )
        self._characters = char_lookup[code_points]
        self._scripts = script_lookup[code_points]

    def letters_by_script(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each script present and its letter count per word."""
        for script_index in np.flatnonzero(np.bincount(self._scripts)[:_NO_SCRIPT]):
            yield script_index, segment_sums(self._scripts == script_index, self.edges)

    def grams(self) -> Iterator[np.ndarray]:
        """For each n up to ``MAX_NGRAM_LENGTH``, yield the hashed feature index of the n-gram at each position.

        An n-gram may start or end with a space. Those with an interior space or no letters map to ``NO_FEATURE``.
        """
        num_chars = self.edges[-1]
        is_letter = self._characters != _SPACE
        hashes = np.ones(num_chars, np.uint64)
        no_inner_space = np.ones(num_chars, bool)
        has_letter = np.zeros(num_chars, bool)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = combine_hashes(
                hashes + self._characters[offset : offset + num_chars], np.uint64(0)
            )
            has_letter |= is_letter[offset : offset + num_chars]
            yield np.where(
                no_inner_space & has_letter,
                (hashes >> (64 - _FEATURE_BITS)).view(np.int64),
                NO_FEATURE,
            )
            if offset:
                no_inner_space &= is_letter[offset : offset + num_chars]

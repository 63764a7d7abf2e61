"""Vectorized word splitting. A word is a run of characters other than space, tab and ASCII line breaks."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from viatica.llm.arrays import combine_hashes, lengths_to_offsets, concat_ranges, mix64
from viatica.llm.batches import binary_array, flatten_binary, map_text_column

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


class Words:
    """Word offsets into the UTF-8 bytes of a batch of texts."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.text_edges = flatten_binary(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.text_edges] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        # Words are indexed across the whole batch; text i spans the word indices edges[i]:edges[i + 1].
        self.edges = np.searchsorted(self.starts, self.text_edges)
        self.counts = np.diff(self.edges)

    @property
    def vocabulary(self) -> list[bytes]:
        """The distinct words."""
        return self._encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and 64-bit hash of each ``length``-word window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        window_starts = concat_ranges(self.edges[:-1], counts)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64
        )[self.ids]
        hashes = word_hashes
        for offset in range(1, length):
            hashes = combine_hashes(hashes[:-1], word_hashes[offset:])
        return (
            np.repeat(np.arange(len(counts)), counts),
            window_starts,
            mix64(hashes[window_starts]),
        )

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), byte_offsets
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in each text, or 0 for null."""
    return map_text_column(lambda texts: Words(texts).counts, pa.int64(), text)

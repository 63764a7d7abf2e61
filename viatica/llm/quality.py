"""Text quality filters based on word counts, repetition and compression ratio bands.

Both the full text and its chunks are checked, since a repetitive section and an incompressible
section can average out to a normal ratio. Given a set of rules, each text is evaluated independently,
so no shuffle is required. Rules fitted to a corpus can be saved and reused for new documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from viatica.llm.arrays import (
    combine_hashes,
    window_coverage_mask,
    lengths_to_offsets,
    duplicate_mask,
    segment_sums,
)
from viatica.llm.batches import as_bytes, binary_array, map_text_column
from viatica.llm.compression import (
    GENERAL_BANDS,
    LEVEL,
    Bands,
    CompressionStats,
    chunk_offsets,
    fit_bands,
)
from viatica.llm.words import Words

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUALITY_RESULT_TYPE = pa.struct(
    {
        **dict.fromkeys(_COUNT_FIELDS, pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "ratio": pa.float64(),
        "odd_share": pa.float64(),
        "reason": pa.string(),
    }
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter."""

    fewest_words: int = 10
    repeat_window: int = 5
    most_repeat_percent: int = 20
    level: int = LEVEL
    bands: Bands = GENERAL_BANDS
    chunk_bytes: int = 1024
    chunk_bands: Bands = GENERAL_BANDS
    # Maximum fraction of a text's bytes in chunks outside their compression band.
    most_odd_share: float = 0.25


def fit_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> QualityRules:
    """Return ``rules`` with the text and chunk bands narrowed by ``fit_bands`` in one pass over all documents."""
    bands, chunk_bands = fit_bands(
        docs_df, rules.bands, rules.chunk_bands, rules.chunk_bytes, rules.level
    )
    return replace(rules, bands=bands, chunk_bands=chunk_bands)


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and the ``evaluate_text_quality`` fields for every row, including duplicates and null ids."""
    return docs_df.select(
        "doc_id", evaluate_text_quality("text", rules).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep rows whose ``text`` passes the quality rules, preserving all columns regardless of their names."""
    return docs_df.filter(evaluate_text_quality("text", rules).kept)


def evaluate_text_quality(
    text: Column | str = "text", rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct column with quality metrics for the full text and a ``kept`` flag.

    * ``n_words``, ``word_chars``: number of words and their total length in code points
    * ``n_symbols``: number of characters from ``#*$%&|<>``
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: number of words covered by an n-gram of ``repeat_window`` words that repeats in the text
    * ``base_failed``: whether the text has too few words or too many repeated words
    * ``ratio``: Zstandard-compressed size divided by UTF-8 size
    * ``odd_share``: fraction of bytes in chunks outside their compression band
    * ``reason``: too_short, repeated_words, repetitive, incompressible, odd_chunks, or null if kept

    Null or empty text has zero counts and a null ratio, and is rejected as too short.
    """
    return map_text_column(
        partial(_evaluate_batch, rules=rules), QUALITY_RESULT_TYPE, text
    )


def _evaluate_batch(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = Words(texts)
    byte_lengths = np.diff(words.text_edges)
    whitespace_counts = byte_lengths - segment_sums(
        words.ends - words.starts, words.edges
    )
    repeated_word_counts = segment_sums(
        _find_repeated_words(words, rules.repeat_window), words.edges
    )
    counts = (
        words.counts,
        np.diff(words.code_points_before(words.text_edges)) - whitespace_counts,
        np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[words.data]), words.text_edges)
        ),
        [_count_duplicate_lines(text) for text in as_bytes(texts)],
        repeated_word_counts,
    )
    compression_stats = CompressionStats(words.data, words.text_edges, rules.level)
    below_band, above_band = compression_stats.outside(rules.bands)
    outlier_fraction = _count_outlier_chunk_bytes(words, rules) / np.maximum(
        byte_lengths, 1
    )
    failure_masks = {
        "too_short": words.counts < rules.fewest_words,
        "repeated_words": 100 * repeated_word_counts
        > rules.most_repeat_percent * words.counts,
        "repetitive": below_band,
        "incompressible": above_band,
        "odd_chunks": outlier_fraction > rules.most_odd_share,
    }
    reasons = np.select(list(failure_masks.values()), list(failure_masks), "")
    passed = reasons == ""
    base_failed = failure_masks["too_short"] | failure_masks["repeated_words"]
    ratios = pa.array(compression_stats.ratios, mask=byte_lengths == 0)
    field_arrays = (
        *counts,
        base_failed,
        passed,
        ratios,
        outlier_fraction,
        pa.array(reasons, mask=passed),
    )
    return pa.StructArray.from_arrays(field_arrays, fields=list(QUALITY_RESULT_TYPE))


def _find_repeated_words(words: Words, length: int) -> np.ndarray:
    """Return a mask of words covered by an n-gram that repeats within the same text.

    Candidates are found by hash, then compared by word ids to rule out collisions.
    """
    text_indices, ngram_starts, hashes = words.windows(length)
    hashes = combine_hashes(hashes, text_indices.astype(np.uint64))
    order = np.argsort(hashes)
    candidates = order[duplicate_mask(hashes[order])]
    ngram_starts = ngram_starts[candidates]
    ngram_keys = np.column_stack(
        [
            text_indices[candidates],
            *(words.ids[ngram_starts + offset] for offset in range(length)),
        ]
    )
    encoded_keys = binary_array(
        ngram_keys.ravel(), np.arange(len(ngram_starts) + 1) * (length + 1)
    ).dictionary_encode()
    ngram_ids = encoded_keys.indices.to_numpy()
    return window_coverage_mask(
        ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1], length, len(words.starts)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_outlier_chunk_bytes(words: Words, rules: QualityRules) -> np.ndarray:
    """Count each text's bytes in chunks outside their compression band.

    The last chunk may be shorter and is checked against the band for its own length.
    """
    offsets, chunk_counts = chunk_offsets(words.text_edges, rules.chunk_bytes)
    below_band, above_band = CompressionStats(words.data, offsets, rules.level).outside(
        rules.chunk_bands
    )
    return segment_sums(
        np.diff(offsets) * (below_band | above_band), lengths_to_offsets(chunk_counts)
    )

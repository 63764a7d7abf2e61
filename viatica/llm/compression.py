"""Zstandard compression ratios of texts, and the expected ratio band for each text length.

Prose compresses within a narrow range of ratios. Templates and spam compress more, and encoded or random
data much less. The range depends on length, because the compressor needs enough input to find redundancy.
The general bands are wide enough for any prose; bands fitted to a corpus also catch milder outliers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from viatica.llm.arrays import concat_ranges
from viatica.llm.batches import (
    binary_array,
    flatten_binary,
    configure_workers,
    iter_slices,
)
from viatica.operators.frames import summarize

# Each band is (text length in bytes, min ratio, max ratio), where ratio is compressed size / original size.
# Limits between bands are interpolated over log length.
Bands = tuple[tuple[float, float, float], ...]

GENERAL_BANDS: Bands = (
    (32, 0.60, 1.50),
    (64, 0.52, 1.20),
    (128, 0.46, 1.10),
    (256, 0.40, 0.86),
    (512, 0.36, 0.77),
    (1024, 0.32, 0.70),
    (2048, 0.29, 0.65),
    (4096, 0.26, 0.61),
    (16384, 0.22, 0.57),
    (65536, 0.18, 0.55),
)
LEVEL = 3

# Lengths are bucketed into log-scale steps, up to the maximum text size of 2 GiB.
_STEPS_PER_DOUBLING = 4
_LAST_STEP = 31 * _STEPS_PER_DOUBLING
# The lower limit is this many IQRs below the first quartile, and at least this fraction below the median.
_FENCE, _LEAST_MARGIN = 1.5, 0.07
# The upper limit is equally far above the third quartile, and at least this fraction of the way from the median
# to the general upper limit. This allows for prose with a larger vocabulary, such as bilingual text.
_MIN_HEADROOM = 1 / 3
# Allowance for a few addresses or keys inflating the compressed size, which matters for short texts.
_SLACK_BYTES = 64
# Ratios of short texts are noisy, so every margin is at least this value divided by sqrt(length).
_NOISE_SCALE = 2
# Weight, in number of texts, of the prior estimated from the preceding length buckets.
_PRIOR_WEIGHT = 10
# Margins widen by this fraction for each doubling of length without samples.
_UNCERTAINTY_PER_DOUBLING = 0.01
# Texts outside the minimum band count only within this many median absolute deviations of the expected median.
_FENCE_MULTIPLIER = 3
# Weight, in number of texts, of the general bands relative to the whole corpus.
_GENERAL_BAND_WEIGHT = 2
_NEIGHBOURING_STEPS = 2
_QUARTILES = (0.25, 0.5, 0.75)
# Fixed-point weight of one text, split across its chunks. Integers keep the sum independent of order.
_WEIGHT_SCALE = 1 << 16
# Segments of similar length and ratio count as duplicates if this many bytes match, starting at their midpoints.
_EXCERPT_BYTES = 16


class CompressionStats:
    """Compression ``ratios`` of the segments of UTF-8 ``data`` between ``offsets``, each compressed independently."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, level: int) -> None:
        compress = zstandard.ZstdCompressor(level=level).compress
        view = memoryview(data)
        self._sizes = np.maximum(np.diff(offsets), 1)
        self.ratios = [
            len(compress(view[a:b]))
            for a, b in zip(offsets.tolist(), offsets[1:].tolist())
        ] / self._sizes
        continuation_bytes = np.diff(
            np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), offsets)
        )
        self._density = np.maximum(self._sizes - continuation_bytes, 1) / self._sizes

    @property
    def latin_ratios(self) -> np.ndarray:
        """Compression ratios adjusted for multi-byte alphabets, which compress better than Latin."""
        return self.ratios / np.sqrt(self._density)

    def outside(self, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the segments below and above their band, ignoring those shorter than the first band.

        Ideographs compress worse than Latin, so multi-byte characters also raise the upper limit.
        """
        low, high = _interpolate_limits(bands, self._sizes)
        eligible = self._sizes >= bands[0][0]
        return eligible & (self.latin_ratios < low), eligible & (
            self.ratios > high + (1 - self._density) / 4
        )


def chunk_offsets(
    offsets: np.ndarray, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk offsets and per-text chunk counts for the texts delimited by ``offsets``."""
    counts = -(-np.diff(offsets) // chunk_bytes)
    starts = (
        np.repeat(offsets[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * chunk_bytes
    )
    return np.append(starts, offsets[-1]), counts


def fit_bands(
    docs: DataFrame, bands: Bands, chunk_bands: Bands, chunk_bytes: int, level: int
) -> tuple[Bands, Bands]:
    """Narrow the whole-text and chunk bands to the corpus's Tukey fences at each length.

    Measures every ``text`` in a single pass and counts duplicates once. Skips nulls and segments that are
    outside the given bands or too short to evaluate. If no samples remain, the bands are returned unchanged.
    """
    configure_workers(docs.sparkSession)

    def compute_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                data, offsets = flatten_binary(batch["text"][rows])
                boundaries, counts = chunk_offsets(offsets, chunk_bytes)
                yield _normalized_ratios(
                    "text", data, offsets, np.diff(offsets), bands, level
                )
                yield _normalized_ratios(
                    "chunk",
                    data,
                    boundaries,
                    np.repeat(np.diff(offsets), counts),
                    chunk_bands,
                    level,
                )

    texts_df = docs.selectExpr("CAST(text AS string) AS text")
    ratios_df = texts_df.mapInArrow(
        compute_ratios,
        "unit string, step long, standing double, votes long, excerpt binary",
    )
    weight_expr = (
        f"sum(votes) / {_WEIGHT_SCALE} / count(*) * approx_count_distinct(excerpt)"
    )
    histogram = summarize(
        ratios_df, ["unit", "step", "standing"], texts=weight_expr
    ).toArrow()
    histogram = histogram.sort_by([("step", "ascending"), ("standing", "ascending")])
    is_chunk = pc.field("unit") == "chunk"
    return _narrow_bands(bands, histogram.filter(~is_chunk)), _narrow_bands(
        chunk_bands, histogram.filter(is_chunk)
    )


def _normalized_ratios(
    unit: str,
    data: np.ndarray,
    offsets: np.ndarray,
    text_sizes: np.ndarray,
    bands: Bands,
    level: int,
) -> pa.RecordBatch:
    """Compute each segment's length bucket (``step``) and its ratio divided by the band midpoint (``standing``).

    Normalized ratios vary slowly with length, so lengths can be pooled. They are rounded to keep
    the histogram small regardless of corpus size.
    """
    stats = CompressionStats(data, offsets, level)
    sizes = np.diff(offsets)
    below, above = stats.outside(bands)
    in_band = (sizes >= bands[0][0]) & ~below & ~above
    starts = offsets[:-1][in_band]
    sizes = sizes[in_band]
    excerpts = data[
        starts[:, None]
        + np.minimum(
            sizes[:, None] // 2 + np.arange(_EXCERPT_BYTES), sizes[:, None] - 1
        )
    ]
    return pa.record_batch(
        {
            "unit": pa.repeat(unit, len(sizes)),
            "step": np.rint(np.log2(sizes) * _STEPS_PER_DOUBLING).astype(np.int64),
            "standing": (
                stats.latin_ratios[in_band]
                / np.mean(_interpolate_limits(bands, sizes), axis=0)
            ).round(3),
            "votes": -(-_WEIGHT_SCALE * sizes // text_sizes[in_band]),
            "excerpt": binary_array(
                excerpts.ravel(), np.arange(len(sizes) + 1) * _EXCERPT_BYTES
            ),
        }
    )


def _narrow_bands(bands: Bands, histogram: pa.Table) -> Bands:
    """Derive band limits from the quartiles of the normalized ratios, working outwards from the median length.

    Each length bucket blends its own quartiles with a prior from the preceding buckets, weighted by
    sample count, so sparse buckets shrink towards the well-populated ones. A rolling median over
    neighbouring buckets keeps a single outlier bucket from skewing the limits.
    """
    if not histogram.num_rows:
        return bands
    steps = np.arange(
        math.floor(math.log2(bands[0][0]) * _STEPS_PER_DOUBLING), _LAST_STEP + 1
    )
    lengths = np.maximum(2 ** (steps / _STEPS_PER_DOUBLING), bands[0][0])
    lows, highs = _interpolate_limits(bands, lengths)
    midpoints = (lows + highs) / 2
    buckets = histogram["step"].to_numpy() - steps[0]
    norm_ratios = histogram["standing"].to_numpy()
    weights = histogram["texts"].to_numpy()

    median_bucket = int(_weighted_quantiles(buckets, weights, 0.5))
    window_size = 2 * _NEIGHBOURING_STEPS + 1
    quartiles = np.empty((len(steps), 3))
    uncertainties = np.empty(len(steps))
    for bucket_range in (
        range(median_bucket, -1, -1),
        range(median_bucket, len(steps)),
    ):
        history = [_weighted_quantiles(norm_ratios, weights, _QUARTILES)] * window_size
        uncertainty = 0.0
        for bucket in bucket_range:
            prior = np.median(history[-window_size:], axis=0)
            rows = np.flatnonzero(buckets == bucket)
            uncertainty += _UNCERTAINTY_PER_DOUBLING / _STEPS_PER_DOUBLING
            ratios = norm_ratios[rows] * midpoints[bucket]
            median = prior[1] * midpoints[bucket]
            min_band = _minimum_band(
                median, lengths[bucket], uncertainty, highs[bucket]
            )
            rows = rows[_inlier_mask(ratios, weights[rows], median, *min_band)]
            confidence = weights[rows].sum() / (weights[rows].sum() + _PRIOR_WEIGHT)
            history.append(
                confidence
                * _weighted_quantiles(norm_ratios[rows], weights[rows], _QUARTILES)
                + (1 - confidence) * prior
            )
            uncertainty *= 1 - confidence
            quartiles[bucket], uncertainties[bucket] = history[-1], uncertainty

    padded = np.pad(quartiles, ((_NEIGHBOURING_STEPS,), (0,)), "reflect")
    q1, median, q3 = (
        np.median(sliding_window_view(padded, window_size, axis=0), axis=2).T
        * midpoints
    )
    min_band_low, min_band_high = _minimum_band(median, lengths, uncertainties, highs)
    floors = np.maximum(np.minimum(q1 - _FENCE * (q3 - q1), min_band_low), lows)
    ceilings = np.minimum(np.maximum(q3 + _FENCE * (q3 - q1), min_band_high), highs)
    shrinkage = _GENERAL_BAND_WEIGHT / (weights.sum() + _GENERAL_BAND_WEIGHT)
    floors = floors + shrinkage * (lows - floors)
    ceilings = ceilings + shrinkage * (highs - ceilings)
    return tuple(zip(lengths.tolist(), floors.tolist(), ceilings.tolist()))


def _minimum_band(
    median: np.ndarray,
    length: np.ndarray,
    uncertainty: np.ndarray,
    general_high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the narrowest band allowed around a median, however low the variance at that length."""
    margin = np.maximum(_LEAST_MARGIN, _NOISE_SCALE / np.sqrt(length))
    headroom = (
        np.maximum(_MIN_HEADROOM * (general_high - median), _SLACK_BYTES / length)
        / median
    )
    return median * (1 - margin - uncertainty), median * (
        1 + np.maximum(margin, headroom) + uncertainty
    )


def _inlier_mask(
    ratios: np.ndarray, weights: np.ndarray, median: float, low: float, high: float
) -> np.ndarray:
    """Return a mask of the ratios between ``low`` and ``high``, or within a threshold of the expected ``median``.

    Outliers inflate the spread on their side of the median, so the narrower side sets the threshold. This
    excludes junk that is well separated from prose, even at lengths where it is the majority.
    """
    deviations = np.abs(ratios - median)
    sides = (ratios <= median, ratios >= median)
    threshold = _FENCE_MULTIPLIER * min(
        _weighted_quantiles(deviations[side], weights[side], 0.5) for side in sides
    )
    return (low <= ratios) & (ratios <= high) | (deviations <= threshold)


def _weighted_quantiles(
    values: np.ndarray, weights: np.ndarray, quantiles: float | tuple[float, ...]
) -> np.ndarray:
    """Return the weighted quantiles of ``values``, or zeros if it is empty."""
    if not len(values):
        return np.zeros_like(quantiles)
    return np.quantile(values, quantiles, weights=weights, method="inverted_cdf")


def _interpolate_limits(
    bands: Bands, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths, lows, highs = zip(*bands)
    return np.interp(np.log(sizes), np.log(lengths), lows), np.interp(
        np.log(sizes), np.log(lengths), highs
    )

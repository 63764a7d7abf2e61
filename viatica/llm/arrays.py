"""NumPy helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each integer sequence, or 0 if it is empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once. The input must be sorted."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Mark which of ``size`` positions are covered by windows of ``length`` at ``starts``, which must be distinct."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Apply one step of a polynomial hash over uint64 values."""
    return prefix_hashes * _GOLDEN + next_hashes


class TimeMajorLayout:
    """Time-major ordering of a ragged array, for vectorizing sequential algorithms across sequences.

    ``order`` indexes the first element of every sequence, then the second, and so on.
    """

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.order = starts[
            concat_ranges(np.zeros_like(n_active), n_active)
        ] + np.repeat(np.arange(len(n_active)), n_active)
        self._fronts = lengths_to_offsets(n_active)

    def steps(self, *, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield pairs of equal-length slices into the time-major order: one step's elements and their successors."""
        step_indices = range(len(self._fronts) - 2)
        for step in reversed(step_indices) if backwards else step_indices:
            start, next_start, next_end = self._fronts[step : step + 3].tolist()
            yield slice(start, start + next_end - next_start), slice(
                next_start, next_end
            )

    def in_given_order(self, values: np.ndarray) -> np.ndarray:
        restored = np.empty_like(values)
        restored[self.order] = values
        return restored

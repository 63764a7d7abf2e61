"""Fuzzy-matching keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and each of its single-bit neighbours gives at most six codeword indices. Two words that
differ in at most two bits share a neighbour, and therefore an index (based on Berkovich and
El-Qawasmeh, 2000).

A fingerprint is split into three segments of two halves each. For any four differing bits, some
segment contains at most two of them while two of the other four halves contain none. Each key
therefore combines a codeword index of one segment with the exact bits of two other halves. This gives
about 96 keys of about 32 bits, and near-duplicate fingerprints are guaranteed to share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np

from viatica.llm.arrays import combine_hashes, mix64

# The generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR_POLYNOMIAL = 0b101011100011
WORD_BITS, CHECK_BITS = 23, 11
MAX_INDICES = 6

# Bit offsets that delimit the halves. Segment s consists of halves 2s and 2s + 1.
_SEGMENT_BOUNDARIES = (0, 11, 22, 33, 43, 54, 64)
# For Hamming distances 0 to 5, the number of halves guaranteed to match outside a segment differing in at most 2 bits.
_INTACT_HALVES = (4, 4, 3, 2, 2, 1)
MAX_SUPPORTED_DISTANCE = len(_INTACT_HALVES) - 1


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in ``words`` and the indices of their nearby codewords."""
    corrections = _build_correction_table()[_compute_syndromes(words)]
    rows, columns = np.nonzero(corrections >= 0)
    return rows, (words[rows] >> CHECK_BITS) ^ corrections[rows, columns]


def generate_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unsigned fingerprints and their keys. Any two within ``max_distance`` bits share a key."""
    masks = [
        2**end - 2**start
        for start, end in zip(_SEGMENT_BOUNDARIES, _SEGMENT_BOUNDARIES[1:])
    ]
    for half in range(0, len(masks), 2):
        segments = (
            fingerprints & np.uint64(masks[half] + masks[half + 1])
        ) >> _SEGMENT_BOUNDARIES[half]
        rows, indices = find_nearby_codewords(segments.astype(np.int64))
        key_fingerprints = fingerprints[rows]
        indices = indices.astype(np.uint64) << _SEGMENT_BOUNDARIES[half]
        for intact_masks in combinations(
            masks[:half] + masks[half + 2 :], _INTACT_HALVES[max_distance]
        ):
            mask = np.uint64(sum(intact_masks))
            yield key_fingerprints, combine_hashes(
                mix64(key_fingerprints & mask | indices), mask + np.uint64(half)
            )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's data bits into its codeword indices, padded with -1."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(bits) for count in range(4) for bits in combinations(bit_masks, count)]
    )
    error_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bit_masks])
    corrections = (
        error_by_syndrome[np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)]
        ^ flips
    ) >> CHECK_BITS
    return np.array(
        [
            [*sorted(set(row)), *[-1] * MAX_INDICES][:MAX_INDICES]
            for row in corrections.tolist()
        ]
    )

"""Fuzzy blocking keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, identified by a 12-bit
index. Flipping one bit either leaves the nearest codeword unchanged or changes it to one of at most
five codewords at distance 4. Pairing a word's nearest codeword with each of these and with itself
therefore guarantees that two words differing in at most one bit share a pair.

Each fingerprint is split into three segments. If at most four bits differ, then by the pigeonhole
principle there is a segment

* with at most one differing bit, followed cyclically by a segment with at most one, or
* with no differing bits, followed by a segment with at most two.

A key therefore concatenates one segment's index pair with half of the next segment, or the exact
segment with a third of the next. At least one half or third is identical, so near-duplicate
fingerprints always share a key, while unrelated ones collide about once in 400,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

MAX_SUPPORTED_DISTANCE = 5

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_SEGMENT_BOUNDARIES = (0, 22, 43, 64)
_PART_BITS = 11


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Map syndromes to error patterns of Hamming weight <= 4, sorted by weight, padded with -1."""
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    table = np.full((2**_CHECK_BITS, 6), -1, np.int32)
    pattern_counts = [0] * len(table)
    for pattern, syndrome in zip(
        patterns.tolist(), compute_syndromes(patterns).tolist()
    ):
        table[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return table


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return codeword indices per word: the nearest, then those at distance 4, padded with -1."""
    errors = _ERROR_PATTERNS[compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def generate_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (fingerprints, keys) batches so that fingerprints within ``max_distance`` share a key.

    A Hamming distance of 5 is supported by splitting the next segment into one extra part.
    """
    segments = [
        (_extract_bits(fingerprints, start, end), end - start)
        for start, end in pairwise(_SEGMENT_BOUNDARIES)
    ]
    min_parts = max(2, max_distance - 2)
    table_id = 0
    for (segment, _), (next_segment, width) in pairwise([*segments, segments[0]]):
        indices = find_nearby_codeword_indices(segment)
        row_idx, col_idx = np.nonzero(indices >= 0)
        nearest = indices[row_idx, 0]
        neighbor = indices[row_idx, col_idx]
        pairs = np.minimum(nearest, neighbor) << _INDEX_BITS | np.maximum(
            nearest, neighbor
        )
        fuzzy_spec = (row_idx, pairs, min_parts)
        exact_spec = (slice(None), segment, min_parts + 1)
        for rows, prefixes, n_parts in (fuzzy_spec, exact_spec):
            for low, high in pairwise(
                width * part // n_parts for part in range(n_parts + 1)
            ):
                tagged_prefixes = table_id << 2 * _INDEX_BITS | prefixes
                yield fingerprints[rows], tagged_prefixes << _PART_BITS | _extract_bits(
                    next_segment[rows], low, high
                )
                table_id += 1


def _extract_bits(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return values >> low & (1 << high - low) - 1

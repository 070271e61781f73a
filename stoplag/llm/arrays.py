"""Array helpers for the work inside a task.

Many short sequences are held as one flat array and its ``bounds``: sequence ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# An odd number near 2**64 divided by the golden ratio. Multiplying by it scatters keys one to one.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive sequences with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For every value, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each sequence, 0 for an empty one. Booleans are counted."""
    filled = np.diff(bounds) > 0
    totals = np.zeros(len(filled), np.int64 if values.dtype == bool else values.dtype)
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=totals.dtype)
    return totals


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values and bounds of Arrow lists, of which null ones are empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`flatten`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For every value its position among the distinct values, and those."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


class SortedKeyIndex:
    """Distinct 64-bit keys, scattered and sorted, for probing with whole arrays.

    A directory of the leading bits replaces bisection, so a probe takes about one step.
    """

    def __init__(self, keys: np.ndarray) -> None:
        scattered = keys.view(np.uint64) * HASH_MULTIPLIER
        order = np.argsort(scattered)
        self._sorted = np.append(scattered[order], np.uint64(2**64 - 1))
        self._positions = np.append(order, -1).astype(np.int32)
        bits = (2 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        leading = (scattered >> self._shift).view(np.int64)
        self._directory = lengths_to_offsets(
            np.bincount(leading, minlength=2**bits)
        ).astype(np.int32)

    def find(self, probes: np.ndarray) -> np.ndarray:
        """Where each probe stood among the keys as they were given, or -1."""
        wanted = probes.ravel().view(np.uint64) * HASH_MULTIPLIER
        at = self._directory[(wanted >> self._shift).view(np.int64)].astype(np.int64)
        met = self._sorted[at]
        behind = np.flatnonzero(met < wanted)
        while behind.size:
            at[behind] += 1
            met[behind] = self._sorted[at[behind]]
            behind = behind[met[behind] < wanted[behind]]
        return np.where(met == wanted, self._positions[at], -1).reshape(probes.shape)

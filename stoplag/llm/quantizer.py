"""An inverted-file product quantizer (IVF-PQ) for unit vectors.

Based on Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search". Both filters
use true lower bounds on the distance, so a poor fit slows the search but does not reduce recall.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stoplag.llm.arrays import flatten, get_parent_indices, sums

SUBSPACE_WIDTH = 8

_CODEBOOK_SIZE = 256
_RESIDUALS_PER_CODE = 32
_KMEANS_ITERATIONS = 8
_BATCH_ROWS = 1024
# Well above the float32 rounding error of squared distances between unit vectors.
_ROUNDING_TOLERANCE = 1e-4


class Quantizer(NamedTuple):
    """The inverted-list centroids (``centres``) and one codebook per residual subspace."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    def probes(
        self, unit_vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and a mask of lists whose cell is within ``margin``.

        Two vectors in different lists lie on opposite sides of the hyperplane midway between their
        centroids, so at least one is no further from that hyperplane than half their distance.
        """
        distances = _squared_distances(unit_vectors, self.centres)
        list_ids = distances.argmin(axis=1)
        excess = distances - distances.min(axis=1, keepdims=True)
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres)
            + _ROUNDING_TOLERANCE
        )
        return list_ids, excess <= 2 * margin * centroid_distances + _ROUNDING_TOLERANCE

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and reconstruction error."""
        subvectors = self._subspaces(unit_vectors - self.centres[list_ids])
        codes = [
            _find_nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        errors = [
            subvector - codebook[code]
            for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
        ]
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def within(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the queries within the radius of each encoded vector in a list.

        Uses asymmetric distance computation. Distances from each query to all codewords are
        precomputed, so each pair costs one lookup per subspace.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        subvectors = self._subspaces(queries - self.centres[list_id])
        for subvector, codebook, code in zip(subvectors, self.codebooks, codes.T):
            distances += _squared_distances(codebook, subvector)[code]
        return distances <= radii[:, None] ** 2 + _ROUNDING_TOLERANCE

    def _subspaces(self, residuals: np.ndarray) -> list[np.ndarray]:
        return np.hsplit(residuals, len(self.codebooks))


def fit_quantizer(unit_vectors: np.ndarray, n_lists: int) -> Quantizer:
    """Fit the coarse centroids and residual codebooks on an already shuffled sample."""
    centroids = _fit_kmeans(unit_vectors, n_lists)
    sample = unit_vectors[-_CODEBOOK_SIZE * _RESIDUALS_PER_CODE :][::-1]
    subvectors = np.hsplit(
        sample - centroids[_find_nearest_centroids(sample, centroids)],
        unit_vectors.shape[1] // SUBSPACE_WIDTH,
    )
    return Quantizer(
        centroids, [_fit_kmeans(subvector, _CODEBOOK_SIZE) for subvector in subvectors]
    )


def rescale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Rescale non-zero vectors and return their flattened float64 values and offsets.

    Each vector is scaled by a power of two, which is exact and keeps squared values in range.
    """
    values, offsets = flatten(vectors)
    values = values.to_numpy().astype(np.float64)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return np.ldexp(values, -exponents[get_parent_indices(offsets)]), offsets


def normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize vectors, then pad or truncate to ``width``, which never increases distances."""
    values, offsets = rescale_vectors(vectors)
    row = get_parent_indices(offsets)
    column = np.arange(len(values)) - offsets[row]
    unit_vectors = np.zeros((len(vectors), width), np.float32)
    in_bounds = column < width
    unit_vectors[row[in_bounds], column[in_bounds]] = (
        values / np.sqrt(sums(values**2, offsets))[row]
    )[in_bounds]
    return unit_vectors


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        totals = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances

"""Detect dense clusters: large groups of vectors in which every pair is guaranteed to meet the similarity threshold.

Two vectors within half the threshold angle of a centroid are within the full angle of each other. Links inside a
cluster can therefore be counted without pairwise comparison, which is too expensive when the cluster covers a large
share of the table. The choice of centroids affects only performance, not the resulting links.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

SAMPLE_ROWS = 4096
MIN_SAMPLED = 32
# Safety margin, well above the rounding error of a double-precision cosine.
_EPSILON = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Unit-length cluster centroids (``centres``) and the minimum member-to-centroid similarity (``least_cosine``)."""

    centres: tuple[np.ndarray, ...]
    least_cosine: float

    @classmethod
    def among(cls, samples: Iterable[np.ndarray], threshold: float) -> Self:
        """Find centroids in matrices of sampled vectors, densest first. Each needs at least ``MIN_SAMPLED`` vectors."""
        centroids = []
        for unit_vectors in map(_l2_normalize, samples):
            adjacency = np.array(
                [unit_vectors @ vector >= threshold for vector in unit_vectors]
            )
            neighbour_counts = adjacency.sum(axis=1)
            while neighbour_counts.max() >= MIN_SAMPLED:
                members = np.flatnonzero(adjacency[neighbour_counts.argmax()])
                centroids.append(_l2_normalize(unit_vectors[members].mean(axis=0)))
                neighbour_counts -= adjacency[:, members].sum(axis=1)
                adjacency[:, members] = False
        return cls(tuple(centroids), math.cos(math.acos(threshold) / 2) + _EPSILON)

    def numbers(self, vectors: np.ndarray) -> pa.Array:
        """Return the id of the first matching cluster for each row vector, or null if none matches."""
        cluster_ids = np.full(len(vectors), -1, np.int32)
        unit_vectors = _l2_normalize(vectors)
        for cluster_id, centroid in enumerate(self.centres):
            if len(centroid) == unit_vectors.shape[1]:
                cluster_ids[
                    (cluster_ids < 0) & (unit_vectors @ centroid >= self.least_cosine)
                ] = cluster_id
        return pa.array(cluster_ids, mask=cluster_ids < 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

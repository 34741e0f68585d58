"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, 2011).

Each code is split into short keys, one per hash table of a multi-index. The key length and table
count are derived from the target recall: the fraction of pairs at the similarity threshold that
must share at least one key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_TABLES = 48
_ITERATIONS = 30
# Centring balances the bits but widens angles. Capping the norm limits the widening to about 2x.
_MAX_CENTRE_NORM = 0.5
# In fewer dimensions every initialisation converges to the same rotation, so all tables would miss
# the same pairs.
_MIN_LEARNED_DIMENSIONS = 16


@dataclass(frozen=True)
class BinaryQuantiser:
    """Encodes vectors with one sign bit per hyperplane. All hyperplanes pass through ``centre``."""

    centre: np.ndarray
    planes: np.ndarray  # shape: (n_dimensions, n_tables * key_bits)
    n_tables: int
    max_distance: int  # maximum Hamming distance between the codes of a candidate pair

    @classmethod
    def fit(
        cls, sample: np.ndarray, threshold: float, key_bits: int, recall: float
    ) -> BinaryQuantiser:
        """Fit hyperplanes to a sample of unit vectors for ``recall`` at the cosine ``threshold``.

        ``key_bits`` is reduced if the target recall would need more than ``MAX_TABLES`` tables.
        """
        mean = sample.sum(axis=0) / max(len(sample), 1)
        centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
        # The bit flip probability is the maximum centred angle of a pair at the threshold, over pi.
        half_chord = math.sqrt((1 - threshold) / 2) / (1 - np.linalg.norm(centre))
        flip_prob = max(2 * math.asin(min(half_chord, 1)) / math.pi, 1e-6)

        key_bits, n_tables = next(
            (bits, tables)
            for bits in range(key_bits, -1, -1)
            for tables in range(1, MAX_TABLES + 1)
            if 1 - (1 - (1 - flip_prob) ** bits) ** tables >= recall
        )
        n_bits = key_bits * n_tables
        max_distance = math.ceil(
            n_bits * flip_prob + 4 * math.sqrt(n_bits * flip_prob * (1 - flip_prob))
        )
        return cls(
            centre, _learn_hyperplanes(sample - centre, n_bits), n_tables, max_distance
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one integer key per hash table."""
        key_bits = self.planes.shape[1] // self.n_tables
        bits = (vectors - self.centre) @ self.planes > 0
        powers = 1 << np.arange(key_bits, dtype=np.int32)
        return bits.reshape(len(vectors), self.n_tables, key_bits) @ powers


def learn_rotation(points: np.ndarray, iterations: int = _ITERATIONS) -> np.ndarray:
    """Learn a rotation that minimises the binary quantisation error of centred points.

    Alternates between assigning each point to its nearest hypercube vertex and solving the
    orthogonal Procrustes problem for those assignments.
    """
    rotation = np.eye(points.shape[1])
    for _ in range(iterations):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # Regularise towards the current rotation to preserve directions the sample does not span.
        u, _, vt = np.linalg.svd(points.T @ codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def _learn_hyperplanes(points: np.ndarray, n_bits: int) -> np.ndarray:
    """Build ``n_bits`` hyperplanes from learned rotations of random subspaces.

    PCA is not used because dropping components would distort the cosine similarities.
    """
    n_dimensions = points.shape[1]
    rng = np.random.default_rng(0)
    planes = np.empty((n_dimensions, 0))
    while (subspace_dim := min(n_bits - planes.shape[1], n_dimensions)) > 0:
        basis, _ = np.linalg.qr(rng.standard_normal((n_dimensions, subspace_dim)))
        if n_dimensions >= _MIN_LEARNED_DIMENSIONS:
            basis = basis @ learn_rotation(points @ basis)
        planes = np.hstack([planes, basis])
    return planes

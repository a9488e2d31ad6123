"""Locality-sensitive hashing with quantized Gaussian projections (Lv et al., "Multi-Probe LSH", 2007)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

MAX_HASHES = 40
# Slot width as a multiple of the neighbour radius, chosen so that neighbours fall at most one slot apart.
BUCKET_WIDTH_FACTOR = 2.0
MIN_RADIUS = 1e-3
ROWS_PER_BUCKET = 16
_PROBE_OFFSETS = np.array([0, -1, 1])
_QUERY_BATCH_SIZE = 128


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, so the nearest by Euclidean distance has the highest cosine similarity."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast each vector to float64 and scale it losslessly by a power of two to keep its squares in range."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponent)


@dataclass(frozen=True)
class LSHTables:
    """``n_tables`` hash tables over unit vectors, each bucketed by ``n_hashes`` quantized projections.

    ``radius`` is the expected neighbour distance. With no projections, all vectors share one bucket
    and the search is exhaustive.
    """

    n_dimensions: int
    n_tables: int = 1
    n_hashes: int = 0
    n_probes: int = 1
    radius: float = 1.0
    seed: int = 0

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table."""
        return self._located(unit_vectors)[0]

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's top ``n_probes`` buckets across all tables, most likely to contain a neighbour first."""
        split_points = range(_QUERY_BATCH_SIZE, len(unit_vectors), _QUERY_BATCH_SIZE)
        return np.concatenate(
            [self._probes(batch) for batch in np.split(unit_vectors, split_points)]
        )

    def _located(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bucket ids, fractional offsets within the slots, and each projection's bucket id stride per slot."""
        rng = np.random.default_rng(self.seed)
        active_hashes = slice(self.n_hashes)
        directions = rng.standard_normal(
            (self.n_tables, MAX_HASHES, self.n_dimensions)
        )[:, active_hashes]
        shifts = rng.random((self.n_tables, MAX_HASHES))[:, active_hashes]
        strides = rng.integers(-(2**63), 2**63, (self.n_tables, MAX_HASHES))[
            :, active_hashes
        ]
        positions = (
            np.einsum("nd,thd->nth", unit_vectors, directions)
            / (BUCKET_WIDTH_FACTOR * self.radius)
            + shifts
        )
        slots = np.floor(positions)
        return (
            (slots.astype(np.int64) * strides).sum(axis=2) + np.arange(self.n_tables),
            positions - slots,
            strides,
        )

    def _probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Find probes by beam search, perturbing one projection at a time. Pruning is exact because costs are additive."""
        base_buckets, slot_offsets, strides = self._located(unit_vectors)
        buckets = base_buckets[:, :, None]
        costs = np.zeros((*base_buckets.shape, 1))
        for projection in range(self.n_hashes):
            lower_edges = (
                _PROBE_OFFSETS - slot_offsets[:, :, projection, None]
            ) * BUCKET_WIDTH_FACTOR
            step_costs = -np.log(
                _normal_cdf(lower_edges + BUCKET_WIDTH_FACTOR)
                - _normal_cdf(lower_edges)
            )
            steps = strides[:, projection, None] * _PROBE_OFFSETS
            buckets = (buckets[..., None] + steps[:, None]).reshape(
                *base_buckets.shape, -1
            )
            costs = (costs[..., None] + step_costs[:, :, None]).reshape(
                *base_buckets.shape, -1
            )
            if costs.shape[2] > self.n_probes:
                top_indices = np.argpartition(costs, self.n_probes, axis=2)[
                    :, :, : self.n_probes
                ]
                buckets = np.take_along_axis(buckets, top_indices, 2)
                costs = np.take_along_axis(costs, top_indices, 2)
        order = np.argsort(costs.reshape(len(unit_vectors), -1), axis=1)[
            :, : self.n_probes
        ]
        return np.take_along_axis(buckets.reshape(len(unit_vectors), -1), order, 1)

    def tuned(
        self,
        queries: np.ndarray,
        neighbours: np.ndarray,
        n_rows: int,
        target_recall: float,
    ) -> LSHTables:
        """Return the most selective tables that reach ``target_recall`` on the true neighbours within ``n_probes``.

        The returned tables use only as many probes as they need to reach that recall.
        """
        radius = max(
            float(
                np.quantile(np.linalg.norm(queries - neighbours, axis=1), target_recall)
            ),
            MIN_RADIUS,
        )
        unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
        best = LSHTables(self.n_dimensions)
        # Each projection prunes at least a third of the distant rows, so exceeding this bound would only empty the buckets.
        min_hashes = 1
        max_hashes = min(
            math.ceil(math.log(max(n_rows / ROWS_PER_BUCKET, 1), 1.5)), MAX_HASHES
        )
        while min_hashes <= max_hashes:
            trial = replace(
                self, radius=radius, n_hashes=(min_hashes + max_hashes) // 2
            )
            is_hit = (
                trial.probes(unique_queries)[inverse][:, :, None]
                == trial.buckets(neighbours)[:, None, :]
            ).any(axis=2)
            recall_curve = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
            if recall_curve[-1] >= target_recall:
                best = replace(
                    trial, n_probes=int(np.argmax(recall_curve >= target_recall)) + 1
                )
                min_hashes = trial.n_hashes + 1
            else:
                max_hashes = trial.n_hashes - 1
        return best


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF with Page's formula. Its three-decimal accuracy is enough to rank buckets."""
    return 1 / (1 + np.exp(-1.5976 * z - 0.070566 * z**3))

"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a (weight, rank) plane of pseudorandom points, called darts, determined only by hashes.
A dart hits a set if it falls below the set's weight for that element. Each dart maps to one signature
coordinate, and the signature keeps the lowest-ranked hit per coordinate. Two sets then match in a coordinate
with probability equal to their weighted Jaccard similarity. A signature of k coordinates needs only
about the first k log k hits, instead of k hashes per element.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bankloom.llm.words import GOLDEN_GAMMA, HashedWords, lengths_to_offsets, mix64


@dataclass(frozen=True)
class WeightedSets:
    """``n_sets`` sparse sets as parallel arrays: set ``owner[i]`` holds ``element[i]`` with positive ``weight[i]``."""

    n_sets: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, n_words: int) -> WeightedSets:
        """Build each text's set of ``n_words``-word shingles, weighted by count. Shorter texts yield one shingle."""
        return cls(len(texts), *HashedWords.of(texts).shingles(n_words))

    @property
    def totals(self) -> np.ndarray:
        return np.bincount(self.owner, self.weight, self.n_sets)

    def regions(self) -> WeightedSets:
        """Split each element into unit-weight regions, plus one region for any fractional remainder."""
        n_regions = np.ceil(self.weight).astype(np.int64)
        source_idx = np.repeat(np.arange(len(n_regions)), n_regions)
        level = np.arange(len(source_idx)) - lengths_to_offsets(n_regions)[source_idx]
        hashes = mix64(
            self.element[source_idx] + level.astype(np.uint64) * GOLDEN_GAMMA
        )
        return WeightedSets(
            self.n_sets,
            self.owner[source_idx],
            hashes,
            np.minimum(self.weight[source_idx] - level, 1),
        )


def signatures(sets: WeightedSets, n_coordinates: int) -> np.ndarray:
    """Compute a signature of ``n_coordinates`` dart ids for each set. Empty sets get a row of zeros.

    Each region's darts follow a Poisson process in rank. They are generated up to a rank limit that fills
    most signatures, and the limit is raised for sets that still have an empty coordinate.
    """
    regions = sets.regions()
    min_ranks = np.full(sets.n_sets * n_coordinates, np.inf)
    dart_ids = np.zeros(len(min_ranks), np.uint64)
    rng_state = regions.element.copy()
    rank = _sample_exponential(rng_state)
    rank_per_hit = 1 / sets.totals[regions.owner]

    pending = np.arange(len(rng_state))
    n_hits = n_coordinates * (math.log(n_coordinates) + 1)
    while len(pending):
        active = pending
        while len(active := active[rank[active] <= n_hits * rank_per_hit[active]]):
            dart = mix64(~rng_state[active])
            is_hit = _sample_uniform(dart) <= regions.weight[active]
            hit_idx, dart = active[is_hit], dart[is_hit]
            flat_idx = regions.owner[hit_idx] * n_coordinates + (
                dart % np.uint64(n_coordinates)
            ).astype(np.int64)
            np.minimum.at(min_ranks, flat_idx, rank[hit_idx])
            is_min_rank = min_ranks[flat_idx] == rank[hit_idx]
            dart_ids[flat_idx[is_min_rank]] = dart[is_min_rank]
            rng_state[active] += GOLDEN_GAMMA
            rank[active] += _sample_exponential(rng_state[active])
        is_incomplete = np.isinf(min_ranks).reshape(-1, n_coordinates).any(axis=1)
        pending = pending[is_incomplete[regions.owner[pending]]]
        n_hits = n_hits + 2 * n_coordinates
    return dart_ids.reshape(-1, n_coordinates)


def _sample_uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(12)) + 0.5) * 2.0**-52


def _sample_exponential(rng_state: np.ndarray) -> np.ndarray:
    return -np.log(_sample_uniform(mix64(rng_state)))

"""PartEnum signatures for the Jaccard index (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes, so each set is assigned to its own size band and at most the next one. Within
a band, the Hamming distance between similar sets is bounded. The element domain is partitioned into enough parts
that some part must contain at most ``tolerated`` differences. Each part is subdivided into cells, and every
combination of all but ``tolerated`` of its cells yields a signature: a hash of the set's elements in those cells.
At least one combination excludes all the differences, so the two sets share that signature.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bankloom.llm.words import GOLDEN_GAMMA, lengths_to_offsets, mix64

_MAX_SET_SIZE = 2**31


class BandAssignments(NamedTuple):
    """Maps set ``owner[i]`` to ``band[i]``, where a similar set shares at least ``guaranteed[i]`` of its signatures."""

    owner: np.ndarray
    band: np.ndarray
    guaranteed: np.ndarray
    n_signatures: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for finding sets with a Jaccard index of at least ``threshold``.

    Each band has enough parts for its maximum Hamming distance times ``1 + spare``, plus two. Similar sets therefore
    share several signatures, which distinguishes them from sets that only share an empty cell or a common phrase.
    """

    threshold: Fraction
    n_cells: int = 3
    tolerated: int = 1
    spare: float = 0.125

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.tolerated < self.n_cells
            and self.spare >= 0
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and a signature must cover at least one cell."
            )

    def entries(self, sizes: np.ndarray) -> BandAssignments:
        """Assign non-empty sets to size bands. Two similar sets always share the band of the larger one."""
        sizes = sizes.astype(np.int64)
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        primary_band = np.searchsorted(self._band_tops, sizes)
        band_mask = np.stack(
            [sizes > 0, max_match_size > self._band_tops[primary_band]], axis=1
        )
        set_idx, band_offset = np.nonzero(band_mask)
        band = primary_band[set_idx] + band_offset
        max_distance = self._max_differences(
            sizes[set_idx] + np.minimum(max_match_size[set_idx], self._band_tops[band])
        )
        # A part with d differences still has at least tolerated + 1 - d matching signatures.
        min_shared = self._n_parts[band] * (self.tolerated + 1) - max_distance
        return BandAssignments(
            set_idx, band, min_shared, self._n_parts[band] * len(self._choices)
        )

    def signatures(self, sets: pa.Array, assignments: BandAssignments) -> np.ndarray:
        """Return the concatenated signatures for all ``assignments``. Each set is a list of element hashes."""
        assigned_sets = sets.take(assignments.owner)
        n_parts = self._n_parts[assignments.band]
        elements = assigned_sets.flatten().to_numpy().view(np.uint64)
        sizes = assigned_sets.value_lengths().to_numpy()
        part_offsets = lengths_to_offsets(n_parts)
        scaled = (elements >> np.uint64(33)).view(np.int64) * np.repeat(
            n_parts * self.n_cells, sizes
        )
        cell_sums = np.zeros(part_offsets[-1] * self.n_cells, np.uint64)
        np.add.at(
            cell_sums,
            np.repeat(part_offsets[:-1] * self.n_cells, sizes) + (scaled >> 31),
            elements,
        )

        subset_sums = (cell_sums.reshape(-1, self.n_cells) @ self._choices.T).ravel()
        salt_offsets = (assignments.band << 40) - part_offsets[:-1] * len(self._choices)
        salts = (
            np.arange(len(subset_sums))
            + np.repeat(salt_offsets, assignments.n_signatures)
        ).view(np.uint64)
        return mix64(subset_sums + salts * GOLDEN_GAMMA)

    def _max_differences(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given the sum of their sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_size * ratio.numerator // ratio.denominator

    @cached_property
    def _band_tops(self) -> np.ndarray:
        upper_bounds = [0]
        while upper_bounds[-1] * self.threshold <= _MAX_SET_SIZE:
            lower_bound = upper_bounds[-1] + 1
            upper_bounds.append(
                max(int(lower_bound / self.threshold), lower_bound + lower_bound // 16)
            )
        return np.array(upper_bounds)

    @cached_property
    def _n_parts(self) -> np.ndarray:
        max_distance = self._max_differences(2 * self._band_tops)
        return (max_distance + (max_distance * self.spare).astype(np.int64) + 2) // (
            self.tolerated + 1
        ) + 1

    @cached_property
    def _choices(self) -> np.ndarray:
        exclusions = combinations(range(self.n_cells), self.tolerated)
        return np.array(
            [
                [cell not in excluded for cell in range(self.n_cells)]
                for excluded in exclusions
            ],
            np.uint64,
        )

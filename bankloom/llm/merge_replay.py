"""Apply byte-pair encoding (BPE) merges to a batch of words in rank order."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa

from bankloom.llm.frames import as_lists
from bankloom.llm.words import lengths_to_offsets

ID_BITS = 21
MAX_IDS = (1 << ID_BITS) - 2
_BOUNDARY, _MERGED_AWAY = MAX_IDS, MAX_IDS + 1


@dataclass(frozen=True)
class MergeRanks:
    """A byte-level BPE vocabulary. A token's rank is both its id and the priority of any merge that produces it."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if not 0 <= min(self.ranks.values()) <= max(self.ranks.values()) < MAX_IDS:
            raise ValueError(
                f"A vocabulary is sent to every executor and must have ranks from 0 to {MAX_IDS - 1}."
            )

    @classmethod
    def from_file(cls, path: str | Path) -> MergeRanks:
        """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _merges(self) -> dict[int, int]:
        """Merge ranks keyed by packed id pair. Two tokens can merge if their concatenation is also a token."""
        ranks = self.ranks
        return {
            ranks[token[:split]] << ID_BITS | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    def encode_words(self, words: Sequence[bytes]) -> pa.Array:
        """Encode each word as token ids. A word already in the vocabulary maps to that token, bypassing merges."""
        byte_ids = [self.ranks[bytes([byte])] for byte in range(256)]
        ids = array("i", [_BOUNDARY])
        for word in words:
            ids.extend(
                [self.ranks[word]]
                if word in self.ranks
                else map(byte_ids.__getitem__, word)
            )
            ids.append(_BOUNDARY)
        _apply_merges(ids, self._merges)
        merged_ids = np.frombuffer(ids, np.int32)
        is_token = merged_ids < _BOUNDARY
        return as_lists(
            merged_ids[is_token],
            lengths_to_offsets(is_token)[np.flatnonzero(merged_ids == _BOUNDARY)],
        )


def _apply_merges(ids: array, merges: dict[int, int]) -> None:
    """Apply merges in place across all words, lowest rank first and then leftmost first.

    An inverted index maps each merge rank to the positions where a matching pair has occurred. A merge
    only affects its two neighbours; stale index entries are skipped when popped (lazy deletion).
    """
    next_pos = array("i", range(1, len(ids) + 1))
    prev_pos = array("i", range(-1, len(ids) - 1))
    get_rank = merges.get
    positions_by_rank: dict[int, list[int]] = {}
    for position in range(len(ids) - 1):
        if (rank := get_rank(ids[position] << ID_BITS | ids[position + 1])) is not None:
            positions_by_rank.setdefault(rank, []).append(position)

    rank_heap = sorted(positions_by_rank)
    while rank_heap:
        rank = rank_heap[0]
        positions = positions_by_rank[rank]
        position = heappop(positions)
        if not positions:
            del positions_by_rank[heappop(rank_heap)]
        right = next_pos[position]
        if get_rank(ids[position] << ID_BITS | ids[right]) != rank:
            continue
        before = prev_pos[position]
        after = next_pos[right]
        ids[position], ids[right] = rank, _MERGED_AWAY
        next_pos[position], prev_pos[after] = after, position
        for start, pair in (
            (before, ids[before] << ID_BITS | rank),
            (position, rank << ID_BITS | ids[after]),
        ):
            if (new_rank := get_rank(pair)) is None:
                continue
            if new_rank in positions_by_rank:
                heappush(positions_by_rank[new_rank], start)
            else:
                positions_by_rank[new_rank] = [start]
                heappush(rank_heap, new_rank)

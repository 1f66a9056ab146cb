"""Vectorized application of byte-pair encoding (BPE) merges to many words at once.

Encoding a single word requires repeatedly scanning it for the highest-priority pair. With all distinct words in a
batch stored as one linked list, it is cheaper to replay training: apply the merges in rank order, look up each
pair's positions in an inverted index, and index only the new pairs that each merge creates.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from partyloom.llm.arrays import lengths_to_offsets, run_bounds

# Sentinel for word boundaries and tokens consumed by a merge. Never part of a mergeable pair.
_GAP = -1
_INDEXING_STEP = 1 << 19
_SLOT_BITS = 19


class Merges:
    """BPE merge rules in rank order, each as (left token, right token, merged token)."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            rank_by_token.get(token, -1) >= rank
            for rank, merge in enumerate(merges)
            for token in merge[:2]
        ):
            raise ValueError("a merge uses a token that only a later merge makes")
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._made = merged.tolist()
        self._is_double = (left == right).tolist()
        self._no_rank = len(merges)
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = pairs.argsort().astype(np.min_scalar_type(self._no_rank))
        self._pairs = pairs[self._ranks]
        # A hash table maps each pair to its sorted index. Only collisions fall back to binary search.
        slots = _hash_to_slots(self._pairs)
        self._places = np.zeros(1 << _SLOT_BITS, self._ranks.dtype)
        self._places[slots] = np.where(
            np.bincount(slots)[slots] == 1, np.arange(len(slots)), self._no_rank
        )

    def replay(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to words given as flat ``symbols`` and ``lengths``, returning tokens and per-word counts."""
        word_offsets = lengths_to_offsets(lengths + 1)
        tokens = np.insert(symbols.astype(np.int32), lengths_to_offsets(lengths), _GAP)
        next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
        prev_pos = np.arange(-1, len(tokens) - 1, dtype=np.int32)
        rank_at = np.full(len(tokens), self._no_rank, self._ranks.dtype)
        positions_by_rank: dict[int, list[np.ndarray]] = defaultdict(list)

        def index_pairs(positions: np.ndarray) -> None:
            rank_at[positions] = ranks = self._rank_of(
                tokens.take(positions), tokens.take(next_pos.take(positions))
            )
            order = ranks.argsort(kind="stable")
            ranks = ranks.take(order)
            positions = positions.take(order)
            bounds = run_bounds(ranks)
            for rank, start, end in zip(
                ranks.take(bounds[:-1]).tolist(), bounds.tolist(), bounds[1:].tolist()
            ):
                positions_by_rank[rank].append(positions[start:end])
            positions_by_rank.pop(self._no_rank, None)

        for chunk_start in range(0, len(tokens) - 1, _INDEXING_STEP):
            index_pairs(
                np.arange(
                    chunk_start,
                    min(chunk_start + _INDEXING_STEP, len(tokens) - 1),
                    dtype=np.int32,
                )
            )
        for rank in range(self._no_rank):
            if rank not in positions_by_rank:
                continue
            left_pos = np.concatenate(positions_by_rank.pop(rank))
            # Lazy deletion: skip stale entries where an earlier merge consumed one of the tokens.
            left_pos = left_pos[rank_at.take(left_pos) == rank]
            if not left_pos.size:
                continue
            if self._is_double[rank]:
                left_pos = _drop_overlapping_pairs(np.sort(left_pos), next_pos)
            right_pos = next_pos.take(left_pos)
            successors = next_pos.take(right_pos)
            tokens[left_pos], tokens[right_pos], rank_at[right_pos] = (
                self._made[rank],
                _GAP,
                self._no_rank,
            )
            next_pos[left_pos], prev_pos[successors] = successors, left_pos
            predecessors = prev_pos.take(left_pos)
            index_pairs(
                np.concatenate(
                    [left_pos, predecessors[rank_at.take(predecessors) != rank]]
                )
            )
        remaining = np.flatnonzero(tokens != _GAP)
        return tokens[remaining], np.diff(remaining.searchsorted(word_offsets)).astype(
            np.int32
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._places.take(_hash_to_slots(pairs)).astype(np.intp)
        collisions = (indices == self._no_rank).nonzero()[0]
        indices[collisions] = self._pairs.searchsorted(pairs.take(collisions))
        indices[self._pairs.take(indices) != pairs] = self._no_rank
        return self._ranks.take(indices)


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * 0x61C8864680B583EB) >> (64 - _SLOT_BITS)) & ((1 << _SLOT_BITS) - 1)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical tokens, starting from the left."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]

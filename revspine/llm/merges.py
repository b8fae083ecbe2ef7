"""Apply ranked BPE merges to a batch of words using an index of pair occurrences.

The symbols of all words are stored in an array-backed doubly linked list. The index maps each pair's
rank to all of its start positions. Ranks are applied in ascending order, each in one vectorized step,
and only the pairs adjacent to the merged positions are reindexed. The cost scales with the number of
merges performed, not with the number of ranks times the text length.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from revspine.llm.arrays import (
    counts_to_offsets,
    expand_group_indices,
    find_run_offsets,
)

# Sentinel for a missing neighbour, a missing rank, or a symbol that was merged into its predecessor.
_NONE = -1


class Merges:
    """A tokenizer's merge rules in rank order, each as ``(left, right, merged)`` token ids."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self.left, self.right, self.merged = (
            np.array(rules, dtype=np.int32).reshape(-1, 3).T
        )
        token_ranks = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        in_order = all(
            token_ranks.get(token, _NONE) < rank
            for rank, rule in enumerate(rules)
            for token in rule[:2]
        )
        if not in_order or len(token_ranks) < len(rules):
            raise ValueError(
                "Every merge must make a token of its own, from tokens that exist before its rank."
            )
        keys = _pack_pair_keys(self.left, self.right)
        self._ranks = np.append(np.argsort(keys), _NONE).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or -1 if no rule matches."""
        keys = _pack_pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NONE)

    def apply(
        self, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to the words delimited by ``word_offsets``; return the tokens and updated offsets."""
        index = _PairIndex(self, symbols, word_offsets)
        while index.active:
            index.merge(heapq.heappop(index.active))
        token_mask = index.symbols != _NONE
        return index.symbols[token_mask], counts_to_offsets(token_mask)[word_offsets]


class _PairIndex:
    """A linked list of symbols, with pair positions indexed by rank and a min-heap (``active``) of pending ranks."""

    def __init__(self, merges: Merges, symbols: np.ndarray, word_offsets: np.ndarray):
        self.symbols = symbols.astype(np.int32)
        self.active: list[int] = []
        self._merges = merges
        self._positions: dict[int, list[np.ndarray]] = {}
        self._rank_at = np.full(len(symbols), _NONE, dtype=np.int32)

        positions = np.arange(len(symbols), dtype=np.int32)
        boundaries = word_offsets[find_run_offsets(word_offsets)[:-1]]
        self._before = positions - 1
        self._after = positions + 1
        self._before[boundaries[:-1]] = self._after[boundaries[1:] - 1] = _NONE
        for chunk in np.array_split(positions, len(symbols) // 2**19 + 1):
            self._index(chunk)

    def merge(self, rank: int) -> None:
        """Apply one merge to all remaining occurrences of its pair. Stale positions are dropped lazily here."""
        left = np.concatenate(self._positions.pop(rank))
        left = left[self._rank_at[left] == rank]
        if not len(left):
            return
        if self._merges.left[rank] == self._merges.right[rank]:
            left = self._without_overlaps(np.sort(left))
        right = self._after[left]
        following = self._after[right]

        merged = self._merges.merged[rank]
        self.symbols[left], self._after[left] = merged, following
        self.symbols[right] = self._rank_at[right] = self._rank_at[left] = _NONE
        self._before[following[following != _NONE]] = left[following != _NONE]

        previous = self._before[left]
        previous = previous[previous != _NONE]
        self._index(np.concatenate((left, previous[self.symbols[previous] != merged])))

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        positions = positions[self._after[positions] != _NONE]
        ranks = self._merges.ranks_of(
            self.symbols[positions], self.symbols[self._after[positions]]
        )
        self._rank_at[positions] = ranks
        order = ranks.argsort()[np.count_nonzero(ranks == _NONE) :]
        ranks, positions = ranks[order], positions[order]
        run_offsets = find_run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[run_offsets[:-1]].tolist(), pairwise(run_offsets.tolist())
        ):
            if rank not in self._positions:
                heapq.heappush(self.active, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in a run such as ``aaaaa`` by keeping every other pair, starting from the left."""
        run_ids = counts_to_offsets(self._after[positions[:-1]] != positions[1:])
        _, index_in_run = expand_group_indices(np.bincount(run_ids))
        return positions[index_in_run % 2 == 0]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right

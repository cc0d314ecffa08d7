"""Vectorized BPE merges over many pieces, using an inverted index from token pairs to positions.

All pieces are concatenated in one linked list. Each step applies the lowest-ranked merge at all
of its positions and reindexes only the adjacent pairs. The work is therefore proportional to the
merges performed, and a very long piece costs no more per byte than a short one.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from awardlens.llm.tasks import lengths_to_offsets

_NONE = -1


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class MergeTable:
    """Merge ``rules`` (left id, right id, merged id) in rank order, with pair keys sorted for binary search."""

    rules: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "MergeTable":
        """Build a merge table from rules in rank order.

        Raises ``ValueError`` if a rule uses a token produced by a later rule, which no trained table does.
        """
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        if any(
            rank_by_token.get(token, _NONE) >= rank
            for rank, rule in enumerate(rules)
            for token in rule[:2]
        ):
            raise ValueError("A merge uses a token that only a later merge makes")
        table = np.array(rules, np.int32).reshape(-1, 3)
        keys = np.append(_pair_keys(table[:, 0], table[:, 1]), np.iinfo(np.int64).min)
        ranks = np.argsort(keys, kind="stable").astype(np.int32)
        return cls(table, keys[ranks], ranks)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or -1 if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = self.keys.searchsorted(keys, "right") - 1
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NONE)


def apply_merges(
    ids: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to the non-empty pieces ``ids[offsets[i]:offsets[i + 1]]`` and return new ids and offsets."""
    index = _PairIndex(ids, offsets, table)
    while index.active:
        index.apply(heappop(index.active))
    has_token = index.tokens != _NONE
    return index.tokens[has_token], lengths_to_offsets(has_token)[offsets]


class _PairIndex:
    """A doubly linked list of tokens, with an index from each ``active`` rank to its pair's start positions.

    A sentinel position with no token borders both ends of every piece. Deletion is lazy: when a
    pair changes, its stale index entry is left in place and skipped because the rank no longer matches.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, table: MergeTable):
        sentinel = len(ids)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self.tokens = np.append(ids, _NONE).astype(np.int32)
        self.active: list[int] = []
        self._table = table
        self._previous = positions - 1
        self._next = positions + 1
        self._previous[offsets[:-1]] = self._next[offsets[1:] - 1] = self._next[
            sentinel
        ] = sentinel
        self._rank_at = np.full(sentinel + 1, _NONE, np.int32)
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._file(positions)

    def apply(self, rank: int) -> None:
        """Merge all remaining occurrences of this rank's pair and index the newly formed pairs."""
        candidates = np.concatenate(self._occurrences.pop(rank))
        starts = candidates[self._rank_at[candidates] == rank]
        if not len(starts):
            return
        left, right, merged = self._table.rules[rank]
        if left == right:
            starts = self._without_overlaps(np.sort(starts))
        right_positions = self._next[starts]
        successors = self._next[right_positions]
        self.tokens[starts] = merged
        self.tokens[right_positions] = self._rank_at[right_positions] = _NONE
        self._next[starts], self._previous[successors] = successors, starts
        predecessors = self._previous[starts]
        self._file(
            np.concatenate([starts, predecessors[self._rank_at[predecessors] != rank]])
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token, keeping every other pair from the left."""
        indices = np.arange(len(starts))
        overlaps = np.append(False, self._next[starts[:-1]] == starts[1:])
        run_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return starts[(indices - run_starts) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._table.rank_of(
            self.tokens[positions], self.tokens[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort(_pair_keys(ranks, positions)[ranks != _NONE])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        bounds = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
        for rank, (start, end) in zip(ranks[bounds[:-1]].tolist(), pairwise(bounds)):
            if rank not in self._occurrences:
                heappush(self.active, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:end])

"""Vectorised byte-pair encoding (BPE) merges for batches of words stored as flat symbol arrays."""

import heapq
from dataclasses import dataclass

import numpy as np

from fundloom.llm.arrays import sizes_to_offsets, expand_ranges

MERGED_SENTINEL = -1
# Each round applies one merge per word, so the total cost is quadratic in word length.
MAX_ROUNDS = 512


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from sorted ``left << 32 | right`` pair keys to merged symbol and merge rank.

    The last entry is a sentinel for pairs with no merge rule and has the highest rank.
    """

    pairs: np.ndarray
    mergers: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, merges: dict[tuple[int, int], tuple[int, int]]) -> "MergeTable":
        """Build a table from a mapping of ``(left, right)`` to ``(merged_symbol, rank)``."""
        entries = sorted(
            (left << 32 | right, *merge) for (left, right), merge in merges.items()
        )
        no_merge = (2**63 - 1, MERGED_SENTINEL, 2**31 - 1)
        return cls(*np.array([*entries, no_merge]).T.copy())

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or -1 if it has no merge rule."""
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, indices, -1)


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Repeatedly merge each word's lowest-ranked pair (leftmost on ties) until no rule applies.

    Each output symbol is stored at the position of its first input symbol. All other positions
    hold ``MERGED_SENTINEL``.
    """
    merged = np.full(len(symbols), MERGED_SENTINEL)
    starts, sizes = offsets[:-1], np.diff(offsets)
    is_long = sizes > MAX_ROUNDS
    positions = expand_ranges(starts[~is_long], sizes[~is_long])
    _merge_in_rounds(symbols[positions], positions, sizes[~is_long], table, merged)
    if is_long.any():
        merges = dict(
            zip(table.pairs.tolist(), zip(table.ranks.tolist(), table.mergers.tolist()))
        )
        for start, stop in zip(starts[is_long], offsets[1:][is_long]):
            merged[start:stop] = _merge_with_priority_queue(
                symbols[start:stop].tolist(), merges
            )
    return merged


def _merge_in_rounds(
    symbols: np.ndarray,
    positions: np.ndarray,
    sizes: np.ndarray,
    table: MergeTable,
    out: np.ndarray,
) -> None:
    rule_ids = table.find(symbols, np.roll(symbols, -1))
    while len(sizes):
        offsets = sizes_to_offsets(sizes)
        rule_ids[offsets[1:] - 1] = -1
        priorities = table.ranks[rule_ids] << 32 | np.arange(len(rule_ids))
        best_idx = np.minimum.reduceat(priorities, offsets[:-1]) & 0xFFFFFFFF
        is_merging = rule_ids[best_idx] >= 0
        is_active = np.repeat(is_merging, sizes)
        finished = np.flatnonzero(~is_active)
        out[positions[finished]] = symbols[finished]

        merge_idx = best_idx[is_merging]
        symbols[merge_idx] = table.mergers[rule_ids[merge_idx]]
        rule_ids[merge_idx - 1] = table.find(symbols[merge_idx - 1], symbols[merge_idx])
        rule_ids[merge_idx] = table.find(
            symbols[merge_idx], symbols.take(merge_idx + 2, mode="wrap")
        )
        is_active[merge_idx + 1] = False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        positions = positions[active]
        rule_ids = rule_ids[active]
        sizes = sizes[is_merging] - 1


def _merge_with_priority_queue(
    symbols: list[int], merges: dict[int, tuple[int, int]]
) -> list[int]:
    """Merge a single long word in O(n log n), in the same order as ``_merge_in_rounds``."""
    size = len(symbols)
    prev_idx = list(range(-1, size))
    next_idx = list(range(1, size + 1))
    queue = []

    def lookup_merge(left: int) -> tuple[int, int] | None:
        if left >= 0 and next_idx[left] < size:
            return merges.get(symbols[left] << 32 | symbols[next_idx[left]])
        return None

    def enqueue_merge(left: int) -> None:
        if merge := lookup_merge(left):
            heapq.heappush(queue, (merge[0], left, merge[1]))

    for left in range(size):
        enqueue_merge(left)
    while queue:
        rank, left, merged_symbol = heapq.heappop(queue)
        if lookup_merge(left) == (rank, merged_symbol):
            right = next_idx[left]
            symbols[left], symbols[right] = merged_symbol, MERGED_SENTINEL
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            enqueue_merge(prev_idx[left])
            enqueue_merge(left)
    return symbols

"""Build suffix arrays (SA-IS) and permuted longest-common-prefix (PLCP) arrays.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting",
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array". The input text
is an integer array terminated by a unique 0 sentinel.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PENDING = -1
_COMPARISON_BATCH_SIZE = 1 << 20
_MAX_COMPARISON_WIDTH = 1 << 12


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of ``text`` in lexicographic order."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        return np.argsort(text)
    # A suffix is S-type if it sorts before the next, else L-type. LMS is S-type after an L-type.
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_type = np.repeat(
        text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    is_s_type = np.append(is_s_type, True)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type, bucket_sizes)

    lms_by_symbol = np.sort(text[lms].astype(np.int64) << 32 | lms) & 0xFFFFFFFF
    partially_sorted = sorter.induce(lms_by_symbol)
    lms_by_substring = partially_sorted.compress(is_lms.take(partially_sorted))
    lms_ranks = _rank_lms_substrings(text, lms, lms_by_substring)
    return sorter.induce(lms[build_suffix_array(lms_ranks)])


class _InducedSorter:
    """Induces the order of all suffixes from the order of the leftmost S-type (LMS) suffixes."""

    def __init__(
        self, text: np.ndarray, is_s_type: np.ndarray, bucket_sizes: np.ndarray
    ) -> None:
        self._text = text
        self._ends = np.cumsum(bucket_sizes)
        self._starts = self._ends - bucket_sizes
        prev_symbols = np.roll(text, 1)
        self._smaller_before = prev_symbols * np.roll(is_s_type, 1)
        self._larger_before = prev_symbols - self._smaller_before
        l_type_counts = np.bincount(self._larger_before, minlength=len(bucket_sizes))
        l_type_counts[0] = 0
        sub_bucket_sizes = np.column_stack(
            [l_type_counts, bucket_sizes - l_type_counts]
        ).ravel()
        self._holds_larger = np.repeat(
            np.tile([True, False], len(bucket_sizes)), sub_bucket_sizes
        )

    def induce(self, lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from LMS suffixes sorted by at least their first symbol."""
        sa = self._holds_larger * np.int32(_PENDING)
        symbols = self._text[lms]
        lms_ends = np.cumsum(np.bincount(symbols, minlength=len(self._ends)))
        sa[(self._ends - lms_ends)[symbols] + np.arange(len(lms))] = lms
        _induce_pass(sa, self._starts.copy(), self._larger_before)
        reversed_sa = np.where(self._holds_larger, sa, np.int32(_PENDING))[::-1].copy()
        reversed_sa[-1] = len(sa) - 1
        _induce_pass(reversed_sa, len(sa) - self._ends, self._smaller_before)
        return reversed_sa[::-1]


def _induce_pass(
    sa: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan the suffix array ``sa`` and insert each suffix's predecessor at its bucket head.

    ``prev_symbols`` is 0 where the predecessor is not placed in this pass. All entries up to the
    next pending slot are final, so they are processed in one vectorised step.
    """
    pos, block_size = 0, 64
    while pos < len(sa):
        block = sa[pos : pos + block_size]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        pos += len(block)
        block_size = min(2 * len(block) + 1024, 1 << 15)
        symbols = prev_symbols.take(block)
        inducing = (symbols != 0).nonzero()[0]
        keys = symbols.take(inducing).astype(np.int64) << 32 | inducing
        keys.sort()
        symbols = keys >> 32
        indices = np.arange(len(keys))
        group_start = indices.copy()
        group_start[1:] *= symbols[1:] != symbols[:-1]
        slots = (
            bucket_heads.take(symbols) + indices - np.maximum.accumulate(group_start)
        )
        sa[slots] = block.take(keys & 0xFFFFFFFF) - 1
        bucket_heads[symbols] = slots + 1


def _rank_lms_substrings(
    text: np.ndarray, lms: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring (one LMS position to the next), in text order."""
    by_start = np.zeros(len(text), np.int32)
    by_start[lms[:-1]] = np.diff(lms)
    lengths = by_start.take(sorted_lms)
    equals_previous = np.zeros(len(sorted_lms), bool)
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    while len(candidates):
        current = sorted_lms.take(candidates)
        prev = sorted_lms.take(candidates - 1)
        candidates = candidates.compress(
            text[offset:].take(current) == text[offset:].take(prev)
        )
        has_ended = lengths.take(candidates) == offset
        equals_previous[candidates.compress(has_ended)] = True
        candidates = candidates.compress(~has_ended)
        offset += 1
    by_start[sorted_lms] = np.cumsum(~equals_previous) - 1
    return by_start.take(lms)


def compute_permuted_lcp(
    text: np.ndarray, sa: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in suffix array ``sa`` and their LCP length, in text order.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous
    position. Only the remaining, irreducible LCP values are computed by direct comparison.
    """
    predecessors = np.empty(len(text), np.int32)
    predecessors[sa] = np.roll(sa, 1)
    prev_symbols = np.roll(text, 1)
    unresolved = np.flatnonzero(prev_symbols != prev_symbols.take(predecessors))
    padded = np.append(text, np.zeros(_MAX_COMPARISON_WIDTH, text.dtype))
    positions = np.arange(len(text), dtype=np.int32)
    match_end = positions.copy()
    n_matched, width = 0, 16
    while len(unresolved):
        windows = sliding_window_view(padded[n_matched:], width)
        still_matching = []
        for batch in np.array_split(
            unresolved, 1 + len(unresolved) * width // _COMPARISON_BATCH_SIZE
        ):
            is_mismatch = windows[batch] != windows[predecessors.take(batch)]
            first_mismatch = is_mismatch.argmax(axis=1)
            match_end[batch] = batch + n_matched + first_mismatch
            still_matching.append(batch[(first_mismatch == 0) & ~is_mismatch[:, 0]])
        unresolved = np.concatenate(still_matching)
        n_matched = n_matched + width
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return predecessors, np.maximum.accumulate(match_end) - positions

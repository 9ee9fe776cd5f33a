"""Split texts into excerpts so that identical byte windows get the same anchor.

A window's anchor is the hash of its lowest-hashing fixed-length substring, so it depends only on
the window's bytes (Schleimer, Wilkerson and Aiken, "Winnowing"). Consecutive windows usually share
an anchor. An excerpt spans a run of such windows, and every window belongs to exactly one excerpt.
"""

from typing import NamedTuple

import numpy as np

from fundloom.llm.arrays import GOLDEN_RATIO_64, changes

MAX_WINDOW = 1 << 14
_STEP_BYTES = 1 << 15


class Excerpts(NamedTuple):
    """Byte ranges in the concatenated texts. ``recurs`` flags anchors repeated in their excerpt."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def extract_excerpts(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Excerpts:
    """Split the texts at ``offsets`` in ``data`` into excerpts of at most three window lengths."""
    change_points, anchors = _find_anchor_changes(data, window_bytes, anchor_bytes)
    window_ends = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, window_ends]))
    boundaries = boundaries[changes(boundaries)]
    text_ids = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_ids]
    text_ids = text_ids[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    anchors = anchors[np.searchsorted(change_points, starts, side="right") - 1]
    # In periodic text, the anchor's position changes every few bytes but its hash does not.
    run_start = np.maximum.accumulate(starts * changes(text_ids, anchors))
    first_idx = np.flatnonzero(changes(run_start, (starts - run_start) // window_bytes))
    last_idx = first_idx + np.diff(first_idx, append=len(starts)) - 1
    stops = ends[last_idx] + window_bytes - 1
    return Excerpts(
        text_ids[first_idx],
        starts[first_idx],
        stops,
        anchors[first_idx],
        last_idx > first_idx,
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor position changes, and the new anchor hashes."""
    powers = np.cumprod(np.full(_STEP_BYTES + window_bytes, GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(
            _STEP_BYTES + window_bytes, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64
        )
    )
    inverse_powers *= GOLDEN_RATIO_64
    n_candidates = window_bytes - anchor_bytes + 1
    chunk_results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(data) - window_bytes + 1, _STEP_BYTES):
        chunk = data[start : start + _STEP_BYTES + window_bytes - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        hashes *= inverse_powers[: len(hashes)]
        # The high 16 bits order substrings by hash; the low 16 bits give the minimum's position.
        min_keys = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            n_covered += step
        change_points = np.flatnonzero(changes(min_keys))
        positions = (min_keys[change_points] & 0xFFFF).astype(np.int64)
        chunk_results.append(
            np.stack(
                [
                    start + change_points,
                    start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    change_points, positions, anchors = np.concatenate(chunk_results, axis=1)
    position_changed = changes(positions)
    return change_points[position_changed], anchors[position_changed]

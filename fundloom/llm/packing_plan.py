"""Build a sequence packing plan from the histogram of piece lengths alone.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination". Lengths are quantised into classes, and every pattern of a few classes that
fills a sequence is enumerated. Non-negative least squares fits the patterns' repeat counts to the
histogram. The counts are rounded, the patterns are filled with actual lengths, and the remainder is
packed by best-fit decreasing. Runtime and plan size depend on the sequence length, not on the
number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fundloom.llm.solvers import non_negative_least_squares

LENGTH_CLASSES = 64
MAX_PATTERN_PIECES = 6
# Patterns whose fill ratio with actual lengths is below this fall back to best-fit packing.
MIN_PATTERN_FILL = 0.998


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences; ``pieces`` maps length to count per sequence."""

    pieces: Counter
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Plan layouts holding exactly ``histogram[n]`` pieces of each length ``n``, 1 to capacity."""
    capacity = len(histogram) - 1
    n_classes = min(LENGTH_CLASSES, capacity)
    length_to_class = np.rint(np.arange(capacity + 1) * n_classes / capacity).astype(
        np.int64
    )
    remaining = histogram.copy()
    layouts = []
    for pattern, repeats in fit_patterns(np.bincount(length_to_class, histogram)):
        layouts += _fill_pattern(pattern, repeats, length_to_class, remaining)
    return _best_fit_decreasing(remaining, layouts)


def fit_patterns(class_counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Return patterns of descending classes with their rounded repeat counts, excluding class 0."""
    n_classes = len(class_counts) - 1
    patterns = list(enumerate_patterns(n_classes, n_classes, MAX_PATTERN_PIECES))
    packing_matrix = np.zeros((n_classes + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        for length_class in pattern:
            packing_matrix[length_class, column] += 1
    # Weight residuals by token count, since short pieces are easy to pack afterwards.
    weights = np.arange(n_classes + 1.0)
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], class_counts * weights
        )
    )
    return [
        (patterns[column], int(repeats[column])) for column in np.flatnonzero(repeats)
    ]


def enumerate_patterns(
    total: int, max_value: int, max_parts: int
) -> Iterator[tuple[int, ...]]:
    """Yield descending integer partitions of ``total`` within ``max_parts`` and ``max_value``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in enumerate_patterns(total - first, first, max_parts - 1):
            yield first, *rest


def _fill_pattern(
    pattern: tuple[int, ...],
    repeats: int,
    length_to_class: np.ndarray,
    remaining: np.ndarray,
) -> Iterator[Layout]:
    """Fill a pattern with actual lengths, decrementing ``remaining`` in place.

    The last slot takes the best-fitting length, regardless of its class.
    """
    capacity = len(remaining) - 1
    while repeats:
        pieces, free_space, available = Counter(), capacity, remaining.copy()
        for slot, length_class in enumerate(pattern, 1):
            choices = np.flatnonzero(available[: free_space + 1])
            if slot < len(pattern):
                choices = choices[length_to_class[choices] == length_class]
                choices = choices[np.argsort(available[choices], kind="stable")]
            if slot == len(pattern) - 1:
                choices = choices[
                    np.argsort(available[free_space - choices] > 0, kind="stable")
                ]
            if len(choices):
                length = int(choices[-1])
                pieces[length] += 1
                available[length] -= 1
                free_space -= length
        if capacity - free_space < MIN_PATTERN_FILL * capacity:
            return
        n_filled = min(
            repeats, *(int(remaining[length]) // n for length, n in pieces.items())
        )
        remaining -= (remaining - available) * n_filled
        repeats -= n_filled
        yield Layout(pieces, n_filled)


def _best_fit_decreasing(
    histogram: np.ndarray, initial_layouts: list[Layout]
) -> list[Layout]:
    """Pack pieces longest first into the fullest sequence they fit, opening a new one if needed."""
    capacity = len(histogram) - 1

    def free_space(layout: Layout) -> int:
        return capacity - sum(length * n for length, n in layout.pieces.items())

    layouts = sorted(initial_layouts, key=free_space)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            index = bisect_left(layouts, length, key=free_space)
            fits_existing = index < len(layouts)
            layout = (
                layouts.pop(index) if fits_existing else Layout(Counter(), n_remaining)
            )
            per_sequence = min(free_space(layout) // length, n_remaining)
            n_filled = min(layout.repeats, n_remaining // per_sequence)
            insort(
                layouts,
                Layout(layout.pieces + Counter({length: per_sequence}), n_filled),
                key=free_space,
            )
            if fits_existing and n_filled < layout.repeats:
                insort(
                    layouts,
                    Layout(layout.pieces, layout.repeats - n_filled),
                    key=free_space,
                )
            n_remaining -= per_sequence * n_filled
    return layouts

"""Utilities for flat NumPy arrays segmented by offsets, and for 64-bit hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of integers."""
    return mix(
        first.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
        + np.asarray(second, np.uint64)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string's bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, as float64 for floats and int64 otherwise. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and each element where any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, and the new offsets."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = changes(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], sizes_to_offsets(segment_sums(is_first, offsets))


def occurrence_counts(keys: np.ndarray) -> np.ndarray:
    """Return the number of occurrences of each element's value."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings or binaries, and each value's offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of non-null strings, and each string's offsets."""
    text = flatten_bytes(strings)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(strings).to_numpy())


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each segment's raw bytes as one value."""
    buffers = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_to_lists(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per matrix row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as base-128 varints; return the bytes and per-value offsets."""
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return data, offsets


def decode_varints(encoded: bytes) -> np.ndarray:
    """Decode the integers encoded by ``encode_varints``."""
    data = np.frombuffer(encoded, np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    lookback = 1
    pending = np.flatnonzero(data[ends - lookback] > 127)
    while len(pending):
        values[pending] = (values[pending] << 7) | (
            data[ends[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[data[ends[pending] - lookback] > 127]
    return values

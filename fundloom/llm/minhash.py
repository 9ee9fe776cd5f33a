"""Word shingling, MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches") flips one bit per MinHash sample. Samples on which two texts agree cancel in the XOR of
their sketches, so the result encodes only the few samples in which near-duplicates differ.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from fundloom.llm.arrays import (
    combine_hashes,
    hash_strings,
    mix,
    sizes_to_offsets,
    expand_ranges,
    rows_to_lists,
    segment_unique,
)
from fundloom.llm.batches import Columns
from fundloom.llm.words import split_words

N_PERMUTATIONS = 256
SKETCH_BITS = 1024
# Maximum probability that a pair exactly at the threshold shares no band (a false negative).
# The probability drops steeply above the threshold.
BAND_MISS_PROBABILITY = 1e-6
# Reject a pair only if its sketch estimate is this many standard errors below the threshold.
SKETCH_MARGIN = 6

SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, sketch array<long>"


@dataclass(frozen=True)
class Similarity:
    """Match criterion: two texts' shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is an ASCII-lowercased n-gram of ``shingle_words`` words, identified by its 64-bit
    hash. A shorter text yields a single shingle, and a text with no words yields none.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the percentage from 10 to 100"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """LSH band count and width: the widest, then fewest, within ``BAND_MISS_PROBABILITY``."""
        return next(
            (n_bands, width)
            for width in range(N_PERMUTATIONS, 0, -1)
            for n_bands in range(1, N_PERMUTATIONS // width + 1)
            if (1 - (self.percent / 100) ** width) ** n_bands <= BAND_MISS_PROBABILITY
        )

    @property
    def max_differing_bits(self) -> int:
        """Maximum Hamming distance between two sketches for the texts to be a candidate pair."""
        threshold = self.percent / 100
        cutoff = threshold - SKETCH_MARGIN * math.sqrt(
            threshold * (1 - threshold) / N_PERMUTATIONS
        )
        return (
            int((estimate_similarity(np.arange(SKETCH_BITS // 2)) >= cutoff).sum()) - 1
        )

    def is_reached(self, n_common, size_a, size_b):
        """Check the Jaccard threshold given intersection and set sizes, as arrays or columns."""
        return 100 * n_common >= self.percent * (size_a + size_b - n_common)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad short texts to the length of one shingle.
        padded_offsets = sizes_to_offsets(np.maximum(words.counts, self.shingle_words))
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        hashes[expand_ranges(padded_offsets[:-1], words.counts)] = hash_strings(
            words.vocabulary
        )[words.ids]
        shingles = hashes
        for step in range(1, self.shingle_words):
            shingles = combine_hashes(shingles[:-1], hashes[step:])
        counts = (np.diff(padded_offsets) - self.shingle_words + 1) * (words.counts > 0)
        return segment_unique(
            shingles[expand_ranges(padded_offsets[:-1], counts)],
            sizes_to_offsets(counts),
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` fields per text. The digest identifies its shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        signatures = combine_hashes(
            _minhash(shingles, offsets), np.arange(N_PERMUTATIONS)
        )
        n_bands, width = self.banding
        bands = signatures[:, : n_bands * width].reshape(-1, n_bands, width).sum(axis=2)
        bit_indices = (signatures % SKETCH_BITS).astype(np.int64)
        bit_indices += np.arange(len(texts))[:, None] * SKETCH_BITS
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(texts) * SKETCH_BITS) & 1
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxh3_128_digest(hashes) for hashes in np.split(shingles, offsets[1:-1])
            ],
            "bands": rows_to_lists(bands.view(np.int64)),
            "sketch": rows_to_lists(
                np.packbits(parities).view(np.int64).reshape(len(texts), -1)
            ),
        }

    def are_linked(self, texts_a: pa.Array, texts_b: pa.Array) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each text pair meets the threshold."""
        encoded = pa.concat_arrays([texts_a, texts_b]).dictionary_encode()
        shingles, offsets = self.shingle_sets(encoded.dictionary)
        sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        a, b = encoded.indices.to_numpy().reshape(2, -1)
        n_common = np.array(
            [len(np.intersect1d(sets[i], sets[j], True)) for i, j in zip(a, b)]
        )
        return (n_common > 0) & self.is_reached(n_common, sizes[a], sizes[b])


def estimate_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    return 1 + SKETCH_BITS / (4 * N_PERMUTATIONS) * np.log1p(
        -2 * differing_bits / SKETCH_BITS
    )


def _minhash(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of each shingle set. Empty sets get all zeros."""
    values = (shingles >> 32).astype(np.uint32) | 1
    multipliers = mix(np.arange(N_PERMUTATIONS)).astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    signatures = np.zeros((len(offsets) - 1, N_PERMUTATIONS), np.uint32)
    for column, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        signatures[non_empty, column] = np.minimum.reduceat(permuted, starts)
    return signatures

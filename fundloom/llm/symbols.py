"""Represent a batch of UTF-8 texts as a single sequence of byte-level or word-level symbols."""

import numpy as np
import pyarrow as pa

from fundloom.llm.arrays import flatten_bytes, hash_strings, mix
from fundloom.llm.words import split_words

Ranges = tuple[np.ndarray, np.ndarray]


class ByteSymbols:
    """Byte-level symbols. ``offsets`` holds the index of each text's first symbol."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self.offsets = flatten_bytes(texts)

    def values(self) -> np.ndarray:
        """Return numeric symbol values that are consistent across batches."""
        return self._data

    def codes(self) -> np.ndarray:
        """Return small integer symbol codes, in a dtype wide enough for a few extra codes."""
        return self._data.astype(np.uint16)

    def byte_ranges(
        self, text_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Ranges:
        """Convert symbol ranges to byte ranges relative to the start of their texts."""
        return starts - self.offsets[text_ids], stops - self.offsets[text_ids]

    @staticmethod
    def count(_data: bytes, start: int, stop: int) -> int:
        """Count the symbols in the byte range ``[start, stop)``."""
        return stop - start


class WordSymbols:
    """Word-level symbols, ignoring surrounding whitespace. Same interface as ``ByteSymbols``."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._byte_offsets = flatten_bytes(texts)
        self._words = split_words(texts.cast(pa.large_string()))
        self.offsets = self._words.offsets

    def values(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self._words.vocabulary)[self._words.ids]

    def codes(self) -> np.ndarray:
        """Return pseudo-randomly permuted word ids, as induced sorting is slow on ascending runs."""
        permutation = np.argsort(mix(np.arange(len(self._words.vocabulary))))
        return permutation.astype(np.int32)[self._words.ids]

    def byte_ranges(
        self, text_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Ranges:
        """Convert word ranges to per-text byte ranges, from first word start to last word end."""
        in_word = (self._data != ord(" ")) & (
            (self._data < ord("\t")) | (self._data > ord("\r"))
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self._byte_offsets] = False
        first_bytes = np.flatnonzero(in_word & ~continues_word[:-1])
        last_bytes = np.flatnonzero(in_word & ~continues_word[1:])
        text_starts = self._byte_offsets[text_ids]
        return (
            first_bytes[starts] - text_starts,
            last_bytes[stops - 1] + 1 - text_starts,
        )

    @staticmethod
    def count(data: bytes, start: int, stop: int) -> int:
        """Count the words in the byte range ``[start, stop)``."""
        return len(data[start:stop].split())


SymbolUnit = type[ByteSymbols] | type[WordSymbols]

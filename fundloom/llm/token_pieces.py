"""Tokenise documents and split them into pieces that fit a training sequence."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    to_binaries,
    to_lists,
)
from fundloom.llm.batches import ARROW_BATCH_BYTES, Columns, broadcast, map_chunks
from fundloom.llm.documents import sanitise_text
from fundloom.llm.words import split_words

REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 250
_LONGEST_REMEMBERED_WORD = 64
# Sample text for detecting whether token ids depend on the whitespace between words.
_PROBE = " It's  two\tlines,\r\nor 12.\x0bNo\x0cmore "


class WordTokenizer:
    """A ``tokenizers`` wrapper that caches the token ids of frequent words.

    Caching gives exact results for tokenizers that split on whitespace and discard it. Other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)
        per_word_ids = self._encode_texts(_PROBE.split()).flatten()
        self._drops_white_space = per_word_ids.equals(
            self._encode_texts([_PROBE]).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets for non-null texts, adding no special tokens."""
        if not self._drops_white_space:
            encoded = self._encode_texts(texts.to_pylist())
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        words = split_words(texts)
        encoded = self._recall(words.vocabulary.cast(pa.string())).take(words.ids)
        sizes = segment_sums(pc.list_value_length(encoded).to_numpy(), words.offsets)
        return encoded.flatten().to_numpy(), sizes_to_offsets(sizes)

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids, and cache the words seen in the most batches."""
        vocab_index = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_index = np.full(len(vocabulary), -1)
        cache_index[vocab_index[vocab_index >= 0]] = np.flatnonzero(vocab_index >= 0)
        is_cache_miss = cache_index < 0
        cache_index[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        new_words = vocabulary.filter(is_cache_miss)
        words = pa.concat_arrays([self._words, new_words])
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        ids = pa.concat_arrays([self._ids, new_ids])
        counts = np.append(
            self._uses + (vocab_index >= 0), np.ones(len(new_words), np.int64)
        )
        retained = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _LONGEST_REMEMBERED_WORD
        )
        retained = retained[
            np.argsort(counts[retained], kind="stable")[-REMEMBERED_WORDS:]
        ]
        self._words, self._ids, self._uses = (
            words.take(retained),
            ids.take(retained),
            counts[retained],
        )
        return ids.take(cache_index)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode each batch of words as one text, then map tokens to words by start offset."""
        ids, sizes = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids += encoding.ids
            word_ends = np.cumsum([len(word) + 1 for word in batch])
            word_ids = np.searchsorted(
                word_ends, [pos for pos, _ in encoding.offsets], side="right"
            )
            sizes[start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
        return to_lists(np.array(ids, np.uint32), sizes_to_offsets(sizes))

    def _encode_texts(self, texts: list[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(enc.ids, np.uint32) for enc in encodings], self._ids.type
        )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, seq_len: int
) -> DataFrame:
    """Tokenise each full ``text`` into one row per piece: doc_id, piece, start, length and ids.

    ``eos_id`` is appended to every document, so a null or empty text yields one single-token piece.
    Only documents longer than ``seq_len`` tokens are split, into full pieces and a remainder.
    ``piece`` is zero-based, ``start`` is the piece's token offset in the document, and ``ids``
    are little-endian unsigned 32-bit integers. Duplicate rows and rows with a null doc_id are
    treated as ordinary documents. Other columns are dropped, and empty input gives empty output.
    """
    broadcast_tokenizer = broadcast(docs.sparkSession, WordTokenizer(tokenizer_path))

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        ids = np.insert(ids.astype("<u4", copy=False), offsets[1:], eos_id)
        sizes = np.diff(offsets) + 1
        piece_offsets = sizes_to_offsets(-(-sizes // seq_len))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        piece = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        length = np.minimum(sizes[doc_indices] - piece * seq_len, seq_len)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece,
            "start": piece * seq_len,
            "length": length,
            "ids": to_binaries(ids, sizes_to_offsets(length)),
        }

    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(texts, tokenize_batch, schema, ARROW_BATCH_BYTES)

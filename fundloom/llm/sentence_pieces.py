"""SentencePiece BPE encoding and decoding that matches the reference library's output.

The library is only used to load the model file. Each task splits its texts into words, encodes each
distinct word once (see ``pair_merges``) and reuses the ids for every occurrence, with no shuffle.
"""

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fundloom.llm.arrays import (
    flatten_bytes,
    flatten_code_points,
    sizes_to_offsets,
    expand_ranges,
    segment_sums,
    to_binaries,
    to_lists,
)
from fundloom.llm.batches import Columns, broadcast, chunked_udf
from fundloom.llm.documents import sanitise_text, with_struct_fields
from fundloom.llm.pair_merges import MERGED_SENTINEL, MergeTable, merge_words

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
ENCODE_CHUNK_BYTES = 2 << 20
# Used to detect models that normalise their input or lack byte fallback.
_PROBE_TEXT = "  The \N{LATIN SMALL LIGATURE FI}rst\tline,   unbelievably\n\U000e0041 "


@dataclass(frozen=True)
class PieceModel:
    """Array-backed vocabulary. Out-of-vocabulary characters map to ``vocab_size + code_point``."""

    begin_id: int
    end_id: int
    unknown_id: int
    byte_ids: np.ndarray
    surfaces: pa.Array
    opens_with_space: np.ndarray
    symbol_of_character: np.ndarray
    character_merges: np.ndarray
    merges: MergeTable

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts with BOS and EOS tokens; return flat ids and per-text offsets."""
        words, word_offsets = _split_before_spaces(texts)
        words = words.dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary)
        word_idx = words.indices.to_numpy()
        sizes = np.diff(id_offsets)[word_idx]
        offsets = sizes_to_offsets(segment_sums(sizes, word_offsets) + 2)
        output_ids = np.full(offsets[-1], self.end_id, "<u4")
        output_ids[offsets[:-1]] = self.begin_id
        content_idx = expand_ranges(offsets[:-1] + 1, np.diff(offsets) - 2)
        output_ids[content_idx] = ids[expand_ranges(id_offsets[word_idx], sizes)]
        return output_ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence to text, mapping out-of-vocabulary ids to the unknown token."""
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        stops = byte_offsets[offsets[1:]]
        has_text = starts < stops
        first_piece = ids[
            np.searchsorted(byte_offsets, starts[has_text], side="right") - 1
        ]
        starts[has_text] += self.opens_with_space[first_piece]
        return [
            _decode_utf8(data[start:stop].tobytes())
            for start, stop in zip(starts, stops)
        ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, offsets = flatten_code_points(words.cast(pa.large_string()))
        # A character found in no multi-character piece splits a word into independently merged runs.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        unmergeable = np.flatnonzero(~self.character_merges[code_points])
        is_boundary[offsets] = is_boundary[unmergeable] = is_boundary[
            unmergeable + 1
        ] = True
        symbols = self.symbol_of_character[code_points].astype(np.int64)
        symbols = merge_words(symbols, np.flatnonzero(is_boundary), self.merges)

        oov_idx = np.flatnonzero(symbols >= len(self.surfaces))
        sizes = (symbols != MERGED_SENTINEL).astype(np.int64)
        sizes[oov_idx] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[oov_idx], side="right"
        )
        ids = np.repeat(symbols, sizes)
        fallback_bytes = code_points[oov_idx].tobytes().decode("utf-32-le").encode()
        ids[ids >= len(self.surfaces)] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return ids, sizes_to_offsets(segment_sums(sizes, offsets))


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece BPE model with byte fallback and no input normalisation.

    Raises ``ValueError`` for any other kind of model.
    """
    processor = SentencePieceProcessor(model_file=path)
    vocab_size = processor.vocab_size()
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    surfaces = [b""] * vocab_size
    for value, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([value])
    surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    vocab = {
        processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(vocab_size)
        if not surfaces[piece_id] and not processor.is_control(piece_id)
    }
    has_leading_space = np.zeros(vocab_size, bool)
    char_to_symbol = np.arange(
        vocab_size, vocab_size + sys.maxunicode + 1, dtype=np.int32
    )
    is_mergeable = np.zeros(sys.maxunicode + 1, bool)
    for piece, piece_id in vocab.items():
        surfaces[piece_id], has_leading_space[piece_id] = (
            piece.encode(),
            piece[0] == " ",
        )
        if len(piece) == 1:
            char_to_symbol[ord(piece)] = piece_id
        else:
            is_mergeable[list(map(ord, piece))] = True
    model = PieceModel(
        processor.bos_id(),
        processor.eos_id(),
        processor.unk_id(),
        np.array(byte_ids),
        pa.array(surfaces, pa.large_binary()),
        has_leading_space,
        char_to_symbol,
        is_mergeable,
        _build_merge_table(
            vocab,
            np.array([processor.get_score(piece_id) for piece_id in range(vocab_size)]),
        ),
    )
    if model.encode(pa.array([_PROBE_TEXT]))[0][1:-1].tolist() != processor.encode(
        _PROBE_TEXT
    ):
        raise ValueError(
            f"{path} is not a byte-pair model with byte fallback and no normaliser"
        )
    return model


def encode_documents(
    docs: DataFrame, model: PieceModel, packed: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text`` wrapped in BOS and EOS tokens.

    The column is an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers.
    Null or empty text yields only BOS and EOS. Ties in merge rank go to the leftmost pair. All rows
    are preserved, including duplicates. An existing ``ids`` column is overwritten, and empty input
    produces empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    to_column, data_type = (
        (to_binaries, "binary") if packed else (to_lists, "array<int>")
    )

    def encode(texts: pa.Array) -> Columns:
        return {"ids": to_column(*broadcast_model.value.encode(texts))}

    return with_struct_fields(
        docs,
        chunked_udf(encode, f"ids {data_type}", ENCODE_CHUNK_BYTES)(sanitise_text()),
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids`` in either ``encode_documents`` format.

    A null ``ids`` value decodes to an empty string. Null or out-of-vocabulary elements decode to
    the unknown token, and invalid UTF-8 bytes to U+FFFD. An existing ``decoded`` column is
    overwritten.
    """
    broadcast_model = broadcast(encoded.sparkSession, model)

    def decode(column: pa.Array) -> Columns:
        if pa.types.is_list(column.type):
            ids = column.flatten().fill_null(-1).to_numpy()
            offsets = sizes_to_offsets(
                pc.list_value_length(column).fill_null(0).to_numpy()
            )
        else:
            data, byte_offsets = flatten_bytes(column.fill_null(b""))
            ids, offsets = data.view("<u4"), byte_offsets // 4
        return {"decoded": broadcast_model.value.decode(ids, offsets)}

    return with_struct_fields(encoded, chunked_udf(decode, "decoded string")("ids"))


def _build_merge_table(vocab: dict[str, int], scores: np.ndarray) -> MergeTable:
    """Build merge rules for symbol pairs that concatenate to a piece; higher scores merge first."""
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    characters = {character for piece in vocab for character in piece}
    symbols = {
        character: len(scores) + ord(character) for character in characters
    } | vocab
    return MergeTable.of(
        {
            (symbols[piece[:split_idx]], symbols[piece[split_idx:]]): (
                piece_id,
                ranks[piece_id],
            )
            for piece, piece_id in vocab.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in symbols and piece[split_idx:] in symbols
        }
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it into words, keeping leading spaces."""
    unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    prefixes = pc.if_else(pc.equal(unescaped, ""), "", " ")
    data, offsets = flatten_bytes(pc.binary_join_element_wise(prefixes, unescaped, ""))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binaries(data, boundaries), np.searchsorted(boundaries, offsets)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", escaped)

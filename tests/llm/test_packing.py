"""Tests for document chunking, layout planning and sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundloom.llm import plans, token_pieces
from fundloom.llm.arrays import to_lists
from fundloom.llm.packing import assemble_sequences, pack_pieces
from fundloom.llm.packing_plan import enumerate_patterns, fit_patterns, plan_layouts
from fundloom.llm.token_pieces import WordTokenizer, tokenize_and_chunk
from tests.helpers import make_df
from tests.llm.texts import EDGE_CASE_ROWS, documents, sorted_rows


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/{plans.PACKING_TOKENIZER_FILE}"


def reference_pieces(path, rows, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and set(lengths) == set(
        range(len(lengths))
    )
    return len(lengths)


def count_planned_sequences(histogram):
    planned_counts = Counter()
    layouts = plan_layouts(histogram)
    for pieces, repeats in layouts:
        assert repeats > 0 and 0 < sum(
            length * n for length, n in pieces.items()
        ) < len(histogram)
        planned_counts.update({length: n * repeats for length, n in pieces.items()})
    assert planned_counts == Counter(dict(enumerate(histogram)))
    return sum(layout.repeats for layout in layouts)


@pytest.mark.parametrize("name", [plans.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_tokenizer_matches_reference_ids(tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr(token_pieces, "REMEMBERED_WORDS", 500)
    path = f"{tokenizer_dir}/{name}"
    rng = random.Random(0)
    cached_tokenizer = WordTokenizer(path)
    reference_tokenizer = Tokenizer.from_file(path)
    # These characters change length or order under Unicode normalisation or lowercasing.
    edge_case_chars = "İΣ̣́̈́क़ཱི가Å⫝̸שּׁ\U0001d160"
    base_alphabet = [*"   \n\t\xa0 ea'1.", "'s", "<|endoftext|>", *edge_case_chars]
    for alphabet in (
        base_alphabet,
        base_alphabet * 400 + list(map(chr, range(0x3400))),
        base_alphabet,
    ):
        texts = ["".join(rng.choices(alphabet, k=size)) for size in range(300)]
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            to_lists(*cached_tokenizer.encode(pa.array(texts))).to_pylist() == expected
        )


def test_enumerates_integer_partitions_up_to_max_parts():
    assert list(enumerate_patterns(5, 5, 3)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


def test_fits_repeat_counts_to_histogram():
    class_counts = np.array([0, 0, 0, 30, 0, 10, 0, 30, 0, 0, 0])
    assert fit_patterns(class_counts) == [((7, 3), 30), ((5, 5), 5)]


def test_patterns_outperform_greedy_packing():
    # Longest-first would pair the 26s and then need 334 sequences for the 19s.
    histogram = np.zeros(65, np.int64)
    histogram[[26, 19]] = 500, 1000
    assert count_planned_sequences(histogram) == 500


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=20))
def test_plan_covers_any_histogram_exactly(counts):
    count_planned_sequences(np.array([0, *counts]))


@pytest.mark.parametrize("scale", [1, 10**7])
def test_sequence_count_is_near_lower_bound_at_any_scale(scale):
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 20_000).astype(int) % 4096 + 1
    histogram = np.bincount(lengths, minlength=4097) * scale
    assert count_planned_sequences(histogram) <= 1.002 * lengths.sum() * scale / 4096


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer_path):
    docs = documents(spark, EDGE_CASE_ROWS, "length", "ids", "piece")
    pieces = tokenize_and_chunk(docs, tokenizer_path, 1, 100)
    name_collision_df = pieces.selectExpr(
        "*", "'x' AS offset", "'y' AS rank", "'z' AS row", "'s' AS salt"
    )
    packed_df = pack_pieces(name_collision_df, 100)
    assert packed_df.columns == [
        *pieces.columns,
        "rank",
        "row",
        "salt",
        "sequence_id",
        "offset",
    ]
    rows = packed_df.collect()
    expected = sorted_rows(reference_pieces(tokenizer_path, EDGE_CASE_ROWS, 100))
    assert sorted_rows(row[:5] for row in rows) == expected
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows, 100)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark, tokenizer_path):
    assert pack_pieces(
        tokenize_and_chunk(documents(spark, []), tokenizer_path, 1, 8), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )


def test_packs_generated_documents_near_optimally(
    spark, tables, corpus, tokenizer_path
):
    rows = plans.build_packed_pieces(spark, tables).collect()
    pieces = reference_pieces(tokenizer_path, corpus.items(), 4096)
    expected = sorted_rows((*piece, zlib.crc32(ids)) for *piece, ids in pieces)
    assert sorted_rows(row[:5] for row in rows) == expected
    assert (
        count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )

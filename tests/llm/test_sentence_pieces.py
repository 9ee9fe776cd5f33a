"""Tests for encoding and decoding parity with the sentencepiece library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fundloom.llm import plans
from fundloom.llm.arrays import to_lists
from fundloom.llm.sentence_pieces import (
    decode_documents,
    encode_documents,
    load_piece_model,
)
from tests.helpers import make_df
from tests.llm.texts import EDGE_CASE_ROWS, documents, sorted_rows, words


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return load_piece_model(f"{tokenizer_dir}/{plans.PIECE_MODEL_FILE}")


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    path = f"{tokenizer_dir}/{plans.PIECE_MODEL_FILE}"
    return SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True, num_threads=1
    )


def assert_matches_library(model, library, texts):
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text) for text in texts]
    assert to_lists(ids, offsets).to_pylist() == expected
    assert model.decode(ids, offsets) == [
        library.decode(token_ids) for token_ids in expected
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("the ▁\n=-1é", max_size=60), min_size=1, max_size=4)
)
def test_matches_library_on_arbitrary_text(model, library, texts):
    assert_matches_library(model, library, texts)


def test_matches_library_on_tied_merge_ranks_and_long_words(model, library):
    sizes = [*range(1, 70), 510, 511, 512, 513, 20_000]
    repetitive_texts = [
        unit * size + "x" for unit in (" ", "a", "-", "ab") for size in sizes
    ]
    assert_matches_library(
        model, library, [*repetitive_texts, "".join(words("glued", 5000))]
    )


def test_matches_library_on_concatenated_vocabulary_pieces(model, library):
    pieces = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    random.Random(0).shuffle(pieces)
    assert_matches_library(
        model, library, ["".join(pieces[i::100]) for i in range(100)]
    )


def test_round_trip_handles_edge_case_rows(spark, model, library):
    docs = documents(spark, EDGE_CASE_ROWS, "ids", "Decoded", "other")
    result_df = decode_documents(encode_documents(docs, model), model)
    assert result_df.columns == ["doc_id", "text", "other", "ids", "decoded"]
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded]
    assert sorted_rows(result_df.select("doc_id", "ids", "decoded")) == sorted_rows(
        expected
    )
    assert encode_documents(documents(spark, []), model).collect() == []


def test_decodes_noncanonical_and_invalid_token_sequences(spark, model, library):
    in_vocab = [
        [],
        [0],
        [1, 0, 264],
        [1, 1, 264, 2, 264],
        [35, 264],
        [200, 200, 264],
        [243, 162, 264],
    ]
    encoded_df = make_df(
        spark, "ids array<int>", zip([*in_vocab, None, [None], [10**6]])
    )
    expected = [*map(library.decode, in_vocab), "", *[library.decode([0])] * 2]
    assert [
        row.decoded for row in decode_documents(encoded_df, model).collect()
    ] == expected


def test_round_trip_digests_match_library_on_synthetic_corpus(
    spark, tables, corpus, library
):
    expected = []
    for doc_id, text in corpus.items():
        ids = library.encode(text)
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert sorted_rows(plans.sentence_piece_round_trip(spark, tables)) == sorted_rows(
        expected
    )

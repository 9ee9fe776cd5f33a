"""Tests for Naive Bayes language identification."""

import math
import zlib
from collections import Counter

import pytest

from fundloom.llm import language_id, plans
from fundloom.llm.language_id import fit_language_model, identify_languages
from tests.helpers import make_df
from tests.llm.texts import EDGE_CASE_ROWS, documents

SCHEMA = "text string, lang string"


def count_ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def test_probabilities_match_reference_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_CHARACTERS_PER_STEP", 7)
    train_rows = [
        ("The cat sat", "en"),
        ("that hat", "en"),
        ("Été chaté", "fr"),
        ("zzz", None),
    ]
    model = fit_language_model(make_df(spark, SCHEMA, train_rows), feature_bits=20)
    predictions = identify_languages(
        documents(spark, enumerate(["chat", "ÉT", "a hat sat été"])), model
    )
    for row in predictions.collect():
        joint_probs = {}
        for lang, prior in {"en": 2 / 3, "fr": 1 / 3}.items():
            counts = sum(
                (count_ngrams(text) for text, label in train_rows if label == lang),
                Counter(),
            )
            total = counts.total() + 0.1 * 2**20
            log_probs = [
                math.log((counts[ngram] + 0.1) / total)
                for ngram in count_ngrams(row.text).elements()
            ]
            joint_probs[lang] = prior * math.exp(sum(log_probs) / 3)
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        assert row.score == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values())
        )


def test_handles_edge_case_rows_and_ties(spark):
    train_rows = [("same", "b"), ("same", "a"), (None, "a"), (None, "b"), (None, None)]
    model = fit_language_model(make_df(spark, SCHEMA, train_rows))
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (8, "12 + 3 = 15 😀")], "score", "lang_pred", "lang"
    )
    predictions = identify_languages(docs, model)
    assert predictions.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    unknown, tie = ("und", 0.0), ("a", 0.5)
    assert [row[3:] for row in predictions.collect()] == [unknown] * 3 + [tie] * 7 + [
        unknown
    ] * 2
    assert identify_languages(documents(spark, []), model).collect() == []


def test_long_text_is_not_truncated(spark):
    model = fit_language_model(
        make_df(spark, SCHEMA, [("aaa aaa", "a"), ("bbb bbb", "b")])
    )
    docs = documents(spark, [(1, "aaa " * 50_000 + "bbb " * 50_001)])
    assert identify_languages(docs, model).first().lang_pred == "b"


def test_handles_empty_training_set_and_rejects_too_many_languages(spark):
    model = fit_language_model(make_df(spark, SCHEMA, []))
    assert identify_languages(documents(spark, [(1, "word")]), model).first()[2:] == (
        "und",
        0.0,
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            make_df(spark, SCHEMA, [("x", lang) for lang in "abc"]), feature_bits=23
        )


def test_accuracy_on_held_out_documents(spark, tables):
    labels = dict(
        spark.read.parquet(f"{tables}/documents.parquet")["doc_id", "lang"].collect()
    )
    predictions = plans.predict_languages(spark, tables).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)

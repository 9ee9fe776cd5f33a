"""Tests for the conditional random field (CRF) and the quality rules that use it."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from fundloom.llm import plans
from fundloom.llm.arrays import sizes_to_offsets
from fundloom.llm.chain_crf import L2_PENALTY, ChainCrf, fit_chain_crf
from fundloom.llm.line_labelling import apply_quality_rules, fit_line_model
from tests.helpers import make_df
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, sorted_rows, split

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def path_scores(model, features):
    """Return the score of every possible labelling of a sequence."""
    return {
        path: features @ model.weights @ path
        + sum(model.transitions[p] for p in pairwise(path))
        for path in product((0, 1), repeat=len(features))
    }


@pytest.fixture(scope="module")
def model(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter("doc_id % 4 > 0")
    return fit_line_model(spark.read.parquet(f"{tables}/documents.parquet"), labels)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force_search(seed):
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets([3, 0, 1, 8, 2, 0])
    crf = ChainCrf(rng.normal(size=2), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(offsets[-1], 2))
    labels = crf.decode(features, offsets)
    for start, stop in pairwise(offsets):
        scores = path_scores(crf, features[start:stop])
        assert tuple(labels[start:stop]) == max(scores, key=scores.get)


def test_fit_maximises_penalised_likelihood():
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets([4, 1, 0, 5, 3] * 4)
    features = rng.normal(size=(offsets[-1], 2))
    labels = (features[:, 0] + rng.normal(size=len(features)) > 0).astype(int)

    def objective(params):
        crf = ChainCrf(params[4:], params[:4].reshape(2, 2))
        total = -L2_PENALTY / 2 * params @ params
        for start, stop in pairwise(offsets):
            scores = path_scores(crf, features[start:stop])
            total += scores[tuple(labels[start:stop])] - np.logaddexp.reduce(
                [*scores.values()]
            )
        return total

    fitted = fit_chain_crf(features, offsets, labels)
    optimum = np.append(fitted.transitions, fitted.weights)
    perturbations = 0.05 * np.vstack([np.eye(6), -np.eye(6)])
    assert all(
        objective(optimum + delta) < objective(optimum) for delta in perturbations
    )


def test_counts_match_reference_on_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "a b\n\n \na b\na b \n \nc a b c"),
        (9, "x x x x"),
        (10, "<&> #1 | y"),
    ]
    result = apply_quality_rules(
        documents(spark, rows, "kept", "n_words", "grade"), model
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert sorted_rows(result.select("doc_id", *COUNT_COLUMNS)) == sorted_rows(expected)
    assert result.filter("kept = base_failed").isEmpty()
    null_text_row = apply_quality_rules(documents(spark, [(1, None)]), model).first()
    assert null_text_row[2:] == (0, 0, 0, 0, 0, True, False, 0.0, [])
    assert apply_quality_rules(documents(spark, []), model).collect() == []


def test_content_share_determines_whether_document_is_kept(spark, model):
    def make_menu(seed):
        return " | ".join(prose(seed, 30).lower().split())

    mostly_prose = [make_menu(1), "", prose(2, 80), prose(3, 80), make_menu(4)]
    mostly_menus = [make_menu(5), make_menu(6), make_menu(7), prose(8, 40)]
    rows = enumerate(map("\n".join, [mostly_prose, mostly_menus]))
    result = apply_quality_rules(documents(spark, rows), model)
    actual = result.select("base_failed", "boilerplate_lines", "kept").collect()
    assert list(map(tuple, actual)) == [
        (False, [0, 4], True),
        (False, [0, 1, 2], False),
    ]


def test_untrained_model_labels_every_line_as_content(spark):
    docs = documents(spark, [(1, " | ".join(prose(1, 60).split()))])
    untrained_model = fit_line_model(
        docs, make_df(spark, "doc_id long, quality int", [(1, None)])
    )
    assert apply_quality_rules(docs, untrained_model).first().content_share == 1


def test_accuracy_on_held_out_documents(spark, tables, model):
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter("doc_id % 4 = 0")
    docs = spark.read.parquet(f"{tables}/documents.parquet").join(labels, "doc_id")
    predictions = apply_quality_rules(docs, model).filter("NOT base_failed")
    assert predictions.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.97


def test_counts_match_reference_on_generated_documents(spark, tables, corpus):
    result = plans.evaluate_quality_rules(spark, tables).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert sorted_rows(result) == sorted_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in corpus.items()
    )

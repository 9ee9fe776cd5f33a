"""Tests for the interpolated n-gram model against a token-by-token reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundloom.llm import plans, tally
from fundloom.llm.ngram_scoring import fit_mixture_weights, score_documents
from tests.llm.texts import EDGE_CASE_ROWS, ascii_lower, documents, sorted_rows, split


def tokens(text):
    return [*split(ascii_lower(text)), None]


def events(text):
    """Return a (contexts, token) pair for each token, with contexts of length 0, 1 and 2."""
    padded = [0, 0, *tokens(text)]
    return [([(), (b,), (a, b)], c) for a, b, c in zip(padded, padded[1:], padded[2:])]


def count(texts):
    all_events = [event for text in texts for event in events(text)]
    return Counter(
        key
        for contexts, token in all_events
        for ctx in contexts
        for key in [(ctx,), (ctx, token)]
    )


def reference_scores(train_texts, texts):
    counts = count(train_texts)
    uniform_prob = 1 / (
        len({token for text in train_texts for token in tokens(text)}) + 1
    )

    def estimate(contexts, token, excluded_counts):
        context_counts = [
            (ctx, n) for ctx in contexts if (n := counts[ctx,] - excluded_counts[ctx,])
        ]
        frequencies = [
            (counts[ctx, token] - excluded_counts[ctx, token]) / n
            for ctx, n in context_counts
        ]
        return (len(context_counts), context_counts[-1][1].bit_length()), [
            uniform_prob,
            *frequencies,
        ]

    held_out = defaultdict(list)
    for text in train_texts:
        doc_counts = count([text])
        for bucket, probs in (estimate(*event, doc_counts) for event in events(text)):
            held_out[bucket].append(probs)
    weights = {
        bucket: fit_mixture_weights(np.array(probs), np.ones(len(probs)))
        for bucket, probs in held_out.items()
    }
    for text in texts:
        estimates = (estimate(*event, Counter()) for event in events(text))
        yield sum(
            math.log10(np.average(probs, weights=weights.get(bucket)))
            for bucket, probs in estimates
        )


def reference_unigram_scores(rows, is_training):
    counts = Counter(
        token for doc_id, text in rows if is_training(doc_id) for token in tokens(text)
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        score = math.fsum(math.log10((c + 0.5) / total) for c in token_counts)
        yield doc_id, len(token_counts), sum(
            c > 0 for c in token_counts
        ), counts.total(), score


def assert_unigram_scores_match(rows, expected):
    actual = [
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows
    ]
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row[:-1] == expected_row[:-1] and actual_row[-1] == pytest.approx(
            expected_row[-1], rel=1e-10
        )


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]]).T
    counts = 1e9 * components @ [0.25, 0.75]
    assert fit_mixture_weights(components, counts) == pytest.approx(
        [0.25, 0.75], abs=1e-6
    )


def test_scores_match_reference_across_blocks(spark, corpus, monkeypatch):
    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 20_000)
    rows = list(corpus.items())[:100]
    docs = documents(spark, rows).repartition(5)
    result = sorted(score_documents(docs, F.col("doc_id") % 4 > 0).collect())
    expected = reference_scores(
        [text for doc_id, text in rows if doc_id % 4], [text for _, text in rows]
    )
    # Scores differ slightly: the library fits weights on a histogram, the reference on each event.
    assert [row.score for row in result] == pytest.approx(list(expected), rel=0.02)


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, "score", "is_training", "block", "tokens")
    result = score_documents(docs, F.col("doc_id") != 7).collect()
    assert_unigram_scores_match(
        result,
        reference_unigram_scores(
            EDGE_CASE_ROWS, lambda doc_id: doc_id not in (7, None)
        ),
    )
    assert all(-math.inf < row.score < 0 for row in result)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(documents(spark, [(1, "a b")]), F.lit(False)).collect()
    assert tuple(row) == (1, False, 3, 0, 0, 0.0, 0.0)
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, tables, corpus):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    result = plans.compute_language_model_scores(spark, tables).collect()
    assert_unigram_scores_match(
        result, reference_unigram_scores(corpus.items(), is_training)
    )
    assert all(row.held_out != is_training(row.doc_id) for row in result)
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0

"""Tests for I-Match lexicons and signatures."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from fundloom.llm.imatch import (
    SUBSET_FRACTIONS,
    Fingerprinter,
    Lexicon,
    fit_lexicon,
    signature_similarity,
)
from tests.helpers import make_df
from tests.llm.texts import EDGE_CASE_ROWS, documents, sorted_rows, words

TERMS = [f"term{n}" for n in range(2000)]


def hash_terms(terms):
    return np.array(
        sorted({xxh3_64_intdigest(term.encode()) for term in terms}), np.uint64
    )


def test_lexicon_selects_terms_within_idf_range(spark):
    texts = [" ".join(words(n, 60)).title() + ", the end." for n in range(200)] + [None]
    term_sets = [
        {word.strip(",.") for word in text.lower().split()} for text in texts[:-1]
    ]
    doc_frequencies = Counter(term for doc_terms in term_sets for term in doc_terms)
    in_range = {
        term: n for term, n in doc_frequencies.items() if 2.8 <= math.log(201 / n) <= 4
    }
    docs = documents(spark, enumerate(texts), "term", "n").repartition(3)
    assert fit_lexicon(docs, 2.8, 4).terms.tolist() == hash_terms(in_range).tolist()
    frequency_cutoff = sorted(in_range.values(), reverse=True)[100]
    capped_terms = fit_lexicon(docs, 2.8, 4, max_terms=100).terms
    assert (
        capped_terms.tolist()
        == hash_terms(
            term for term in in_range if in_range[term] > frequency_cutoff
        ).tolist()
    )
    assert len(fit_lexicon(documents(spark, [])).terms) == 0


@pytest.mark.parametrize("max_terms", [0, 100])
def test_broadcast_limit_does_not_change_signatures(spark, max_terms):
    rows = [*EDGE_CASE_ROWS, *[(n, " ".join(words(n, 60))) for n in range(200)]]
    docs = documents(spark, rows, "term", "n", "digest", "own")
    text_columns = {"own": "text", "start": docs.text.substr(1, 200)}
    uncapped, capped = (
        Fingerprinter(spark, fit_lexicon(docs, 2.8, 4, limit))
        for limit in (10**6, max_terms)
    )
    with pytest.raises(ValueError, match="with_signatures"):
        capped.signatures()
    expected = docs.withColumns(
        {name: uncapped.signatures(column) for name, column in text_columns.items()}
    )
    assert sorted_rows(capped.with_signatures(docs, text_columns)) == sorted_rows(
        expected
    )


def test_first_signature_hashes_sorted_distinct_lexicon_terms():
    texts = [
        " ".join(TERMS[:9]),
        "Term8, noise TERM0! " + " ".join(reversed(TERMS[:9])),
    ]
    signatures_a, signatures_b = (
        Lexicon(hash_terms(TERMS)).signatures(pa.array(texts)).view(np.uint64)
    )
    assert signatures_a.tolist() == signatures_b.tolist()
    assert signatures_a[0] == xxh3_64_intdigest(hash_terms(TERMS[:9]).tobytes())


def test_texts_with_few_lexicon_terms_get_distinct_signatures():
    signatures_a, signatures_b = Lexicon(hash_terms(TERMS)).signatures(
        pa.array(["term1 apple", "term1 pear"])
    )
    assert signatures_a[0] != signatures_b[0]


def test_similarity_decreases_as_more_terms_are_replaced(spark):
    fingerprint = Fingerprinter(spark, Lexicon(hash_terms(TERMS))).signatures
    rows = [
        (
            shift,
            " ".join(TERMS[i : i + 100]),
            " ".join(TERMS[i + shift : i + shift + 100]),
        )
        for i in range(0, 1800, 100)
        for shift in (0, 1, 10, 50, 100)
    ]
    pairs = make_df(spark, "shift int, a string, b string", rows)
    signatures_df = pairs.select(
        "shift", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    means = (
        signatures_df.withColumn("near", signature_similarity("a", "b"))
        .groupBy("shift")
        .avg("near")
        .collect()
    )
    sim_0, sim_1, sim_10, sim_50, sim_100 = (mean for _, mean in sorted(means))
    assert 1 == sim_0 > sim_1 > 0.6 > sim_10 > sim_50 > 0.03 > sim_100 == 0


@pytest.mark.parametrize("lexicon_terms", [[], TERMS])
def test_handles_edge_case_rows(spark, lexicon_terms):
    fingerprint = Fingerprinter(spark, Lexicon(hash_terms(lexicon_terms))).signatures
    signatures_df = documents(spark, EDGE_CASE_ROWS, "signatures").withColumn(
        "signatures", fingerprint()
    )
    result, self_similarities = zip(
        *signatures_df.select(
            "signatures", signature_similarity("signatures", "signatures")
        ).collect()
    )
    assert result[0] == result[1] == result[2] == [0] * len(SUBSET_FRACTIONS)
    assert result[5] == result[6] and len({signatures[0] for signatures in result}) == 7
    assert set(self_similarities) == {1}
    assert documents(spark, []).select(fingerprint()).collect() == []

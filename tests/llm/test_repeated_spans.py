"""Tests for suffix arrays and repeated span detection against brute-force implementations."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm import plans, repeated_spans
from fundloom.llm.anchors import extract_excerpts
from fundloom.llm.arrays import sizes_to_offsets
from fundloom.llm.repeated_spans import find_repeated_spans, remove_repeated_passages
from fundloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, sorted_rows


def brute_force_spans(texts, window):
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(d[i : i + window]) for i in range(len(d) - window + 1)] for d in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, window_hashes):
        mask = bytearray(len(data))
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                mask[i : i + window] = b"x" * window
        yield [match.span() for match in re.finditer(b"x+", mask)]


def brute_force_passages(texts, n):
    encoded = [(text or "").encode() for text in texts]
    tokenized = [data.split() for data in encoded]
    ngram_hashes = [
        [hash(tuple(w[i : i + n])) for i in range(len(w) - n + 1)] for w in tokenized
    ]
    counts = Counter(
        ngram_hash for doc_hashes in ngram_hashes for ngram_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, ngram_hashes):
        mask, words = bytearray(len(data)), list(re.finditer(rb"\S+", data))
        for i, ngram_hash in enumerate(doc_hashes):
            if counts[ngram_hash] > 1:
                start = words[i].start()
                stop = words[i + n - 1].end()
                mask[start:stop] = b"x" * (stop - start)
        yield [match.span() for match in re.finditer(b"x+", mask)]


def assert_equals_brute_force(spark, rows, window, **options):
    docs = documents(spark, rows, "spans", "id", "tag", "row", "start", "data")
    result_df = find_repeated_spans(docs, window, **options)
    assert result_df.columns == [*docs.drop("spans").columns, "spans"]
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in result_df.collect()]
    ids, texts = zip(*rows)
    assert sorted_rows(actual) == sorted_rows(
        zip(ids, brute_force_spans(texts, window))
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = symbols * repeats + [0]
    suffix_array = build_suffix_array(np.array(text, np.uint16))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    predecessors, plcp = compute_permuted_lcp(np.array(text, np.uint16), suffix_array)
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        assert predecessors[pos] == prev_pos
        assert plcp[pos] == len(os.path.commonprefix([text[prev_pos:], text[pos:]]))


@pytest.mark.parametrize("anchor_bytes", [3, 11, 12])
def test_excerpts_cover_each_window_once_and_equal_windows_share_anchor(anchor_bytes):
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 70_000, 40)] + [
        b"a" * 300
    ]
    data = b"".join(texts)
    offsets = sizes_to_offsets(list(map(len, texts)))
    excerpts = extract_excerpts(
        np.frombuffer(data, np.uint8), offsets, 12, anchor_bytes
    )
    anchor_by_window, starts = {}, []
    for _, start, stop, anchor, may_repeat in zip(*excerpts):
        windows = [data[i : i + 12] for i in range(start, stop - 11)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert stop - start <= 36 and (may_repeat or len(set(windows)) == len(windows))
        starts += range(start, stop - 11)
    assert starts == [i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - 11)]


def test_spans_for_edge_cases_and_repeats_at_length_threshold(spark):
    passage = prose("passage", 200)
    rows = EDGE_CASE_ROWS + [
        (10, f"<{passage[:400]}>"),
        (11, f"[{passage[:400]}]"),
        (12, f"<{passage[500:899]}>"),
        (13, f"[{passage[500:899]}]"),
        (14, "a" * 400),
        (15, "b" * 401),
        (16, "spam " * 30_000),
        (17, f"1{passage[900:1300]}2{passage[900:1300]}3"),
        (18, EDGE_CASE_ROWS[3][1][100_000:300_000]),
    ]
    assert_equals_brute_force(spark, rows, 400)


def test_anchor_skew_and_sharding_do_not_affect_spans(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 3000)
    rng = random.Random(1)
    passage = prose("common", 12)

    def noise(size):
        return "".join(rng.choices("abé", k=size))

    rows = [
        (n, noise(n % 40) + passage[: rng.randint(5, 70)] + noise(30))
        for n in range(300)
    ]
    rows += [
        (300, "split-across-two"),
        (301, "-documents"),
        (302, "split-across-two-documents"),
    ]
    assert_equals_brute_force(spark, rows, 24, crowded_anchor=3)


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(documents(spark, [])).collect() == []


def test_removes_long_passages_and_keeps_short_boilerplate(spark):
    passage = " ".join(f"w{n:03}" for n in range(52))
    notice = prose("notice", 35)
    rows = [
        (1, f"one é{passage}é end"),
        (2, f"two ©{passage}è fin"),
        (3, passage),
        (4, f"a{notice}b"),
        (5, f"c{notice}d"),
        (6, None),
        (7, ""),
    ]
    assert len(passage) < 400 and len(notice) > 200
    expected = [(1, "one  end"), (2, "two  fin"), *rows[3:]]
    assert sorted_rows(remove_repeated_passages(documents(spark, rows))) == expected


def test_removes_passages_of_single_character_words(spark):
    rng = random.Random(0)
    digits, below_threshold = (
        " ".join(rng.choices("0123456789", k=n)) for n in (50, 49)
    )
    numbers = " ".join(map(str, range(10, 70)))
    rows = [
        (1, digits),
        (2, f"one {digits} end"),
        (3, f"a\n{numbers}"),
        (4, f"{numbers}\nb"),
    ]
    rows += [(5, below_threshold), (6, f"two {below_threshold} fin")]
    assert (len(digits), len(numbers)) == (99, 179)
    expected = [(2, "one  end"), (3, "a\n"), (4, "\nb"), *rows[4:]]
    assert sorted_rows(remove_repeated_passages(documents(spark, rows))) == expected


@pytest.mark.parametrize("crowded_anchor", [3, 2_000])
def test_word_level_passages_match_brute_force(spark, monkeypatch, crowded_anchor):
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 3000)
    rng = random.Random(2)
    passage = prose("common", 60).split()

    def make_text(n):
        prefix, suffix = (rng.choices(["a", "ab", "é\xa0é"], k=k) for k in (n % 40, 20))
        words = prefix + passage[: rng.randint(5, 60)] + suffix
        return "".join(
            word + rng.choice([" ", "\t", "\r\n", "\v\f"]) for word in words
        ).strip()

    rows = [(n, make_text(n)) for n in range(200)] + [(None, prose("twice", 30))] * 2
    rows += [(200, None), (201, ""), (202, " \n "), (203, "x " * 24), (204, "y " * 25)]
    halves = prose("first", 15), prose("second", 15)
    rows += [
        (205, halves[0]),
        (206, halves[1]),
        (207, " ".join(halves)),
        (208, "spam " * 40_000),
    ]
    docs = documents(spark, rows, "passages")
    result_df = find_repeated_spans(
        docs, crowded_anchor=crowded_anchor, passage_words=24
    )
    assert result_df.columns == [*docs.drop("passages").columns, "spans", "passages"]
    actual = [
        (row.doc_id, list(map(tuple, row.passages))) for row in result_df.collect()
    ]
    ids, texts = zip(*rows)
    assert sorted_rows(actual) == sorted_rows(zip(ids, brute_force_passages(texts, 24)))


def test_span_removal_handles_all_span_pairs_over_multibyte_characters(spark):
    text = "é€a😀"
    byte_ranges = list(combinations(range(len(text.encode()) + 1), 2))
    rows = [(text, list(pair)) for pair in product(byte_ranges, byte_ranges)]
    docs = spark.createDataFrame(
        rows, "text string, spans array<struct<start long, stop long>>"
    )
    kept_text_col = repeated_spans.text_outside_spans(docs["spans"])
    actual = (
        repeated_spans.with_kept_bytes(docs)
        .select("spans", "kept_bytes", kept_text_col)
        .collect()
    )
    assert len(actual) == len(rows)
    for spans, kept_bytes, kept_text in actual:
        masked = bytearray(text.encode())
        for start, stop in spans:
            masked[start:stop] = b"\xff" * (stop - start)
        assert kept_bytes == masked.replace(b"\xff", b"")
        assert kept_text == masked.decode(errors="ignore")


def test_report_applies_word_and_byte_thresholds_independently(spark, tmp_path):
    passage, notice = (
        " ".join(f"{c}{n:02}" for n in range(k)) for c, k in [("p", 50), ("n", 49)]
    )
    long_word = "".join(map(str, range(100, 240)))
    rows = [(1, f"one {passage} end"), (2, f"two {passage} fin"), (3, f"a {notice}")]
    rows += [
        (4, f"b {notice}"),
        (5, f"<é{long_word}>"),
        (6, f"[©{long_word}]"),
        (7, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = plans.build_repeated_span_report(spark, str(tmp_path))
    assert sorted_rows(
        report.select("doc_id", "n_removed", "n_passage_bytes", "text")
    ) == [
        (1, 0, 199, "one  end"),
        (2, 0, 199, "two  fin"),
        (3, 0, 0, f"a {notice}"),
        (4, 0, 0, f"b {notice}"),
        (5, 421, 0, "<>"),
        (6, 421, 0, "[]"),
        (7, 0, 0, ""),
    ]


def test_report_matches_brute_force_on_synthetic_corpus(spark, tables, corpus):
    expected, texts = [], corpus.values()
    repeats = zip(brute_force_spans(texts, 400), brute_force_passages(texts, 50))
    for (doc_id, text), (spans, passages) in zip(corpus.items(), repeats):
        kept_bytes = bytearray(text.encode())
        for start, stop in reversed(spans):
            del kept_bytes[start:stop]
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        masked = bytearray(text.encode())
        for start, stop in spans + passages:
            masked[start:stop] = b"\xff" * (stop - start)
        passage_fields = sum(stop - start for start, stop in passages), masked.decode(
            errors="ignore"
        )
        expected.append(
            (doc_id, size, size - len(kept_bytes), len(spans), digest, *passage_fields)
        )
    assert sorted_rows(plans.build_repeated_span_report(spark, tables)) == sorted_rows(
        expected
    )

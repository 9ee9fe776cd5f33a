"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fundloom.llm import near_duplicates, plans
from fundloom.llm.minhash import Similarity, estimate_similarity
from fundloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    prose,
    sorted_rows,
    split,
    words,
)


def shingles(text, width):
    tokens = split(ascii_lower(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_groups(texts: dict, width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= 80 * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if labels[id_a] != labels[id_b] and 100 * overlap >= 80 * (
                len(set_a) + len(set_b) - overlap
            ):
                low, high = sorted([labels[id_a], labels[id_b]])
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return sorted_rows(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in texts
    )


def edited(original: list[str], seed: object, n_edits: int) -> str:
    tokens = list(original)
    for i in random.Random(str(seed)).sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit-{seed}-{i}"
    return " ".join(tokens)


@pytest.mark.parametrize("n_edits", [0, 2, 6, 14])
def test_odd_sketches_estimate_high_jaccard_similarity(n_edits):
    similarity, errors = Similarity(4), []
    for seed in range(40):
        texts = [" ".join(words(seed, 500)), edited(words(seed, 500), seed, n_edits)]
        sketch_a, sketch_b = np.array(
            similarity.sketch(pa.array(texts))["sketch"].to_pylist()
        )
        hamming_distance = int(
            np.bitwise_count((sketch_a ^ sketch_b).view(np.uint64)).sum()
        )
        a, b = (shingles(text, 4) for text in texts)
        errors.append(estimate_similarity(hamming_distance) - len(a & b) / len(a | b))
        assert hamming_distance <= similarity.max_differing_bits
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) <= 0.01 * np.sqrt(n_edits)


def test_handles_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    base = words("base", 103)
    rows = EDGE_CASE_ROWS + [
        (10, " ".join(base)),
        (11, "\n".join(base[:83]).upper()),
        (12, " ".join(base[21:])),
        (13, "Two words"),
        (14, " two\tWORDS "),
        (15, "É"),
        (16, "é"),
        (17, prose("nameless", 70)),
        (18, EDGE_CASE_ROWS[3][1] + " and a little more"),
    ]
    docs = documents(
        spark, rows, "kept", "component_id", "node", "id", "row", "sketched"
    )
    result = near_duplicate_groups(docs, Similarity(4)).collect()
    groups = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (6, 6),
        (7, 7),
        (7, 7),
        (None, 17),
    ]
    groups += [
        (None, None),
        (10, 10),
        (11, 10),
        (12, 12),
        (13, 13),
        (14, 13),
        (15, 15),
        (16, 16),
    ]
    groups += [(17, 17), (18, 4)]
    expected = [
        (doc_id, len(shingles(row[1], 4)), group_id, doc_id == group_id)
        for (doc_id, group_id), row in zip(groups, rows)
    ]
    assert sorted_rows(result) == sorted_rows(expected)


def test_small_tiles_match_brute_force_on_chains_clusters_and_shared_passages(spark):
    chain = words("chain", 600)
    base = words("family", 150)
    passage = words("passage", 100)
    texts = [" ".join(chain[i : i + 200]) for i in range(0, 400, 16)]
    texts += [edited(base, n, 1 + n % 7) for n in range(120)]
    texts += [edited(base[:125] + words("cousins", 25), -n, n % 3) for n in range(40)]
    texts += [" ".join(passage + words(n, 5 + n)) for n in range(60)]
    random.Random(0).shuffle(texts)
    result = near_duplicate_groups(
        documents(spark, enumerate(texts)), Similarity(4), tile_side=8
    )
    assert sorted_rows(result) == brute_force_groups(dict(enumerate(texts)), 4)


def test_large_groups_need_few_comparisons_per_document(spark, monkeypatch):
    original_method = near_duplicates._LinkSearch._at_both_ends
    pair_counts = []

    def record_pair_count(search, pairs, values):
        pair_counts.append(pairs.count())
        return original_method(search, pairs, values)

    monkeypatch.setattr(near_duplicates._LinkSearch, "_at_both_ends", record_pair_count)
    base = words("family", 150)
    passage = words("passage", 100)
    texts = [edited(base, n, 3) for n in range(1500)] + [" ".join(base)]
    texts += [" ".join([*passage, f"own{n}", *words(n, 15)]) for n in range(1500)]
    result = near_duplicate_groups(
        documents(spark, enumerate(texts)), Similarity(4), tile_side=16
    )
    assert result.filter("kept").count() == 1 + 1500
    assert sum(pair_counts) < 5 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = prose("kept", 200)
    rows = [
        (5, text),
        (3, text + " x"),
        (3, text + " x"),
        (3, text + " y"),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows, "id", "tag", "row", "keeper")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 8, 9]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_groups_match_brute_force_on_generated_documents(spark, tables, corpus):
    result = plans.find_near_duplicate_components(spark, tables)
    assert sorted_rows(result) == brute_force_groups(corpus, 4)

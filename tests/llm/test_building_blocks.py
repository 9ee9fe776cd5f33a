"""Tests for array utilities, chunking, solvers, staging and distributed counting."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundloom.llm import arrays, tally
from fundloom.llm.batches import iter_chunks
from fundloom.llm.documents import (
    sample_rated_documents,
    salted_left_join,
    sanitise_text,
)
from fundloom.llm.solvers import minimise, non_negative_least_squares
from fundloom.llm.staging import Workspace
from fundloom.llm.words import split_words
from tests.helpers import make_df
from tests.llm.texts import documents, sorted_rows, split


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    data, offsets = arrays.encode_varints(np.array(values, np.int64))
    assert arrays.decode_varints(data.tobytes()).tolist() == values
    assert np.diff(offsets).tolist() == [
        max(1, -(-value.bit_length() // 7)) for value in values
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0", max_size=12), min_size=2))
def test_splits_words_on_ascii_whitespace_only(texts):
    result = split_words(pa.array(texts).slice(1))
    words_per_text = arrays.to_lists(result.vocabulary.take(result.ids), result.offsets)
    assert words_per_text.to_pylist() == list(map(split, texts[1:]))


def test_chunks_are_bounded_and_preserve_all_rows_in_order():
    texts = ["x" * size for size in [900, 10, 50_000, 0, *[1000] * 40]] + [None]
    chunks = list(iter_chunks(pa.record_batch({"text": texts}), 5000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(chunk.num_rows for chunk in chunks) <= 6


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (x - 1) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert minimise(rosenbrock, np.zeros(2), tolerance=1e-14) == pytest.approx(
        [1, 1], abs=1e-4
    )


@pytest.mark.parametrize("seed", range(10))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.random(12) * 100
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and neg_gradient.max() < 1e-6
    assert np.abs(neg_gradient[solution > 0]).max() < 1e-6


def test_workspace_stages_in_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with Workspace(spark) as workspace:
        assert str(checkpoint_dir) in workspace.stage(spark.range(3)).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_invalid_utf8_is_replaced(spark):
    # The bytes are corrupted on purpose for this test.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(sanitise_text()).first()[0] == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3990, 0, id) AS key")
    lookup_df = make_df(spark, "key long, value string", [(0, "hot"), (3995, "cold")])
    joined_df = salted_left_join(skewed_df, lookup_df, "key", "id").select(
        "value", F.spark_partition_id()
    )
    value_counts, partition_sizes = map(Counter, zip(*joined_df.collect()))
    assert value_counts == {"hot": 3990, "cold": 1, None: 9}
    assert max(partition_sizes.values()) < 3200


def test_rated_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = documents(
        spark, [(n, f"t{n}") for n in range(3)] + [(0, "u"), (3, None), (None, "v")]
    )
    rows = [(0, 2), (0, 1), (1, None), (3, 2), (9, 2), (None, 2)]
    ratings = make_df(spark, "doc_id long, grade int", rows)
    assert sorted_rows(sample_rated_documents(docs, ratings, 10)) == [
        (0, 1, "u"),
        (3, 2, ""),
    ]
    assert sample_rated_documents(docs, ratings, 1).count() <= 1


def test_global_counts_match_reference_across_shards_and_waves(spark, monkeypatch):
    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 500)
    values = np.random.default_rng(0).zipf(1.3, (5, 900)).tolist()
    mix = arrays.mix

    def extract_keys(block):
        return mix(np.array(block["values"])), np.arange(len(block["values"])) % 3 > 0

    with Workspace(spark) as workspace:
        blocks = tally.stage_blocks(
            make_df(spark, "values array<long>", zip(values)), workspace
        )
        counted_blocks = tally.with_global_counts(
            blocks, extract_keys, 4500, workspace, waves=2
        ).collect()
    expected = Counter(value for row in values for i, value in enumerate(row) if i % 3)
    assert len(counted_blocks) == 5
    for block in counted_blocks:
        global_counts = tally.lookup_global_counts(extract_keys(block)[0], block)
        assert global_counts.tolist() == [expected[value] for value in block["values"]]

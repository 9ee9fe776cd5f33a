"""Tests for distributed ranking, surrogate keys, percentiles and connected components.

Results are compared with simple reference calculations.
"""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundloom.operators import ordering
from fundloom.operators.components import label_components
from fundloom.operators.percentiles import compute_exact_percentiles
from tests.helpers import assert_rows_equal, make_df, collect_rows


def make_indexed_df(spark, values):
    return make_df(spark, "id bigint, value double", enumerate(values))


def test_competition_rank_matches_brute_force(spark):
    rng = random.Random(2)
    pool = [None, 0.0, -0.0, 5000.0, 5000.01, math.inf, -math.inf]
    pool += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(60)]
    rows = [(rng.choice(["a", "b", None]), rng.choice(pool)) for _ in range(400)]

    def compute_rank(group, value):
        group_values = [
            other for name, other in rows if name == group and other is not None
        ]
        return 1 + sum(value is None or other > value for other in group_values)

    input_df = make_df(spark, "group string, value double", rows)
    ranked = ordering.with_competition_rank(input_df, F.col("value"), "rank", ["group"])
    assert_rows_equal(
        collect_rows(ranked), [(*row, compute_rank(*row)) for row in rows]
    )


def test_metric_ranks_ignore_floating_point_error_and_skip_missing_values(spark):
    values = [9.0, 0.1 + 0.2, 0.3, 0.2, None, math.nan]
    ranked = ordering.rank_by_metric(make_indexed_df(spark, values), "value", "rank")
    assert [rank for _, rank in collect_rows(ranked, "id", "rank")] == [
        1,
        2,
        2,
        4,
        None,
        None,
    ]


def test_percentile_scores_use_average_rank_for_ties(spark):
    input_df = make_indexed_df(spark, [1.0, 2.0, 2.0 + 1e-12, 3.0, None, math.nan])
    metrics = {"up": F.col("value"), "down": -F.col("value")}
    assert collect_rows(
        ordering.with_percentile_scores(input_df, "id", metrics), "id", "up", "down"
    ) == [
        (0, 25.0, 100.0),
        (1, 62.5, 62.5),
        (2, 62.5, 62.5),
        (3, 100.0, 25.0),
        (4, None, None),
        (5, None, None),
    ]


def test_leaderboards_break_ties_by_key_and_exclude_nulls(spark):
    input_df = make_indexed_df(spark, [None, 2.0, 2.0 + 1e-12, 1.0])
    top = ordering.build_leaderboard(input_df, "value", 2, "id")
    bottom = ordering.build_leaderboard(input_df, "value", 9, "id", lowest=True)
    assert collect_rows(top, "position", "id") == [(1, 1), (2, 2)]
    assert collect_rows(bottom, "position", "id") == [(1, 3), (2, 1), (3, 2)]


def test_surrogate_keys_are_consecutive_and_stable_with_skewed_data(spark):
    input_df = spark.range(3000, numPartitions=6).select(
        F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") % 997).alias("key")
    )
    keyed = ordering.assign_surrogate_key(input_df, "row_id", ["key"], start=11)
    first_read = collect_rows(keyed, "key", "row_id")
    assert [row_id for _, row_id in first_read] == list(range(11, 3011))
    assert collect_rows(keyed, "key", "row_id") == first_read


def test_assign_surrogate_key_handles_empty_input(spark):
    assert (
        collect_rows(
            ordering.assign_surrogate_key(make_indexed_df(spark, []), "row_id", ["id"])
        )
        == []
    )


@pytest.mark.parametrize(
    "values",
    [
        [3.5],
        [-1e300, 1e300],
        [0.0] * 300 + list(np.random.default_rng(3).standard_t(2, 700) / 100),
        [1 + n * 2**-52 for n in range(333)],
    ],
    ids=["one", "extreme", "heavy_ties", "one_band"],
)
def test_exact_percentiles_match_numpy(spark, values):
    quantiles = {"lowest": 0.0, "p01": 0.01, "median": 0.5, "p95": 0.95, "highest": 1.0}
    actual = compute_exact_percentiles(
        make_indexed_df(spark, [*values, None]), "value", quantiles
    ).first()
    expected = np.quantile(values, list(quantiles.values()))
    assert list(actual) == pytest.approx(expected, rel=1e-15, abs=1e-17)


def test_connected_components_match_disjoint_set_reference(spark):
    rng = random.Random(4)
    chain = [(node, node + 1) for node in range(100)]
    star = [(200, node) for node in range(201, 240)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(45)
    ]
    edges = [*chain, *star, *random_edges, (5, 5), (1, 0)]

    expected = {node: frozenset([node]) for node in range(400)}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    nodes = spark.range(400).withColumn("label", F.col("id"))
    labelled = label_components(
        nodes, "label", make_df(spark, "x bigint, y bigint", edges)
    )
    actual = defaultdict(set)
    for node, label in collect_rows(labelled):
        actual[label].add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())

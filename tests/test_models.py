"""Tests that the models recover known structure from synthetic data without data leakage."""

import math
import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundloom.models import anomalies, risk_classes, style
from fundloom.models.simplex import solve_min_norm_weights
from fundloom.operators.prices import compute_daily_returns
from tests.helpers import (
    assert_rows_equal,
    make_transactions,
    prices_from_returns,
    day,
    make_df,
    make_price_history,
    collect_rows,
    table,
)

LAST_MONTH = date(2025, 6, 1)


def month(offset: int) -> date:
    """Return the fifth day of the month ``offset`` months after ``LAST_MONTH``."""
    year, index = divmod(LAST_MONTH.year * 12 + LAST_MONTH.month - 1 + offset, 12)
    return date(year, index + 1, 5)


def make_returns(spark, series: dict):
    rows = [(code, float(value)) for code, values in series.items() for value in values]
    return make_df(spark, "amfi_code bigint, daily_return double", rows)


def brute_force_min_error(gram: np.ndarray) -> float:
    errors = []
    for size in range(1, len(gram) + 1):
        for subset in combinations(range(len(gram)), size):
            submatrix = gram[np.ix_(subset, subset)]
            weights = np.linalg.pinv(submatrix) @ np.ones(size)
            if (weights >= 0).all():
                errors.append(weights @ submatrix @ weights / weights.sum() ** 2)
    return min(errors)


@pytest.mark.parametrize("seed", range(40))
def test_solver_is_optimal_for_correlated_and_duplicate_indices_with_outliers(seed):
    rng = np.random.default_rng(seed)
    market = rng.normal(0, 0.01, (200, 1))
    indices = market + rng.normal(0, 10.0 ** rng.uniform(-6, -2, 6), (200, 6))
    indices[:, 5] = indices[:, 4]
    indices[7, seed % 4] = 99
    noise = rng.normal(0, 10.0 ** -(2 + seed % 4), (200, 1))
    fund = market * rng.uniform(0, 1.5) + noise
    gram = (fund - indices).T @ (fund - indices) / 200

    weights = solve_min_norm_weights(gram)

    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert weights @ gram @ weights <= brute_force_min_error(gram) * (1 + 1e-6)


def test_style_fit_recovers_known_weights(spark):
    a, b, c = np.random.default_rng(8).normal(0, 0.01, (3, 80))
    closes = {
        "A": prices_from_returns(a),
        "B": prices_from_returns(b),
        "C": [None] * 10 + prices_from_returns(c)[10:],
    }
    navs = {
        1: prices_from_returns(0.7 * a + 0.3 * b),
        2: prices_from_returns(b),
        3: prices_from_returns(a)[:70],
    }
    fitted = style.fit_style_weights(
        compute_daily_returns(make_price_history(spark, navs)),
        make_price_history(spark, closes, "benchmark_indices"),
    )
    true_weights = {1: (0.7, 0.3, 0.0), 2: (0.0, 1.0, 0.0)}
    expected = [
        (code, *pair, 70, 0.0)
        for code in true_weights
        for pair in zip("ABC", true_weights[code])
    ]
    assert_rows_equal(collect_rows(fitted), expected)


def test_style_fit_recovers_weights_with_over_100_indices(spark):
    index_returns = np.random.default_rng(8).normal(0, 0.01, (101, 150))
    closes = {
        f"I{i}": prices_from_returns(series) for i, series in enumerate(index_returns)
    }
    returns = compute_daily_returns(
        make_price_history(
            spark,
            {1: prices_from_returns(0.4 * index_returns[3] + 0.6 * index_returns[100])},
        )
    )
    fitted = style.fit_style_weights(
        returns, make_price_history(spark, closes, "benchmark_indices")
    )
    expected = dict.fromkeys(closes, 0.0) | {"I3": 0.4, "I100": 0.6}
    assert_rows_equal(collect_rows(fitted, "index_name", "weight"), expected.items())


def test_style_fit_returns_no_rows_without_indices(spark):
    returns = compute_daily_returns(make_price_history(spark, {1: range(1, 99)}))
    assert (
        collect_rows(
            style.fit_style_weights(
                returns, make_price_history(spark, {}, "benchmark_indices")
            )
        )
        == []
    )


def test_clustering_recovers_five_groups_ordered_by_volatility(spark):
    rng = np.random.default_rng(9)
    signs = np.resize([1.0, -1.0], 60)
    series = {
        code: signs * 0.004 * (code % 5 + rng.uniform(0.9, 1.1))
        + 0.001 * (code % 5 % 2)
        for code in range(100)
    }
    series[0] = [*series[0], 9.0]
    series[100] = [*signs[:59] / 100, 0.5]
    clusters = risk_classes.cluster_funds_by_risk(make_returns(spark, series))
    assert collect_rows(clusters, "amfi_code", "cluster") == [
        (n, n % 5 + 1) for n in range(100)
    ]


@pytest.mark.parametrize("n_points", [0, 1, 3, 5])
def test_up_to_five_distinct_points_get_separate_clusters(spark, n_points):
    amplitudes = [0.0, 1e-7, 2e-7, 0.05, 0.1][:n_points]
    series = {
        code: [amplitude, -amplitude] * 30
        for code, amplitude in enumerate(amplitudes + amplitudes[:1] * 20)
    }
    clusters = risk_classes.cluster_funds_by_risk(make_returns(spark, series))
    clusters = clusters.filter(F.col("amfi_code") < n_points)
    assert collect_rows(clusters, "amfi_code", "cluster") == [
        (n, n + 1) for n in range(n_points)
    ]


def test_risk_classifier_uses_only_training_labels(spark):
    rng = np.random.default_rng(10)
    categories = ["Minimal", "Medium", "Severe"]
    series = {n: rng.normal(0, 0.001 * 4 ** (n % 3), 80) for n in range(91)}
    returns = make_returns(spark, series)

    def predict(label_fn):
        funds = [{"amfi_code": n, "risk_category": label_fn(n)} for n in range(90)]
        master = table(
            spark, "fund_master", [*funds, {"amfi_code": 90}, {"amfi_code": 91}]
        )
        return risk_classes.predict_risk_category(returns, master)

    baseline_df = predict(lambda n: categories[n % 3])
    mislabelled_holdout_df = predict(lambda n: categories[n % 3] if n % 5 else "Other")

    expected = [(n, categories[n % 3]) for n in range(91)]
    assert collect_rows(baseline_df, "amfi_code", "predicted_category") == expected
    assert (
        collect_rows(mislabelled_holdout_df, "amfi_code", "predicted_category")
        == expected
    )
    assert risk_classes.compute_holdout_accuracy(baseline_df) == (
        18,
        1.0,
        pytest.approx(1 / 3),
    )


@pytest.mark.parametrize("label", [None, "Medium"])
def test_risk_classifier_handles_zero_or_one_training_label(spark, label):
    funds = [{"amfi_code": 1, "risk_category": label}, {"amfi_code": 2}]
    master = table(spark, "fund_master", funds)
    returns = make_returns(spark, {1: [0.9] * 60, 2: [0.01] * 60})
    predictions = risk_classes.predict_risk_category(returns, master)
    assert collect_rows(predictions, "predicted_category") == [(label,), (label,)]


def test_flags_only_rule_violations_and_outliers_for_both_investor_and_fund(spark):
    rng = random.Random(12)
    typical = [
        {"investor_id": f"small{n % 40}", "amount_inr": rng.randint(800, 1500)}
        for n in range(800)
    ]
    high_value = [{"investor_id": "wealthy", "amount_inr": 200_000}] * 20
    anomalous = [
        {"investor_id": "small1", "amount_inr": 200_000},
        {"investor_id": "small2", "amount_inr": 499},
        {"investor_id": "small3", "amount_inr": 1000, "transaction_date": day(-5)},
        {"investor_id": "stranger", "amfi_code": 404},
    ]
    fund = {"amfi_code": 7, "launch_date": day(1), "min_sip_amount": 500}
    master = table(spark, "fund_master", [fund])

    scored = anomalies.score_transactions(
        make_transactions(spark, *typical, *high_value, *anomalous), master
    )

    scores = collect_rows(scored, "anomaly_score")
    assert len(scores) == 824 and all(math.isfinite(score) for (score,) in scores)
    assert collect_rows(scored.filter("needs_review"), "investor_id", "reasons") == [
        ("small1", "unusually_large"),
        ("small2", "below_minimum"),
        ("small3", "before_launch"),
        ("stranger", "unknown_fund"),
    ]

"""Model quality tests on the larger generated tables, scored independently of the library."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundloom.plans import investors_sql, models, prices_sql
from tests.helpers import collect_rows, query_duckdb


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return os.path.join(data_dir, "sf0.1")


def test_clusters_converge_with_lower_inertia_than_volatility_bands(spark, folder):
    result = np.array(
        collect_rows(models.fund_risk_clusters(spark, folder).drop("amfi_code"))
    )
    points = result[:, :2] / result[:, :2].std(axis=0)
    labels = result[:, 2].astype(int) - 1
    clusters = [points[labels == label] for label in range(5)]
    bands = np.array_split(points[points[:, 1].argsort()], 5)
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)

    def compute_inertia(groups) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert (np.diff(centroids[:, 1]) > 0).all()
    assert (nearest == labels).mean() >= 0.98
    assert compute_inertia(clusters) < compute_inertia(bands)


def test_risk_classifier_beats_majority_baseline_on_test_set(spark, folder):
    funds = models.predict_risk_category(spark, folder).collect()
    train_labels = Counter(fund.risk_category for fund in funds if fund.role == "train")
    test_set = [fund for fund in funds if fund.role == "test"]
    accuracy = np.mean(
        [fund.risk_category == fund.predicted_category for fund in test_set]
    )
    baseline = np.mean(
        [fund.risk_category == train_labels.most_common(1)[0][0] for fund in test_set]
    )
    assert accuracy >= baseline + 0.1
    assert {fund.predicted_category for fund in funds} <= set(train_labels)


def test_lapse_scores_meet_auc_threshold_and_are_calibrated(spark, folder):
    scores = collect_rows(
        models.sip_lapse_scores(spark, folder), "lapsed", "lapse_probability"
    )
    lapsed, probability = map(np.array, zip(*scores))
    concordance = np.sign(probability[lapsed][:, None] - probability[~lapsed])
    assert (concordance.mean() + 1) / 2 >= 0.58
    assert probability.mean() == pytest.approx(lapsed.mean(), abs=0.03)


def test_forecast_is_within_five_percent_and_beats_prior_year_mean(spark, folder):
    forecasts = collect_rows(
        models.sip_inflow_forecast(spark, folder), "actual", "forecast"
    )
    actual, forecast = np.array(forecasts, dtype=float).T
    sip_book = query_duckdb(investors_sql.MONTHLY_SIP_BOOK, folder)
    prior_year_total = sum(
        float(row[1]) for row in sip_book if "2025-04" <= row[0] <= "2026-03"
    )
    error = np.abs(actual - forecast).sum()
    assert error < min(0.05 * actual.sum(), actual.sum() - prior_year_total / 4)


def test_style_weights_minimise_tracking_error_within_tolerance(spark, folder):
    returns = defaultdict(dict)
    for _, series, return_date, _, value in query_duckdb(
        prices_sql.DAILY_RETURNS, folder
    ):
        returns[series][return_date] = value
    rows_by_fund = defaultdict(list)
    for code, *fit in collect_rows(models.fund_style_weights(spark, folder)):
        rows_by_fund[str(code)].append(fit)

    assert len(rows_by_fund) > 300
    for fund, fit in rows_by_fund.items():
        names, weights, (n_obs, *_), (rms_error, *_) = zip(*fit)
        dates = set(returns[fund]).intersection(*(returns[name] for name in names))
        active_returns = np.array(
            [[returns[fund][d] - returns[name][d] for name in names] for d in dates]
        )
        residual = active_returns @ weights
        assert (n_obs, rms_error) == (
            len(dates),
            pytest.approx(np.mean(residual**2) ** 0.5),
        )
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        # The smallest projection of a single-index residual onto the fitted residual gives a
        # lower bound on the RMS error of any convex combination of indices.
        lower_bound = (residual @ active_returns).min() / len(dates) / rms_error
        assert rms_error <= lower_bound * 1.001

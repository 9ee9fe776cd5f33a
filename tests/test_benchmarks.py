"""Tests for benchmark-relative fund metrics and the end-to-end performance analysis job."""

import math
from datetime import date

import numpy as np
import pytest

from fundloom.errors import ConstraintError
from fundloom.jobs.performance_analysis import analyse_performance
from fundloom.operators import benchmarks
from fundloom.operators.growth import collect_trading_days
from fundloom.operators.prices import compute_daily_returns
from fundloom.sources.csv_files import write_csv, write_report
from tests.helpers import (
    assert_rows_equal,
    prices_from_returns,
    make_df,
    make_price_history,
    read_csv_parts,
    collect_rows,
    table,
)

MARKET, OTHER = np.random.default_rng(6).normal(0, 0.01, (2, 70))


@pytest.fixture(scope="module")
def indices(spark):
    closes = {
        "M": prices_from_returns(MARKET),
        "O": prices_from_returns(OTHER),
        "FLAT": [5] * 71,
    }
    return make_price_history(spark, closes, "benchmark_indices")


def make_funds_with_benchmarks(spark, *index_names):
    rows = [(code, None, None, name) for code, name in enumerate(index_names, start=1)]
    schema = "amfi_code long, scheme_name string, benchmark string, index_name string"
    return make_df(spark, schema, rows)


def test_regression_recovers_known_coefficients_and_is_null_where_undefined(
    spark, indices
):
    leveraged = prices_from_returns(2 * MARKET + 0.001)
    nav = make_price_history(
        spark,
        {1: leveraged, 2: [10] * 71, 3: leveraged, 4: leveraged, 5: leveraged[:3]},
    )
    regression_df = benchmarks.alpha_beta(
        nav, make_funds_with_benchmarks(spark, "M", "M", "FLAT", None, "M"), indices
    )
    assert_rows_equal(
        collect_rows(
            regression_df.drop("scheme_name", "benchmark", "benchmark_series_used")
        ),
        [
            (1, 0.252, 2.0, 1.0, 0.0, 70, 1),
            (2, 0.0, 0.0, None, None, 70, 3),
            (3, None, None, None, None, 70, None),
            (4, None, None, None, None, 0, None),
            (5, 0.252, 2.0, 1.0, None, 2, 1),
        ],
    )


def test_tracking_error_is_zero_when_fund_matches_index(spark, indices):
    nav = make_price_history(
        spark, {1: prices_from_returns(MARKET), 2: prices_from_returns(OTHER)}
    )
    funds = make_funds_with_benchmarks(spark, "M", "M", "M")
    tracking_df = benchmarks.compute_tracking_error(
        compute_daily_returns(nav), funds, indices, collect_trading_days(nav)
    )
    excess_returns = OTHER - MARKET
    assert_rows_equal(
        collect_rows(
            tracking_df, "amfi_code", "n_obs", "excess_return_3y", "tracking_error_3y"
        ),
        [
            (1, 70, 0.0, 0.0),
            (
                2,
                70,
                excess_returns.mean() * 252,
                excess_returns.std(ddof=1) * math.sqrt(252),
            ),
            (3, 0, None, None),
        ],
    )


def test_best_fit_detects_misassigned_benchmark(spark, indices):
    prices = prices_from_returns(OTHER)
    nav = make_price_history(
        spark, {1: prices, 2: prices, 3: prices, 4: prices[:60], 5: [1] * 71}
    )
    funds = make_funds_with_benchmarks(spark, "O", "M", None, "O", "O")
    best_fit_df = benchmarks.find_best_fit_benchmark(
        compute_daily_returns(nav), funds, indices
    )
    assert collect_rows(best_fit_df, "amfi_code", "best_index", "is_match") == [
        (1, "O", True),
        (2, "O", False),
        (3, "O", False),
    ]


def test_reports_round_half_to_even(spark, tmp_path):
    path = write_report(
        make_df(spark, "x double", [(0.03125,), (0.09375,)]), str(tmp_path), "r"
    )
    assert [row["x"] for row in read_csv_parts(path)] == ["0.0312", "0.0938"]


@pytest.fixture(scope="module")
def input_folder(spark, tmp_path_factory):
    """Write CSVs where fund 2 beats fund 1 on every metric and fund 3 has no NAV or index."""
    folder = str(tmp_path_factory.mktemp("inputs"))
    dates = [date(year, 6, 30) for year in range(2021, 2025)]
    navs = {1: [100.0, 80.0, 90.0, 95.0], 2: [100.0, 110.0, 150.0, 200.0]}
    inputs = {
        "02_nav_history": [
            (code, *point) for code in navs for point in zip(dates, navs[code])
        ],
        "10_benchmark_indices": [
            ("M", *point) for point in zip(dates, [10.0, 9.0, 10.0, 12.0])
        ],
        "11_benchmark_map": [("Market", "M", False)],
        "01_fund_master": [
            {"amfi_code": 1, "benchmark": "Market", "expense_ratio_pct": 2.0},
            {"amfi_code": 2, "benchmark": "Market", "expense_ratio_pct": 0.5},
            {"amfi_code": 3, "benchmark": "market"},
        ],
    }
    for file_name, rows in inputs.items():
        write_csv(table(spark, file_name[3:], rows), folder, file_name)
    return folder


def test_analysis_writes_reports_despite_validation_issues(
    spark, input_folder, tmp_path
):
    scorecard = analyse_performance(
        spark, input_folder, str(tmp_path), headline_indices=["M"]
    )

    assert_rows_equal(
        collect_rows(scorecard, "amfi_code", "fund_scorecard", "overall_rank"),
        [(1, 50.0, 2), (2, 100.0, 1), (3, None, None)],
    )
    output_rows = read_csv_parts(tmp_path / "fund_scorecard.csv")
    assert [(row["amfi_code"], row["cagr_3y"]) for row in output_rows] == [
        ("2", "0.2599"),
        ("1", "-0.0169"),
        ("3", ""),
    ]
    assert [
        row["amfi_code"] for row in read_csv_parts(tmp_path / "alpha_beta.csv")
    ] == ["2", "1"]
    assert len(read_csv_parts(tmp_path / "tracking_error_top5.csv")) == 2
    last_growth = {
        row["series"]: row["growth"]
        for row in read_csv_parts(tmp_path / "growth_top5.csv")
    }
    assert {series: float(value) for series, value in last_growth.items()} == {
        "1": 95,
        "2": 200,
        "M": 120,
    }
    validation_dir = tmp_path / "validation"
    assert (
        read_csv_parts(validation_dir / "unmapped_benchmarks.csv")[0]["benchmark"]
        == "market"
    )
    assert read_csv_parts(validation_dir / "one_sided_codes.csv")[0]["amfi_code"] == "3"


def test_strict_mode_raises_when_master_and_nav_funds_differ(
    spark, input_folder, tmp_path
):
    with pytest.raises(ConstraintError, match="different funds"):
        analyse_performance(spark, input_folder, str(tmp_path), strict=True)
    assert not (tmp_path / "fund_scorecard.csv").exists()

"""Tests for returns, price gaps, panels, growth and risk on small, hand-checkable series."""

import math
import re
from datetime import date

import numpy as np
import pytest

from fundloom.operators import growth, prices, risk
from fundloom.plans import performance
from tests.helpers import (
    assert_rows_equal,
    prices_from_returns,
    day,
    make_price_history,
    get_physical_plan,
    collect_rows,
    table,
)


def master(spark, *codes):
    return table(spark, "fund_master", [{"amfi_code": code} for code in codes])


def test_daily_price_is_max_finite_positive_value(spark):
    rows = [
        (1, day(1), value) for value in (10.0, 12.0, 12.0, math.nan, math.inf, None)
    ]
    rows += [(1, day(2), 0.0), (1, day(2), -5.0), (None, day(1), 9.0), (1, None, 9.0)]
    assert collect_rows(prices.daily_prices(table(spark, "nav_history", rows))) == [
        (1, day(1), 12.0)
    ]


def test_daily_returns_use_previous_available_price(spark):
    returns = prices.compute_daily_returns(
        make_price_history(spark, {1: [100, 110, None, 99], 2: [5]})
    )
    assert_rows_equal(
        collect_rows(returns, "date", "previous_date", "daily_return"),
        [(day(2), day(1), 0.1), (day(4), day(2), -0.1)],
    )


def test_calendar_returns_forward_fill_or_skip_missing_days(spark):
    nav = make_price_history(
        spark, {1: [100, None, 110, 121], 2: [None, 50, None, None, None, 25]}
    )
    assert_rows_equal(
        collect_rows(prices.compute_calendar_returns(nav)),
        [
            (1, day(2), 0.0, None),
            (1, day(3), 0.1, None),
            (1, day(4), 0.1, 0.1),
            (1, day(6), 0.0, None),
            (2, day(3), 0.0, None),
            (2, day(4), 0.0, None),
            (2, day(6), -0.5, None),
        ],
    )


def test_distinguishes_misplaced_decimals_from_splits_and_crashes(spark):
    misplaced = [10, 1010, 10.2, 10.3, 1.04, 10.5]
    split = [100, 10, 10.1]
    crash = [10, 5, 10]
    nav = make_price_history(spark, {1: misplaced, 2: split, 3: crash})
    result_df = prices.find_misplaced_decimals(nav)
    expected = [(day(1), 10.0, False), (day(2), 10.1, True), (day(5), 10.4, True)]
    assert_rows_equal(
        collect_rows(result_df, "date", "corrected_nav", "is_confirmed"), expected
    )


def test_return_distribution_has_zero_counts_for_empty_input(spark):
    distribution = prices.compute_return_distribution(
        prices.compute_daily_returns(make_price_history(spark, {1: [100]}))
    )
    assert collect_rows(distribution) == [(0, *[None] * 9, 0)]


def test_price_gaps_exclude_weekends_and_holidays(spark):
    nav = table(spark, "nav_history", [(1, day(n), 1.0) for n in (1, 3, 5, 8, 16)])
    holidays = table(
        spark, "market_holidays", [(day(n), None) for n in (2, 10, 10, 13, 16)]
    )
    assert collect_rows(prices.find_price_gaps(nav, holidays)) == [
        (1, day(3), day(5), 1),
        (1, day(8), day(16), 4),
    ]


def test_fund_house_panel_includes_every_fund_with_prices(spark):
    houses = {1: "A", 2: "A", 3: "A", 4: None}
    fund_rows = [
        {"amfi_code": code, "fund_house": house} for code, house in houses.items()
    ]
    funds = table(spark, "fund_master", fund_rows)
    nav = make_price_history(
        spark, {2: [20, None, 22], 1: [None, 11, 12], 4: [1], 5: [1]}
    )
    assert collect_rows(prices.build_panel_by_house(nav, funds)) == [
        ("A", day(1), [1, 2], [None, 20.0]),
        ("A", day(2), [1, 2], [11.0, None]),
        ("A", day(3), [1, 2], [12.0, 22.0]),
    ]


def test_cagr_uses_same_dates_for_all_funds(spark):
    first = date(2023, 1, 2)
    start = date(2023, 3, 1)
    end = date(2024, 2, 29)
    rows = [
        (1, start, 100.0),
        (1, end, 110.0),
        (2, first, 1.0),
        (2, end, 2.0),
        (3, start, 1.0),
    ]
    rates = growth.cagr_table(
        table(spark, "nav_history", rows), master(spark, 1, 2, 3, 4)
    )
    assert_rows_equal(
        collect_rows(rates, "amfi_code", "cagr_1y", "cagr_3y"),
        [(1, 1.1 ** (365.25 / 365) - 1, None), (2, None, None), (3, None, None)],
    )


def test_cagr_is_null_when_horizon_contains_only_end_date(spark):
    nav = table(
        spark, "nav_history", [(1, date(2020, 1, 1), 1.0), (1, date(2024, 1, 1), 2.0)]
    )
    assert collect_rows(growth.compute_cagr(nav, [1])) == [(1, None)]


def test_sharpe_requires_volatility_and_sortino_requires_two_distinct_losses(spark):
    returns = np.array([0.02, -0.01, 0.03, -0.04])
    nav = make_price_history(
        spark,
        {1: prices_from_returns(returns), 2: [10, 10, 10], 3: [10, 9, 12], 4: [10]},
    )
    ratios = collect_rows(risk.rank_by_risk_ratios(nav, master(spark, 1, 2, 3, 4, 5)))
    excess = (returns.mean() - 0.065 / 252) * math.sqrt(252)
    assert ratios[0][1:3] == pytest.approx(
        (excess / returns.std(ddof=1), excess / returns[returns < 0].std(ddof=1))
    )
    assert [row[1:3].count(None) for row in ratios] == [0, 2, 1, 2]
    assert [rank for *_, rank in ratios] == [2, None, 1, None]


def test_value_at_risk_rounds_tail_size_up(spark):
    losses = [-0.04, -0.03, -0.02, -0.01]
    nav = make_price_history(
        spark,
        {n: prices_from_returns(losses + [0.001] * (n - 4)) for n in (59, 60, 61)},
    )
    tail_risk = risk.value_at_risk(prices.compute_daily_returns(nav))
    assert_rows_equal(
        collect_rows(tail_risk), [(60, 60, 0.02, 0.03), (61, 61, 0.01, 0.025)]
    )


def test_rolling_risk_matches_per_window_recomputation(spark):
    noise = np.random.default_rng(5).normal(0, 0.01, 23)
    navs = np.array(prices_from_returns([*noise, 9999.0, -0.9999, *[0.0] * 9]))
    returns = navs[1:] / navs[:-1] - 1
    expected = []
    for end in range(5, len(returns) + 1):
        window = returns[end - 5 : end]
        volatility = window.std(ddof=1) * math.sqrt(252)
        sharpe = (window.mean() * 252 - 0.065) / volatility if volatility else None
        expected.append((1, day(end + 1), volatility, sharpe))

    nav = make_price_history(spark, {1: navs, 2: navs[:5]})
    assert_rows_equal(
        collect_rows(risk.rolling_risk(prices.compute_daily_returns(nav), length=5)),
        expected,
    )


def test_max_drawdown_breaks_ties_by_earliest_trough_and_peak(spark):
    nav = make_price_history(spark, {1: [100, 120, 120, 90, 120, 90], 2: [1, 2, 3]})
    assert collect_rows(
        risk.max_drawdown(nav, master(spark, 1, 2)).drop("scheme_name")
    ) == [
        (1, -0.25, day(2), day(4), 2, 2),
        (2, 0.0, day(1), day(1), 0, 1),
    ]


def test_drawdown_episode_ends_on_recovery_to_peak(spark):
    nav = make_price_history(spark, {1: [100, 100, 80, None, 80, 100, 50, 75]})
    assert_rows_equal(
        collect_rows(risk.drawdown_episodes(nav)),
        [(1, day(2), day(3), -0.2, day(6), 4), (1, day(6), day(7), -0.5, None, 2)],
    )


def test_misplaced_decimal_detection_uses_median_of_neighbours(spark):
    series = {1: [100, 101, 102, 1030], 2: [100, 1000, 100, 1000, 100], 3: [10, 1000]}
    result_df = prices.find_misplaced_decimals(make_price_history(spark, series))
    assert collect_rows(
        result_df, "amfi_code", "date", "corrected_nav", "is_confirmed"
    ) == [
        (1, day(4), 103, False),
        (2, day(2), 100, True),
        (2, day(4), 100, True),
    ]


def test_cagr_scans_prices_twice_and_pushes_down_date_filter(spark, tables):
    plan = get_physical_plan(performance.cagr_table(spark, tables))
    assert plan.count("nav_history.parquet") == 2
    assert re.search(r"PushedFilters: .*In\(date, ", plan)


def test_trailing_returns_use_last_price_of_each_month(spark):
    points = [
        (date(2023, 1, 31), 100.0),
        (date(2024, 1, 5), 1.0),
        (date(2024, 1, 31), 120.0),
    ]
    nav = table(
        spark,
        "nav_history",
        [(1, *point) for point in points] + [(2, points[2][0], 5.0)],
    )
    expected = [(1, points[0][0], None), (1, points[2][0], 1.2 ** (365.25 / 365) - 1)]
    result_df = growth.compute_monthly_trailing_returns(nav, [1])
    assert_rows_equal(collect_rows(result_df), [*expected, (2, points[2][0], None)])

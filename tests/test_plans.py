"""Tests comparing each SQL-expressible plan with its reference query on the generated tables."""

import importlib
import importlib.util
from bisect import bisect_left, bisect_right

import pytest

from fundloom.cli import PLANS
from fundloom.plans import prices_sql, transactions_sql, warehouse_sql
from tests.helpers import assert_matches_sql, collect_rows, query_duckdb


def get_reference_sql(name: str) -> str | None:
    module = f"{PLANS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


def assert_near_rank(value, sorted_values: list, quantile: float, slack: float):
    assert (
        bisect_left(sorted_values, value) <= (quantile + slack) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, value)
        >= (quantile - slack) * len(sorted_values) - 1
    )
    assert sorted_values[0] <= value <= sorted_values[-1]


@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_reference_sql(spark, tables, name):
    assert_matches_sql(PLANS[name](spark, tables), get_reference_sql(name), tables)


def test_transaction_fact_ids_are_sequential_by_fund_and_date(spark, tables):
    facts = PLANS["build_fact_transactions"](spark, tables)
    sql = warehouse_sql.TRANSACTION_FACTS_WITHOUT_IDS
    assert_matches_sql(facts.drop("transaction_id"), sql, tables)
    sorted_rows = collect_rows(facts, "amfi_code", "date_key", "transaction_id")
    assert [row_id for *_, row_id in sorted_rows] == list(
        range(1, len(sorted_rows) + 1)
    )


def test_monthly_avg_nav_matches_reference_to_four_decimal_places(spark, tables):
    means = PLANS["monthly_avg_nav"](spark, tables)
    assert_matches_sql(
        means, warehouse_sql.UNROUNDED_MONTHLY_AVG_NAV, tables, 0.00005 + 1e-9
    )
    assert all(mean == round(mean, 4) for (mean,) in collect_rows(means, "avg_nav"))


def test_approx_distinct_investors_is_within_five_percent(spark, tables):
    estimated = collect_rows(PLANS["approx_distinct_investors"](spark, tables))
    exact = sorted(query_duckdb(transactions_sql.EXACT_DISTINCT_INVESTORS, tables))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_return_percentiles_are_within_rank_tolerance(spark, tables):
    all_series = query_duckdb(prices_sql.DAILY_RETURNS, tables)
    returns = sorted(
        value for series_type, *_, value in all_series if series_type == "fund"
    )
    estimates = collect_rows(PLANS["approx_return_percentiles"](spark, tables))
    assert [row[:2] for row in estimates] == [
        (p, len(returns)) for p in (1, 5, 50, 95, 99)
    ]
    for percentile, _, value in estimates:
        assert_near_rank(value, returns, percentile / 100, slack=0.001)

"""Tests for transaction reports, flows and positions against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from fundloom.operators import flows
from fundloom.operators import transaction_reports as reports
from tests.helpers import make_transactions, day, collect_rows

REDEMPTION = {"transaction_type": "Redemption"}


def make_dated_transactions(spark, *dated_amounts):
    return make_transactions(
        spark, *[{"transaction_date": d, "amount_inr": a} for d, a in dated_amounts]
    )


def test_running_total_is_equal_within_a_date_and_sorts_nulls_first(spark):
    input_df = make_dated_transactions(
        spark, (day(2), 5), (day(1), 10), (day(3), None), (day(1), 20), (None, 1)
    )
    totals = reports.running_total(input_df).collect()
    assert [row.running_total for row in totals] == [1, 31, 31, 36, 36]


def test_sip_growth_compares_with_previous_available_year(spark):
    yearly_amounts = [(2022, 150), (2020, 100), (2023, 0), (2024, 5)]
    input_df = make_dated_transactions(
        spark,
        *[(date(year, 1, 1), amount) for year, amount in yearly_amounts],
        (None, 9)
    )
    assert [
        (row.yr, row.yoy_growth_pct)
        for row in reports.sip_yoy_growth(input_df).collect()
    ] == [
        ("2020", None),
        ("2022", 50),
        ("2023", -100),
        ("2024", None),
    ]


def test_avg_ticket_size_ignores_null_amounts_and_rounds_half_up(spark):
    input_df = make_transactions(
        spark, {"amount_inr": "0.01"}, {"amount_inr": "0.02"}, {"amount_inr": None}
    )
    ticket_sizes_df = reports.avg_ticket_size(input_df)
    assert collect_rows(ticket_sizes_df, "txn_count", "avg_ticket_size") == [
        (3, Decimal("0.02"))
    ]


def test_thresholds_are_exclusive(spark):
    input_df = make_transactions(
        spark, {}, {}, {"state": None, "payment_mode": None, "amount_inr": 201}
    )
    assert collect_rows(reports.find_high_value_states(input_df, above=200)) == [
        (None, 201)
    ]
    assert collect_rows(reports.find_popular_payment_modes(input_df, above=1)) == [
        ("UPI", 2)
    ]
    assert collect_rows(
        reports.filter_large_sips(input_df, above=100), "amount_inr"
    ) == [(201,)]


def test_tied_cities_are_sorted_by_name_with_nulls_last(spark):
    city_rows = [{"city": name} for name in (None, "b", "b", "B")]
    null_investor_row = {"city": "A", "investor_id": None}
    top_cities_df = reports.find_top_cities_by_investors(
        make_transactions(spark, *city_rows, null_investor_row)
    )
    assert [tuple(row) for row in top_cities_df.collect()] == [
        ("B", 1),
        ("b", 1),
        (None, 1),
        ("A", 0),
    ]


def test_valid_transactions_require_all_key_fields(spark):
    key_fields = ("investor_id", "amfi_code", "transaction_date", "amount_inr")
    invalid_rows = [{name: None} for name in key_fields]
    invalid_rows += [
        {"amount_inr": 0},
        {"transaction_type": "sip"},
        {"transaction_date": day(3)},
    ]
    input_df = make_transactions(spark, {"transaction_date": day(2)}, *invalid_rows)
    assert flows.filter_valid_transactions(input_df, cut_off=day(2)).count() == 1

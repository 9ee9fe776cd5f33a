"""Tests for profiling and data quality checks on rows with nulls, NaN and duplicates."""

import math

from fundloom.operators import constraints
from tests.helpers import make_transactions, day, collect_rows, table

EDGE_CASE_PRICES = [
    (1, day(1), 10.0),
    (1, day(1), 10.0),
    (1, day(1), math.nan),
    (2, day(2), 0.0),
    (2, day(2), -1.0),
    (None, None, None),
    (None, None, 5.0),
]


def test_nulls_violate_only_rules_that_require_a_value(spark):
    violations = constraints.count_source_violations(
        make_transactions(
            spark,
            {"kyc_status": None},
            {"kyc_status": "verified"},
            {"amount_inr": None},
        ),
        table(spark, "nav_history", EDGE_CASE_PRICES),
        table(
            spark,
            "fund_master",
            [{"expense_ratio_pct": x} for x in (0.1, 2.51, math.nan)],
        ),
        table(spark, "scheme_performance", []),
    )
    assert dict(collect_rows(violations, "rule_name", "n_violations")) == {
        "txn_required": 1,
        "txn_amount": 0,
        "txn_type": 0,
        "txn_kyc": 1,
        "nav_required": 3,
        "nav_positive": 2,
        "expense_range": 1,
        "aum_not_negative": 0,
    }

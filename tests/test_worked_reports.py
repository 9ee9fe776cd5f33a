"""Tests for reports on small synthetic inputs with nulls and ties, against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from fundloom.cli import PLANS
from fundloom.operators import scorecard
from fundloom.sources.tables import write_table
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

SIXTH, THIRD = Decimal("16.67"), Decimal("33.33")
NULLABLE_COLUMNS = (
    "state city_tier age_group gender transaction_type kyc_status amfi_code".split()
)

TRANSACTIONS = [
    {},
    {"transaction_type": "Redemption", "amount_inr": 50, "kyc_status": "Pending"},
    {
        "investor_id": "INV2",
        "gender": "Male",
        "amount_inr": 150,
        "kyc_status": "Pending",
    }
    | {"amfi_code": 8, "transaction_date": date(2024, 3, 5)},
    {"investor_id": "INV3"} | dict.fromkeys(NULLABLE_COLUMNS),
    {
        "investor_id": "INV4",
        "gender": "Male",
        "amount_inr": None,
        "kyc_status": "pending",
    }
    | {"amfi_code": 9, "state": "South", "city_tier": "B30"},
    {
        "amfi_code": 6,
        "state": "South",
        "amount_inr": 200,
        "transaction_date": date(2024, 3, 9),
    },
]
FUND_MASTER_ROWS = [
    {"amfi_code": 7, "fund_house": "A", "category": "Debt", "sub_category": "Gilt"}
    | {"benchmark": "Market"},
    {"amfi_code": 8, "fund_house": "B", "category": "Debt", "benchmark": "Unlisted"},
]
SHEET_FIELDS = (
    "amfi_code",
    "as_of_date",
    "return_1yr_pct",
    "expense_ratio_pct",
    "aum_crore",
)
SHEETS = [
    (7, day(1), "9", "0.5", 10),
    (7, day(1), "4", None, 40),
    (8, day(1), "9", "1.0", 40),
    (6, day(1), "N.A.", "0.99", 20),
    (7, day(2), "12", "0.5", -1),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("worked"))
    performance_table = "scheme_performance"
    closing_prices = {"M": prices_from_returns([0.1, -0.1, 0, 0.3])}
    tables = {
        "investor_transactions": make_transactions(spark, *TRANSACTIONS),
        "fund_master": table(spark, "fund_master", FUND_MASTER_ROWS),
        performance_table: table(
            spark, performance_table, [dict(zip(SHEET_FIELDS, row)) for row in SHEETS]
        ),
        "nav_history": make_price_history(
            spark, {7: prices_from_returns([0.15, -0.2, 0.4, 0.05])}
        ),
        "benchmark_indices": make_price_history(
            spark, closing_prices, "benchmark_indices"
        ),
        "benchmark_map": table(spark, "benchmark_map", [("Market", "M", False)]),
    }
    for name, df in tables.items():
        write_table(df, data_dir, name)
    return data_dir


@pytest.fixture(scope="module")
def metrics(spark):
    """Return metrics where fund n is best in metric n and tied last in the rest; fund 5's are all null."""
    metric_names = [component.metric for component in scorecard.SCORE_COMPONENTS]
    best_values = dict.fromkeys(metric_names, 2.0) | {"expense_ratio_pct": 0.5}
    rows = [
        (
            n,
            None,
            "Gilt" if n < 2 else None,
            *[best_values[m] if m == best_metric else 1.0 for m in metric_names],
        )
        for n, best_metric in enumerate(metric_names)
    ]
    schema = "amfi_code bigint, scheme_name string, sub_category string, "
    schema += ", ".join(f"{name} double" for name in metric_names)
    return make_df(spark, schema, [*rows, (5, None, "Gilt", *[None] * 5)])


def test_scores_use_metric_weights_and_leaderboards_break_ties_by_code(metrics):
    # Per metric, the best fund scores 100 and the four tied funds 50, so each fund's
    # total is 50 plus half the percentage weight of its best metric.
    leaderboards = collect_rows(
        scorecard.build_fund_leaderboards(scorecard.score_funds(metrics))
    )
    top_scores = [
        (code, value)
        for leaderboard, _, code, _, value in leaderboards
        if leaderboard == "scorecard_top"
    ]
    assert_rows_equal(top_scores, enumerate([65, 62.5, 60, 57.5, 55]))
    assert [
        code
        for leaderboard, _, code, *_ in leaderboards
        if leaderboard == "sharpe_bottom"
    ] == [0, 2, 3, 4, 1]


def test_funds_are_scored_within_peer_group(metrics):
    # In a group of three, the best fund scores 100, a two-way tie for last 50, and a three-way tie 200 / 3.
    three_peer_scores = [
        0.55 * 200 / 3 + 0.45 * 50 + 50 * weight for weight in (0.2, 0.15, 0.1)
    ]
    assert_rows_equal(
        collect_rows(
            scorecard.compute_peer_scores(metrics),
            "amfi_code",
            "peer_score",
            "peer_rank",
            "n_scored",
        ),
        [(0, 76.25, 1, 2), (1, 73.75, 2, 2), (5, None, None, 2)]
        + [(2 + i, score, 1 + i, 3) for i, score in enumerate(three_peer_scores)],
    )

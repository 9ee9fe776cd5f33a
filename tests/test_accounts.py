"""Tests for account statements, FIFO gains, stock exposure and portfolio turnover."""

import random

from fundloom.operators import holdings
from tests.helpers import day, collect_rows, table


def test_turnover_skips_dates_without_valid_holdings(spark):
    positions = [
        (1, "X", 30.0),
        (1, "X", 30.0),
        (1, "Y", 70.0),
        (2, "X", 0.0),
        (2, None, 5.0),
    ]
    positions += [(3, "X", 10.0), (3, "X", 40.0), (3, "y", 20.0), (3, "Z", 10.0)]
    rows = [
        {
            "amfi_code": 1,
            "portfolio_date": day(n),
            "stock_symbol": symbol,
            "weight_pct": weight,
        }
        for n, symbol, weight in positions
    ]
    turnover = holdings.compute_portfolio_turnover(
        table(spark, "portfolio_holdings", rows)
    )
    assert collect_rows(turnover) == [
        (1, day(3), day(1), 2, 1, 1, (20 + 70 + 20 + 10) / 2)
    ]

"""Tests for sector exposure, portfolio overlap and grouping of similar funds."""

import math
import random
from itertools import combinations

import pytest

from fundloom.operators import holdings
from tests.helpers import assert_rows_equal, day, make_df, collect_rows, table


def make_portfolio_weights(spark, portfolios: dict):
    rows = [
        (code, stock, float(weight), house)
        for (house, code), positions in portfolios.items()
        for stock, weight in positions.items()
    ]
    schema = "amfi_code long, stock_symbol string, weight double, fund_house string"
    return make_df(spark, schema, rows)


def test_sector_exposure_deduplicates_rows_and_sums_lots(spark):
    rows = [
        (1, day(2), "A", "Banks", 10.0),
        (1, day(2), "A", "Banks", 10.0),
        (1, day(2), "A", "Banks", 20.0),
        (1, day(2), None, None, 10.0),
        (1, day(2), "B", "Mines", math.nan),
        (1, day(1), "C", "Farms", 50.0),
        (2, day(1), "C", "Farms", 50.0),
        (2, day(2), "C", "Farms", 0.0),
    ]
    columns = ("amfi_code", "portfolio_date", "stock_symbol", "sector", "weight_pct")
    input_df = table(
        spark, "portfolio_holdings", [dict(zip(columns, row)) for row in rows]
    )
    assert collect_rows(
        holdings.compute_sector_exposure(holdings.get_latest_portfolios(input_df))
    ) == [
        (1, None, day(2), 0, 10.0, 0.25),
        (1, "Banks", day(2), 1, 30.0, 0.75),
    ]


@pytest.mark.parametrize("funds_per_block", [4, 1000], ids=["tiled", "whole_houses"])
def test_overlap_matches_pairwise_comparison(spark, funds_per_block):
    rng = random.Random(7)
    portfolios = {
        (rng.choice(["big", "big", "big", "small", None]), code): {
            stock: rng.uniform(1, 20) for stock in rng.sample("ABCDEFGHIJKL", 3)
        }
        for code in range(40)
    }
    expected = []
    for ((house_a, a), weights_a), ((house_b, b), weights_b) in combinations(
        portfolios.items(), 2
    ):
        shared = [
            min(weights_a[stock], weights_b[stock])
            for stock in weights_a.keys() & weights_b.keys()
        ]
        if house_a is not None and house_a == house_b and shared:
            expected.append((a, b, house_a, len(shared), sum(shared)))

    weights = make_portfolio_weights(spark, portfolios)
    overlap = holdings.compute_portfolio_overlap(
        weights, funds_per_block=funds_per_block
    )
    assert_rows_equal(collect_rows(overlap), expected)


@pytest.mark.parametrize("funds_per_block", [7, 1000], ids=["tiled", "whole_house"])
def test_grouping_merges_long_chains_regardless_of_code_order(spark, funds_per_block):
    codes = random.Random(14).sample(range(1000), 60)
    chains = {"x": codes[:45], "y": codes[45:]}
    portfolios = {
        ("H", code): {f"{name}{index}": 35, f"{name}{index + 1}": 35, "everywhere": 5}
        for name, chain in chains.items()
        for index, code in enumerate(chain)
    }
    groups = holdings.group_similar_funds(
        make_portfolio_weights(spark, portfolios), 40, funds_per_block
    )
    expected = [
        (code, min(chain), len(chain)) for chain in chains.values() for code in chain
    ]
    assert_rows_equal(collect_rows(groups), expected)


def test_grouping_is_transitive_and_scoped_to_fund_house(spark):
    portfolios = {
        ("H", 5): {"A": 40, "B": 40},
        ("H", 4): {"B": 40, "C": 39.9999999},
        ("H", 3): {"C": 50},
        ("H", 2): {"C": 50},
        ("H", 6): {"A": 39.99},
        ("H", 7): {"A": 39.99},
        ("other", 1): {"C": 50},
        (None, 8): {"C": 50},
        (None, 9): {"C": 50},
    }
    connected = [(code, 2, 4) for code in (2, 3, 4, 5)]
    singletons = [(code, code, 1) for code in (1, 6, 7, 8, 9)]
    assert_rows_equal(
        collect_rows(
            holdings.group_similar_funds(make_portfolio_weights(spark, portfolios))
        ),
        connected + singletons,
    )


def test_low_overlap_funds_are_pruned_before_comparison(spark, monkeypatch):
    original_tiles = holdings._tiles
    compared_funds = []

    def tiles_spy(weights, funds_per_block):
        compared_funds.extend(collect_rows(weights.select("amfi_code").distinct()))
        return original_tiles(weights, funds_per_block)

    monkeypatch.setattr(holdings, "_tiles", tiles_spy)
    portfolios = {("H", code): {"common": 20, f"own{code}": 80} for code in range(50)}
    portfolios["H", 50] = {"common": 25, "own1": 20}
    groups = holdings.group_similar_funds(make_portfolio_weights(spark, portfolios))
    assert collect_rows(groups.filter("group_size > 1")) == [(1, 1, 2), (50, 1, 2)]
    assert compared_funds == [(1,), (50,)]

"""Property-based tests on generated rows. The corrupted strings are synthetic."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundloom.functions import parsing
from fundloom.operators import cleaning, prices, risk, scorecard
from fundloom.operators.benchmarks import map_benchmarks
from fundloom.sources.tables import read_tables
from tests.helpers import (
    RAW_ROW,
    assert_rows_equal,
    evaluate_column_function,
    make_raw_transactions,
    collect_rows,
)

NUMBER_PATTERN = re.compile(r"[+-]?[0-9]{1,20}(\.[0-9]{0,3}0{0,3})?([eE][+-]?[0-9])?")


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.from_regex(NUMBER_PATTERN, fullmatch=True), min_size=40, max_size=60)
)
def test_number_parsing_matches_exact_arithmetic(spark, texts):
    def compute_expected(text: str) -> tuple:
        exact = Fraction(text)
        in_range = abs(exact) < 10**13 - Fraction(5, 1000)
        amount = (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
        )
        return amount, (
            int(exact) if exact.denominator == 1 and -(2**63) <= exact < 2**63 else None
        )

    def parse(column):
        amount = parsing.parse_decimal(column, "decimal(15,2)")
        return F.struct(amount, parsing.parse_whole_number(column))

    assert evaluate_column_function(spark, parse, "text string", texts) == {
        text: compute_expected(text) for text in texts
    }


def test_cleaning_audit_counts_each_raw_row_exactly_once(spark):
    rng = random.Random(13)
    fields = ["transaction_date", "amfi_code", "amount_inr", "kyc_status"]
    rows = [
        {
            name: rng.choice([RAW_ROW[name]] * 4 + [None, " ", "-1", "1.5"])
            for name in fields
        }
        for _ in range(500)
    ]
    raw_df = make_raw_transactions(spark, *rows)
    audit = cleaning.cleaning_audit(
        cleaning.deduplicate_and_standardise(raw_df)
    ).first()
    n_dropped = (
        audit.duplicates_removed + audit.bad_amounts + audit.bad_dates + audit.bad_codes
    )
    assert (
        500 - n_dropped
        == audit.final_rows
        == cleaning.clean_transactions(raw_df).count()
    )


def test_metrics_are_invariant_to_price_scale_order_and_duplicates(spark, tables):
    table_names = ["nav_history", "fund_master", "benchmark_map", "benchmark_indices"]
    nav_df, master_df, mapping_df, indices_df = read_tables(
        spark, tables, table_names
    ).values()
    funds_df = map_benchmarks(master_df, mapping_df)
    perturbed_df = (
        nav_df.union(nav_df).withColumn("nav", F.col("nav") * 8).repartition(7)
    )
    assert_rows_equal(
        collect_rows(
            scorecard.compute_fund_metrics(perturbed_df, funds_df, indices_df)
        ),
        collect_rows(scorecard.compute_fund_metrics(nav_df, funds_df, indices_df)),
    )


def test_drawdown_is_between_minus_one_and_zero(spark, tables):
    (nav_df,) = read_tables(spark, tables, ["nav_history"]).values()
    drawdowns_df = risk.with_drawdown(prices.daily_prices(nav_df))
    min_value, max_value = drawdowns_df.agg(
        F.min("drawdown"), F.max("drawdown")
    ).first()
    assert -1 < min_value < max_value == 0

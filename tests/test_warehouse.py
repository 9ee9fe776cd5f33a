"""Tests for dimension tables, fact tables and their load jobs, including failures and reruns."""

from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from fundloom.errors import ConstraintError, ReconciliationError
from fundloom.jobs import export_to_reports as chain
from fundloom.jobs import star_load
from fundloom.jobs.incremental_load import IncrementalLoader
from fundloom.operators import cleaning, constraints, fund_reports, star
from fundloom.operators.cleaning import clean_transactions
from fundloom.operators.reconciliation import summarise_star_schema
from fundloom.schemas import ddl
from fundloom.sources.csv_files import write_csv
from fundloom.sources.database import LOAD_LOG, AppendOnlyDatabase, Database
from fundloom.star_schema import REJECTED_TABLE_NAME, STAR_TABLES
from tests.helpers import (
    make_transactions,
    day,
    make_df,
    make_price_history,
    get_physical_plan,
    make_raw_transactions,
    read_csv_parts,
    collect_rows,
    table,
    write_export,
)

MIXED_ROWS = [
    {"amfi_code": "9"},
    {"kyc_status": None, "transaction_date": "2024-02-01"},
    {"transaction_type": "Switch", "kyc_status": "On hold"},
    {"investor_id": " ", "transaction_type": None, "amfi_code": "8"},
]


@pytest.fixture(scope="module")
def clean_file(spark, tmp_path_factory):
    clean_df = clean_transactions(make_raw_transactions(spark, *MIXED_ROWS))
    return write_csv(clean_df, str(tmp_path_factory.mktemp("clean")), "clean")


def make_fact_nav(spark, *rows):
    return make_df(spark, ddl(STAR_TABLES["fact_nav"].columns), rows)


def test_dim_date_flags_weekends_and_holidays(spark):
    dates_df = make_df(
        spark, "date_key date", [(day(5),), (day(6),), (day(6),), (None,)]
    )
    holidays_df = table(
        spark, "market_holidays", [(day(6), "Fair"), (day(6), None), (day(9), None)]
    )
    assert collect_rows(
        star.mark_holidays(star.build_dim_date([dates_df]), holidays_df)
    ) == [
        (day(5), 2024, 1, 1, "January", 5, "Friday", 0, 0),
        (day(6), 2024, 1, 1, "January", 6, "Saturday", 1, 1),
    ]


def test_nav_is_forward_filled_only_between_first_and_last_valid_price(spark):
    nav_df = make_price_history(
        spark, {10**15: [None, 5], -3: [None, 10, -1, None, 11, 0], 4: [0]}
    )
    assert collect_rows(star.build_fact_nav(nav_df)) == [
        (1, -3, day(2), 10.0, 0),
        (2, -3, day(3), 10.0, 1),
        (3, -3, day(4), 10.0, 1),
        (4, -3, day(5), 11.0, 0),
        (5, 10**15, day(2), 5.0, 0),
    ]


def test_nav_ids_are_consecutive_across_fund_code_buckets(spark):
    codes = [-257, -256, -1, 0, 255, 256, *range(7_000_000, 7_001_000, 100)]
    fact_df = star.build_fact_nav(
        make_price_history(spark, {code: [1, 2] for code in codes})
    )
    expected = enumerate((code for code in codes for _ in range(2)), start=1)
    assert collect_rows(fact_df, "nav_id", "amfi_code") == list(expected)


def test_fact_performance_keeps_max_valid_value_and_flags_anomalies(spark):
    sheet_rows = [
        {"amfi_code": 1, "return_1yr_pct": "\t5e1 ", "expense_ratio_pct": "2.5"},
        {"amfi_code": 2, "return_1yr_pct": "12.5%"},
        {"amfi_code": 3, "return_1yr_pct": "-100", "expense_ratio_pct": "0.09"},
        {"amfi_code": 3, "return_1yr_pct": "7"},
        {"amfi_code": None, "return_1yr_pct": "7"},
    ]
    input_df = table(
        spark,
        "scheme_performance",
        [row | {"as_of_date": day(1)} for row in sheet_rows],
    )
    fact_df = star.build_fact_performance(input_df)
    assert collect_rows(
        fact_df, "performance_id", "return_1y", "expense_ratio", "is_anomaly"
    ) == [
        (1, 50.0, 2.5, 0),
        (2, None, None, 1),
        (3, 7.0, None, 1),
    ]


def test_negative_aum_is_reported_as_zero_but_carried_forward(spark):
    valid_df = make_transactions(
        spark,
        {"transaction_type": "Redemption", "amount_inr": 30},
        {"transaction_date": date(2024, 3, 9)},
        {"transaction_date": date(2024, 4, 9), "amfi_code": 8},
    )
    assert collect_rows(star.build_fact_aum(valid_df)) == [
        (1, 7, "2024-01", 0),
        (2, 7, "2024-02", 0),
        (3, 7, "2024-03", 70),
        (4, 7, "2024-04", 70),
        (5, 8, "2024-04", 100),
    ]


def test_top_funds_by_aum_uses_only_latest_month(spark):
    rows = [
        (1, "2024-01", 900),
        (2, "2024-02", 5),
        (3, "2024-02", 7),
        (4, "2024-02", 5),
    ]
    aum_df = make_df(spark, "amfi_code bigint, year_month string, aum_inr bigint", rows)
    assert [
        row.amfi_code for row in fund_reports.top_funds_by_aum(aum_df).collect()
    ] == [3, 2, 4]


def test_constraint_violations_are_reported_by_rule_name(spark):
    fact_df = make_fact_nav(spark, (1, 7, day(1), 0.0, 0), (1, 7, day(1), None, 0))
    assert collect_rows(
        constraints.count_table_violations({"fact_nav": fact_df}), "rule_name"
    ) == [
        ("nav_required",),
        ("positive_nav",),
        ("unique_amfi_code_date_key",),
        ("unique_nav_id",),
    ]


def test_load_is_idempotent_and_records_reject_reasons(spark, clean_file):
    warehouse = Database.scratch(spark)
    first_summary, second_summary = (
        collect_rows(star_load.load_transactions(warehouse, clean_file))
        for _ in range(2)
    )
    assert first_summary == second_summary
    assert second_summary == [
        ("dim_date", 2, None),
        ("dim_fund", 2, None),
        ("fact_aum", 0, None),
        ("fact_nav", 0, None),
        ("fact_performance", 0, None),
        ("fact_transactions", 2, 200),
        ("rejected", 2, 200),
        ("source", 4, 400),
    ]
    assert collect_rows(warehouse.read(REJECTED_TABLE_NAME), "reject_reason") == [
        ("investor_id_required,transaction_type_required",),
        ("known_type,known_kyc_status",),
    ]


def test_load_writes_nothing_on_foreign_key_violation(spark, clean_file):
    warehouse = Database.scratch(spark)
    warehouse.create_tables(STAR_TABLES)
    warehouse.replace("fact_nav", make_fact_nav(spark, (1, 404, day(15), 1.0, 0)))
    with pytest.raises(ConstraintError, match="fact_nav.amfi_code_in_dim_fund"):
        star_load.load_transactions(warehouse, clean_file)
    summary_df = summarise_star_schema(warehouse.read_all(STAR_TABLES)).filter(
        "n_rows > 0"
    )
    assert collect_rows(summary_df, "table_name", "n_orphans") == [("fact_nav", 1)]


def test_load_fails_reconciliation_when_rows_are_lost(spark, clean_file, monkeypatch):
    warehouse = Database.scratch(spark)
    original_replace = warehouse.replace
    monkeypatch.setattr(
        warehouse, "replace", lambda name, df: original_replace(name, df.limit(1))
    )
    with pytest.raises(ReconciliationError, match="4 read, 1 loaded, 1 rejected"):
        star_load.load_transactions(warehouse, clean_file)


def test_incremental_load_handles_redelivery_reruns_and_failures(
    spark, tmp_path, monkeypatch
):
    first_df = make_raw_transactions(spark, *MIXED_ROWS)
    late_row = {"transaction_date": "2020-05-05", "amount_inr": "7"}
    second_df = make_raw_transactions(
        spark, *MIXED_ROWS, {"amfi_code": "9.0"}, late_row, late_row
    )
    fact_columns = ["transaction_id", "amfi_code", "date_key"]

    warehouse = AppendOnlyDatabase(spark, str(tmp_path), "before_the_stop")
    loader = IncrementalLoader(warehouse)
    assert loader.load("first", first_df)
    first_load_rows = collect_rows(warehouse.read("fact_transactions"), *fact_columns)
    monkeypatch.setattr(warehouse, "commit", Mock(side_effect=ConnectionError))
    with pytest.raises(ConnectionError):
        loader.load("second", second_df)
    assert (
        collect_rows(warehouse.read("fact_transactions"), *fact_columns)
        == first_load_rows
    )

    warehouse = AppendOnlyDatabase(spark, str(tmp_path), "after_the_stop")
    loader = IncrementalLoader(warehouse)
    assert not loader.load("first", first_df)
    assert loader.load("second", second_df)
    assert loader.load("second under another name", second_df)

    assert collect_rows(warehouse.read("fact_transactions"), *fact_columns) == [
        *first_load_rows,
        (3, 7, date(2020, 5, 5)),
        (4, 9, day(15)),
    ]
    assert collect_rows(warehouse.read("dim_fund"), "amfi_code") == [(7,), (9,)]
    assert collect_rows(warehouse.read("dim_date"), "load_id") == [(1,), (1,), (2,)]
    assert warehouse.read(REJECTED_TABLE_NAME).count() == 2
    assert collect_rows(
        warehouse.read(LOAD_LOG), "load_id", "n_loaded", "amount_rejected"
    ) == [
        (1, 2, 200),
        (2, 2, 0),
        (3, 0, 0),
    ]


def test_backfill_loads_new_rows_for_already_loaded_year(spark):
    loader = IncrementalLoader(AppendOnlyDatabase.scratch(spark))
    loader.load_by_year(make_raw_transactions(spark, {"transaction_date": None}))
    loader.load_by_year(make_raw_transactions(spark, {"transaction_date": None}, {}))
    assert collect_rows(loader.monthly_summary()) == [(7, "2024-01", 1, 100, 0, "2024")]


def test_pipeline_stops_and_resumes_at_failed_stage(spark, tmp_path, monkeypatch):
    next_year_row = {"transaction_date": "2025-01-01", "amount_inr": "300"}
    export_path = write_export(tmp_path / "export.csv", *MIXED_ROWS, next_year_row)
    warehouse = Database.scratch(spark)
    output_dir = tmp_path / "out"

    with monkeypatch.context() as patch:
        patch.setattr(chain, "load_transactions", Mock(side_effect=ConnectionError))
        with pytest.raises(ConnectionError):
            chain.export_to_reports(warehouse, export_path, str(output_dir))
    assert not (output_dir / "reports").exists()

    monkeypatch.setattr(
        chain, "clean_export", Mock(side_effect=AssertionError("cleaned again"))
    )
    overview_df = chain.export_to_reports(warehouse, export_path, str(output_dir))

    assert collect_rows(
        overview_df.filter("report IN ('top_funds', 'kyc_by_age')")
    ) == [
        ("kyc_by_age", "26-35", None, 1, Decimal(100)),
        ("kyc_by_age", "26-35", "Verified", 2, Decimal(400)),
        ("top_funds", "7", None, 2, Decimal(400)),
        ("top_funds", "9", None, 1, Decimal(100)),
    ]
    yearly_rows = read_csv_parts(output_dir / "reports/sip_years.csv")
    assert {row["yr"]: row["yoy_growth_pct"] for row in yearly_rows} == {
        "2024": "",
        "2025": "50.00",
    }

    write_export(tmp_path / "export.csv", next_year_row)
    with pytest.raises(AssertionError, match="cleaned again"):
        chain.export_to_reports(warehouse, export_path, str(output_dir))


def test_loads_batch_with_same_name_and_size_but_different_rows(spark):
    loader = IncrementalLoader(AppendOnlyDatabase.scratch(spark))
    batches = [
        make_raw_transactions(spark, *[{"amount_inr": a} for a in pair])
        for pair in ("12", "34", "43")
    ]
    assert [loader.load("2024", batch) for batch in batches] == [True, True, False]
    assert collect_rows(loader.monthly_summary(), "txn_count", "total_amount") == [
        (4, 10)
    ]


def test_filter_new_rows_pushes_down_batch_dates_to_history_scan(spark, tmp_path):
    make_df(spark, "fingerprint binary, transaction_date date", []).write.parquet(
        f"{tmp_path}/seen"
    )
    raw_df = make_raw_transactions(spark, {}, {"transaction_date": "2020-05-05"})
    batch_dates = raw_df.agg(cleaning.distinct_transaction_dates()).first()[0]
    new_rows_df = cleaning.filter_new_rows(
        raw_df, batch_dates, spark.read.parquet(f"{tmp_path}/seen"), day(99)
    )
    assert "In(transaction_date, [2020-05-05,2024-01-15])" in get_physical_plan(
        new_rows_df
    )

"""Tests that task counts scale with input size and that expanded intermediate rows are not shuffled."""

from collections.abc import Iterator
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.jobs.clean_export import CLEAN_FILE, clean_export
from fundloom.jobs.export_to_reports import export_to_reports
from fundloom.operators import cleaning, flows, prices, risk, sizing
from fundloom.sources import csv_files, csv_records
from fundloom.sources.csv_files import read_csv
from fundloom.sources.database import Database
from tests.helpers import (
    get_physical_plan,
    make_raw_transactions,
    read_csv_parts,
    collect_rows,
    write_export,
)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1_000)


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Execute ``df`` and return the row count and partition count of each shuffle."""

    def walk_plan(node) -> Iterator[tuple[int, int]]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.numPartitions()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def count_shuffled_rows(df: DataFrame) -> int:
    return sum(n_rows for n_rows, _ in collect_shuffle_metrics(df))


def test_only_hot_keys_are_preaggregated(spark, small_tasks):
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    input_df = spark.range(9_000).selectExpr(
        "if(id < 6000, id div 2, NULL) AS key", "1 AS n"
    )
    balanced_df, n_tasks = sizing.prepare_repartition(input_df, ["key"], sum_by_key)
    assert n_tasks == 9
    assert collect_rows(balanced_df) == [
        (None, 3_000),
        *[(n // 2, 1) for n in range(6_000)],
    ]


def test_deduplication_task_count_scales_with_row_count(spark, small_tasks):
    raw_df = make_raw_transactions(
        spark, *[{"amount_inr": str(min(n // 2, 1_000))} for n in range(4_000)]
    )
    deduplicated_df = cleaning.deduplicate_with_counts(raw_df)
    assert deduplicated_df.rdd.getNumPartitions() == 12
    assert count_shuffled_rows(deduplicated_df) < 2_100
    assert collect_rows(deduplicated_df, "copies") == [(2,)] * 1_000 + [(2_000,)]


def test_clean_export_sort_task_count_scales_with_row_count(
    spark, tmp_path, small_tasks
):
    rows = [{"amfi_code": str(n * 7 % 3_000)} for n in range(3_000)]
    clean_export(spark, write_export(tmp_path / "export.csv", *rows), str(tmp_path))
    output_dir = tmp_path / f"{CLEAN_FILE}.csv"
    assert len(list(output_dir.glob("part-*"))) == 9
    assert [int(row["amfi_code"]) for row in read_csv_parts(output_dir)] == list(
        range(3_000)
    )


def test_csv_quote_tracking_does_not_shuffle_text(spark, tmp_path, monkeypatch):
    materialize_spy = Mock(wraps=csv_records.materialize_columns)
    monkeypatch.setattr(csv_records, "materialize_columns", materialize_spy)
    records = [(str(n), "x" + "\ny" * n) for n in range(9)]
    text = "\n" * 4 + "a,b\n" + "".join(f'{a},"{b}"\n' for a, b in records)
    for i in range(9):
        (tmp_path / f"{i}.csv").write_text(text)
    df = read_csv(spark, str(tmp_path), {"a": "string", "b": "string"})
    assert collect_rows(df) == sorted(records * 9)
    assert "Exchange" not in get_physical_plan(
        materialize_spy.call_args_list[0].args[0]
    )


@pytest.mark.parametrize("n_funds", [20, 40])
def test_rolling_risk_task_count_scales_with_fund_count(spark, small_tasks, n_funds):
    nav_df = spark.range(300 * n_funds).selectExpr(
        "id div 300 AS amfi_code",
        "DATE'2020-01-01' + int(id % 300) AS date",
        "9D + id % 7 AS nav",
    )
    rolling_df = risk.rolling_risk(prices.compute_daily_returns(nav_df))
    assert (
        collect_shuffle_metrics(rolling_df)
        == [(300 * n_funds, 300 * n_funds // 1_000)] * 2
    )
    assert rolling_df.count() == (300 - 252) * n_funds


def test_dashboard_totals_task_count_scales_with_row_count(spark, small_tasks):
    valid_df = spark.range(9_000).selectExpr(
        "string(least(id, 6000)) AS investor_id",
        "id % 2 AS amfi_code",
        "DATE'2024-01-01' AS transaction_date",
        "'SIP' AS transaction_type",
        "CAST(2 AS decimal(15,2)) AS amount_inr",
        "'North' AS state",
    )
    master_df = spark.range(1).selectExpr("id AS amfi_code", "'Debt' AS category")
    totals_df = flows.compute_dashboard_totals(valid_df, master_df)
    assert max(collect_shuffle_metrics(totals_df)) == (6_002, 9)
    by_category_df = totals_df.filter("grouped_by IN ('all', 'category')")
    assert collect_rows(by_category_df.drop("year", "state", "transaction_type")) == [
        ("all", None, 9_000, 18_000, 6_001),
        ("category", None, 4_500, 9_000, 3_001),
        ("category", "Debt", 4_500, 9_000, 3_001),
    ]


def test_pipeline_reads_and_sorts_clean_file_once(
    spark, tmp_path, monkeypatch, small_tasks
):
    read_spy = Mock(wraps=csv_files.read_records)
    monkeypatch.setattr(csv_files, "read_records", read_spy)
    export_path = write_export(
        tmp_path / "export.csv", *[{"amfi_code": str(n)} for n in range(3_000)]
    )
    warehouse = Database.scratch(spark)
    overview_df = export_to_reports(warehouse, export_path, str(tmp_path / "out"))
    assert collect_rows(overview_df.filter("report = 'states'")) == [
        ("states", "North", None, 3000, 300000)
    ]
    assert sum(CLEAN_FILE in call.args[1] for call in read_spy.call_args_list) == 1
    assert (
        warehouse.read("fact_transactions")
        .select(F.input_file_name())
        .distinct()
        .count()
        == 9
    )

"""Tests for query plan properties that determine scalability on large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.cli import PLANS
from fundloom.operators import holdings
from fundloom.operators import transaction_reports as reports
from fundloom.operators.cube import cube_with_distinct
from tests.helpers import collect_rows

N_ROWS = 60_000

# Simulate large inputs: disable automatic broadcast joins and target partitions of a few kilobytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    counts = [count for (count,) in collect_rows(partition_sizes_df, "count")]
    return max(counts) / sum(counts)


@pytest.fixture
def hot_transactions(spark, configure) -> DataFrame:
    """Return skewed transactions where a third of the rows share one fund, date, state and amount."""
    configure(LARGE_SCALE_SETTINGS)
    skewed_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(N_ROWS, numPartitions=12).select(
        F.md5(F.col("id").cast("string")).alias("investor_id"),
        (skewed_id % 101).alias("amfi_code"),
        F.date_add(F.lit(date(2024, 1, 1)), (skewed_id % 367).cast("int")).alias(
            "transaction_date"
        ),
        F.lit("SIP").alias("transaction_type"),
        (skewed_id % 1009 + 1).cast("decimal(15,2)").alias("amount_inr"),
        (skewed_id % 7).cast("string").alias("state"),
    )


def test_rank_within_state_matches_window_rank_on_skewed_data(hot_transactions):
    df = hot_transactions.withColumn("state", F.nullif("state", F.lit("0")))
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.desc("amount_inr")))
    expected_df = df.select("investor_id", "state", "amount_inr", rank)
    assert collect_rows(reports.rank_within_state(df)) == collect_rows(expected_df)


def test_portfolio_overlap_distributes_large_fund_house_across_tasks(spark, configure):
    configure(LARGE_SCALE_SETTINGS)
    weights_df = spark.range(300).selectExpr(
        "id AS amfi_code", "'A' AS stock_symbol", "1D AS weight", "'H' AS fund_house"
    )
    assert (
        largest_task_share(
            holdings.compute_portfolio_overlap(weights_df, funds_per_block=20)
        )
        < 0.2
    )


def test_bitmap_cube_matches_builtin_cube(hot_transactions):
    df = hot_transactions.select(
        F.substring("investor_id", 1, 3).alias("member"),
        F.nullif("state", F.lit("3")).alias("state"),
        (F.col("amfi_code") % 5).alias("kind"),
        F.lit(1).alias("n"),
    )
    bitmap_df = cube_with_distinct(df, ["state", "kind"], ["n"], "member", home="state")
    builtin_df = df.cube("state", "kind").agg(F.count("*"), F.count_distinct("member"))
    assert collect_rows(bitmap_df.drop("grouped_by")) == collect_rows(builtin_df)


@pytest.mark.parametrize(
    "name",
    ["rolling_risk", "drawdown_series", "drawdown_episodes", "extreme_returns"],
)
def test_time_series_plans_shuffle_exactly_twice(spark, tables, name):
    plan = physical_plan(PLANS[name](spark, tables))
    assert re.findall(r"Exchange (\w+)", plan) == [
        "hashpartitioning",
        "hashpartitioning",
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(PLANS["sip_yoy_growth"](spark, tables))
    assert "EqualTo(transaction_type,SIP)" in plan
    assert (
        "struct<transaction_date:date,transaction_type:string,amount_inr:decimal(15,2)>"
        in plan
    )

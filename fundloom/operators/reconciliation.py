"""Reconciliation metrics for checking that a warehouse load is complete and consistent."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.numeric import money_sum_or_zero
from fundloom.operators.frames import (
    from_records,
    union_with_label,
    apply_per_table,
    union_all,
)
from fundloom.star_schema import DIMENSION_BY_KEY, STAR_TABLES, Table


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` for each table, plus ``total_amount`` for transaction tables."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        agg_exprs = [F.count("*").alias("n_rows")]
        if "amount_inr" in df.columns:
            agg_exprs.append(money_sum_or_zero("amount_inr").alias("total_amount"))
        return df.agg(*agg_exprs)

    return apply_per_table(tables, aggregate_totals)


def summarise_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each star table's date range and counts of rows, funds, flagged rows and orphans.

    Metrics that do not apply to a table are null. The date dimension is bounded by the calendar,
    so it is broadcast; the fund dimension is joined only after aggregating by fund.
    """
    key_dfs = {
        name: _select_keys_and_flag(tables[name], table)
        for name, table in STAR_TABLES.items()
    }
    dates = tables["dim_date"].select("date_key", F.lit(True).alias("has_date"))
    funds = tables["dim_fund"].select("amfi_code", F.lit(True).alias("has_fund"))
    is_unmatched_fund = F.isnotnull("amfi_code") & F.isnull("has_fund")
    fund_stats = (
        union_with_label("table_name", key_dfs)
        .join(F.broadcast(dates), "date_key", "left")
        .groupBy("table_name", "amfi_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date_key").alias("first_date"),
            F.max("date_key").alias("last_date"),
            F.sum("flag").alias("n_flagged"),
            (F.count("date_key") - F.count("has_date")).alias("n_orphans"),
        )
        .join(funds, "amfi_code", "left")
        .withColumn("n_funds", F.when(F.isnotnull("amfi_code"), 1))
        .withColumn(
            "n_orphans",
            F.when(is_unmatched_fund, F.col("n_rows")).otherwise(F.col("n_orphans")),
        )
    )
    return (
        union_all([fund_stats, _build_empty_star_summary(fund_stats.sparkSession)])
        .groupBy("table_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_funds").alias("n_funds"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_flagged").alias("n_flagged"),
            F.sum("n_orphans").alias("n_orphans"),
        )
    )


def _select_keys_and_flag(df: DataFrame, table: Table) -> DataFrame:
    flag_cols = [F.col(table.flag).alias("flag")] if table.flag else []
    return df.select(
        *[key for key in DIMENSION_BY_KEY if key in table.columns], *flag_cols
    )


def _build_empty_star_summary(spark: SparkSession) -> DataFrame:
    count_schema = dict.fromkeys(
        ["n_rows", "n_funds", "n_flagged", "n_orphans"], "bigint"
    )
    default_records = [
        {
            "table_name": name,
            "n_rows": 0,
            "n_funds": 0 if "amfi_code" in table.columns else None,
            "n_flagged": 0 if table.flag else None,
            "n_orphans": 0,
        }
        for name, table in STAR_TABLES.items()
    ]
    return from_records(
        spark, {"table_name": "string", **count_schema}, default_records
    )

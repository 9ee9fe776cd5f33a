"""Reports on the NAV, performance and AUM fact tables, and on the vendor sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import month_start, year_month
from fundloom.functions.numeric import percent_of
from fundloom.operators.flows import with_fund_attribute
from fundloom.operators.ordering import with_competition_rank, sort_with_salt
from fundloom.session import materialize

NAV_PLACES = 4


def top_funds_by_aum(aum_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top funds by AUM in the table's latest month, breaking ties by lowest AMFI code.

    Sorting by month first needs only one pass; the latest month is then derived from the top rows.
    """
    sort_order = [F.desc("year_month"), F.desc("aum_inr"), F.asc("amfi_code")]
    top_df = (
        aum_df.select("amfi_code", "year_month", "aum_inr")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    is_latest = F.expr("year_month = max(year_month) OVER ()")
    latest_df = (
        top_df.withColumn("is_latest", is_latest).filter("is_latest").drop("is_latest")
    )
    return latest_df.orderBy(*sort_order)


def monthly_avg_nav(daily_navs: DataFrame) -> DataFrame:
    """Compute the average NAV per fund and month, including forward-filled days."""
    return (
        daily_navs.groupBy("amfi_code", month_start("date_key").alias("month"))
        .agg(F.round(F.avg("nav"), NAV_PLACES).alias("avg_nav"))
        .orderBy("amfi_code", "month")
        .select("amfi_code", year_month("month").alias("year_month"), "avg_nav")
    )


def low_expense_funds(performance: DataFrame, threshold_pct: float = 1.0) -> DataFrame:
    """Return expense ratios below ``threshold_pct``, lowest first, one row per fund and date."""
    low_expense_df = performance.filter(F.col("expense_ratio") < threshold_pct).select(
        "amfi_code", "expense_ratio"
    )
    return sort_with_salt(low_expense_df, "expense_ratio", "amfi_code")


def top_funds_by_1y_return(performance: DataFrame, top_n: int = 5) -> DataFrame:
    """List the highest reported one-year returns across all dates; a fund may appear repeatedly."""
    returns = performance.filter(F.col("return_1y").isNotNull()).select(
        "amfi_code", "return_1y"
    )
    return returns.orderBy(F.desc("return_1y"), "amfi_code").limit(top_n)


def compute_fund_house_aum(vendor_sheets: DataFrame, master: DataFrame) -> DataFrame:
    """Compute each fund house's scheme count, AUM, market share and rank per ``as_of_date``."""
    fund_aum = (
        vendor_sheets.filter(F.col("amfi_code").isNotNull() & (F.col("aum_crore") >= 0))
        .groupBy("amfi_code", "as_of_date")
        .agg(F.max("aum_crore").alias("aum_crore"))
    )
    fund_house_aum = materialize(
        with_fund_attribute(fund_aum, master, "fund_house")
        .groupBy("as_of_date", "fund_house")
        .agg(F.count("*").alias("num_schemes"), F.sum("aum_crore").alias("aum_crore"))
    )
    market_aum = fund_house_aum.groupBy("as_of_date").agg(
        F.sum("aum_crore").alias("market")
    )
    return (
        with_competition_rank(
            fund_house_aum, F.col("aum_crore"), "house_rank", ["as_of_date"]
        )
        .join(F.broadcast(market_aum), "as_of_date")
        .select(
            *fund_house_aum.columns,
            percent_of(F.col("aum_crore"), F.col("market")).alias("share_pct"),
            F.col("house_rank").cast("int"),
        )
    )

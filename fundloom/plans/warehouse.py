"""Star schema loads (per table, full and incremental) and fund reports over the fact data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.conventions import CUTOFF_DATE
from fundloom.jobs.incremental_load import IncrementalLoader
from fundloom.jobs.star_load import FULL_LOAD_INPUTS, load_all_tables
from fundloom.operators import fund_reports, star
from fundloom.operators.cleaning import clean_transactions
from fundloom.operators.flows import compute_latest_aum, filter_valid_transactions
from fundloom.operators.prices import daily_prices, forward_fill
from fundloom.session import materialize
from fundloom.sources.database import AppendOnlyDatabase, Database
from fundloom.sources.tables import read_table, read_tables
from fundloom.star_schema import STAR_TABLES


def _write_and_read_back(
    table: str, df: DataFrame, warehouse: Database | None
) -> DataFrame:
    warehouse = warehouse or Database.scratch(df.sparkSession)
    warehouse.create_tables({table: STAR_TABLES[table]})
    warehouse.replace(table, df)
    return warehouse.read(table)


def build_dim_date(
    spark: SparkSession, folder: str, warehouse: Database | None = None
) -> DataFrame:
    """Load ``dim_date`` from transaction dates, flagging weekends and market holidays."""
    txns_df = read_table(spark, folder, "investor_transactions")
    dates_df = star.build_dim_date(
        [txns_df.withColumnRenamed("transaction_date", "date_key")]
    )
    dim_date_df = star.mark_holidays(
        dates_df, read_table(spark, folder, "market_holidays")
    )
    return _write_and_read_back("dim_date", dim_date_df, warehouse)


def build_dim_fund(
    spark: SparkSession, folder: str, warehouse: Database | None = None
) -> DataFrame:
    """Load ``dim_fund`` with the referenced fund codes, then enrich it from the fund master."""
    warehouse = warehouse or Database.scratch(spark)
    source_dfs = read_tables(
        spark, folder, ["investor_transactions", "nav_history"]
    ).values()
    codes_df = _write_and_read_back(
        "dim_fund", star.build_dim_fund(source_dfs), warehouse
    )
    enriched_df = star.enrich_dim_fund(
        codes_df, read_table(spark, folder, "fund_master")
    )
    return _write_and_read_back("dim_fund", materialize(enriched_df), warehouse)


def build_fact_transactions(
    spark: SparkSession,
    folder: str,
    warehouse: Database | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Load cleaned, validated transactions into ``fact_transactions`` with consecutive IDs."""
    clean_df = clean_transactions(
        read_table(spark, folder, "raw_transactions"), cut_off
    )
    fact_df = star.build_fact_transactions(
        materialize(star.validate_fact_transactions(clean_df))
    )
    return _write_and_read_back("fact_transactions", fact_df, warehouse)


def build_fact_nav(
    spark: SparkSession, folder: str, warehouse: Database | None = None
) -> DataFrame:
    """Load ``fact_nav`` with daily NAV per fund, forward-filling weekends, holidays and gaps."""
    fact_df = star.build_fact_nav(read_table(spark, folder, "nav_history"))
    return _write_and_read_back("fact_nav", fact_df, warehouse)


def build_fact_performance(
    spark: SparkSession, folder: str, warehouse: Database | None = None
) -> DataFrame:
    """Load ``fact_performance`` with vendor metrics per fund and date, flagging anomalies."""
    fact_df = star.build_fact_performance(
        read_table(spark, folder, "scheme_performance")
    )
    return _write_and_read_back("fact_performance", fact_df, warehouse)


def build_fact_aum(
    spark: SparkSession,
    folder: str,
    warehouse: Database | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Load ``fact_aum`` with monthly AUM per fund, using cumulative net inflow as a proxy."""
    txns_df = filter_valid_transactions(
        read_table(spark, folder, "investor_transactions"), cut_off
    )
    return _write_and_read_back("fact_aum", star.build_fact_aum(txns_df), warehouse)


def load_full_warehouse(
    spark: SparkSession,
    folder: str,
    warehouse: Database | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Load all six warehouse tables, satisfying all key constraints, and return a summary."""
    inputs = read_tables(spark, folder, FULL_LOAD_INPUTS)
    return load_all_tables(warehouse or Database.scratch(spark), inputs, cut_off)


def incremental_star_load(
    spark: SparkSession,
    folder: str,
    warehouse: AppendOnlyDatabase | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Backfill an append-only warehouse in yearly batches and summarise it per fund and month."""
    loader = IncrementalLoader(warehouse or AppendOnlyDatabase.scratch(spark), cut_off)
    loader.load_by_year(read_table(spark, folder, "raw_transactions"))
    return loader.monthly_summary().withColumn(
        "last_batch", F.col("last_batch").try_cast("int")
    )


def top_funds_by_aum(
    spark: SparkSession, folder: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Return the top five funds by derived AUM in the latest month."""
    txns_df = filter_valid_transactions(
        read_table(spark, folder, "investor_transactions"), cut_off
    )
    return fund_reports.top_funds_by_aum(compute_latest_aum(txns_df))


def monthly_avg_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average NAV per fund and month after forward-filling missing days."""
    prices_df = daily_prices(read_table(spark, folder, "nav_history"))
    return fund_reports.monthly_avg_nav(forward_fill(prices_df))


def low_expense_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported expense ratios below 1 percent."""
    metrics_df = star.parse_performance_figures(
        read_table(spark, folder, "scheme_performance")
    )
    return fund_reports.low_expense_funds(metrics_df)


def top_funds_by_1y_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest reported one-year returns."""
    metrics_df = star.parse_performance_figures(
        read_table(spark, folder, "scheme_performance")
    )
    return fund_reports.top_funds_by_1y_return(metrics_df)

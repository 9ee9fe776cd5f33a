"""Data quality checks and profiling for the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.conventions import CUTOFF_DATE
from fundloom.functions.dates import month_start
from fundloom.jobs.ingest import log_coverage
from fundloom.operators import cleaning, constraints, payloads, profiling
from fundloom.operators.benchmarks import summarise_benchmark_usage
from fundloom.operators.frames import union_with_label, apply_per_table
from fundloom.operators.prices import FUNDS, INDICES, SeriesSpec
from fundloom.session import materialize
from fundloom.sources.tables import read_with_inferred_schema, read_table, read_tables

_HISTORIES = {"nav_history": FUNDS, "benchmark_indices": INDICES}
_PROFILED_TABLES = (
    "investor_transactions",
    "nav_history",
    "fund_master",
    "benchmark_indices",
    "scheme_performance",
    "portfolio_holdings",
)
_TABLES_WITH_CODES = (
    "investor_transactions",
    "nav_history",
    "scheme_performance",
    "portfolio_holdings",
    "nav_payloads",
)


def cleaning_audit(
    spark: SparkSession, folder: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Count the raw transactions loaded, dropped at each cleaning step, flagged and retained."""
    raw = read_table(spark, folder, "raw_transactions")
    return cleaning.cleaning_audit(cleaning.deduplicate_and_standardise(raw, cut_off))


def enum_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each transaction type and KYC status after standardisation."""
    raw = read_table(spark, folder, "raw_transactions")
    return cleaning.count_enum_values(cleaning.deduplicate_and_standardise(raw))


def nav_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise NAV fetch outcomes per scheme, with the timestamp of the latest usable fetch."""
    responses = read_table(spark, folder, "nav_payloads")
    return payloads.summarise_fetch_outcomes(payloads.parse_fetches(responses))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile row counts, column types and missing values for the main input tables."""
    tables = {
        name: read_with_inferred_schema(spark, folder, name)
        for name in _PROFILED_TABLES
    }
    return apply_per_table(tables, profiling.column_profile)


def fund_master_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct fund houses, categories, sub-categories and risk categories."""
    return profiling.distinct_values(
        read_with_inferred_schema(spark, folder, "fund_master")
    )


def fund_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each fund code appears in the fund master, the NAV history or both."""
    master, nav = read_tables(spark, folder, ["fund_master", "nav_history"]).values()
    coverage = materialize(profiling.code_coverage(master, nav))
    log_coverage(coverage)
    return coverage


def series_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts, date range, nulls, duplicates and invalid values per price history."""
    metrics_by_table = {
        name: profiling.series_health(read_table(spark, folder, name), series)
        for name, series in _HISTORIES.items()
    }
    return union_with_label("table_name", metrics_by_table)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows that would violate each warehouse not-null and check constraint."""
    names = [
        "investor_transactions",
        "nav_history",
        "fund_master",
        "scheme_performance",
    ]
    return constraints.count_source_violations(
        *read_tables(spark, folder, names).values()
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in daily prices and monthly AUM, with identical or conflicting values."""
    duplicates_by_table = {
        name: profiling.duplicate_keys(read_table(spark, folder, name), series)
        for name, series in _HISTORIES.items()
    }
    scheme_performance = read_table(spark, folder, "scheme_performance")
    duplicates_by_table["scheme_performance"] = profiling.duplicate_keys(
        scheme_performance.withColumn("date", month_start("as_of_date")),
        SeriesSpec("fund", "amfi_code", "aum_crore"),
        date_format="yyyy-MM",
    )
    return union_with_label("table_name", duplicates_by_table)


def orphan_fund_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find fund codes referenced by an input table but missing from the fund master."""
    tables = read_tables(spark, folder, _TABLES_WITH_CODES)
    codes = {name: profiling.fund_codes(df) for name, df in tables.items()}
    return constraints.find_orphan_keys(
        codes, read_table(spark, folder, "fund_master"), "amfi_code"
    )


def benchmark_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map fund master benchmarks to index series, flagging proxies and missing series."""
    names = ["fund_master", "benchmark_map", "benchmark_indices"]
    return summarise_benchmark_usage(*read_tables(spark, folder, names).values())

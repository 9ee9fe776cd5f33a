"""Plans for fund portfolio holdings and fund house AUM."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import fund_reports, holdings
from fundloom.sources.tables import read_table


def _load_latest_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.get_latest_portfolios(
        read_table(spark, folder, "portfolio_holdings")
    )


def _load_stock_weights(spark: SparkSession, folder: str) -> DataFrame:
    fund_master = read_table(spark, folder, "fund_master")
    return holdings.get_registered_stock_weights(
        _load_latest_portfolios(spark, folder), fund_master
    )


def fund_house_aum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund house's AUM, market share and rank per vendor as-of date."""
    scheme_performance = read_table(spark, folder, "scheme_performance")
    return fund_reports.compute_fund_house_aum(
        scheme_performance, read_table(spark, folder, "fund_master")
    )


def sector_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sector weights of each fund's latest portfolio."""
    return holdings.compute_sector_exposure(_load_latest_portfolios(spark, folder))


def portfolio_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise portfolio overlap between funds of the same fund house."""
    return holdings.compute_portfolio_overlap(_load_stock_weights(spark, folder))


def lookalike_fund_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each fund house's funds into connected components linked by high portfolio overlap."""
    return holdings.group_similar_funds(_load_stock_weights(spark, folder))


def portfolio_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's portfolio turnover between consecutive disclosures."""
    return holdings.compute_portfolio_turnover(
        read_table(spark, folder, "portfolio_holdings")
    )

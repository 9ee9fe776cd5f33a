"""Plans for updating and exporting price histories and computing daily returns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.conventions import MARKET_INDICES
from fundloom.jobs.nav_fetches import PriceHistory, land_payloads
from fundloom.operators import prices
from fundloom.operators.constraints import find_duplicate_keys
from fundloom.operators.frames import union_all
from fundloom.operators.prices import FUNDS, INDICES, SeriesSpec
from fundloom.session import new_scratch_path
from fundloom.sources.tables import read_table

log = logging.getLogger(__name__)


def land_nav_payloads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each scheme's latest usable NAV API response to a separate CSV file."""
    responses = read_table(spark, folder, "nav_payloads")
    return land_payloads(responses, output or new_scratch_path(spark, "landed"))


def upsert_nav_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert fetched prices into the NAV history: first the backlog, then the latest day."""
    history = PriceHistory(spark, output or new_scratch_path(spark, "price_history"))
    history.start_from(read_table(spark, folder, "nav_history"))
    responses = read_table(spark, folder, "nav_payloads")
    fetch_date = F.col("fetched_at").cast("date")
    latest_fetch_date = responses.agg(F.max(fetch_date)).scalar()
    history.merge(responses.filter(fetch_date < latest_fetch_date))
    history.merge(responses.filter(fetch_date == latest_fetch_date))
    return history.read()


def _warn_on_duplicate_keys(history: DataFrame, series: SeriesSpec) -> None:
    keys = [series.key, "date"]
    if n_duplicate_keys := find_duplicate_keys(
        history.dropna(subset=keys), keys
    ).count():
        log.warning(
            "%d %s dates have several rows and take the highest price; duplicate_keys lists them",
            n_duplicate_keys,
            series.kind,
        )


def index_panel(
    spark: SparkSession, folder: str, indices: Sequence[str] = MARKET_INDICES
) -> DataFrame:
    """Pivot index closes into a wide table with one column per index."""
    closes = read_table(spark, folder, "benchmark_indices")
    _warn_on_duplicate_keys(closes, INDICES)
    return prices.pivot_series(closes, INDICES, indices)


def nav_panel_by_house(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date-by-fund NAV matrix for each fund house."""
    nav = read_table(spark, folder, "nav_history")
    _warn_on_duplicate_keys(nav, FUNDS)
    return prices.build_panel_by_house(
        prices.daily_prices(nav), read_table(spark, folder, "fund_master")
    )


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily returns for every fund and index."""
    return union_all(
        prices.compute_daily_returns(read_table(spark, folder, table), series).select(
            *series.labels(), "date", "previous_date", "daily_return"
        )
        for table, series in (("nav_history", FUNDS), ("benchmark_indices", INDICES))
    )


def calendar_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fund returns on the shared calendar, with and without forward-filled prices."""
    return prices.compute_calendar_returns(read_table(spark, folder, "nav_history"))


def _load_fund_returns(spark: SparkSession, folder: str) -> DataFrame:
    return prices.compute_daily_returns(read_table(spark, folder, "nav_history"))


def return_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the pooled distribution of daily fund returns, with exact percentiles."""
    return prices.compute_return_distribution(_load_fund_returns(spark, folder))


def approx_return_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of all daily fund returns in a single pass."""
    return prices.approx_return_percentiles(_load_fund_returns(spark, folder))


def extreme_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily fund returns above 15% in absolute value, which suggest bad price data."""
    return prices.extreme_returns(_load_fund_returns(spark, folder))


def misplaced_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Find isolated prices with a misplaced decimal point and suggest corrected values."""
    return prices.find_misplaced_decimals(
        prices.daily_prices(read_table(spark, folder, "nav_history"))
    )


def nav_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of consecutive trading days on which a fund has no valid price."""
    daily_nav = prices.daily_prices(read_table(spark, folder, "nav_history"))
    return prices.find_price_gaps(
        daily_nav, read_table(spark, folder, "market_holidays")
    )

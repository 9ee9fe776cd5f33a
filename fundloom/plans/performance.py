"""Plans for fund return and risk metrics and the composite scorecard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundloom.conventions import HEADLINE_INDICES
from fundloom.jobs.performance_analysis import write_alpha_beta, write_tracking_error
from fundloom.operators import benchmarks, growth, risk, scorecard
from fundloom.operators.prices import daily_prices, compute_daily_returns
from fundloom.session import new_scratch_path
from fundloom.sources.tables import read_table


def _load_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    return daily_prices(read_table(spark, folder, "nav_history"))


def _load_market_data(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the NAV history, the fund master with mapped benchmarks, and the index history."""
    funds = benchmarks.map_benchmarks(
        read_table(spark, folder, "fund_master"),
        read_table(spark, folder, "benchmark_map"),
    )
    nav = read_table(spark, folder, "nav_history")
    return nav, funds, read_table(spark, folder, "benchmark_indices")


def _load_scored_funds(spark: SparkSession, folder: str) -> DataFrame:
    return scorecard.score_funds(
        scorecard.compute_fund_metrics(*_load_market_data(spark, folder))
    )


def cagr_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's compound annual growth rate (CAGR) over one, three and five years."""
    nav = read_table(spark, folder, "nav_history")
    return growth.cagr_table(nav, read_table(spark, folder, "fund_master"))


def monthly_trailing_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's trailing one-, three- and five-year CAGR at every month end."""
    return growth.compute_monthly_trailing_returns(
        read_table(spark, folder, "nav_history")
    )


def sharpe_sortino_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Sharpe and Sortino ratios and rank funds by Sharpe ratio."""
    return risk.rank_by_risk_ratios(
        _load_daily_prices(spark, folder), read_table(spark, folder, "fund_master")
    )


def value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's one-day 95% historical value at risk and expected shortfall."""
    return risk.value_at_risk(
        compute_daily_returns(read_table(spark, folder, "nav_history"))
    )


def rolling_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's volatility and Sharpe ratio over a rolling one-year window."""
    return risk.rolling_risk(
        compute_daily_returns(read_table(spark, folder, "nav_history"))
    )


def drawdown_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's daily drawdown from its running peak."""
    return risk.with_drawdown(_load_daily_prices(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and rank each fund's maximum drawdown, with peak and trough dates."""
    return risk.max_drawdown(
        _load_daily_prices(spark, folder), read_table(spark, folder, "fund_master")
    )


def drawdown_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """List each fund's drawdown episodes with their depth and recovery date."""
    return risk.drawdown_episodes(_load_daily_prices(spark, folder))


def alpha_beta(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Regress each fund's returns on its benchmark's returns and write a CSV report."""
    nav, funds, indices = _load_market_data(spark, folder)
    report = benchmarks.alpha_beta(daily_prices(nav), funds, indices)
    return write_alpha_beta(report, output or new_scratch_path(spark, "reports"))


def fund_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Score all funds from 0 to 100 and rank them."""
    return scorecard.fund_scorecard(_load_scored_funds(spark, folder))


def fund_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """List the top and bottom funds by CAGR, Sharpe ratio, alpha, drawdown and overall score."""
    return scorecard.build_fund_leaderboards(_load_scored_funds(spark, folder))


def category_peer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank each fund within its sub-category."""
    return scorecard.compute_peer_scores(
        scorecard.compute_fund_metrics(*_load_market_data(spark, folder))
    )


def rebased_growth(
    spark: SparkSession, folder: str, indices: Sequence[str] = HEADLINE_INDICES
) -> DataFrame:
    """Compute three-year growth, rebased to 100, for the top five funds and the given indices."""
    nav, _, closes = _load_market_data(spark, folder)
    top_funds = scorecard.top_funds(_load_scored_funds(spark, folder))
    return growth.compute_rebased_growth(nav, closes, top_funds, indices)


def tracking_error_top5(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute three-year tracking error for the top five funds and write a CSV report."""
    nav, _, indices = _load_market_data(spark, folder)
    top_funds = scorecard.top_funds(_load_scored_funds(spark, folder))
    return write_tracking_error(
        nav, top_funds, indices, output or new_scratch_path(spark, "reports")
    )


def tracking_error_all_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's three-year tracking error and excess return against its benchmark."""
    nav, funds, indices = _load_market_data(spark, folder)
    metrics = benchmarks.compute_tracking_error(
        compute_daily_returns(nav), funds, indices, growth.collect_trading_days(nav)
    )
    return metrics.select("amfi_code", "n_obs", "excess_return_3y", "tracking_error_3y")


def capture_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's upside and downside capture ratios against its benchmark."""
    nav, funds, indices = _load_market_data(spark, folder)
    return benchmarks.compute_capture_ratios(compute_daily_returns(nav), funds, indices)


def best_fit_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Find each fund's most correlated index and compare it with the assigned benchmark."""
    nav, funds, indices = _load_market_data(spark, folder)
    return benchmarks.find_best_fit_benchmark(
        compute_daily_returns(nav), funds, indices
    )

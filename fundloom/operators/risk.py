"""Per-fund risk metrics: risk-adjusted return, tail losses, volatility and drawdowns.

Every operator expects one row per fund and date, and reuses a single partitioning by fund.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.conventions import MIN_OBSERVATIONS, RISK_FREE_RATE, TRADING_DAYS
from fundloom.functions.statistics import sharpe_ratio, sortino_ratio
from fundloom.operators.ordering import rank_by_metric
from fundloom.operators.prices import FUNDS, with_returns

# A rolling standard deviation of daily returns below this threshold is treated as zero.
MIN_ROLLING_DEVIATION = 1e-9


def rank_by_risk_ratios(
    prices: DataFrame, fund_master: DataFrame, risk_free_rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute full-history Sharpe and Sortino ratios for funds in the master; rank by Sharpe."""
    daily_return = F.col("daily_return")
    ratios = (
        with_returns(prices)
        .groupBy("amfi_code")
        .agg(
            sharpe_ratio(daily_return, risk_free_rate).alias("sharpe_ratio"),
            sortino_ratio(daily_return, risk_free_rate).alias("sortino_ratio"),
        )
        .join(fund_master.select("amfi_code", "scheme_name", "category"), "amfi_code")
    )
    return rank_by_metric(ratios, "sharpe_ratio", "sharpe_rank")


def value_at_risk(
    returns: DataFrame, tail_percent: int = 5, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute each fund's one-day historical value at risk (VaR) and expected shortfall.

    The tail is the fund's worst ``tail_percent`` of returns, rounded up to a whole row. VaR is the
    smallest loss in the tail and expected shortfall is the mean. Losses are reported as positive.
    """
    fund_window = Window.partitionBy("amfi_code")
    is_in_tail = (F.col("place") - 1) * 100 < F.col("n_returns") * tail_percent
    return (
        returns.withColumn("n_returns", F.count("*").over(fund_window))
        .withColumn("place", F.row_number().over(fund_window.orderBy("daily_return")))
        .filter(is_in_tail & (F.col("n_returns") >= min_observations))
        .groupBy("amfi_code", "n_returns")
        .agg(
            (0 - F.max("daily_return")).alias("value_at_risk"),
            (0 - F.avg("daily_return")).alias("expected_shortfall"),
        )
    )


def rolling_risk(
    returns: DataFrame,
    length: int = TRADING_DAYS,
    risk_free_rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Compute each fund's rolling annualised volatility and Sharpe over ``length`` returns."""
    stddev = F.col("deviation")
    volatility = F.when(stddev < MIN_ROLLING_DEVIATION, 0.0).otherwise(
        stddev * math.sqrt(TRADING_DAYS)
    )
    excess_return = F.col("mean") * TRADING_DAYS - risk_free_rate
    return _compute_rolling_moments(returns, length).select(
        "amfi_code",
        "date",
        volatility.alias("volatility"),
        F.try_divide(excess_return, volatility).alias("sharpe_ratio"),
    )


def _compute_rolling_moments(returns: DataFrame, length: int) -> DataFrame:
    """Compute the mean and sample standard deviation of each full window of ``length`` returns.

    Spark re-aggregates a sliding frame for every row. With the rows split into blocks of
    ``length``, a window is the tail of one block plus the head of the next, and both are cheap
    running aggregates. They are merged with the Chan-Golub-LeVeque pairwise formula. Values are
    never subtracted out, so an outlier leaves no rounding error after it exits the window.
    """

    def compute_running_moments(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.struct(
            F.avg("daily_return").over(running_window).alias("mean"),
            F.var_pop("daily_return").over(running_window).alias("variance"),
        )

    block_window = Window.partitionBy("amfi_code", "block")
    partial_moments = (
        returns.withColumn("place", F.row_number().over(FUNDS.in_date_order()) - 1)
        .withColumn("block", F.floor(F.col("place") / length))
        .withColumn(
            "rest_of_block",
            compute_running_moments(block_window.orderBy(F.desc("place"))),
        )
        .withColumn("head", compute_running_moments(block_window.orderBy("place")))
        .withColumn(
            "tail",
            F.lag("rest_of_block", length - 1).over(
                Window.partitionBy("amfi_code").orderBy("block", "place")
            ),
        )
        .filter(F.col("place") >= length - 1)
    )
    head, tail = F.col("head"), F.col("tail")
    head_weight = (F.col("place") % length + 1) / length
    tail_weight = 1 - head_weight
    variance = (
        head_weight * head["variance"]
        + tail_weight * tail["variance"]
        + head_weight * tail_weight * F.pow(head["mean"] - tail["mean"], 2)
    )
    return partial_moments.select(
        "amfi_code",
        "date",
        (head_weight * head["mean"] + tail_weight * tail["mean"]).alias("mean"),
        F.sqrt(variance * length / (length - 1)).alias("deviation"),
    )


def with_drawdown(prices: DataFrame) -> DataFrame:
    """Add each fund's ``running_max`` price and the ``drawdown`` from it (0 at a peak)."""
    with_running_max = prices.withColumn(
        "running_max", F.max("nav").over(FUNDS.up_to_date())
    )
    return with_running_max.withColumn(
        "drawdown", F.col("nav") / F.col("running_max") - 1
    )


def earliest_peak() -> Column:
    """Aggregate to a struct whose ``date`` is the earliest date with the highest price."""
    return F.min(F.struct((-F.col("nav")).alias("negated_nav"), "date"))


def max_drawdown(prices: DataFrame, fund_master: DataFrame) -> DataFrame:
    """Return the maximum drawdown and its dates for funds in the master, ranked smallest first.

    Ties are broken by the earliest trough, then the earliest peak before it.
    """
    drawdowns = with_drawdown(prices).withColumn(
        "peak", earliest_peak().over(FUNDS.up_to_date())
    )
    max_drawdowns = drawdowns.groupBy("amfi_code").agg(
        F.min(
            F.struct(
                F.col("drawdown").alias("max_drawdown"),
                F.col("date").alias("trough_date"),
                F.col("peak.date").alias("peak_date"),
            )
        ).alias("fall")
    )
    enriched = max_drawdowns.join(fund_master, "amfi_code").select(
        "amfi_code",
        "scheme_name",
        "fall.max_drawdown",
        "fall.peak_date",
        "fall.trough_date",
        F.datediff("fall.trough_date", "fall.peak_date").alias("drawdown_days"),
    )
    return rank_by_metric(enriched, "max_drawdown", "maxdd_rank")


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Return each contiguous period below a prior peak; ``recovery_date`` is null if ongoing."""
    is_at_peak = F.col("nav") == F.col("running_max")
    drawdowns = with_drawdown(prices).withColumns(
        {
            "peak_date": F.max(F.when(is_at_peak, F.col("date"))).over(
                FUNDS.up_to_date()
            ),
            "next_date": F.lead("date").over(FUNDS.in_date_order()),
        }
    )
    episodes = (
        drawdowns.filter(~is_at_peak)
        .groupBy("amfi_code", "peak_date")
        .agg(
            F.min(F.struct("nav", "date"))["date"].alias("trough_date"),
            F.min("drawdown").alias("depth"),
            F.max_by("next_date", "date").alias("recovery_date"),
            F.max("date").alias("last_date_under"),
        )
    )
    duration_days = F.datediff(
        F.coalesce("recovery_date", "last_date_under"), "peak_date"
    )
    return episodes.withColumn("days_under", duration_days).drop("last_date_under")


def compute_current_drawdown(usable_prices: DataFrame) -> DataFrame:
    """Return each fund's latest price, all-time peak and current drawdown.

    Uses a single aggregation unaffected by row order or duplicates, so it also works on streams.
    """
    latest_and_peak = usable_prices.groupBy("amfi_code").agg(
        F.max(F.struct("date", "nav")).alias("last"), earliest_peak().alias("peak")
    )
    peak_nav = -F.col("peak.negated_nav")
    return latest_and_peak.select(
        "amfi_code",
        F.col("last.date").alias("last_date"),
        F.col("last.nav").alias("last_nav"),
        F.col("peak.date").alias("peak_date"),
        peak_nav.alias("peak_nav"),
        (F.col("last.nav") / peak_nav - 1).alias("drawdown"),
    )

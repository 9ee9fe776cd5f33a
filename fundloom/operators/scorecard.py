"""The 0-100 fund scorecard: a weighted sum of percentile scores for five metrics.

``funds`` is the fund master with its benchmarks mapped, as returned by ``map_benchmarks``.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.numeric import round_for_comparison
from fundloom.functions.statistics import sharpe_ratio
from fundloom.operators.benchmarks import (
    align_with_benchmark,
    regression_aggregates,
    compute_tracking_error,
)
from fundloom.operators.frames import union_with_label, join_lookup
from fundloom.operators.growth import compute_cagr, collect_trading_days
from fundloom.operators.ordering import (
    build_leaderboard,
    with_percentile_scores,
    rank_by_metric,
)
from fundloom.operators.prices import daily_prices, compute_daily_returns, with_returns
from fundloom.operators.risk import with_drawdown
from fundloom.session import materialize


class ScoreComponent(NamedTuple):
    """A weighted metric in the composite score."""

    metric: str
    score: str
    weight: float
    lower_is_better: bool = False


class LeaderboardSpec(NamedTuple):
    """Configuration for a top-N or bottom-N ranking of funds by a metric."""

    metric: str
    size: int
    lowest: bool = False


# Drawdowns are negative, so a higher value means a smaller loss.
SCORE_COMPONENTS = (
    ScoreComponent("cagr_3y", "score_3y_return", 0.30),
    ScoreComponent("sharpe_ratio", "score_sharpe", 0.25),
    ScoreComponent("alpha_annualized", "score_alpha", 0.20),
    ScoreComponent("expense_ratio_pct", "score_expenseinv", 0.15, lower_is_better=True),
    ScoreComponent("max_drawdown", "score_maxddinv", 0.10),
)

LEADERBOARDS = {
    "cagr_top": LeaderboardSpec("cagr_3y", 10),
    "sharpe_top": LeaderboardSpec("sharpe_ratio", 10),
    "sharpe_bottom": LeaderboardSpec("sharpe_ratio", 5, lowest=True),
    "alpha_top": LeaderboardSpec("alpha_annualized", 10),
    "drawdown_mildest": LeaderboardSpec("max_drawdown", 5),
    "drawdown_worst": LeaderboardSpec("max_drawdown", 5, lowest=True),
    "scorecard_top": LeaderboardSpec("fund_scorecard", 10),
}


def compute_fund_metrics(
    nav_history: DataFrame,
    funds: DataFrame,
    index_history: DataFrame,
    calendar: Sequence[date] = (),
) -> DataFrame:
    """Add three-year CAGR, Sharpe ratio, regression metrics and maximum drawdown to ``funds``.

    The last three share one window and one aggregation over the prices. The result is
    materialized because scoring reads it several times.
    """
    daily_metrics = with_drawdown(with_returns(daily_prices(nav_history)))
    full_history_metrics = (
        align_with_benchmark(daily_metrics, funds, index_history)
        .groupBy("amfi_code")
        .agg(
            sharpe_ratio(F.col("daily_return")).alias("sharpe_ratio"),
            F.min("drawdown").alias("max_drawdown"),
            *regression_aggregates(),
        )
    )
    with_cagr = funds.join(
        compute_cagr(nav_history, [3], calendar), "amfi_code", "left"
    )
    return materialize(with_cagr.join(full_history_metrics, "amfi_code", "left"))


def score_funds(
    metrics: DataFrame,
    partition_cols: Sequence[str] = (),
    components: Sequence[ScoreComponent] = SCORE_COMPONENTS,
) -> DataFrame:
    """Add each component's percentile score and their weighted sum, ``fund_scorecard``.

    Percentiles are computed within ``partition_cols``. The sum is null if any metric is missing.
    """
    metric_exprs = {
        component.score: (
            -F.col(component.metric)
            if component.lower_is_better
            else F.col(component.metric)
        )
        for component in components
    }
    weighted_score = sum(
        component.weight * F.col(component.score) for component in components
    )
    scored = with_percentile_scores(metrics, "amfi_code", metric_exprs, partition_cols)
    return scored.withColumn("fund_scorecard", weighted_score)


def fund_scorecard(
    scored: DataFrame, components: Sequence[ScoreComponent] = SCORE_COMPONENTS
) -> DataFrame:
    """Select each fund's metrics and scores from ``score_funds`` and add ``overall_rank``."""
    report = scored.select(
        "amfi_code",
        "scheme_name",
        "category",
        *[component.metric for component in components],
        *[component.score for component in components],
        "fund_scorecard",
    )
    return rank_by_metric(report, "fund_scorecard", "overall_rank")


def compute_peer_scores(
    metrics: DataFrame, peer_group: str = "sub_category"
) -> DataFrame:
    """Score and rank each fund within its peer group, and add the group's count of scored funds."""
    scored = score_funds(metrics, [peer_group]).select(
        "amfi_code", peer_group, F.col("fund_scorecard").alias("peer_score")
    )
    ranked = rank_by_metric(scored, "peer_score", "peer_rank", [peer_group])
    peer_counts = ranked.groupBy(peer_group).agg(
        F.count("peer_score").alias("n_scored")
    )
    return join_lookup(ranked, peer_counts, [peer_group])


def build_fund_leaderboards(scored: DataFrame) -> DataFrame:
    """Union all ``LEADERBOARDS`` into one table, with a row per leaderboard and position."""
    materialized = materialize(scored)
    leaderboards = {
        name: build_leaderboard(
            materialized, spec.metric, spec.size, "amfi_code", spec.lowest
        ).select(
            "position", "amfi_code", "scheme_name", F.col(spec.metric).alias("value")
        )
        for name, spec in LEADERBOARDS.items()
    }
    return union_with_label("board", leaderboards)


def top_funds(scored: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` funds by score with their benchmarks; break ties by lower code."""
    score = round_for_comparison(F.col("fund_scorecard"))
    top_scored = (
        scored.filter(score.isNotNull()).orderBy(score.desc(), "amfi_code").limit(count)
    )
    return materialize(
        top_scored.select("amfi_code", "scheme_name", "benchmark", "index_name")
    )


def compute_top_funds_tracking_error(
    nav_history: DataFrame,
    selected_funds: DataFrame,
    index_history: DataFrame,
    calendar: Sequence[date] = (),
) -> DataFrame:
    """Compute the three-year tracking error of ``top_funds`` against their own benchmarks."""
    calendar = calendar or collect_trading_days(nav_history)
    amfi_codes = [fund.amfi_code for fund in selected_funds.collect()]
    returns = compute_daily_returns(
        nav_history.filter(F.col("amfi_code").isin(amfi_codes))
    )
    tracking_errors = compute_tracking_error(
        returns, selected_funds, index_history, calendar
    )
    return tracking_errors.select(
        "amfi_code", "scheme_name", "benchmark", "tracking_error_3y"
    )

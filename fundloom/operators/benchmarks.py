"""Comparison of fund returns with benchmark indices.

Joins to the fund master and the index returns use no hints. Spark broadcasts those tables while
they are small, which preserves the partitioning of the fund returns from their window function.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.conventions import MIN_OBSERVATIONS
from fundloom.functions import statistics
from fundloom.functions.numeric import round_for_comparison
from fundloom.operators.growth import in_trailing_years
from fundloom.operators.ordering import rank_by_metric
from fundloom.operators.prices import INDICES, compute_daily_returns, with_returns

P_VALUE_PLACES = 4


def map_benchmarks(master: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``index_name`` and ``is_proxy`` by exact match on the benchmark name; null if unmapped."""
    return master.join(mapping, "benchmark", "left")


def summarise_benchmark_usage(
    master: DataFrame, mapping: DataFrame, index_history: DataFrame
) -> DataFrame:
    """List each benchmark in use with its index, whether that index has data, and its fund count."""
    fund_counts = master.groupBy("benchmark").agg(F.count("*").alias("n_funds"))
    available_indices = index_history.select(
        "index_name", F.lit(True).alias("has_series")
    ).distinct()
    return (
        map_benchmarks(fund_counts, mapping)
        .join(available_indices, "index_name", "left")
        .fillna({"has_series": False})
        .withColumnRenamed("index_name", "benchmark_code")
        .select("benchmark", "benchmark_code", "is_proxy", "has_series", "n_funds")
    )


def unmapped_benchmarks(funds: DataFrame) -> DataFrame:
    """Count the funds for each benchmark that ``map_benchmarks`` could not match to an index."""
    unmapped = funds.filter(F.col("index_name").isNull())
    return unmapped.groupBy("benchmark").agg(F.count("*").alias("n_funds"))


def align_with_benchmark(
    fund_returns: DataFrame, funds: DataFrame, index_history: DataFrame
) -> DataFrame:
    """Filter daily rows to ``funds`` and add the ``index_return`` of each fund's benchmark.

    The column is null on dates when the index has no return, and for funds without an index.
    """
    return fund_returns.join(funds.select("amfi_code", "index_name"), "amfi_code").join(
        index_returns(index_history), ["index_name", "date"], "left"
    )


def index_returns(index_history: DataFrame) -> DataFrame:
    """Compute the ``index_return`` for each index and date."""
    return compute_daily_returns(index_history, INDICES).select(
        "index_name", "date", F.col("daily_return").alias("index_return")
    )


def regression_aggregates() -> list[Column]:
    """Return aggregates for an OLS regression of raw fund returns on date-aligned index returns."""
    fund_return = F.col("daily_return")
    index_return = F.col("index_return")
    return [
        statistics.annualised_alpha(fund_return, index_return).alias(
            "alpha_annualized"
        ),
        statistics.beta(fund_return, index_return).alias("beta"),
        F.pow(statistics.correlation(fund_return, index_return), 2).alias("r_squared"),
        F.regr_count(fund_return, index_return).alias("n_obs"),
    ]


def alpha_beta(
    prices: DataFrame, funds: DataFrame, index_history: DataFrame
) -> DataFrame:
    """Regress each fund that has prices on its benchmark and rank the results by alpha."""
    aligned = align_with_benchmark(with_returns(prices), funds, index_history)
    regression_stats = aligned.groupBy("amfi_code").agg(*regression_aggregates())
    return build_regression_report(funds.join(regression_stats, "amfi_code"))


def build_regression_report(fitted_funds: DataFrame) -> DataFrame:
    """Report funds with ``regression_aggregates`` results, adding slope p-value and alpha rank."""
    p_value = statistics.slope_p_value(F.col("r_squared"), F.col("n_obs"))
    report = fitted_funds.filter(F.col("n_obs").isNotNull()).select(
        "amfi_code",
        "scheme_name",
        "benchmark",
        F.col("index_name").alias("benchmark_series_used"),
        "alpha_annualized",
        "beta",
        "r_squared",
        F.round(p_value, P_VALUE_PLACES).alias("p_value"),
        "n_obs",
    )
    return rank_by_metric(report, "alpha_annualized", "alpha_rank")


def compute_tracking_error(
    returns: DataFrame,
    funds: DataFrame,
    index_history: DataFrame,
    calendar: list[date],
    years: int = 3,
) -> DataFrame:
    """Add annualised excess return and tracking error over the trailing years to ``funds``.

    The new columns are ``n_obs``, ``excess_return_<n>y`` and ``tracking_error_<n>y``. The period
    ends on the last ``calendar`` date and includes the return on the period's first date.
    """
    trailing_returns = returns.filter(in_trailing_years(calendar, years))
    excess_return = F.col("daily_return") - F.col("index_return")
    tracking_stats = (
        align_with_benchmark(trailing_returns, funds, index_history)
        .groupBy("amfi_code")
        .agg(
            F.count(excess_return).alias("n_obs"),
            statistics.annualised_mean(excess_return).alias(f"excess_return_{years}y"),
            statistics.annualised_volatility(excess_return).alias(
                f"tracking_error_{years}y"
            ),
        )
    )
    return funds.join(tracking_stats, "amfi_code", "left").fillna({"n_obs": 0})


def compute_capture_ratios(
    returns: DataFrame, funds: DataFrame, index_history: DataFrame
) -> DataFrame:
    """Compute each fund's upside and downside capture ratios against its benchmark.

    Each ratio is the mean fund return divided by the mean index return, on index up or down days.
    """
    fund_return = F.col("daily_return")
    index_return = F.col("index_return")

    def capture_aggs(direction: str, condition: Column) -> list[Column]:
        ratio = F.avg(F.when(condition, fund_return)) / F.avg(
            F.when(condition, index_return)
        )
        return [
            F.count_if(condition).alias(f"n_{direction}_days"),
            ratio.alias(f"{direction}_capture"),
        ]

    aligned = align_with_benchmark(returns, funds, index_history).filter(
        index_return.isNotNull()
    )
    return aligned.groupBy("amfi_code").agg(
        *capture_aggs("up", index_return > 0), *capture_aggs("down", index_return < 0)
    )


def find_best_fit_benchmark(
    returns: DataFrame,
    funds: DataFrame,
    index_history: DataFrame,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Find the index most correlated with each fund and compare it with the assigned index."""
    correlation = statistics.correlation(F.col("daily_return"), F.col("index_return"))
    candidates = (
        returns.join(index_returns(index_history), "date")
        .groupBy("amfi_code", F.col("index_name").alias("best_index"))
        .agg(correlation.alias("correlation"), F.count("*").alias("n_obs"))
        .filter((F.col("n_obs") >= min_observations) & F.col("correlation").isNotNull())
    )
    rank_window = Window.partitionBy("amfi_code").orderBy(
        round_for_comparison(F.col("correlation")).desc(), "best_index"
    )
    assigned_indices = funds.select(
        "amfi_code", F.col("index_name").alias("assigned_index")
    )
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
        .join(assigned_indices, "amfi_code")
        .withColumn("is_match", F.col("best_index").eqNullSafe(F.col("assigned_index")))
    )

"""Aggregate functions for daily returns and a significance test for regression slopes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.conventions import RISK_FREE_RATE, TRADING_DAYS

# A standard deviation below this is treated as floating-point noise in a constant series.
MIN_STDDEV = 1e-12


def annualised_mean(returns: Column | str) -> Column:
    """Aggregate: compute the mean daily return multiplied by trading days per year."""
    return F.avg(returns) * TRADING_DAYS


def annualised_volatility(returns: Column | str) -> Column:
    """Aggregate: compute the annualised sample standard deviation of daily returns."""
    return F.stddev_samp(returns) * math.sqrt(TRADING_DAYS)


def sharpe_ratio(returns: Column, risk_free_rate: float = RISK_FREE_RATE) -> Column:
    """Aggregate: compute annualised excess return divided by volatility; null if volatility is zero."""
    return _risk_adjusted_return(returns, F.stddev_samp(returns), risk_free_rate)


def sortino_ratio(returns: Column, risk_free_rate: float = RISK_FREE_RATE) -> Column:
    """Aggregate: compute annualised excess return divided by downside deviation.

    Downside deviation is measured around the mean negative return, not a target return, so at
    least two distinct negative returns are required.
    """
    negative_returns = F.when(returns < 0, returns)
    return _risk_adjusted_return(
        returns, F.stddev_samp(negative_returns), risk_free_rate
    )


def _risk_adjusted_return(
    returns: Column, stddev: Column, risk_free_rate: float
) -> Column:
    excess_return = F.avg(returns) - risk_free_rate / TRADING_DAYS
    return (
        excess_return / F.when(stddev >= MIN_STDDEV, stddev) * math.sqrt(TRADING_DAYS)
    )


def has_paired_variance(value: Column, other: Column) -> Column:
    """Aggregate: check whether ``value`` varies across rows where ``other`` is not null."""
    paired_value = F.when(other.isNotNull(), value)
    return F.min(paired_value) < F.max(paired_value)


def annualised_alpha(fund: Column, index: Column) -> Column:
    """Aggregate: compute the annualised OLS intercept of fund on index returns; null for a constant index."""
    return F.when(
        has_paired_variance(index, fund), F.regr_intercept(fund, index) * TRADING_DAYS
    )


def beta(fund: Column, index: Column) -> Column:
    """Aggregate: compute the OLS slope of fund on index returns; null for a constant index."""
    return F.when(has_paired_variance(index, fund), F.regr_slope(fund, index))


def correlation(left: Column, right: Column) -> Column:
    """Aggregate: compute Pearson correlation; null if either column is constant, where ``corr`` throws."""
    denominator = F.sqrt(F.regr_sxx(left, right) * F.regr_syy(left, right))
    both_vary = has_paired_variance(left, right) & has_paired_variance(right, left)
    return F.when(both_vary, F.try_divide(F.regr_sxy(left, right), denominator))


def slope_p_value(r_squared: Column, n_obs: Column) -> Column:
    """Return the two-sided t-test p-value for a zero slope in simple regression; null if ``n_obs < 3``.

    For integer degrees of freedom, Student's t CDF is a finite series in the arcsine of the
    correlation (Abramowitz and Stegun, 26.7.3 and 26.7.4).
    """
    dof = n_obs - 2
    parity = dof % 2
    explained = F.least(r_squared, F.lit(1.0))
    unexplained = 1 - explained

    def add_term(acc: Column, k: Column) -> Column:
        return 1 + acc * unexplained * (2 * k - 1 + parity) / (2 * k + parity)

    descending_indices = F.sequence(F.floor(dof / 2), F.lit(1))
    series = F.when(
        dof > 1, F.aggregate(descending_indices, F.lit(0.0), add_term)
    ).otherwise(0.0)
    sine = F.sqrt(explained)
    cosine = F.sqrt(unexplained)
    central_mass = F.when(parity == 0, sine * series).otherwise(
        (F.asin(sine) + sine * cosine * series) * 2 / math.pi
    )
    return F.when(
        (dof > 0) & r_squared.isNotNull(), F.greatest(1 - central_mass, F.lit(0.0))
    )

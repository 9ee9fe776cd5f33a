"""Compound annual growth rates (CAGR) over trailing horizons on a calendar shared by all funds."""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.conventions import DAYS_PER_YEAR
from fundloom.functions.dates import is_in_dates, subtract_years
from fundloom.operators.frames import from_records
from fundloom.operators.prices import (
    FUNDS,
    INDICES,
    SeriesSpec,
    daily_prices,
    build_price_calendar,
    filter_usable_prices,
)

HORIZONS = (1, 3, 5)


def collect_trading_days(nav_history: DataFrame) -> list[date]:
    """Collect the price calendar in ascending order. Call this once and reuse the result."""
    return sorted(day for (day,) in build_price_calendar(nav_history).collect())


def get_horizon_start_dates(
    calendar: Sequence[date], as_of_dates: Iterable[date], years: Sequence[int]
) -> list[dict]:
    """Return the start ``date`` for each ``as_of_date`` and horizon in ``years``.

    An n-year horizon starts on the first trading day on or after the as-of date minus n years.
    Horizons that extend before the start of the calendar are omitted.
    """
    return [
        {
            "as_of_date": as_of,
            "years": horizon,
            "date": calendar[bisect_left(calendar, target)],
        }
        for as_of in as_of_dates
        for horizon in years
        if (target := subtract_years(as_of, horizon)) >= calendar[0]
    ]


def _compute_trailing_cagr(
    nav_history: DataFrame,
    calendar: Sequence[date],
    as_of_dates: Iterable[date],
    years: Sequence[int],
) -> DataFrame:
    """Compute CAGR per fund and as-of date, filtering the scan to horizon start and end dates."""
    records = get_horizon_start_dates(calendar, as_of_dates, [0, *years])
    schema = {"as_of_date": "date", "years": "int", "date": "date"}
    horizon_dates = from_records(nav_history.sparkSession, schema, records)

    def value_at_horizon(horizon: int, column: str) -> Column:
        return F.max(F.when(F.col("years") == horizon, F.col(column)))

    def cagr_expr(horizon: int) -> Column:
        days = F.nullif(
            F.datediff("as_of_date", value_at_horizon(horizon, "date")), F.lit(0)
        )
        nav_ratio = value_at_horizon(0, "nav") / value_at_horizon(horizon, "nav")
        return (F.pow(nav_ratio, DAYS_PER_YEAR / days) - 1).alias(f"cagr_{horizon}y")

    return (
        filter_usable_prices(nav_history)
        .filter(is_in_dates("date", [record["date"] for record in records]))
        .join(F.broadcast(horizon_dates), "date")
        .groupBy("amfi_code", "as_of_date")
        .agg(value_at_horizon(0, "nav").alias("end_nav"), *map(cagr_expr, years))
        .dropna(subset="end_nav")
        .drop("end_nav")
    )


def compute_cagr(
    nav_history: DataFrame,
    years: Sequence[int] = HORIZONS,
    calendar: Sequence[date] = (),
) -> DataFrame:
    """Compute ``cagr_<n>y`` for each fund with a price on the calendar's last date.

    CAGR is null if the history is too short or the fund has no price on the horizon's start date.
    """
    calendar = calendar or collect_trading_days(nav_history)
    return _compute_trailing_cagr(nav_history, calendar, calendar[-1:], years).drop(
        "as_of_date"
    )


def compute_monthly_trailing_returns(
    nav_history: DataFrame, years: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute trailing CAGR as of the last price date of each month."""
    calendar = collect_trading_days(nav_history)
    month_ends = {(day.year, day.month): day for day in calendar}
    return _compute_trailing_cagr(nav_history, calendar, month_ends.values(), years)


def cagr_table(
    nav_history: DataFrame,
    master: DataFrame,
    years: Sequence[int] = HORIZONS,
    calendar: Sequence[date] = (),
) -> DataFrame:
    """Return the CAGR over each horizon for every registered fund with at least one price."""
    priced_funds = filter_usable_prices(nav_history).select("amfi_code").distinct()
    return (
        master.select("amfi_code", "scheme_name", "category")
        .join(priced_funds, "amfi_code")
        .join(compute_cagr(nav_history, years, calendar), "amfi_code", "left")
    )


def in_trailing_years(calendar: Sequence[date], years: int) -> Column:
    """Check whether ``date`` is within the calendar's trailing ``years``, bounds inclusive."""
    if not calendar:
        return F.lit(False)
    start = calendar[bisect_left(calendar, subtract_years(calendar[-1], years))]
    return F.col("date").between(start, calendar[-1])


def compute_rebased_growth(
    nav_history: DataFrame,
    index_history: DataFrame,
    funds: DataFrame,
    indices: Sequence[str],
    years: int = 3,
    calendar: Sequence[date] = (),
) -> DataFrame:
    """Rebase ``funds`` and ``indices`` to 100 at their first price in the trailing ``years``."""
    in_horizon = in_trailing_years(calendar or collect_trading_days(nav_history), years)

    def rebase(history: DataFrame, series: SeriesSpec) -> DataFrame:
        growth = (
            100 * F.col(series.value) / F.first(series.value).over(series.up_to_date())
        )
        prices = daily_prices(history.filter(in_horizon), series)
        return prices.select(*series.labels(), "date", growth.alias("growth"))

    fund_rows = nav_history.join(funds, "amfi_code", "left_semi")
    index_rows = index_history.filter(F.col("index_name").isin(*indices))
    return rebase(fund_rows, FUNDS).unionByName(rebase(index_rows, INDICES))

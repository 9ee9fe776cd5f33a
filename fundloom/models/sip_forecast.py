"""Forecast monthly SIP inflows per fund sub-category using damped-trend exponential smoothing."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import month_diff, year_month
from fundloom.functions.numeric import MONEY_TOTAL_TYPE, money_sum

# SIP payments recur, so the level weights the latest month heavily; the trend adapts slowly.
LEVEL_SMOOTHING = 0.7
TREND_SMOOTHING = 0.15
DAMPING = 0.95

BASELINE_MONTHS = 12


class ForecastError(NamedTuple):
    """Total absolute error of the forecast and of the trailing 12-month mean baseline."""

    model: float | None
    baseline: float | None


def forecast_inflows(
    payments: DataFrame, master: DataFrame, cutoff_month: date, horizon: int = 3
) -> DataFrame:
    """Return monthly ``forecast``, naive ``baseline`` and ``actual`` inflows after the cutoff.

    The model is fitted only on payments up to the end of ``cutoff_month``, and sub-categories with
    no such payments are omitted. Each sub-category's history is collected as one total per month.
    """
    offset = F.col("offset")
    months_ahead = F.col("ahead")
    histories = (
        payments.groupBy(
            "amfi_code", month_diff("month", F.lit(cutoff_month)).alias("offset")
        )
        .agg(F.sum("amount_inr").alias("inflow"))
        .join(master.select("amfi_code", "sub_category").dropna(), "amfi_code")
        .groupBy("sub_category", "offset")
        .agg(money_sum("inflow").alias("inflow"))
        .groupBy("sub_category")
        .agg(
            F.min(offset).alias("first_offset"),
            F.map_from_entries(F.collect_list(F.struct(offset, "inflow"))).alias(
                "inflows"
            ),
        )
        .filter("first_offset <= 0")
    )

    def get_inflow(month: Column) -> Column:
        return F.coalesce(
            F.try_element_at("inflows", month), F.lit(0).cast(MONEY_TOTAL_TYPE)
        )

    def get_history(start: Column) -> Column:
        return F.transform(F.sequence(start, F.lit(0)), get_inflow).cast(
            "array<double>"
        )

    trailing_sum = F.aggregate(
        get_history(F.lit(1 - BASELINE_MONTHS)), F.lit(0.0), lambda acc, x: acc + x
    )
    damped_steps = DAMPING * (1 - F.pow(DAMPING, months_ahead)) / (1 - DAMPING)
    forecast = F.col("smoothed.level") + F.col("smoothed.trend") * damped_steps
    return (
        histories.withColumn(
            "smoothed", _fit_damped_trend(get_history(F.col("first_offset")))
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "sub_category",
            year_month(F.add_months(F.lit(cutoff_month), months_ahead)).alias(
                "year_month"
            ),
            get_inflow(months_ahead).alias("actual"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
            (trailing_sum / BASELINE_MONTHS).alias("baseline"),
        )
    )


def _fit_damped_trend(series: Column) -> Column:
    """Apply damped-trend smoothing to an array and return the final ``level`` and ``trend``."""

    def make_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def update_state(state: Column, value: Column) -> Column:
        drift = DAMPING * state["trend"]
        correction = LEVEL_SMOOTHING * (value - state["level"] - drift)
        return make_state(
            state["level"] + drift + correction, drift + TREND_SMOOTHING * correction
        )

    return F.aggregate(series, make_state(series[0], F.lit(0.0)), update_state)


def compute_forecast_error(forecasts: DataFrame) -> ForecastError:
    """Compute the total absolute error of ``forecast_inflows`` and its baseline against actuals."""
    errors = [
        F.sum(F.abs(F.col(name) - F.col("actual"))) for name in ("forecast", "baseline")
    ]
    return ForecastError(*forecasts.agg(*errors).first())

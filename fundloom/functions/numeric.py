"""Money arithmetic and guards for floating-point values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use decimals so that totals do not depend on the order in which partitions are aggregated.
MONEY_TOTAL_TYPE = "decimal(25,2)"
PERCENT_TYPE = "decimal(18,2)"

# Compare metrics to this many decimal places to ignore floating-point noise.
COMPARISON_PLACES = 9


def money_sum(amount: Column | str) -> Column:
    """Aggregate: sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Aggregate: sum the amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round the exact quotient half away from zero to 2 decimal places; null on division by zero.

    High-precision decimal division already rounds to six places, which can cause a double
    rounding error. Truncating the quotient to three places avoids this.
    """
    thousandths = F.call_function(
        "div", numerator * 1000, F.nullif(denominator, F.lit(0))
    )
    return F.round(thousandths.cast("decimal(20,0)") / 1000, 2)


def percent_of(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, to 2 places. Both must be decimals or integers."""
    return rounded_ratio(part.cast(MONEY_TOTAL_TYPE) * 100, whole).cast(PERCENT_TYPE)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.when(~F.isnan(value), value)


def is_finite_positive(value: Column) -> Column:
    """Check whether the value is positive and finite; false for NaN."""
    return (value > 0) & (value < float("inf"))


def null_if_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Replace values outside the inclusive bounds with null."""
    return F.when(value.between(*bounds), value)


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace the value with 0 if its magnitude is below ``tolerance``."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def round_for_comparison(metric: Column) -> Column:
    """Round a metric for ranking and tie detection, replacing NaN with null."""
    return F.round(nan_to_null(metric), COMPARISON_PLACES)


def magnitude_band(value: Column, resolution: int = 2**10) -> Column:
    """Map a value to an order-preserving log-scale bucket with relative width ``1 / resolution``.

    Buckets allow range partitioning without sampling the column first. At the default resolution,
    values in a bucket are within 0.1 percent of each other, and the full double range maps to
    fewer than 1.5 million buckets.
    """
    number = value.cast("double")
    return F.floor(
        F.signum(number) * F.log1p(F.abs(number) * 10**COMPARISON_PLACES) * resolution
    )

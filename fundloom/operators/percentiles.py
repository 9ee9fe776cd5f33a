"""Exact percentiles of a column that is too large for one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numeric import magnitude_band
from fundloom.operators.ordering import exclusive_running_sum

# A target is one of the two sorted positions that bracket a percentile. ``weight`` is the
# interpolation weight from the lower position (``side`` 0) to the upper one (``side`` 1).
_TARGET_COLUMNS = ("fraction", "weight", "side")


def compute_exact_percentiles(
    df: DataFrame, column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row with a linearly interpolated percentile for each name in ``fractions``.

    Spark's ``percentile`` collects every distinct value in one task. This function instead locates
    the two sorted positions that bracket each percentile in three counting passes: by coarse
    magnitude bucket, then by fine bucket, then by value. Regardless of the row count, each pass
    counts at most a few million buckets, and only two rows per percentile are broadcast.
    """
    value = F.col(column)
    bucketed = df.filter(value.isNotNull()).select(
        magnitude_band(value, 2**10).alias("coarse"),
        magnitude_band(value, 2**30).alias("fine"),
        value.alias("value"),
    )
    targets = _find_coarse_buckets(bucketed, sorted(set(fractions.values())))
    for parent_col, bucket_col in (("coarse", "fine"), ("fine", "value")):
        candidates = bucketed.join(F.broadcast(targets), parent_col)
        counts = candidates.groupBy(*_TARGET_COLUMNS, "position", bucket_col).count()
        targets = _select_target_buckets(
            counts.withColumn(
                "before", exclusive_running_sum("count", bucket_col, _TARGET_COLUMNS)
            ),
            bucket_col,
        )

    low, high = F.min("value"), F.max("value")
    interpolated = targets.groupBy("fraction", "weight").agg(
        (low + (high - low) * F.col("weight")).alias("percentile")
    )

    def percentile_expr(name: str) -> Column:
        return F.max(
            F.when(F.col("fraction") == fractions[name], F.col("percentile"))
        ).alias(name)

    return interpolated.agg(*map(percentile_expr, fractions))


def _find_coarse_buckets(bucketed: DataFrame, fractions: list[float]) -> DataFrame:
    last_position = F.col("total") - 1
    exact_position = last_position * F.col("fraction")
    counts = (
        bucketed.groupBy("coarse")
        .count()
        .withColumn("before", exclusive_running_sum("count", "coarse"))
        .withColumn("total", F.sum("count").over(Window.partitionBy()))
        .withColumn("fraction", F.explode(F.lit(fractions)))
        .withColumn("side", F.explode(F.lit([0, 1])))
        .withColumn("weight", exact_position - F.floor(exact_position))
        .withColumn(
            "position", F.least(F.floor(exact_position) + F.col("side"), last_position)
        )
    )
    return _select_target_buckets(counts, "coarse")


def _select_target_buckets(counts: DataFrame, bucket_col: str) -> DataFrame:
    """Select the bucket containing each target, with the target's position within that bucket."""
    offset = F.col("position") - F.col("before")
    target_buckets = counts.filter(offset.between(0, F.col("count") - 1))
    return target_buckets.select(*_TARGET_COLUMNS, offset.alias("position"), bucket_col)

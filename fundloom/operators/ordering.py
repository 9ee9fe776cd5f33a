"""Distributed ranking, running totals, sorting and consecutive id assignment.

An ordered window over a whole table, or over a heavily skewed group, runs in a single task.
These operators avoid that by splitting the sort order into ranges, processing the ranges in
parallel, and offsetting each by the totals of the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numeric import round_for_comparison, magnitude_band
from fundloom.operators.frames import join_lookup, skewed_lookup
from fundloom.session import materialize, get_shuffle_partitions

# monotonically_increasing_id uses this many low bits for the row number, below the partition id.
_ROW_BITS = 33


def exclusive_running_sum(
    weight_col: str, order_by: Column | str, group_cols: Sequence[str] = ()
) -> Column:
    """Return a window expression summing ``weight_col`` over preceding rows (0 for the first)."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight_col).over(window), F.lit(0))


def with_cumulative_weight(
    df: DataFrame,
    key_col: str,
    weight_col: str,
    group_cols: Sequence[str] = (),
    band_of: Callable[[Column], Column] = magnitude_band,
) -> DataFrame:
    """Add ``weight_before``, the total weight of all lower keys, and the group's ``weight_total``.

    ``key_col`` must be numeric and unique within each ``group_cols`` group; nulls sort last.
    Each window partition holds either the keys of one band or one total per band. ``band_of`` maps
    a key to its band and must be monotonically non-decreasing.
    """
    band_keys = [*group_cols, "_band"]
    banded = df.withColumn("_band", band_of(F.col(key_col)))
    band_offsets = (
        banded.groupBy(*band_keys)
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            *band_keys,
            exclusive_running_sum(
                "_weight", F.asc_nulls_last("_band"), group_cols
            ).alias("_band_offset"),
            F.sum("_weight")
            .over(Window.partitionBy(*group_cols))
            .alias("weight_total"),
        )
    )
    return (
        join_lookup(
            banded.withColumn(
                "_in_band", exclusive_running_sum(weight_col, key_col, band_keys)
            ),
            band_offsets,
            band_keys,
        )
        .withColumn("weight_before", F.col("_band_offset") + F.col("_in_band"))
        .drop("_band", "_band_offset", "_in_band")
    )


def _build_tie_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each distinct ``_key`` with its row count (``_ties``) and preceding row count."""
    tie_counts = df.groupBy(*group_cols, "_key").agg(F.count("*").alias("_ties"))
    return with_cumulative_weight(tie_counts, "_key", "_ties", group_cols)


def with_competition_rank(
    df: DataFrame, value: Column, rank_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each group's descending competition rank (1, 2, 2, 4) as ``rank_col``. Nulls rank last.

    Ranks are computed on distinct values and joined back, so large tie groups do not cause skew.
    """
    keyed = df.withColumn("_key", -value)
    ranks = _build_tie_groups(keyed, group_cols).select(
        *group_cols, "_key", "_ties", (F.col("weight_before") + 1).alias(rank_col)
    )
    return skewed_lookup(keyed, ranks, [*group_cols, "_key"], "_ties").drop(
        "_key", "_ties"
    )


def rank_by_metric(
    df: DataFrame, metric: str, rank_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by ``metric`` in descending order. A null metric gets a null rank.

    Values are rounded so that floating-point noise does not break ties. The input is materialized
    first because ranking reads it twice.
    """
    value = round_for_comparison(F.col(metric))
    ranked = with_competition_rank(materialize(df), value, rank_col, group_cols)
    return ranked.withColumn(
        rank_col, F.when(value.isNotNull(), F.col(rank_col).cast("int"))
    )


def with_percentile_scores(
    df: DataFrame,
    row_key: str,
    metrics: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a percentile score of up to 100 for each named metric; higher values score higher.

    The score is 100 times the row's ascending rank, divided by the metric's non-null count. Ties
    share their average rank: 1, 2, 2, 3 score 25, 62.5, 62.5, 100. The metrics are unpivoted and
    ranked in a single pass.
    """
    metric_structs = [
        F.struct(
            F.lit(name).alias("_metric"), round_for_comparison(value).alias("_key")
        )
        for name, value in metrics.items()
    ]
    unpivoted = df.select(
        row_key, *group_cols, F.inline(F.array(*metric_structs))
    ).dropna(subset="_key")
    metric_keys = [*group_cols, "_metric"]
    average_rank = F.col("weight_before") + (F.col("_ties") + 1) / 2
    score_lookup = _build_tie_groups(unpivoted, metric_keys).select(
        *metric_keys,
        "_key",
        (100 * average_rank / F.col("weight_total")).alias("_score"),
    )
    pivot_exprs = [
        F.max(F.when(F.col("_metric") == name, F.col("_score"))).alias(name)
        for name in metrics
    ]
    scores = (
        join_lookup(unpivoted, score_lookup, [*metric_keys, "_key"])
        .groupBy(row_key)
        .agg(*pivot_exprs)
    )
    return df.join(scores, row_key, "left")


def build_leaderboard(
    df: DataFrame, metric: str, top_n: int, tiebreak_col: str, lowest: bool = False
) -> DataFrame:
    """Return the ``top_n`` rows with the highest (or lowest) metric and a 1-based ``position``."""
    value = round_for_comparison(F.col(metric))
    order_by = [value.asc() if lowest else value.desc(), F.asc(tiebreak_col)]
    top_rows = df.filter(value.isNotNull()).orderBy(*order_by).limit(top_n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def sort_with_salt(
    df: DataFrame,
    *order_by: Column | str,
    has_copies: bool = False,
    n_tasks: int | None = None
) -> DataFrame:
    """Sort with a salt so that even a heavily skewed sort key is distributed across many tasks.

    The salt is the input partition id. Unlike a hash, it also separates duplicate rows, and
    unlike a random number, it routes a row to the same partition when a task is retried.

    Spark coalesces partitions that are small in bytes. Duplicate rows compress so well that this
    would undo the salting, so the partition count is fixed when ``has_copies`` is set.
    Callers that know the table's size can set the partition count with ``n_tasks``.
    """
    if has_copies and not n_tasks:
        n_tasks = get_shuffle_partitions(df.sparkSession)
    partition_args = [n_tasks] if n_tasks else []
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*partition_args, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def assign_surrogate_key(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    start: int = 1,
    n_tasks: int | None = None,
) -> DataFrame:
    """Prepend consecutive ids from ``start``, ascending by ``order_by``; tie order is arbitrary.

    The sorted rows are materialized with their position in each partition, so the ids are stable
    across repeated reads. The broadcast table holds one row per partition.
    """
    sorted_df = sort_with_salt(df, *order_by, n_tasks=n_tasks)
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_partition", F.shiftright("_place", _ROW_BITS))
    offsets = materialize(
        indexed.groupBy("_partition")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            "_partition",
            (exclusive_running_sum("_rows", "_partition") - F.col("_first")).alias(
                "_shift"
            ),
        )
    )
    row_id = F.col("_place") + F.col("_shift") + start
    return indexed.join(F.broadcast(offsets), "_partition").select(
        row_id.alias(id_col), *df.columns
    )

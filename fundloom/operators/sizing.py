"""Shuffle partition sizing and broadcast decisions based on the input data.

Adaptive query execution sizes tasks by compressed bytes, a poor estimate of the memory that rows
need in a hash table or a sort. These helpers scale the task count with the table so that task
size stays bounded. Measuring a table runs a small Spark job; query results are unaffected.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000
MAX_BROADCAST_BYTES = 128 << 20

# Hot key threshold: the expected sample count for a key with enough rows to fill a task.
_SAMPLES_PER_TASK = 200
# Bytes per broadcast row, excluding its strings and arrays.
_ROW_OVERHEAD = 80


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows`` narrow rows, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def prepare_repartition(
    df: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    row_weight: int = 1,
) -> tuple[DataFrame, int]:
    """Pre-aggregate hot keys for a repartition by ``keys``; return the DataFrame and task count.

    Map-side aggregation holds a whole input split in memory and gains nothing when few rows
    merge, so ``pre_aggregate`` is applied only to keys that would fill a task on their own. It
    must preserve the columns, and the caller must apply it again after the shuffle.
    Each row counts as ``row_weight`` narrow rows.
    """
    key_hash = F.xxhash64(*keys)
    is_sampled = F.rand(0) < row_weight * _SAMPLES_PER_TASK / ROWS_PER_TASK
    hot_hash_expr = F.when(F.col("count") >= _SAMPLES_PER_TASK, F.col("digest"))
    n_rows, hot_hashes = (
        df.select(F.when(is_sampled, key_hash).alias("digest"))
        .groupBy("digest")
        .count()
        .agg(F.zeroifnull(F.sum("count")), F.collect_list(hot_hash_expr))
        .first()
    )
    if hot_hashes:
        df = df.filter(~key_hash.isin(hot_hashes)).unionByName(
            pre_aggregate(df.filter(key_hash.isin(hot_hashes)))
        )
    return df, estimate_task_count(df.sparkSession, n_rows * row_weight)


def broadcast_if_small(df: DataFrame, content_bytes: Column) -> DataFrame:
    """Add a broadcast hint unless the estimated in-memory size exceeds ``MAX_BROADCAST_BYTES``.

    ``content_bytes`` is the size of a row's strings and arrays.
    """
    (n_bytes,) = df.agg(F.sum(F.zeroifnull(content_bytes) + _ROW_OVERHEAD)).first()
    return F.broadcast(df) if (n_bytes or 0) <= MAX_BROADCAST_BYTES else df

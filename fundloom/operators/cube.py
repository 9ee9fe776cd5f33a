"""A data cube with an exact distinct count."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.operators.sizing import prepare_repartition

_WORD_BITS = 64
_SHARDS_PER_TASK = 8


def cube_with_distinct(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    member: str,
    home: str,
) -> DataFrame:
    """Sum ``measures`` and count distinct ``member`` values (``n_distinct``) per grouping set.

    ``grouped_by`` lists a row's grouping set, or is ``all`` for the grand total; other dimensions
    are null. With ``cube`` and ``count_distinct``, Spark would shuffle each member once per group
    it belongs to. Instead, members are hashed into shards and encoded as bitmaps of 64-bit words.
    Each shard counts the set bits per group independently, and the counts are additive because
    shards are disjoint. Larger inputs increase the number of shards, not their size.

    ``home`` is a dimension that rarely changes for a member. Clustering members by it makes the
    bitmaps denser; it does not affect the result.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    word_keys = ["_shard", "_word"]

    def sum_by_member(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        return input_df.groupBy(*extra_keys, member, *dimensions).agg(*sum_exprs)

    def grouping_struct(grouping_set: Sequence[str]) -> Column:
        dimension_cols = [
            (F.col(name) if name in grouping_set else F.lit(None)).alias(name)
            for name in dimensions
        ]
        return F.struct(
            F.lit(",".join(grouping_set) or "all").alias("grouped_by"), *dimension_cols
        )

    grouping_sets = [
        s for size in range(len(dimensions) + 1) for s in combinations(dimensions, size)
    ]
    df, n_partitions = prepare_repartition(
        df.select(member, *dimensions, *measures), [member], sum_by_member
    )
    sharded_df = df.withColumn(
        "_shard", F.pmod(F.xxhash64(member), _SHARDS_PER_TASK * n_partitions)
    )
    member_totals = sum_by_member(
        sharded_df.repartition(n_partitions, "_shard"), "_shard"
    )
    return (
        _with_bitmap_columns(member_totals, member, home)
        .groupBy(*word_keys, *dimensions)
        .agg(*sum_exprs, F.bit_or("_bits").alias("_bits"))
        .select(
            *word_keys,
            *measures,
            "_bits",
            F.inline(F.array(*map(grouping_struct, grouping_sets))),
        )
        .groupBy(*word_keys, "grouped_by", *dimensions)
        .agg(*sum_exprs, F.bit_count(F.bit_or("_bits")).alias("n_distinct"))
        .groupBy("grouped_by", *dimensions)
        .agg(*sum_exprs, F.sum("n_distinct").alias("n_distinct"))
    )


def _with_bitmap_columns(member_totals: DataFrame, member: str, home: str) -> DataFrame:
    """Assign each member a word index (``_word``) and bit mask (``_bits``) within its ``_shard``."""
    shard_window = Window.partitionBy("_shard").orderBy("_home", member)
    return (
        member_totals.withColumn(
            "_home", F.min(home).over(Window.partitionBy("_shard", member))
        )
        .withColumn("_number", F.dense_rank().over(shard_window))
        .withColumn("_word", F.expr(f"_number div {_WORD_BITS}"))
        .withColumn("_bits", F.expr(f"shiftleft(1L, _number % {_WORD_BITS})"))
    )

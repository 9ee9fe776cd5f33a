"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.schemas import Columns, ddl

# A key is hot if it is among the MAX_HOT_KEYS most frequent and has at least MIN_HOT_ROWS rows.
MAX_HOT_KEYS = 1_000
MIN_HOT_ROWS = 1_000


def from_records(
    spark: SparkSession, columns: Columns, records: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame from a few in-memory records; missing fields are null."""
    table = pa.table(
        {name: [record.get(name) for record in records] for name in columns}
    )
    return spark.createDataFrame(table, ddl(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def apply_per_table(
    tables: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each table and union the results, adding a ``table_name`` column."""
    return union_with_label(
        "table_name", {name: transform(df) for name, df in tables.items()}
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading column ``label_col`` that names each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def join_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to ``table`` on null-safe ``keys``, which must be unique in ``table``.

    Spark broadcasts ``table`` only if its size is below the broadcast threshold. Otherwise the
    null-safe join keys force a separate shuffle on both sides, even right after an aggregation,
    which adaptive query execution (AQE) needs in order to split a hot key across tasks.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(table.withColumnsRenamed(key_aliases), join_condition, "left")
    return joined_df.drop(*key_aliases.values())


def skewed_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], usage: str
) -> DataFrame:
    """Run a skew-aware ``join_lookup``; column ``usage`` of ``table`` holds each key's row count.

    AQE detects skew by compressed size, so it misses large numbers of identical rows. Instead,
    hot keys are resolved by a broadcast join of at most ``MAX_HOT_KEYS`` entries, and their rows
    are salted to distribute them evenly in the join that handles the remaining keys.
    """
    value_struct = F.struct(*[name for name in table.columns if name not in keys])
    hot_keys_df = (
        table.filter(F.col(usage) >= MIN_HOT_ROWS)
        .orderBy(F.desc(usage))
        .limit(MAX_HOT_KEYS)
    )
    salt = F.when(F.col("_hot").isNull(), F.hash(*keys)).otherwise(
        F.spark_partition_id()
    )
    hot_joined_df = join_lookup(
        rows, F.broadcast(hot_keys_df.select(*keys, value_struct.alias("_hot"))), keys
    )
    lookup_df = table.select(
        *keys, F.hash(*keys).alias("_route"), value_struct.alias("_entry")
    )
    return (
        join_lookup(
            hot_joined_df.withColumn("_route", salt), lookup_df, [*keys, "_route"]
        )
        .withColumn("_entry", F.coalesce("_hot", "_entry"))
        .select(*rows.columns, "_entry.*")
    )


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown of expensive expressions.

    Spark pushes a filter through a projection by inlining the expressions, so a parsed column
    would be parsed again for each predicate on it. Filters are not pushed through a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(*passthrough_cols, F.inline(F.array(computed)))

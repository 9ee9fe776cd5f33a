"""Read and write a folder's input tables as ``<name>.parquet``, with a CSV fallback for reads."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fundloom.schemas import INPUT_TABLES, ddl
from fundloom.sources import files
from fundloom.sources.csv_files import read_csv
from fundloom.sources.csv_folder import find_dataset


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    path = _parquet_path(folder, name)
    if not files.exists(spark, path):
        return read_csv_dataset(spark, folder, name)
    return spark.read.schema(ddl(INPUT_TABLES[name])).parquet(path)


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several input tables, keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}


def read_csv_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from CSV; ``02_nav_history (1).csv`` counts as ``nav_history``."""
    return read_csv(spark, find_dataset(spark, folder, name), INPUT_TABLES[name])


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its Parquet files."""
    path = _parquet_path(folder, name)
    if not files.exists(spark, path):
        return read_csv_dataset(spark, folder, name)
    return spark.read.parquet(path)


def write_table(df: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Overwrite ``<name>.parquet`` with ``df`` and read it back."""
    path = _parquet_path(folder, name)
    df.write.options(**options).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _parquet_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"

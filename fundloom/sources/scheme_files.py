"""Fetched NAV histories, stored as one CSV file per scheme."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.schemas import Columns, ddl
from fundloom.session import get_shuffle_partitions
from fundloom.sources.csv_files import WRITE_OPTIONS
from fundloom.sources.csv_records import DIALECT

SCHEME_FILES = "nav_by_scheme"
SCHEME_FILE_COLUMNS: Columns = {
    "date": "string",
    "nav": "string",
    "scheme_name": "string",
    "scheme_code": "bigint",
}


def write_nav_by_scheme(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``scheme=<code>`` partitions, overwriting only the schemes it contains.

    The partition column is a copy of ``scheme_code``, so every file retains all four columns.
    """
    # Opening a file costs more than writing its rows, so partitions must not be coalesced by size.
    # Hashing the key prevents Spark from reusing an upstream, coalesced partitioning by scheme.
    repartitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), F.xxhash64("scheme_code")
    )
    output_df = repartitioned_df.withColumn("scheme", F.col("scheme_code"))
    writer = output_df.write.options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic")
    writer.partitionBy("scheme").mode("overwrite").csv(f"{folder}/{SCHEME_FILES}")


def read_nav_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """Read all per-scheme NAV files into one DataFrame."""
    reader = spark.read.options(**DIALECT, header=True, multiLine=True)
    return reader.csv(f"{folder}/{SCHEME_FILES}", ddl(SCHEME_FILE_COLUMNS)).drop(
        "scheme"
    )

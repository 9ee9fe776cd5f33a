"""Stage intermediate tables in shared storage so that they survive executor loss."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fundloom.session import releasing_shuffles, new_scratch_path
from fundloom.sources import files

# Rows can be several megabytes, so the writer must check its buffer size early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 4,
}


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialise ``df`` as Parquet, deleting the files when the application exits."""
    path = new_scratch_path(df.sparkSession, "staged")
    staged_df = _materialise(df, path)
    files.delete_on_exit(df.sparkSession, path)
    return staged_df


class Workspace:
    """A temporary staging directory scoped to a ``with`` block."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "workspace")
        self._n_tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        files.delete_temp_folder(self._spark, self._folder)

    def stage(self, df: DataFrame) -> DataFrame:
        """Eagerly materialise ``df`` as Parquet, deleting the files when the context exits."""
        self._n_tables += 1
        return _materialise(df, f"{self._folder}/{self._n_tables}")


def _materialise(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))

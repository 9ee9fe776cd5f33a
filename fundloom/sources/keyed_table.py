"""A merge-on-read Parquet table with one row per key, supporting upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.operators.frames import from_records
from fundloom.schemas import Columns, ddl
from fundloom.sources import files

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED_CHANGES = "merged"
_VERSION_COLUMN = "table_version"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as versioned folders under ``path``, each a full snapshot or an upsert delta.

    A folder is visible only after Spark commits it, and committed folders are immutable. An
    interrupted write therefore loses no data, and readers never see a partial upsert. Assumes a
    single writer.
    """

    spark: SparkSession
    path: str
    columns: Columns
    keys: Sequence[str]
    compact_after: int = 32

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest_rows(self._live_folders())

    def _newest_rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return from_records(self.spark, self.columns, [])
        df = self._read_folders(folders[:1])
        if len(folders) > 1:
            changes = self._read_folders(folders[1:])
            key_window = Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION_COLUMN))
            latest_df = changes.withColumn(
                "_age", F.row_number().over(key_window)
            ).filter("_age = 1")
            df = df.join(changes, list(self.keys), "left_anti").unionByName(
                latest_df.drop("_age")
            )
        return df.select(*self.columns)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._write(df, _SNAPSHOT)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. The operation is idempotent."""
        self._write(df, _CHANGES)
        if len(self._live_folders()) > self.compact_after:
            self._compact()

    def _compact(self) -> None:
        """Compact the deltas into one folder, rewriting the base only once they reach its row count."""
        base, *deltas = self._live_folders()
        if self._read_folders(deltas).count() < self._read_folders([base]).count():
            self._write(self._newest_rows(deltas), _MERGED_CHANGES)
        else:
            self.replace(self.read())

    def superseded_paths(self) -> list[str]:
        """Return the folders superseded by later versions, which a retention policy can delete."""
        committed = files.list_committed_folders(self.spark, self.path)
        live = set(self._live_folders())
        return [f"{self.path}/{name}" for name in committed if name not in live]

    def _live_folders(self) -> list[str]:
        since_snapshot = _slice_from_last(
            _SNAPSHOT, files.list_committed_folders(self.spark, self.path)
        )
        return since_snapshot[:1] + _slice_from_last(
            _MERGED_CHANGES, since_snapshot[1:]
        )

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            ddl({**self.columns, _VERSION_COLUMN: "bigint"})
        )
        return reader.parquet(
            *[files.escape_glob(f"{self.path}/{name}") for name in names]
        )

    def _write(self, df: DataFrame, suffix: str) -> None:
        version = 1 + max(
            (int(name.split("-")[0]) for name in self._live_folders()), default=0
        )
        versioned_df = df.select(
            *self.columns, F.lit(version).cast("bigint").alias(_VERSION_COLUMN)
        )
        versioned_df.write.mode("overwrite").parquet(
            f"{self.path}/{version:010d}-{suffix}"
        )


def _slice_from_last(suffix: str, names: list[str]) -> list[str]:
    """Return ``names`` starting at the last one ending in ``suffix``, or all if none matches."""
    return names[
        max((i for i, name in enumerate(names) if name.endswith(suffix)), default=0) :
    ]

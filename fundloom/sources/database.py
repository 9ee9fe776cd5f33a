"""Parquet tables under one folder, registered in the catalog so SQL can query them by name."""

from collections.abc import Iterable, Mapping
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators.frames import from_records
from fundloom.schemas import ddl
from fundloom.session import new_scratch_path
from fundloom.sources import files
from fundloom.star_schema import Table

LOAD_LOG = "load_log"
YEAR_COLUMN = "date_year"
_VERSION_MARKER = "_version_"


class Database:
    """A catalog database whose tables are fully overwritten on each load.

    The tables are external, so a new session without a persistent metastore can recover them by
    calling ``create_tables``. Each table alternates between two folders: new data is written to
    the inactive one and committed with a version marker, so an interruption at any point leaves
    the previous version readable.
    """

    def __init__(self, spark: SparkSession, location: str, name: str):
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a valid database name")
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = name
        self._tables: dict[str, Table] = {}
        if not self._fits(files.list_names(spark, self.location)):
            raise ValueError(
                f"Full and incremental loads cannot share the folder {location}"
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(self.location)}"
        )
        catalog_location = unquote(spark.catalog.getDatabase(name).locationUri)
        if files.qualify_path(spark, catalog_location) != self.location:
            raise ValueError(
                f"Database {name} already exists at {catalog_location}, not at {location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty database in the session's shared scratch folder."""
        location = new_scratch_path(spark, "warehouse")
        return cls(spark, location, location.rsplit("/", 1)[1])

    def create_tables(self, tables: Mapping[str, Table]) -> None:
        """Create the given tables if they do not exist."""
        self._tables.update(tables)
        for name in tables:
            self._create_table(name)

    def read(self, table: str, years: Iterable[int] | None = None) -> DataFrame:
        """Read a table, optionally pruning a year-partitioned table to ``years``."""
        df = self.spark.table(f"{self.name}.{table}")
        return (
            df if years is None else df.filter(F.col(YEAR_COLUMN).isin(*years))
        ).drop(YEAR_COLUMN)

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables, keyed by name."""
        return {table: self.read(table) for table in tables}

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, matching columns by name.

        The data is not shuffled: for a year-partitioned table, each task writes one file per year.
        """
        table_def = self._tables[table]
        version = self._version(table) + 1
        folder = self._version_path(table, version)
        df = df.select(
            [F.col(name).cast(dtype) for name, dtype in table_def.columns.items()]
        )
        writer = df.write
        if table_def.by_year:
            with_year_df = df.withColumn(YEAR_COLUMN, F.year("date_key"))
            sorted_df = with_year_df.sortWithinPartitions(
                YEAR_COLUMN, "amfi_code", "date_key"
            )
            writer = sorted_df.write.partitionBy(YEAR_COLUMN).option(
                "partitionOverwriteMode", "static"
            )
        writer.mode("overwrite").parquet(folder)
        files.write_text(self.spark, f"{folder}/{_VERSION_MARKER}{version}", "")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}.{table}")
        self._create_table(table)

    def _create_table(self, table: str) -> None:
        is_partitioned = self._tables[table].by_year
        version = self._version(table)
        self._declare(
            table,
            self._version_path(table, version),
            YEAR_COLUMN if is_partitioned else None,
        )
        if is_partitioned and version:
            self.spark.catalog.recoverPartitions(f"{self.name}.{table}")

    def _declare(self, name: str, folder: str, partition_column: str | None) -> None:
        table = self._tables[name]
        columns_ddl = ddl(
            {**table.columns, **({table.flag: "int DEFAULT 0"} if table.flag else {})}
        )
        partition_clause = (
            f"PARTITIONED BY ({partition_column} int)" if partition_column else ""
        )
        files.make_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}.{name} ({columns_ddl}) USING parquet "
            f"{partition_clause} LOCATION {_quote_sql_string(folder)}"
        )

    def _version(self, table: str) -> int:
        """Return the table's latest committed version, or 0 if it has never been written."""
        versions = [
            int(name.removeprefix(_VERSION_MARKER))
            for parity in (0, 1)
            for name in files.list_names(self.spark, self._version_path(table, parity))
            if name.startswith(_VERSION_MARKER)
        ]
        return max(versions, default=0)

    def _version_path(self, table: str, version: int) -> str:
        return f"{self._path(table)}/{'odd' if version % 2 else 'even'}"

    def _fits(self, existing_tables: list[str]) -> bool:
        return LOAD_LOG not in existing_tables

    def _path(self, table: str) -> str:
        return f"{self.location}/{table}"


class AppendOnlyDatabase(Database):
    """A database where each incremental load appends a ``load_id`` partition to every table.

    A load is staged without updating the catalog. It is committed by writing its ``load_log``
    partition, and only then are its partitions registered. Partial output from an interrupted load
    is never read and is overwritten by the next load, which reuses the same ID. Assumes a single
    writer.
    """

    def __init__(self, spark: SparkSession, location: str, name: str):
        super().__init__(spark, location, name)
        files.make_folder(spark, self._path(LOAD_LOG))

    def create_tables(self, tables: Mapping[str, Table]) -> None:
        """Create missing tables and register the partitions of all committed loads."""
        super().create_tables(tables)
        self._register(self._committed_loads())

    def next_load_id(self) -> int:
        """Return the ID for the next load."""
        return max(self._committed_loads(), default=0) + 1

    def stage(self, load_id: int, table: str, df: DataFrame) -> DataFrame:
        """Write a table's partition for a load without exposing it to readers, and read it back."""
        columns = self._tables[table].columns
        path = f"{self._path(table)}/load_id={load_id}"
        df.select(*columns).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(ddl(columns)).parquet(files.escape_glob(path))

    def commit(self, load_id: int, log_entry: Mapping[str, object]) -> None:
        """Record a fully staged load in the load log and make it visible to readers."""
        log_df = from_records(self.spark, self._tables[LOAD_LOG].columns, [log_entry])
        self.stage(load_id, LOAD_LOG, log_df)
        self._register([load_id])

    def _fits(self, existing_tables: list[str]) -> bool:
        return not existing_tables or LOAD_LOG in existing_tables

    def _committed_loads(self) -> list[int]:
        partitions = files.list_committed_folders(self.spark, self._path(LOAD_LOG))
        return [int(partition.removeprefix("load_id=")) for partition in partitions]

    def _register(self, load_ids: list[int]) -> None:
        if not load_ids:
            return
        partition_specs = " ".join(
            f"PARTITION (load_id = {load_id})" for load_id in load_ids
        )
        for table in self._tables:
            self.spark.sql(
                f"ALTER TABLE {self.name}.{table} ADD IF NOT EXISTS {partition_specs}"
            )

    def _create_table(self, table: str) -> None:
        self._declare(table, self._path(table), "load_id")


def is_append_only(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains an ``AppendOnlyDatabase``."""
    return files.exists(spark, f"{location}/{LOAD_LOG}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

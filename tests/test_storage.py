"""Tests for the checkpoint directory, keyed tables and the catalog database."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from fundloom.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    get_checkpoint_dir,
)
from fundloom.sources import csv_files
from fundloom.sources.database import AppendOnlyDatabase, Database
from fundloom.sources.keyed_table import KeyedTable
from fundloom.star_schema import Table
from tests.helpers import day, make_df, get_physical_plan, collect_rows

COLUMNS = {"key": "int", "value": "string"}


def pairs(spark, *rows):
    return make_df(spark, "key int, value string", rows)


def test_scratch_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "label").startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(KeyError):
        run_concurrently(spark, [spark.range(1).count, Mock(side_effect=KeyError)])


def test_upsert_inserts_updates_and_compacts(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"], compact_after=3)
    assert collect_rows(keyed_table.read()) == []
    keyed_table.upsert(pairs(spark, (1, "a"), (2, "a")))
    keyed_table.upsert(pairs(spark, (2, "b"), (3, "b")))
    keyed_table.upsert(pairs(spark, (2, None)))
    assert collect_rows(keyed_table.read()) == [(1, "a"), (2, None), (3, "b")]
    assert keyed_table.superseded_paths() == []

    keyed_table.upsert(pairs(spark))
    assert collect_rows(keyed_table.read()) == [(1, "a"), (2, None), (3, "b")]
    assert len(keyed_table.superseded_paths()) == 4


def test_uncommitted_upsert_is_ignored_and_does_not_block_writes(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    keyed_table.replace(pairs(spark, (1, "a")))
    keyed_table.upsert(pairs(spark, (1, "half-written"), (2, "half-written")))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_rows(keyed_table.read()) == [(1, "a")]

    keyed_table.upsert(pairs(spark, (3, "c")))
    assert collect_rows(keyed_table.read()) == [(1, "a"), (3, "c")]


def test_reregistered_table_keeps_data_and_flag_defaults_to_zero(spark, tmp_path):
    location = str(tmp_path / "it's here")
    tables = {"t": Table(COLUMNS, flag="key")}
    first_db = Database(spark, location, "first_catalog")
    first_db.create_tables(tables)
    first_db.replace("t", pairs(spark, (1, "a")).select("value", "key"))
    spark.sql("INSERT INTO first_catalog.t (value) VALUES ('b')")

    second_db = Database(spark, location, "second_catalog")
    second_db.create_tables(tables)
    assert collect_rows(second_db.read("t")) == [(0, "b"), (1, "a")]


def test_database_name_cannot_be_reused_for_another_location(spark, tmp_path):
    Database(spark, str(tmp_path / "one"), "taken")
    with pytest.raises(ValueError, match="already exists"):
        Database(spark, str(tmp_path / "two"), "taken")


def test_full_and_incremental_loads_cannot_share_a_location(spark, tmp_path):
    full_dir = str(tmp_path / "full")
    incremental_dir = str(tmp_path / "growing")
    Database(spark, full_dir, "full_kind").create_tables({"t": Table(COLUMNS)})
    AppendOnlyDatabase(spark, incremental_dir, "growing_kind")
    for database_cls, location in (
        (AppendOnlyDatabase, full_dir),
        (Database, incremental_dir),
    ):
        with pytest.raises(ValueError, match="cannot share"):
            database_cls(spark, location, "other_kind")


def test_csv_round_trip_distinguishes_null_empty_and_blank_strings(spark, tmp_path):
    rows = [(None, None), (1, None), (2, ""), (3, " "), (4, "null")]
    path = csv_files.write_csv(pairs(spark, *rows), str(tmp_path), "texts")
    assert collect_rows(csv_files.read_csv(spark, path, COLUMNS)) == rows


def test_compaction_skips_base_larger_than_deltas(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"], compact_after=2)
    keyed_table.replace(pairs(spark, *[(key, "a") for key in range(4)]))
    for value in "bc":
        keyed_table.upsert(pairs(spark, (1, value)))
    assert collect_rows(keyed_table.read(), "value") == [("a",), ("a",), ("a",), ("c",)]
    assert [path[-9:] for path in keyed_table.superseded_paths()] == [
        "2-changes",
        "3-changes",
    ]


def test_failed_replace_preserves_rows_and_year_filter_prunes_partitions(spark):
    database = Database.scratch(spark)
    schema = "amfi_code bigint, date_key date"
    database.create_tables(
        {"t": Table({"amfi_code": "bigint", "date_key": "date"}, by_year=True)}
    )
    for rows in ([(9, day(-900))], [], [(1, day(1)), (2, day(400))]):
        database.replace("t", make_df(spark, schema, rows))
    with pytest.raises(Exception, match="stopped"):
        database.replace(
            "t", database.read("t").filter("raise_error('stopped') IS NULL")
        )
    assert collect_rows(database.read("t")) == [(1, day(1)), (2, day(400))]
    year_df = database.read("t", years=[2025])
    assert collect_rows(year_df) == [(2, day(400))]
    assert re.search(
        r"PartitionFilters: \[[^\]]*date_year\S* = 2025", get_physical_plan(year_df)
    )

"""Tests for reading CSV by column name. All files, including malformed ones, are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from fundloom.errors import MalformedFileError
from fundloom.jobs.clean_export import clean_export
from fundloom.jobs.flat_load import load_flat_table
from fundloom.jobs.incremental_load import MALFORMED_TABLE, IncrementalLoader
from fundloom.schemas import EXPORT_COLUMNS
from fundloom.sources.csv_files import read_csv, read_export
from fundloom.sources.database import LOAD_LOG, AppendOnlyDatabase, Database
from fundloom.streaming.transactions import CleanTransactions
from tests.helpers import RAW_ROW, read_csv_parts, collect_rows

STRING_COLUMNS = {"a": "string", "b": "string"}
VALID_RECORD = ",".join(RAW_ROW[name] for name in EXPORT_COLUMNS)
EXTRA_FIELDS_RECORD = VALID_RECORD.replace(",100,", ",1,25,000,")


@pytest.fixture
def export(tmp_path) -> str:
    """Write an export with LF/CRLF duplicates, a distinct row and unquoted commas in an amount."""
    distinct_record = VALID_RECORD.replace(",100,", ",200,").replace("12.5", '""')
    (tmp_path / "inbox").mkdir()
    text = f"{','.join(EXPORT_COLUMNS)}\r\n{VALID_RECORD}\n{VALID_RECORD}\r\n  \n{distinct_record}\n{EXTRA_FIELDS_RECORD}\n"
    (tmp_path / "inbox/export.csv").write_bytes(text.encode())
    return str(tmp_path / "inbox")


@pytest.mark.parametrize("split_bytes", ["300", "1m"])
@pytest.mark.parametrize("breaks", [[], ["\n", "\r\n", "\r", "\n\n", "\n" + "y" * 400]])
def test_matches_python_csv_reader_for_any_split_size(
    spark, tmp_path, configure, split_bytes, breaks
):
    rng = random.Random(0)

    def make_field():
        quoted = "".join(rng.choices(["x", ",", '""', " ", *breaks], k=3))
        return rng.choice([f'"{quoted}"', '5" pipe', " é\x01", "#"])

    line_endings = ["\n", "\r\n", "\r", "\n \r\n"]
    text = "a,b\r\n" + "".join(
        f"{make_field()},{make_field()}{rng.choice(line_endings)}" for _ in range(60)
    )
    (tmp_path / "t.csv").write_bytes(text.encode())
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    result_df = read_csv(spark, str(tmp_path / "t.csv"), STRING_COLUMNS)
    _, *expected = [
        tuple(r) for r in csv.reader(io.StringIO(text, newline="")) if len(r) == 2
    ]
    assert collect_rows(result_df) == sorted(expected)
    assert split_bytes == "1m" or result_df.rdd.getNumPartitions() > 2


def test_resolves_columns_by_name_per_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("b,extra,a\n2,x,1\n")
    (tmp_path / "two.csv").write_text("A,b\n3,4\n5\n")
    assert collect_rows(read_csv(spark, str(tmp_path), STRING_COLUMNS)) == [
        ("1", "2"),
        ("3", "4"),
        ("5", None),
    ]


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ("a,c\n1,2\n", MalformedFileError, "no column b"),
        ('a,b\n1,"2\n3,4\n', MalformedFileError, "quote stays open"),
        ("a,b\n1,2,3\n", Exception, "more fields than its header: 1,2,3"),
    ],
)
def test_raises_on_malformed_file(spark, tmp_path, text, error, message):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(error, match=message):
        read_csv(spark, str(tmp_path), STRING_COLUMNS).collect()


def test_clean_export_quarantines_malformed_record(spark, tmp_path, export):
    assert collect_rows(clean_export(spark, export, str(tmp_path)), "amount_inr") == [
        (100,),
        (200,),
    ]
    quarantined_rows = read_csv_parts(tmp_path / "misshapen_records.csv")
    assert quarantined_rows == [
        {"record": EXTRA_FIELDS_RECORD, "reject_reason": "field_count"}
    ]
    assert (
        "| Too few or too many fields | 1 |"
        in (tmp_path / "cleaning_log.md").read_text()
    )


def test_incremental_load_quarantines_malformed_record(spark, export):
    warehouse = AppendOnlyDatabase.scratch(spark)
    IncrementalLoader(warehouse).load("monday", read_export(spark, export))
    assert collect_rows(warehouse.read(MALFORMED_TABLE), "record") == [
        (EXTRA_FIELDS_RECORD,)
    ]
    assert collect_rows(
        warehouse.read(LOAD_LOG), "n_received", "n_misshapen", "n_loaded"
    ) == [(4, 1, 2)]


def test_streaming_job_quarantines_malformed_record(spark, tmp_path, export):
    job = CleanTransactions(spark, str(tmp_path))
    assert collect_rows(job.catch_up(job.arrivals(export, "csv")), "amount_inr") == [
        (100,),
        (200,),
    ]
    (quarantined_row,) = read_csv_parts(Path(tmp_path, "misshapen_records/batch_0.csv"))
    assert quarantined_row["record"].strip() == EXTRA_FIELDS_RECORD


def test_flat_load_reads_quoted_empty_numeric_field_as_null(spark, export):
    loaded_df = load_flat_table(Database.scratch(spark), export)
    assert collect_rows(loaded_df, "annual_income_lakh") == [(None,), (12.5,), (12.5,)]

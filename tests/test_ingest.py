"""Tests for CSV folder ingestion. All files, including the malformed ones, are synthetic."""

import logging
from datetime import date, datetime

import pytest
from fundloom.sources.csv_folder import (
    dataset_name,
    find_dataset,
    load_csv_file,
    load_csv_folder,
)
from tests.helpers import collect_rows

# File content and its expected (row count, header), or None if loading should fail.
CSV_CASES = {
    "plain": ("a,b\n1,2\n1,2", (2, "a,b")),
    "header_only": ("a,b\n", (0, "a,b")),
    "byte_order_mark": ('\N{BYTE ORDER MARK}"a",b\r\n1,2\r\n', (1, "a,b")),
    "blank_lines": ("\n\na,b\n\n1,2\n \n,\n\n", (2, "a,b")),
    "short_record": ("a,b,c\n1\n", (1, "a,b,c")),
    "one_column": ('a\n1\n\n""\n', (2, "a")),
    "odd_names": ("a,,A,x.y\n1,2,3,4\n", (1, "a,,A,x.y")),
    "repeated_header": ("a,b\na,b\n", (1, "a,b")),
    "quoted": ('a,"b,c"\n"x, ""y""\n\nz",2\n3\n', (2, "a,b,c")),
    "mixed_line_ends": (
        '\N{BYTE ORDER MARK}\r\na,b\r\n1,"x\r\ny"\n\r\n2,3\n4,5\r\n',
        (3, "a,b"),
    ),
    "quote_inside_field": ('a,b\n5" pipe,2\n', (1, "a,b")),
    "quote_on_own_line": ('a,b\n1,"\n"\n', (1, "a,b")),
    "wild[card]": ("a\n1\n", (1, "a")),
    "_underscore": ("a\n1\n", (1, "a")),
    ".dot": ("a\n1\n", (1, "a")),
    "t 10:30": ("a\n1\n", (1, "a")),
    "quoted_blank": ('a\n" "\n \n', (1, "a")),
    "empty": ("", None),
    "only_blank": ("\N{BYTE ORDER MARK}\n\r\n", None),
    "long_record": ("a,b\n1,2,3\n", None),
    "trailing_comma": ("a,b\n1,2,\n", None),
    "long_multiline_record": ('a,b\n1,"x\ny",3\n', None),
    "open_quote": ('a,b\n1,"x\n2,3\n', None),
    "open_after_closed": ('a,b\n1,"x\ny"\n2,"z""\n', None),
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    for name, (content, _) in CSV_CASES.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    (folder / "notes.txt").write_text("not a table")
    (folder / "upper.CSV").write_text("a\n1\n")
    return {file.dataset: file for file in load_csv_folder(spark, str(folder))}


def test_loads_only_files_with_csv_extension(loaded):
    assert set(loaded) == set(CSV_CASES)


@pytest.mark.parametrize("name", CSV_CASES)
def test_reports_row_count_and_header_or_error(loaded, name):
    file = loaded[name]
    assert (None if file.error else (file.n_rows, ",".join(file.header))) == CSV_CASES[
        name
    ][1]


def test_preserves_quoted_field_content(loaded):
    assert collect_rows(loaded["quoted"].rows) == [("3", None), ('x, "y"\n\nz', 2)]


def test_detects_unclosed_quote_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = "a,b\n" + '1,"x\n"\n' * 150
    (tmp_path / "closed.csv").write_text(records)
    (tmp_path / "open.csv").write_text(records + '2,"y\n' + "3,4\n" * 100)
    valid_file, malformed_file = load_csv_folder(spark, str(tmp_path))
    assert (valid_file.n_rows, malformed_file.error) == (150, "a quote stays open")


def test_schema_inference_picks_narrowest_compatible_type(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "whole,number,flag,day,moment,mixed,nothing\n"
        "1,1,true,2024-01-01,2024-01-01,1,\n"
        ",2.5e0,False,,2024-01-01 10:00:00,2024-01-01,\n"
    )
    assert collect_rows(load_csv_file(spark, str(tmp_path), "t.csv").rows) == [
        (None, 2.5, False, None, datetime(2024, 1, 1, 10), "2024-01-01", None),
        (1, 1.0, True, date(2024, 1, 1), datetime(2024, 1, 1), "1", None),
    ]


def test_year_month_and_time_only_values_remain_strings(spark, tmp_path):
    (tmp_path / "t.csv").write_text("month,time\n2024-03,10:00:00\n")
    assert collect_rows(load_csv_file(spark, str(tmp_path), "t.csv").rows) == [
        ("2024-03", "10:00:00")
    ]


@pytest.mark.parametrize(
    ("file_name", "dataset"),
    [
        ("03_aum (12).csv", "aum"),
        ("1_2_a.csv", "2_a"),
        ("2024.csv", "2024"),
        ("a(1).csv", "a(1)"),
    ],
)
def test_derives_dataset_name_from_file_name(file_name, dataset):
    assert dataset_name(file_name) == dataset


def test_find_dataset_requires_exactly_one_matching_file(spark, tmp_path):
    for name in ("01_prices.csv", "01_prices (1).csv"):
        (tmp_path / name).write_text("a\n")
    for dataset in ("prices", "absent"):
        with pytest.raises(FileNotFoundError):
            find_dataset(spark, str(tmp_path), dataset)

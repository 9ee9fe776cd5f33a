"""Load a directory of CSV files with schema inference.

Spark's CSV reader is permissive: it drops extra fields and lets an unclosed quote consume the rest
of the file. This module detects such files and reports them as failed without affecting the others.
"""

import re
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.errors import MalformedFileError
from fundloom.functions.parsing import NUMBER, matches_fully, parse_moment
from fundloom.functions.text import empty_to_null
from fundloom.schemas import MALFORMED_RECORD_COLUMN
from fundloom.session import materialize_columns, run_concurrently, new_scratch_path
from fundloom.sources import files
from fundloom.sources.csv_quotes import has_more_fields
from fundloom.sources.csv_records import parse_records, read_records

# Type bitmasks, narrowest first. A type can be widened to any type whose mask contains its bits.
_TYPE_BITS = {
    "int": 0b1,
    "bigint": 0b11,
    "double": 0b111,
    "boolean": 0b1000,
    "date": 0b10000,
    "timestamp_ntz": 0b110000,
    "string": 0b1111111,
}


@dataclass(frozen=True)
class CsvFile:
    """The result of loading one file: typed ``rows``, row count and header, or an ``error``."""

    file_name: str
    rows: DataFrame | None = None
    n_rows: int | None = None
    header: tuple[str, ...] | None = None
    error: str | None = None

    @property
    def dataset(self) -> str:
        """The dataset name derived from the file name."""
        return dataset_name(self.file_name)


def dataset_name(file_name: str) -> str:
    """Strip the numeric prefix, copy suffix and extension: ``03_aum (1).csv`` becomes ``aum``."""
    return re.sub(r"^[0-9]+_|( \([0-9]+\))?\.csv\Z", "", file_name)


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List file and directory names ending in ``.csv``; empty if ``folder`` does not exist."""
    return [name for name in files.list_names(spark, folder) if name.endswith(".csv")]


def find_dataset(spark: SparkSession, folder: str, dataset: str) -> str:
    """Return the path of the CSV file for ``dataset``; exactly one must exist in ``folder``."""
    matches = [
        name for name in list_csv_files(spark, folder) if dataset_name(name) == dataset
    ]
    if len(matches) != 1:
        raise FileNotFoundError(
            f"Expected one CSV file for {dataset} in {folder}, found {matches}"
        )
    return files.escape_glob(f"{folder}/{matches[0]}")


def load_csv_folder(spark: SparkSession, folder: str) -> list[CsvFile]:
    """Load all CSV files in ``folder`` concurrently, inferring their schemas."""
    jobs = [
        partial(load_csv_file, spark, folder, name)
        for name in list_csv_files(spark, folder)
    ]
    return run_concurrently(spark, jobs)


def load_csv_file(spark: SparkSession, folder: str, file_name: str) -> CsvFile:
    """Load one file, reporting a missing header, unclosed quote or extra fields in ``error``."""
    path = f"{folder}/{file_name}"
    try:
        if file_name.startswith(("_", ".")) or ":" in file_name:
            # Spark's readers skip or reject these file names, so read a renamed copy.
            path = files.create_temp_copy(
                spark, path, new_scratch_path(spark, "renamed")
            )
        return CsvFile(file_name, *_load_csv_file(spark, files.escape_glob(path)))
    except (MalformedFileError, PySparkException, Py4JJavaError) as error:
        return CsvFile(file_name, error=str(error))


def _load_csv_file(
    spark: SparkSession, path: str
) -> tuple[DataFrame, int, tuple[str, ...]]:
    by_header = read_records(spark, path)
    if len(by_header) != 1:
        raise MalformedFileError(
            "its parts' headers differ" if by_header else "there is no header"
        )
    ((header, records_df),) = by_header.items()
    raw_df = materialize_columns(parse_records(records_df, ["string"] * len(header)))
    fields = raw_df.columns[: len(header)]
    is_malformed = has_more_fields(F.col(MALFORMED_RECORD_COLUMN), len(header))
    aggs = [F.bit_or(_cell_type_bits(F.col(field))) for field in fields]
    n_rows, n_malformed, *masks = raw_df.agg(
        F.count("*"), F.count_if(is_malformed), *aggs
    ).first()
    if n_malformed:
        raise MalformedFileError(
            f"{n_malformed} record(s) have more fields than the header"
        )
    typed_cols = [
        F.col(field).try_cast(_narrowest_type(mask))
        for field, mask in zip(fields, masks)
    ]
    return (
        raw_df.select(typed_cols).toDF(*_deduplicate_column_names(header)),
        n_rows,
        header,
    )


def _cell_type_bits(col: Column) -> Column:
    """Return each value's type bitmask. Partial ISO dates such as 2024-03 count as strings."""
    is_integer = matches_fully(col, r"[+-]?[0-9]{1,18}")
    is_datetime = parse_moment(col).isNotNull()
    type_checks = {
        "int": is_integer & col.try_cast("bigint").between(-(2**31), 2**31 - 1),
        "bigint": is_integer,
        "double": matches_fully(
            col, rf"(?![+-]?[0-9]+\z){NUMBER}|NaN|[+-]?Inf(inity)?"
        ),
        "boolean": F.lower(col).isin("true", "false"),
        "date": (F.length(col) == len("yyyy-MM-dd")) & is_datetime,
        "timestamp_ntz": is_datetime,
    }
    mask = F.when(empty_to_null(col).isNull(), 0)
    for data_type, condition in type_checks.items():
        mask = mask.when(condition, _TYPE_BITS[data_type])
    return mask.otherwise(_TYPE_BITS["string"])


def _narrowest_type(mask: int | None) -> str:
    return next(
        (name for name, bits in _TYPE_BITS.items() if mask and not mask & ~bits),
        "string",
    )


def _deduplicate_column_names(header: tuple[str, ...]) -> list[str]:
    """Append the column index to empty or duplicate names, comparing case-insensitively."""
    lower_names = [name.lower() for name in header]
    return [
        (
            name
            if name and lower_names.count(name.lower()) == 1
            else f"{name or '_c'}{index}"
        )
        for index, name in enumerate(header)
    ]

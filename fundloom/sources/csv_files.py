"""Read and write CSV files with a header and a known schema.

Output is a directory ``<name>.csv`` of part files, each with a header. Sort order is preserved
when the part files are read in name order, so there is no need to coalesce to one partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fundloom.errors import MalformedFileError
from fundloom.functions.parsing import matches_fully
from fundloom.functions.text import empty_to_null
from fundloom.operators.frames import from_records, union_all, with_columns_no_pushdown
from fundloom.schemas import EXPORT_COLUMNS, MALFORMED_RECORD_COLUMN, Columns, ddl
from fundloom.sources.csv_quotes import has_more_fields
from fundloom.sources.csv_records import (
    DIALECT,
    parse_records,
    read_records,
    received_at,
)

REPORT_PLACES = 4
ROWS_PER_PART = 1_000_000

# Columns added by the readers, so they are not required in the input file.
_SUPPLIED = (MALFORMED_RECORD_COLUMN, "received_at")

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_PART,
}


def read_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read ``columns`` by name from a CSV file or directory, treating empty fields as null.

    Files may order columns differently and include extra ones. A record with too many fields fails
    the read, as its values may be misaligned, unless ``columns`` includes ``misshapen_record``.
    """
    dfs = []
    for header, records_df in read_records(spark, path).items():
        names = [name.strip().lower() for name in header]
        field_by_name = {name: f"field_{names.index(name)}" for name in names}
        if missing := [name for name in columns if name not in (*names, *_SUPPLIED)]:
            raise MalformedFileError(f"{path} has no column {', '.join(missing)}")
        parsed_df = parse_records(
            records_df, [columns.get(name, "string") for name in names]
        )
        aliased_cols = [
            F.col(field_by_name.get(name, name)).alias(name) for name in columns
        ]
        dfs.append(
            _fail_on_extra_fields(parsed_df, columns, names).select(aliased_cols)
        )
    return union_all(dfs) if dfs else from_records(spark, columns, [])


def read_csv_stream(
    reader: DataStreamReader, inbox: str, columns: Columns
) -> DataFrame:
    """Like ``read_csv``, but streaming; files must have exactly these columns, in this order.

    Each file is read by a single task. All data fields of a malformed record are null.
    """
    names = [name for name in columns if name not in _SUPPLIED]
    schema = ddl(dict.fromkeys([*names, MALFORMED_RECORD_COLUMN], "string"))
    # Split records on LF. With CRLF, the CR is trimmed below; blank lines are skipped as comments.
    raw = reader.options(**DIALECT).csv(
        inbox, schema, multiLine=True, lineSep="\n", comment="\r"
    )
    last = F.col(names[-1])
    malformed = F.col(MALFORMED_RECORD_COLUMN)
    trimmed = F.when(
        last.endswith("\r"), empty_to_null(F.rtrim(last, F.lit("\r")))
    ).otherwise(last)
    fields = F.array(*names[:-1], trimmed)
    df = with_columns_no_pushdown(raw.select("*", received_at()), {"fields": fields})
    is_header = F.col("fields") == F.lit(names)
    looks_like_header = F.size(F.array_intersect("fields", F.lit(names))) > 1
    header_error = F.raise_error(
        f"A file in {inbox} lacks the header {','.join(names)}"
    )
    is_data_row = F.when(is_header, False).when(looks_like_header, header_error)
    df = df.filter(
        is_data_row.otherwise(malformed.isNull() | ~matches_fully(malformed, r"\s*"))
    )
    typed_cols = {
        name: F.when(malformed.isNull(), F.col("fields")[index].try_cast(columns[name]))
        for index, name in enumerate(names)
    }
    return (
        _fail_on_extra_fields(df, columns, names)
        .withColumns(typed_cols)
        .select(*columns)
    )


def _fail_on_extra_fields(
    df: DataFrame, columns: Columns, header: Sequence[str]
) -> DataFrame:
    if MALFORMED_RECORD_COLUMN in columns:
        return df
    malformed = F.col(MALFORMED_RECORD_COLUMN)
    error = F.raise_error(
        F.concat(F.lit("A record has more fields than its header: "), malformed)
    )
    return df.filter(
        F.when(has_more_fields(malformed, len(header)), error).otherwise(True)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the transaction export as 13 string columns.

    An additional ``misshapen_record`` column holds the raw text of any record with too few or too
    many fields, and is null otherwise.
    """
    return read_csv(spark, path, {**EXPORT_COLUMNS, MALFORMED_RECORD_COLUMN: "string"})


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write ``rows`` to ``<name>.csv``, overwriting any existing output, and return the path."""
    path = f"{folder}/{name}.csv"
    rows.write.options(**WRITE_OPTIONS).mode("overwrite").csv(path)
    return path


def write_report(
    rows: DataFrame, folder: str, name: str, scale: int = REPORT_PLACES
) -> str:
    """Like ``write_csv``, but round double columns (half to even) for readability."""
    rounded_cols = {
        col: F.bround(col, scale) for col, dtype in rows.dtypes if dtype == "double"
    }
    return write_csv(rows.withColumns(rounded_cols), folder, name)

"""Test data builders and result comparison helpers."""

import csv
import json
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.schemas import EXPORT_COLUMNS, INPUT_TABLES, ddl

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

# A synthetic transaction that passes every validation rule; tests override fields as needed.
RAW_ROW = {
    "investor_id": "INV1",
    "transaction_date": "2024-01-15",
    "amfi_code": "7",
    "transaction_type": "SIP",
    "amount_inr": "100",
    "state": "North",
    "city": "Northtown",
    "city_tier": "T30",
    "age_group": "26-35",
    "gender": "Female",
    "annual_income_lakh": "12.5",
    "payment_mode": "UPI",
    "kyc_status": "Verified",
    "received_at": datetime(2024, 1, 16, 3),
}


def day(number: int) -> date:
    """Return the n-th date of the test calendar, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=number)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct)


def evaluate_column_function(
    spark: SparkSession, function: Callable[..., Column], schema: str, inputs: Iterable
) -> dict:
    """Map each input (a value or a tuple of values) to the column function's result."""
    inputs = list(inputs)
    df = make_df(
        spark, schema, [item if isinstance(item, tuple) else (item,) for item in inputs]
    )
    results = df.select(function(*map(F.col, df.columns))).collect()
    return {item: result for item, (result,) in zip(inputs, results)}


def table(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build an input table from complete tuples or from dicts, with null for missing columns."""
    columns = INPUT_TABLES[name]
    full_rows = [
        tuple(map(row.get, columns)) if isinstance(row, dict) else row for row in rows
    ]
    return make_df(spark, ddl(columns), full_rows)


def make_raw_transactions(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one raw transaction per override, using ``RAW_ROW`` for the defaults."""
    return table(
        spark, "raw_transactions", [RAW_ROW | override for override in overrides]
    )


def make_transactions(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one typed transaction per override, defaulting to a valid SIP of 100 on day 1."""
    defaults = RAW_ROW | {
        "transaction_date": day(1),
        "amfi_code": 7,
        "annual_income_lakh": None,
    }
    rows = [defaults | override for override in overrides]
    for row in rows:
        row["amount_inr"] = (
            None if row["amount_inr"] is None else Decimal(row["amount_inr"])
        )
    return table(spark, "investor_transactions", rows)


def make_nav_payload(
    fetch_id: int, body: dict | str | None, hour: int = 0, **fields
) -> dict:
    """Build a mock NAV API response for scheme 7. A dict body maps dates to NAVs."""
    if isinstance(body, dict):
        body = json.dumps(
            {"data": [{"date": nav_date, "nav": nav} for nav_date, nav in body.items()]}
        )
    return {
        "fetch_id": fetch_id,
        "scheme_code": 7,
        "scheme_name": "Seven",
        "fetched_at": datetime(2024, 2, 1, hour),
        "http_status": 200,
        "body": body,
    } | fields


def make_price_history(
    spark: SparkSession, series: dict, name: str = "nav_history"
) -> DataFrame:
    """Build a price table from each series' consecutive daily values. None skips a day."""
    rows = [
        (key, day(day_number), float(value))
        for key, values in series.items()
        for day_number, value in enumerate(values, start=1)
        if value is not None
    ]
    return table(spark, name, rows)


def prices_from_returns(returns: Iterable[float]) -> list[float]:
    """Compound daily returns into a price series starting at 100."""
    return list(
        accumulate(returns, lambda price, ret: price * (1 + ret), initial=100.0)
    )


def write_export(path: Path, *overrides: dict) -> str:
    """Write a CSV export of ``RAW_ROW`` variants and return its path."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, EXPORT_COLUMNS, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(RAW_ROW | override for override in overrides)
    return str(path)


def read_csv_parts(output_dir: Path | str) -> list[dict]:
    """Read the records of a directory's CSV part files in filename order, without Spark."""
    records = []
    for part in sorted(Path(output_dir).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return _sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with untruncated scan filters."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def assert_rows_equal(
    actual: Sequence[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
):
    """Assert that rows match in any order, comparing floats within ``tolerance``."""
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), expected):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    connection = connect_duckdb(data_dir)
    return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9):
    """Assert that the DataFrame's column names, types and rows match those of a DuckDB query."""
    sql_schema = query_duckdb(f"DESCRIBE {sql}", data_dir)
    assert df.dtypes == [(name, _spark_type(dtype)) for name, dtype, *_ in sql_schema]
    assert_rows_equal(collect_rows(df), query_duckdb(sql, data_dir), tolerance)


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPE_NAMES.get(duckdb_type.lower(), duckdb_type.lower())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, list | tuple):
            return 1, [sort_key(item) for item in value]
        if isinstance(value, float) and math.isnan(value):
            return 2, 0
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=sort_key)


def _values_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_equal(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected

"""Incrementally load the vendor's undated performance sheets into the warehouse.

Each sheet overwrites only the rows for its as-of date. Fund attributes from every sheet are
retained, so the resulting fund dimension is independent of load order.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.errors import ReconciliationError
from fundloom.functions.text import empty_to_null
from fundloom.operators import constraints, star
from fundloom.operators.constraints import REJECT_REASON
from fundloom.operators.ordering import assign_surrogate_key
from fundloom.schemas import MALFORMED_RECORD_COLUMN, Columns
from fundloom.session import materialize, run_concurrently
from fundloom.sources.csv_files import read_csv
from fundloom.sources.database import Database
from fundloom.star_schema import STAR_TABLES, Table

log = logging.getLogger(__name__)

FACT_TABLE = "fact_performance"
DESCRIPTIONS_TABLE = "sheet_descriptions"
REJECTED_ROWS_TABLE = "rejected_sheet_rows"

# Maps each text attribute of the fund dimension to its source column in the sheet.
_TEXT_ATTRIBUTE_SOURCES = {
    "scheme_name": "scheme_name",
    "fund_house": "fund_house",
    "sub_category": "category",
}
_ATTRIBUTE_COLUMNS: Columns = {
    **dict.fromkeys(_TEXT_ATTRIBUTE_SOURCES, "string"),
    "expense_ratio": "double",
}
_SHEET_STRING_COLUMNS = [
    *_TEXT_ATTRIBUTE_SOURCES.values(),
    *(source for source, _ in star.PERFORMANCE_FIGURES.values()),
]
_SHEET_COLUMNS: Columns = {
    "amfi_code": "bigint",
    **dict.fromkeys([*_SHEET_STRING_COLUMNS, MALFORMED_RECORD_COLUMN], "string"),
}
_TABLES = {
    **{name: STAR_TABLES[name] for name in ("dim_fund", "dim_date", FACT_TABLE)},
    DESCRIPTIONS_TABLE: Table(
        {"amfi_code": "bigint", "date_key": "date", **_ATTRIBUTE_COLUMNS}
    ),
    REJECTED_ROWS_TABLE: Table(
        {"date_key": "date", **_SHEET_COLUMNS, REJECT_REASON: "string"}
    ),
}


def load_vendor_sheet(warehouse: Database, sheet_path: str, as_of: date) -> None:
    """Load the CSV sheet at ``sheet_path`` as the vendor's metrics for ``as_of``.

    Rows without a fund code or with the wrong number of fields go to ``rejected_sheet_rows``, and
    duplicate rows for a fund are merged into one fact. Dimensions are written before facts and
    surrogate keys are stable, so the load is idempotent and safe to rerun after a failure.
    """
    spark = warehouse.spark
    warehouse.create_tables(_TABLES)
    rules = {
        "code_required": F.isnotnull("amfi_code"),
        "field_count": F.isnull(MALFORMED_RECORD_COLUMN),
    }
    sheet_df = materialize(
        read_csv(spark, sheet_path, _SHEET_COLUMNS)
        .withColumns({name: empty_to_null(name) for name in _SHEET_STRING_COLUMNS})
        .withColumns(
            {
                "date_key": F.lit(as_of),
                REJECT_REASON: constraints.violated_rule_names(rules),
            }
        )
    )
    accepted_df = constraints.filter_accepted_rows(sheet_df)
    metrics_df = star.parse_performance_figures(
        accepted_df.withColumnRenamed("date_key", "as_of_date")
    )
    text_attrs_df = accepted_df.groupBy("amfi_code").agg(
        *[F.max(source).alias(name) for name, source in _TEXT_ATTRIBUTE_SOURCES.items()]
    )
    is_sheet_date = F.col("date_key") == as_of

    def replace_sheet_rows(table: str, new_df: DataFrame) -> DataFrame:
        existing_df = warehouse.read(table)
        return existing_df.filter(~is_sheet_date).union(
            new_df.select(*existing_df.columns)
        )

    descriptions_df = replace_sheet_rows(
        DESCRIPTIONS_TABLE, metrics_df.join(text_attrs_df, "amfi_code")
    )
    dim_date = warehouse.read("dim_date")
    tables = {
        DESCRIPTIONS_TABLE: descriptions_df,
        REJECTED_ROWS_TABLE: replace_sheet_rows(
            REJECTED_ROWS_TABLE, constraints.rejected(sheet_df)
        ),
        "dim_fund": _apply_latest_attributes(
            warehouse.read("dim_fund"), descriptions_df
        ),
        "dim_date": dim_date.union(
            star.build_dim_date([accepted_df]).join(dim_date, "date_key", "anti")
        ),
    }
    write_tasks = [partial(warehouse.replace, name, df) for name, df in tables.items()]
    facts_df, *_ = run_concurrently(
        spark,
        [
            partial(_assign_surrogate_keys, metrics_df, warehouse.read(FACT_TABLE)),
            *write_tasks,
        ],
    )
    warehouse.replace(FACT_TABLE, replace_sheet_rows(FACT_TABLE, facts_df))

    written_dfs = [
        warehouse.read(table).filter(is_sheet_date)
        for table in (FACT_TABLE, REJECTED_ROWS_TABLE)
    ]
    duplicate_count_df = accepted_df.agg(F.count("*") - F.count_distinct("amfi_code"))
    n_read, n_loaded, n_rejected, (n_merged,) = run_concurrently(
        spark,
        [sheet_df.count, *(df.count for df in written_dfs), duplicate_count_df.first],
    )
    message = f"{n_read} rows read, {n_loaded} loaded, {n_merged} merged, {n_rejected} rejected"
    if n_read != n_loaded + n_merged + n_rejected:
        raise ReconciliationError(message)
    log.info("Sheet of %s: %s", as_of, message)


def get_latest_vendor_metrics(warehouse: Database) -> DataFrame:
    """Return each fund's attributes, sheet and anomaly counts, and latest returns."""
    warehouse.create_tables(_TABLES)
    facts_by_fund = warehouse.read(FACT_TABLE).groupBy("amfi_code")
    summary_df = facts_by_fund.agg(
        F.count("*").alias("n_sheets"),
        F.sum("is_anomaly").alias("n_anomalous"),
        F.max("date_key").alias("last_date"),
        *[
            F.max_by(f"return_{n}y", "date_key").alias(f"return_{n}y")
            for n in (1, 3, 5)
        ],
    )
    return (
        warehouse.read("dim_fund")
        .select("amfi_code", *_ATTRIBUTE_COLUMNS)
        .join(summary_df, "amfi_code")
    )


def _apply_latest_attributes(
    dim_fund: DataFrame, descriptions_df: DataFrame
) -> DataFrame:
    """Set each attribute to its latest non-null sheet value, falling back to the current value."""

    def latest_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), F.col("date_key"))).alias(name)

    latest_df = descriptions_df.groupBy("amfi_code").agg(
        F.struct(*map(latest_non_null, _ATTRIBUTE_COLUMNS)).alias("new")
    )
    updates = {name: F.coalesce(f"new.{name}", name) for name in _ATTRIBUTE_COLUMNS}
    return dim_fund.join(latest_df, "amfi_code", "full").withColumns(updates)


def _assign_surrogate_keys(figures: DataFrame, stored: DataFrame) -> DataFrame:
    """Reuse the existing ``performance_id`` for each fund and date, or generate a new one."""
    join_keys = ["amfi_code", "date_key"]
    next_id = (stored.agg(F.max("performance_id")).first()[0] or 0) + 1
    new_df = assign_surrogate_key(
        figures.join(stored, join_keys, "anti"), "performance_id", join_keys, next_id
    )
    return figures.join(
        stored.select(*join_keys, "performance_id"), join_keys
    ).unionByName(new_df)

"""Full warehouse loads that overwrite the existing data.

Multi-table writes are not atomic, so all constraints are validated before the first write. A load
that fails partway is safe to rerun.
"""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row

from fundloom.conventions import CUTOFF_DATE
from fundloom.errors import ConstraintError, ReconciliationError
from fundloom.operators import constraints, star
from fundloom.operators.cleaning import clean_transactions
from fundloom.operators.flows import filter_valid_transactions
from fundloom.operators.reconciliation import (
    compute_control_totals,
    summarise_star_schema,
)
from fundloom.schemas import CLEAN_COLUMNS
from fundloom.session import materialize, materialize_columns, run_concurrently
from fundloom.sources.csv_files import read_csv
from fundloom.sources.database import Database
from fundloom.star_schema import (
    DIMENSIONS,
    REJECTED_TABLE_NAME,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)

log = logging.getLogger(__name__)

FULL_LOAD_INPUTS = (
    "raw_transactions",
    "nav_history",
    "scheme_performance",
    "fund_master",
    "market_holidays",
)


def load_transactions(warehouse: Database, source: str | DataFrame) -> DataFrame:
    """Load cleaned transactions into ``fact_transactions`` and the two dimensions.

    ``source`` is the path of the cleaned file, or a DataFrame already read from it.

    Returns control totals: row counts for the six tables and for the ``source`` and ``rejected``
    rows, plus total amounts for those that contain transactions.
    """
    spark = warehouse.spark
    warehouse.create_tables(WAREHOUSE_TABLES)
    if isinstance(source, str):
        source = read_csv(spark, source, CLEAN_COLUMNS)
    validated_df = materialize_columns(star.validate_fact_transactions(source))
    accepted_dfs = [constraints.filter_accepted_rows(validated_df)]
    dim_fund, dim_date, fact_transactions = run_concurrently(
        spark,
        [
            lambda: materialize(star.build_dim_fund(accepted_dfs)),
            lambda: materialize(star.build_dim_date(accepted_dfs)),
            lambda: star.build_fact_transactions(validated_df),
        ],
    )
    tables = {
        "dim_fund": dim_fund,
        "dim_date": dim_date,
        "fact_transactions": fact_transactions,
    }
    _publish(warehouse, tables, constraints.rejected(validated_df))
    stored_tables = {
        **warehouse.read_all(STAR_TABLES),
        "rejected": warehouse.read(REJECTED_TABLE_NAME),
    }
    totals_df = materialize(
        compute_control_totals({**stored_tables, "source": validated_df})
    )
    reconcile(totals_df)
    return totals_df


def load_all_tables(
    warehouse: Database,
    inputs: Mapping[str, DataFrame],
    cutoff_date: date = CUTOFF_DATE,
) -> DataFrame:
    """Load all six tables from ``FULL_LOAD_INPUTS`` and return a summary of each stored table."""
    spark = warehouse.spark
    warehouse.create_tables(WAREHOUSE_TABLES)
    clean_df = clean_transactions(inputs["raw_transactions"], cutoff_date)
    validated_df, fact_nav, fact_performance = run_concurrently(
        spark,
        [
            lambda: materialize_columns(star.validate_fact_transactions(clean_df)),
            lambda: materialize_columns(star.build_fact_nav(inputs["nav_history"])),
            lambda: star.build_fact_performance(inputs["scheme_performance"]),
        ],
    )
    accepted_df = constraints.filter_accepted_rows(validated_df)
    valid_df = filter_valid_transactions(
        star.to_flat_transactions(accepted_df), cutoff_date
    )
    dim_sources = [accepted_df, fact_nav, fact_performance]
    funds_df = star.enrich_dim_fund(
        star.build_dim_fund(dim_sources), inputs["fund_master"]
    )
    dates_df = star.mark_holidays(
        star.build_dim_date(dim_sources), inputs["market_holidays"]
    )
    dim_fund, dim_date, fact_transactions, fact_aum = run_concurrently(
        spark,
        [
            lambda: materialize(funds_df),
            lambda: materialize(dates_df),
            lambda: star.build_fact_transactions(validated_df),
            lambda: star.build_fact_aum(valid_df),
        ],
    )
    tables = {
        "dim_fund": dim_fund,
        "dim_date": dim_date,
        "fact_transactions": fact_transactions,
        "fact_nav": fact_nav,
        "fact_performance": fact_performance,
        "fact_aum": fact_aum,
    }
    _publish(warehouse, tables, constraints.rejected(validated_df))
    return _verify_stored(warehouse, validated_df)


def reconcile(totals_df: DataFrame) -> dict[str, Row]:
    """Raise unless ``source`` equals ``fact_transactions`` plus ``rejected`` in rows and amount.

    ``totals_df`` has one row of control totals per table. Returns those rows keyed by table name.
    """
    totals_by_table = {row.table_name: row for row in totals_df.collect()}
    source, loaded, rejected = (
        totals_by_table[name] for name in ("source", "fact_transactions", "rejected")
    )
    for metric in ("n_rows", "total_amount"):
        message = f"{source[metric]} read, {loaded[metric]} loaded, {rejected[metric]} rejected"
        if source[metric] != loaded[metric] + rejected[metric]:
            raise ReconciliationError(f"Transactions differ in {metric}: {message}")
        log.info("Transactions reconcile in %s: %s", metric, message)
    return totals_by_table


def _publish(
    warehouse: Database, tables: Mapping[str, DataFrame], rejected_df: DataFrame
) -> None:
    """Validate the new tables and all post-load foreign keys, then write dimensions before facts."""
    post_load_tables = {**warehouse.read_all(STAR_TABLES), **tables}
    violations_df = constraints.count_table_violations(tables).unionByName(
        constraints.count_foreign_key_violations(post_load_tables)
    )
    if failed_rules := [
        f"{table}.{rule} ({count})" for table, rule, count in violations_df.collect()
    ]:
        raise ConstraintError(
            f"Nothing was written, as rules would break: {', '.join(failed_rules)}"
        )
    write_tasks = {
        name: partial(warehouse.replace, name, df)
        for name, df in {**tables, REJECTED_TABLE_NAME: rejected_df}.items()
    }
    run_concurrently(warehouse.spark, [write_tasks.pop(name) for name in DIMENSIONS])
    run_concurrently(warehouse.spark, write_tasks.values())


def _verify_stored(warehouse: Database, source_df: DataFrame) -> DataFrame:
    transaction_tables = {
        "source": source_df,
        "fact_transactions": warehouse.read("fact_transactions"),
        "rejected": warehouse.read(REJECTED_TABLE_NAME),
    }
    summary_df, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(summarise_star_schema(warehouse.read_all(STAR_TABLES))),
            lambda: reconcile(compute_control_totals(transaction_tables)),
        ],
    )
    if tables_with_orphans := [
        row.table_name for row in summary_df.filter("n_orphans > 0").collect()
    ]:
        raise ConstraintError(
            f"Stored rows lack their dimension in {', '.join(tables_with_orphans)}"
        )
    return summary_df

"""Build the ten standard reports from the warehouse star schema and write each as a CSV file."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators import fund_reports
from fundloom.operators import transaction_reports as reports
from fundloom.operators.frames import union_with_label
from fundloom.operators.star import to_flat_transactions
from fundloom.session import run_concurrently
from fundloom.sources.csv_files import read_csv, write_csv
from fundloom.sources.database import Database


class Report(NamedTuple):
    """A transaction report's builder function and grouping columns."""

    build: Callable[[DataFrame], DataFrame]
    groups: tuple[str, ...]


TRANSACTION_REPORTS = {
    "top_funds": Report(reports.top_funds_by_value, ("amfi_code",)),
    "sip_years": Report(reports.sip_yoy_growth, ("yr",)),
    "states": Report(reports.totals_by_state, ("state",)),
    "tier_mix": Report(reports.mix_by_city_tier, ("city_tier", "transaction_type")),
    "kyc_by_age": Report(reports.kyc_funnel_by_age, ("age_group", "kyc_status")),
    "ticket_size": Report(
        reports.avg_ticket_size, ("payment_mode", "transaction_type")
    ),
}


def write_transaction_reports(warehouse: Database, folder: str) -> None:
    """Write the six ``TRANSACTION_REPORTS``."""
    _write_reports(warehouse, _build_transaction_reports(warehouse), folder)


def write_fund_reports(warehouse: Database, folder: str) -> None:
    """Write the four AUM, NAV and performance reports. Requires a prior full load."""
    performance_df = warehouse.read("fact_performance")
    report_dfs = {
        "top_funds_by_aum": fund_reports.top_funds_by_aum(warehouse.read("fact_aum")),
        "monthly_avg_nav": fund_reports.monthly_avg_nav(warehouse.read("fact_nav")),
        "low_expense_funds": fund_reports.low_expense_funds(performance_df),
        "top_funds_by_1y_return": fund_reports.top_funds_by_1y_return(performance_df),
    }
    _write_reports(warehouse, report_dfs, folder)


def read_overview(warehouse: Database, folder: str) -> DataFrame:
    """Read the transaction report files and union their group keys, counts and totals."""
    report_dfs = {}
    for name, df in _build_transaction_reports(warehouse).items():
        written_df = read_csv(warehouse.spark, f"{folder}/{name}.csv", dict(df.dtypes))
        group_columns = [
            F.col(column).cast("string").alias(f"group_{position}")
            for position, column in enumerate(TRANSACTION_REPORTS[name].groups, start=1)
        ]
        report_dfs[name] = written_df.select(
            *group_columns, "txn_count", "total_amount"
        )
    overview_df = union_with_label("report", report_dfs)
    return overview_df.select(
        "report", "group_1", "group_2", "txn_count", "total_amount"
    )


def _build_transaction_reports(warehouse: Database) -> dict[str, DataFrame]:
    transactions_df = to_flat_transactions(warehouse.read("fact_transactions"))
    return {
        name: report.build(transactions_df)
        for name, report in TRANSACTION_REPORTS.items()
    }


def _write_reports(
    warehouse: Database, report_dfs: Mapping[str, DataFrame], folder: str
) -> None:
    write_tasks = [
        partial(write_csv, df, folder, name) for name, df in report_dfs.items()
    ]
    run_concurrently(warehouse.spark, write_tasks)

"""Command-line interface with one subcommand per batch job, plus subcommands for streams and plans."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.conventions import CUTOFF_DATE, HEADLINE_INDICES
from fundloom.errors import DataError
from fundloom.jobs import star_load, warehouse_reports
from fundloom.jobs.clean_export import clean_export
from fundloom.jobs.export_to_reports import export_to_reports
from fundloom.jobs.flat_load import load_flat_table
from fundloom.jobs.incremental_load import IncrementalLoader
from fundloom.jobs.ingest import ingest_folder
from fundloom.jobs.nav_fetches import PriceHistory, land_payloads
from fundloom.jobs.performance_analysis import analyse_performance
from fundloom.jobs.vendor_sheets import load_vendor_sheet
from fundloom.operators.frames import from_records
from fundloom.plans import (
    holdings,
    investors,
    models,
    performance,
    prices,
    quality,
    transactions,
    warehouse,
)
from fundloom.schemas import INPUT_TABLES
from fundloom.session import build_session
from fundloom.sources.csv_files import read_export, write_report
from fundloom.sources.database import AppendOnlyDatabase, Database, is_append_only
from fundloom.sources.tables import read_table, read_tables, write_table
from fundloom.star_schema import STAR_TABLES
from fundloom.streaming.prices import FundDrawdown, LatestNav
from fundloom.streaming.transactions import (
    CleanTransactions,
    DailyFundFlows,
    DeliveryQuality,
)

log = logging.getLogger(__name__)

_AREAS = (
    quality,
    warehouse,
    prices,
    performance,
    transactions,
    investors,
    holdings,
    models,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _AREAS
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    job.name: job
    for job in (
        CleanTransactions,
        DeliveryQuality,
        DailyFundFlows,
        LatestNav,
        FundDrawdown,
    )
}

_ARGUMENTS = {
    "folder": {"help": "folder of CSV files"},
    "tables": {"help": "folder of input tables, as Parquet or CSV"},
    "export": {"help": "raw transaction export: a CSV file or a folder of them"},
    "clean_file": {"help": "clean transactions, as the clean command writes them"},
    "inbox": {"help": "folder in which new files arrive"},
    "warehouse": {"help": "folder that holds the warehouse's tables"},
    "output": {"help": "folder for the results"},
    "batch": {"help": "name of this delivery in the load log"},
    "sheet": {"help": "one of the vendor's performance sheets, as CSV"},
    "as_of": {"type": date.fromisoformat, "help": "the date that the sheet reports on"},
    "stream": {"choices": sorted(STREAMS)},
    "plan": {
        "choices": sorted(PLANS),
        "metavar": "plan",
        "help": "see the plans command",
    },
    "--output": {"help": "folder to write to; without it the first rows are shown"},
    "--database": {
        "default": "funds",
        "help": "catalog name of the warehouse (%(default)s)",
    },
    "--cut-off": {
        "type": date.fromisoformat,
        "default": CUTOFF_DATE,
        "help": "later dates lie in the future (%(default)s)",
    },
    "--date-formats": {
        "nargs": "+",
        "default": (),
        "help": "besides ISO, such as dd/MM/yyyy",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop if master and prices differ in their funds",
    },
    "--indices": {"nargs": "+", "help": "indices to show, in place of the usual ones"},
    "--benchmark": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "INDEX"),
        "help": "a benchmark's index, in place of a benchmark_map file; may be repeated",
    },
    "--repair": {
        "action": "store_true",
        "help": "correct misplaced decimal points first",
    },
    "--format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--interval": {
        "help": "keep running at a pace such as '5 minutes'; else catch up and stop"
    },
}


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(spark, args.warehouse, args.database)


def _open_append_only_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> AppendOnlyDatabase:
    return AppendOnlyDatabase(spark, args.warehouse, args.database)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and profile every CSV file in a directory, and validate the fund codes."""
    inventory = ingest_folder(spark, args.folder, args.output)
    write_report(inventory, args.output, "inventory")


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a raw transaction export, and write the cleaned file and its audit log."""
    clean_export(spark, args.export, args.output, args.cut_off, args.date_formats)


def _load_flat(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an export into the typed flat table, quarantining rows that fail schema validation."""
    load_flat_table(_open_warehouse(spark, args), args.export)


def _load_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the star schema and load the cleaned file into it."""
    star_load.load_transactions(_open_warehouse(spark, args), args.clean_file).show()


def _load_full(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all six star schema tables from the input tables."""
    inputs = read_tables(spark, args.tables, star_load.FULL_LOAD_INPUTS)
    star_load.load_all_tables(_open_warehouse(spark, args), inputs, args.cut_off).show()


def _load_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a batch of raw transactions into an append-only warehouse, each row exactly once."""
    loader = IncrementalLoader(_open_append_only_warehouse(spark, args), args.cut_off)
    loader.load(args.batch, read_export(spark, args.export))


def _load_sheet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an undated vendor sheet into the warehouse and update its funds' attributes."""
    load_vendor_sheet(_open_warehouse(spark, args), args.sheet, args.as_of)


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the standard warehouse reports (transaction reports only for an append-only warehouse)."""
    if is_append_only(spark, args.warehouse):
        database = IncrementalLoader(_open_append_only_warehouse(spark, args)).warehouse
    else:
        database = _open_warehouse(spark, args)
        database.create_tables(STAR_TABLES)
        warehouse_reports.write_fund_reports(database, args.output)
    warehouse_reports.write_transaction_reports(database, args.output)


def _export_to_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the clean, load and report stages, resuming an interrupted run."""
    export_to_reports(
        _open_warehouse(spark, args), args.export, args.output, args.cut_off
    )


def _land_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each scheme's latest valid NAV API response to a separate CSV file."""
    land_payloads(read_table(spark, args.tables, "nav_payloads"), args.output)


def _merge_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge NAV API responses into the price history table, initialising it if it does not exist."""
    history = PriceHistory(spark, args.output)
    if not history.table.exists():
        history.start_from(read_table(spark, args.tables, "nav_history"))
    history.merge(read_table(spark, args.tables, "nav_payloads"))


def _scorecard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score all funds from price, master and index files, and write the reports."""
    records = [
        {"benchmark": name, "index_name": index} for name, index in args.benchmark or ()
    ]
    benchmark_map = (
        from_records(spark, INPUT_TABLES["benchmark_map"], records) if records else None
    )
    indices = args.indices or HEADLINE_INDICES
    analyse_performance(
        spark,
        args.folder,
        args.output,
        args.strict,
        indices,
        benchmark_map,
        args.repair,
    )


def _statements(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every investor's monthly statements up to the cut-off date."""
    investors.investor_statements(spark, args.tables, args.output, args.cut_off)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    job = STREAMS[args.stream](spark, args.output, args.cut_off)
    job.start(job.arrivals(args.inbox, args.format), args.interval).awaitTermination()


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined plan on the input tables."""
    plan = PLANS[args.plan]
    options = {"cut_off": args.cut_off, "indices": args.indices}
    supported_options = [
        name for name in inspect.signature(plan).parameters if options.get(name)
    ]
    result = plan(
        spark, args.tables, **{name: options[name] for name in supported_options}
    )
    if args.output is None:
        result.show(truncate=False)
    elif args.format == "csv":
        write_report(result, args.output, args.plan)
    else:
        write_table(result, args.output, args.plan)


_COMMANDS = {
    "ingest": (_ingest, ["folder", "output"]),
    "clean": (_clean, ["export", "output", "--cut-off", "--date-formats"]),
    "load-flat": (_load_flat, ["export", "warehouse", "--database"]),
    "load-star": (_load_star, ["clean_file", "warehouse", "--database"]),
    "load-full": (_load_full, ["tables", "warehouse", "--database", "--cut-off"]),
    "load-batch": (
        _load_batch,
        ["batch", "export", "warehouse", "--database", "--cut-off"],
    ),
    "load-sheet": (_load_sheet, ["sheet", "as_of", "warehouse", "--database"]),
    "reports": (_reports, ["warehouse", "output", "--database"]),
    "export-to-reports": (
        _export_to_reports,
        ["export", "warehouse", "output", "--database", "--cut-off"],
    ),
    "land-answers": (_land_answers, ["tables", "output"]),
    "merge-answers": (_merge_answers, ["tables", "output"]),
    "scorecard": (
        _scorecard,
        ["folder", "output", "--strict", "--indices", "--benchmark", "--repair"],
    ),
    "statements": (_statements, ["tables", "output", "--cut-off"]),
    "stream": (
        _stream,
        ["stream", "inbox", "output", "--format", "--interval", "--cut-off"],
    ),
    "run": (
        _run_plan,
        ["plan", "tables", "--output", "--format", "--cut-off", "--indices"],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundloom", description="Mutual-fund data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("plans", help="List the plans that the run command accepts.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a ``DataError``."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        print("\n".join(f"{name:28}{plan.__doc__}" for name, plan in PLANS.items()))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fundloom").setLevel(logging.INFO)
    try:
        args.handler(build_session(), args)
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0

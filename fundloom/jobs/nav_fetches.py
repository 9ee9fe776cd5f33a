"""Store NAV API responses, either as per-scheme files or by merging into the price history."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.dates import is_in_dates
from fundloom.operators import payloads
from fundloom.operators.prices import daily_prices
from fundloom.schemas import Columns
from fundloom.session import materialize, run_concurrently, working_table
from fundloom.sources.csv_files import write_csv
from fundloom.sources.keyed_table import KeyedTable
from fundloom.sources.scheme_files import read_nav_by_scheme, write_nav_by_scheme

log = logging.getLogger(__name__)

_HISTORY_COLUMNS: Columns = {
    "amfi_code": "bigint",
    "date": "date",
    "nav": "double",
    "start_nav": "double",
    "fetched_at": "timestamp_ntz",
    "fetch_id": "bigint",
}
_SKIPPED_COLUMNS: Columns = {
    "fetch_id": "bigint",
    "scheme_code": "bigint",
    "fetched_at": "timestamp_ntz",
    "outcome": "string",
    "n_elements": "bigint",
    "n_skipped": "bigint",
}


def land_payloads(answers: DataFrame, output_dir: str) -> DataFrame:
    """Write each scheme's latest usable response to its own CSV file, and read all files back.

    A scheme's existing file is overwritten only if it has a usable response. Failed, malformed
    and empty responses are listed in ``skipped_answers.csv``.
    """
    spark = answers.sparkSession
    fetches_df = materialize(payloads.parse_fetches(answers))
    skipped_df = fetches_df.filter(F.col("outcome") != payloads.USABLE).drop("data")
    *_, skipped_counts = run_concurrently(
        spark,
        [
            lambda: write_nav_by_scheme(
                payloads.flatten_latest_responses(fetches_df), output_dir
            ),
            lambda: write_csv(skipped_df, output_dir, "skipped_answers"),
            lambda: dict(skipped_df.groupBy("outcome").count().collect()),
        ],
    )
    if skipped_counts:
        log.warning("Answers skipped: %s", skipped_counts)
    return read_nav_by_scheme(spark, output_dir)


def skipped_answers(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table in ``folder`` that records fully or partially skipped fetches."""
    return KeyedTable(
        spark, f"{folder}/skipped_answers", _SKIPPED_COLUMNS, ["fetch_id"]
    )


@contextmanager
def extracted_quotes(answers: DataFrame, skipped: KeyedTable) -> Iterator[DataFrame]:
    """Parse ``answers`` once and yield the valid quotes, readable until the ``with`` block exits.

    A summary of the skipped responses and elements is upserted into ``skipped``.
    """
    with working_table(
        payloads.parse_elements(payloads.parse_fetches(answers))
    ) as elements_df:
        skipped.upsert(payloads.summarise_skipped_content(elements_df))
        log.info("Skipped answers and elements are recorded in %s", skipped.path)
        yield payloads.filter_valid_quotes(elements_df)


class PriceHistory:
    """Price history table with one row per fund and date, updated by merging fetched quotes.

    Each row records its source fetch and is overwritten only by a quote with higher precedence.
    Merges are therefore idempotent and independent of the order and batching of fetches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/prices", _HISTORY_COLUMNS, ["amfi_code", "date"]
        )
        self.skipped = skipped_answers(spark, folder)

    def start_from(self, nav_history_df: DataFrame) -> None:
        """Seed the table with the initial prices, unless it already exists."""
        if self.table.exists():
            return
        seed_columns = {
            "start_nav": F.col("nav"),
            "fetched_at": F.lit(None).cast("timestamp_ntz"),
            "fetch_id": F.lit(None).cast("bigint"),
        }
        self.table.replace(daily_prices(nav_history_df).withColumns(seed_columns))

    def merge(self, answers: DataFrame) -> None:
        """Upsert only the quotes in ``answers`` that are new or supersede an existing row."""
        with extracted_quotes(answers, self.skipped) as quotes_df:
            self.table.upsert(self._changes(quotes_df))

    def _changes(self, quotes_df: DataFrame) -> DataFrame:
        # Shuffle only the existing rows for the quoted dates and funds, regardless of their age.
        dates = quotes_df.agg(F.collect_set("date")).first()[0]
        funds_df = quotes_df.selectExpr("scheme_code AS amfi_code").distinct()
        affected_df = (
            self.table.read()
            .filter(is_in_dates("date", dates))
            .join(funds_df, "amfi_code", "semi")
        )
        precedence = F.struct(*payloads.PRECEDENCE)
        existing_df = affected_df.select(
            "amfi_code", "date", "start_nav", precedence.alias("held")
        )
        return (
            payloads.deduplicate_quotes(quotes_df)
            .withColumnRenamed("scheme_code", "amfi_code")
            .join(existing_df, ["amfi_code", "date"], "left")
            .filter(F.col("held.fetch_id").isNull() | (precedence > F.col("held")))
        )

    def read(self) -> DataFrame:
        """Return each price with its source fetch and change type relative to the seed prices."""
        change_type = (
            F.when(F.col("start_nav").isNull(), "inserted")
            .when(F.col("nav") != F.col("start_nav"), "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(
            "amfi_code", "date", "nav", change_type.alias("change_type"), "fetch_id"
        )

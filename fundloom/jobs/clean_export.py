"""Clean the raw transaction export and write the result with an audit log."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.conventions import CUTOFF_DATE
from fundloom.operators import cleaning
from fundloom.operators.ordering import sort_with_salt
from fundloom.operators.sizing import estimate_task_count
from fundloom.schemas import CLEAN_COLUMNS
from fundloom.session import materialize_columns, run_concurrently
from fundloom.sources import files
from fundloom.sources.csv_files import read_csv, read_export, write_csv

log = logging.getLogger(__name__)

CLEAN_FILE = "transactions_clean"
VALUE_COUNTS_FILE = "value_counts"
MALFORMED_FILE = "misshapen_records"
LOG_FILE = "cleaning_log.md"

_LOG_TEMPLATE = """\
# Cleaning of {export_path}

| Step | Rows | Treatment |
| --- | ---: | --- |
| Too few or too many fields | {n_misshapen} | set aside in {misshapen_file}.csv |
| Loaded | {rows_loaded} | |
| Exact copy of another row | {duplicates_removed} | dropped |
| Unknown transaction type | {unknown_types} | kept |
| Unusable amount | {bad_amounts} | dropped |
| Unusable date | {bad_dates} | dropped |
| Dated after {cut_off}{future_range} | {future_dated} | flagged |
| Unknown KYC status | {unknown_kyc} | kept |
| Unusable fund code | {bad_codes} | dropped |
| Written | {final_rows} | |

The types and statuses found, known or not, are counted in {value_counts}.csv.
"""


def clean_export(
    spark: SparkSession,
    export_path: str,
    output: str,
    cut_off: date = CUTOFF_DATE,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean the export at ``export_path`` and return the rows read back from the cleaned file.

    Writes to ``output`` the cleaned rows sorted by fund and date, value counts for transaction
    type and KYC status, malformed records (wrong field count), and an audit log that accounts for
    every row. ``date_formats`` lists patterns to accept in addition to ISO dates.
    """
    raw_df = read_export(spark, export_path)
    standardised_df, malformed_df = run_concurrently(
        spark,
        [
            lambda: materialize_columns(
                cleaning.deduplicate_and_standardise(raw_df, cut_off, date_formats)
            ),
            lambda: materialize_columns(cleaning.misshapen_records(raw_df)),
        ],
    )
    clean_df = cleaning.select_clean_rows(standardised_df)
    n_tasks = estimate_task_count(spark, clean_df.count() * cleaning.ROW_WEIGHT)
    sorted_df = sort_with_salt(
        clean_df, "amfi_code", "transaction_date", n_tasks=n_tasks
    )
    clean_path, _, audit, _, n_malformed = run_concurrently(
        spark,
        [
            lambda: write_csv(sorted_df, output, CLEAN_FILE),
            lambda: write_csv(
                cleaning.count_enum_values(standardised_df), output, VALUE_COUNTS_FILE
            ),
            lambda: cleaning.cleaning_audit(standardised_df).first(),
            lambda: write_csv(malformed_df, output, MALFORMED_FILE),
            malformed_df.count,
        ],
    )
    future_range = (
        f" ({audit.first_future} to {audit.last_future})" if audit.future_dated else ""
    )
    report = _LOG_TEMPLATE.format(
        export_path=export_path,
        cut_off=cut_off,
        future_range=future_range,
        value_counts=VALUE_COUNTS_FILE,
        misshapen_file=MALFORMED_FILE,
        n_misshapen=n_malformed,
        **audit.asDict(),
    )
    files.write_text(spark, f"{output}/{LOG_FILE}", report)
    log.info("%s", report)
    return read_csv(spark, clean_path, CLEAN_COLUMNS)

"""Cleaning of the raw transaction export.

Deduplication runs before text normalisation, so rows that differ only in case or padding are both
kept. A row is then dropped at the first check that it fails: amount, date or fund code.
Unknown types, unknown KYC statuses and future dates are reported, never dropped.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.conventions import CUTOFF_DATE, KYC_STATUSES, TRANSACTION_TYPES
from fundloom.functions.dates import is_in_dates
from fundloom.functions.parsing import parse_decimal, parse_moment, parse_whole_number
from fundloom.functions.text import capitalise, standardise_enum, strip
from fundloom.operators.frames import with_columns_no_pushdown
from fundloom.operators.sizing import prepare_repartition
from fundloom.schemas import (
    CLEAN_COLUMNS,
    EXPORT_COLUMNS,
    MALFORMED_RECORD_COLUMN,
    TRANSACTION_COLUMNS,
)

# A row is late if it arrives more than this many days after its transaction date.
LATE_AFTER_DAYS = 7

# Memory footprint of an export row, as a multiple of a narrow row's.
ROW_WEIGHT = 3


def _malformed_record_text(raw_df: DataFrame) -> Column:
    return (
        F.col(MALFORMED_RECORD_COLUMN)
        if MALFORMED_RECORD_COLUMN in raw_df.columns
        else F.lit(None)
    )


def misshapen_records(raw_df: DataFrame) -> DataFrame:
    """Return CSV records with the wrong field count, whose values may be in the wrong columns."""
    record = _malformed_record_text(raw_df).cast("string").alias("record")
    return raw_df.select(record, F.lit("field_count").alias("reject_reason")).dropna()


def deduplicate_with_counts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate on the 13 raw columns, storing each row's occurrence count in ``copies``.

    Malformed records (see ``misshapen_records``) are excluded.
    """

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*EXPORT_COLUMNS).agg(F.sum("copies").alias("copies"))

    well_formed_df = raw_df.filter(_malformed_record_text(raw_df).isNull())
    unit_counts_df = well_formed_df.select(*EXPORT_COLUMNS, F.lit(1).alias("copies"))
    prepared_df, n_partitions = prepare_repartition(
        unit_counts_df, list(EXPORT_COLUMNS), sum_counts, ROW_WEIGHT
    )
    return sum_counts(prepared_df.repartition(n_partitions, *EXPORT_COLUMNS))


def fingerprint() -> Column:
    """Return a SHA-256 hash of the 13 raw columns, used to detect redelivered rows."""
    return F.unhex(F.sha2(F.to_json(F.array(*EXPORT_COLUMNS)), 256))


def distinct_transaction_dates() -> Column:
    """Return an aggregate that collects the distinct parseable transaction dates of raw rows."""
    return F.collect_set(parse_moment(strip(F.col("transaction_date"))).cast("date"))


def filter_new_rows(
    raw_df: DataFrame, batch_dates: Sequence[date], seen_df: DataFrame, cut_off: date
) -> DataFrame:
    """Return a batch's distinct valid rows that are not in ``seen_df``, with their ``fingerprint``.

    Duplicates share a transaction date, so only the batch's ``distinct_transaction_dates`` are
    read from ``seen_df``, however far apart they are.
    """
    deduplicated_df = deduplicate_with_counts(raw_df).withColumn(
        "fingerprint", fingerprint()
    )
    pruned_seen_df = seen_df.filter(is_in_dates("transaction_date", batch_dates))
    return (
        standardise(deduplicated_df, cut_off)
        .filter(is_usable())
        .join(pruned_seen_df, "fingerprint", "anti")
    )


def standardise(
    raw_df: DataFrame, cut_off: date = CUTOFF_DATE, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Trim, cast and normalise the 13 fields and add ``date_anomaly_flag``, keeping every row.

    An invalid amount, date or code becomes null. Dates must be ISO or match ``date_formats``;
    formats are never inferred. The flag marks timestamps after the start of the cut-off day and is
    computed before truncation to a date. Other columns pass through.
    """
    trimmed_df = raw_df.withColumns(
        {name: strip(F.col(name)) for name in EXPORT_COLUMNS}
    )
    required_columns = {
        "transaction_date": parse_moment(F.col("transaction_date"), date_formats),
        "amfi_code": parse_whole_number(F.col("amfi_code")),
        "amount_inr": _parse_money("amount_inr"),
    }
    timestamp = F.col("transaction_date")
    amount = F.col("amount_inr")
    return with_columns_no_pushdown(trimmed_df, required_columns).withColumns(
        {
            "transaction_date": timestamp.cast("date"),
            "transaction_type": standardise_enum("transaction_type", TRANSACTION_TYPES),
            "amount_inr": F.when(amount > 0, amount),
            "annual_income_lakh": _parse_money("annual_income_lakh"),
            "kyc_status": capitalise("kyc_status"),
            "date_anomaly_flag": timestamp > F.lit(cut_off).cast("timestamp_ntz"),
        }
    )


def _parse_money(column: str) -> Column:
    return parse_decimal(F.col(column), TRANSACTION_COLUMNS[column])


def _has_amount() -> Column:
    return F.col("amount_inr").isNotNull()


def _has_amount_and_date() -> Column:
    return _has_amount() & F.col("transaction_date").isNotNull()


def is_usable() -> Column:
    """Return whether a standardised row has an amount, a date and a fund code."""
    return _has_amount_and_date() & F.col("amfi_code").isNotNull()


def deduplicate_and_standardise(
    raw_df: DataFrame, cut_off: date = CUTOFF_DATE, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and standardise raw rows; the result feeds both the clean output and the audit."""
    return standardise(deduplicate_with_counts(raw_df), cut_off, date_formats)


def select_clean_rows(standardised_df: DataFrame) -> DataFrame:
    """Return the valid rows with the 14 columns of the clean schema."""
    return standardised_df.filter(is_usable()).select(*CLEAN_COLUMNS)


def clean_transactions(raw_df: DataFrame, cut_off: date = CUTOFF_DATE) -> DataFrame:
    """Run all cleaning steps, converting 13 string columns to 14 typed columns."""
    return select_clean_rows(deduplicate_and_standardise(raw_df, cut_off))


def _is_one_of(column: str, allowed: tuple[str, ...]) -> Column:
    return F.col(column).isin(*allowed).eqNullSafe(True)


def cleaning_audit(standardised_df: DataFrame) -> DataFrame:
    """Reconcile raw and clean counts in one row; each metric excludes rows dropped earlier."""
    has_amount_and_date = _has_amount_and_date()
    future_date = F.when(
        has_amount_and_date & F.col("date_anomaly_flag"), F.col("transaction_date")
    )
    rows_loaded = F.coalesce(F.sum("copies"), F.lit(0))
    return standardised_df.agg(
        rows_loaded.alias("rows_loaded"),
        (rows_loaded - F.count("*")).alias("duplicates_removed"),
        F.count_if(~_is_one_of("transaction_type", TRANSACTION_TYPES)).alias(
            "unknown_types"
        ),
        F.count_if(~_has_amount()).alias("bad_amounts"),
        F.count_if(_has_amount() & ~has_amount_and_date).alias("bad_dates"),
        F.count(future_date).alias("future_dated"),
        F.min(future_date).alias("first_future"),
        F.max(future_date).alias("last_future"),
        F.count_if(has_amount_and_date & ~_is_one_of("kyc_status", KYC_STATUSES)).alias(
            "unknown_kyc"
        ),
        F.count_if(has_amount_and_date & ~is_usable()).alias("bad_codes"),
        F.count_if(is_usable()).alias("final_rows"),
    )


def count_enum_values(standardised_df: DataFrame) -> DataFrame:
    """Count the rows for each transaction type and KYC status, and flag the known values.

    As in the audit, types are counted before any row is dropped, and statuses after dropping rows
    with an invalid amount or date.
    """

    def enum_struct(column: str, allowed: tuple[str, ...]) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("value"),
            _is_one_of(column, allowed).alias("is_known"),
        )

    structs = [
        enum_struct("transaction_type", TRANSACTION_TYPES),
        enum_struct("kyc_status", KYC_STATUSES),
    ]
    return (
        standardised_df.select(
            "amount_inr", "transaction_date", F.inline(F.array(*structs))
        )
        .filter((F.col("column_name") == "transaction_type") | _has_amount_and_date())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"), F.bool_and("is_known").alias("is_known"))
    )


def delivery_quality(
    raw_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count invalid, future-dated and late-arriving rows per received date.

    Duplicates are included, and a row counts under every check that it fails. Supports streaming.
    """
    standardised_df = standardise(raw_df).withColumn(
        "received_date", F.col("received_at").cast("date")
    )
    delay_days = F.datediff("received_date", "transaction_date")
    return standardised_df.groupBy("received_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("amount_inr").isNull()).alias("bad_amounts"),
        F.count_if(F.col("transaction_date").isNull()).alias("bad_dates"),
        F.count_if(F.col("amfi_code").isNull()).alias("bad_codes"),
        F.count_if(delay_days < 0).alias("n_ahead"),
        F.count_if(delay_days > late_after_days).alias("n_late"),
    )

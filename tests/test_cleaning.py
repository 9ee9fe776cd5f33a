"""Tests for export cleaning and the flat table load. All rows, even corrupt ones, are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from fundloom.errors import MalformedFileError
from fundloom.jobs.clean_export import clean_export
from fundloom.jobs.flat_load import REJECTED_TABLE, load_flat_table
from fundloom.operators import cleaning
from fundloom.sources.database import Database
from tests.helpers import (
    assert_rows_equal,
    make_raw_transactions,
    read_csv_parts,
    collect_rows,
    write_export,
)

DIRTY_ROWS = [
    {},
    {"received_at": datetime(2025, 1, 1)},
    {"transaction_type": "\tsip "},
    {"transaction_type": "Switch"},
    {"transaction_type": None, "amount_inr": "0.004", "transaction_date": "never"},
    {"amount_inr": "-1", "kyc_status": "lost"},
    {"transaction_date": "2024-02-31", "amfi_code": "x"},
    {"transaction_date": "2030-01-01", "amfi_code": "7.5"},
    {"transaction_date": "2026-07-30 10:00:00"},
    {"kyc_status": "not VERIFIED"},
]


def test_deduplicates_before_normalising_strings(spark):
    row = {"city": None}
    raw_df = make_raw_transactions(spark, row, row, row | {"transaction_type": "sip"})
    assert collect_rows(cleaning.clean_transactions(raw_df), "transaction_type") == [
        ("SIP",),
        ("SIP",),
    ]


def test_flags_only_timestamps_after_start_of_cut_off_date(spark):
    timestamps = [
        "2025-05-01",
        "2025-05-01T00:00:00",
        "2025-05-01 00:00:01",
        "2025-05-02",
    ]
    raw_df = make_raw_transactions(
        spark, *[{"transaction_date": ts} for ts in timestamps]
    )
    clean_df = cleaning.clean_transactions(raw_df, cut_off=date(2025, 5, 1))
    assert collect_rows(clean_df, "transaction_date", "date_anomaly_flag") == [
        (date(2025, 5, 1), False),
        (date(2025, 5, 1), False),
        (date(2025, 5, 1), True),
        (date(2025, 5, 2), True),
    ]


def test_parses_custom_date_formats_only_when_configured(spark):
    date_strings = [
        "02/01/2024",
        "31/02/2024",
        "2/1/2024",
        "02/01/2024 or so",
        "2024-01-03",
    ]
    raw_df = make_raw_transactions(
        spark, *[{"transaction_date": text} for text in date_strings]
    )
    parsed_df = cleaning.select_clean_rows(
        cleaning.deduplicate_and_standardise(raw_df, date_formats=["dd/MM/yyyy"])
    )
    assert collect_rows(parsed_df, "transaction_date") == [
        (date(2024, 1, 2),),
        (date(2024, 1, 3),),
    ]
    assert cleaning.clean_transactions(raw_df).count() == 1


def test_invalid_income_and_blank_strings_become_null_without_dropping_row(spark):
    raw_df = make_raw_transactions(
        spark, {"annual_income_lakh": "100000000000", "state": "\xa0", "city": " X\t"}
    )
    clean_df = cleaning.clean_transactions(raw_df)
    assert collect_rows(clean_df, "annual_income_lakh", "state", "city") == [
        (None, None, "X")
    ]


def test_audit_counts_each_row_under_first_failed_check(spark):
    audit = cleaning.cleaning_audit(
        cleaning.deduplicate_and_standardise(make_raw_transactions(spark, *DIRTY_ROWS))
    )
    assert audit.first().asDict() == {
        "rows_loaded": 10,
        "duplicates_removed": 1,
        "unknown_types": 2,
        "bad_amounts": 2,
        "bad_dates": 1,
        "future_dated": 2,
        "first_future": date(2026, 7, 30),
        "last_future": date(2030, 1, 1),
        "unknown_kyc": 1,
        "bad_codes": 1,
        "final_rows": 5,
    }


def test_counts_kyc_statuses_only_for_rows_with_valid_amount_and_date(spark):
    counts = cleaning.count_enum_values(
        cleaning.deduplicate_and_standardise(make_raw_transactions(spark, *DIRTY_ROWS))
    )
    assert collect_rows(counts) == [
        ("kyc_status", "Not verified", 1, False),
        ("kyc_status", "Verified", 5, True),
        ("transaction_type", None, 1, False),
        ("transaction_type", "SIP", 7, True),
        ("transaction_type", "Switch", 1, False),
    ]


def test_clean_export_writes_sorted_csv_and_log(spark, tmp_path):
    keys = [("10", "2024-01-01"), ("9", "2024-03-01 09:00:00"), ("9.0", "2024-02-01")]
    rows = [
        {"amfi_code": code, "transaction_date": txn_date} for code, txn_date in keys
    ]
    export = write_export(
        tmp_path / "export.csv", *rows, rows[0], {"amount_inr": "NaN"}
    )

    for _ in range(2):
        clean_export(spark, export, str(tmp_path / "out"), cut_off=date(2024, 2, 15))

    output_rows = read_csv_parts(tmp_path / "out/transactions_clean.csv")
    assert [
        (r["amfi_code"], r["transaction_date"], r["date_anomaly_flag"])
        for r in output_rows
    ] == [
        ("9", "2024-02-01", "false"),
        ("9", "2024-03-01", "true"),
        ("10", "2024-01-01", "false"),
    ]
    log = (tmp_path / "out/cleaning_log.md").read_text()
    for line in (
        "Loaded | 5 |",
        "Unusable amount | 1 |",
        "2024-03-01) | 1 |",
        "Written | 3 |",
    ):
        assert line in log


def test_csv_round_trip_preserves_special_characters_and_long_strings(spark, tmp_path):
    texts = ["a,b", 'say "hi"', '"', "a\nb", "a\r\nb", "a\rb", "a\\", '\\"']
    texts += ["#1", "ज़ोर", "x" * 5000]
    rows = [{"investor_id": text, "city": text, "kyc_status": text} for text in texts]
    clean_df = clean_export(
        spark, write_export(tmp_path / "export.csv", *rows), str(tmp_path)
    )
    expected = [(text, text, text.capitalize()) for text in texts]
    assert_rows_equal(
        collect_rows(clean_df, "investor_id", "city", "kyc_status"), expected
    )


def test_clean_export_accepts_reordered_columns_and_rejects_missing_columns(
    spark, tmp_path
):
    export = tmp_path / "export.csv"
    write_export(export, {})
    export.write_text(export.read_text().replace("state,city,", "city,state,"))
    clean_df = clean_export(spark, str(export), str(tmp_path))
    assert collect_rows(clean_df, "city", "state") == [("North", "Northtown")]
    export.write_text(export.read_text().replace("city,state,", "town,state,"))
    with pytest.raises(MalformedFileError, match="no column city"):
        clean_export(spark, str(export), str(tmp_path))


def test_flat_load_skips_cleaning_and_quarantines_schema_violations(spark, tmp_path):
    dirty_row = {
        "transaction_type": " sip",
        "amount_inr": " -1.005 ",
        "city": "😀" * 50,
    }
    export = tmp_path / "export.csv"
    write_export(
        export,
        dirty_row,
        dirty_row,
        {
            "amount_inr": None,
            "transaction_date": "2024-01-15T10:00:00",
            "amfi_code": "007",
        },
        {"amfi_code": "7.0"},
        {"amount_inr": "\t5", "gender": "Female     "},
    )
    export.write_text(export.read_text() + "INV2,2024-01-15\n")
    database = Database.scratch(spark)

    for _ in range(2):
        load_flat_table(database, str(export))

    loaded_df = spark.sql(f"SELECT * FROM {database.name}.investor_transactions")
    assert collect_rows(
        loaded_df, "transaction_type", "amount_inr", "amfi_code", "transaction_date"
    ) == [
        (" sip", Decimal("-1.01"), 7, date(2024, 1, 15)),
        (" sip", Decimal("-1.01"), 7, date(2024, 1, 15)),
        ("SIP", None, 7, date(2024, 1, 15)),
    ]
    assert collect_rows(
        database.read(REJECTED_TABLE), "reject_reason", "amfi_code"
    ) == [
        ("amfi_code", "7.0"),
        ("amount_inr,gender", "7"),
        ("field_count", None),
    ]

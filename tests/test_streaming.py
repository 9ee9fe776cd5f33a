"""Streaming recovery tests: stop each job after a batch, replay that batch, then process another."""

import os
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from fundloom.jobs.nav_fetches import skipped_answers
from fundloom.streaming.base import StreamJob
from fundloom.streaming.prices import FundDrawdown, LatestNav
from fundloom.streaming.transactions import (
    CleanTransactions,
    DailyFundFlows,
    DeliveryQuality,
)
from tests.helpers import (
    assert_rows_equal,
    make_transactions,
    day,
    make_nav_payload,
    make_price_history,
    make_raw_transactions,
    collect_rows,
    table,
    write_export,
)


def run_with_crash_before_commit(
    job_cls: type[StreamJob], base_dir: Path, first_df: DataFrame, second_df: DataFrame
):
    """Run two batches, simulating a crash after the first is written but before it is committed."""

    def ingest_batch(df: DataFrame) -> DataFrame:
        df.write.mode("append").parquet(str(base_dir / "inbox"))
        job = job_cls(df.sparkSession, str(base_dir))
        return job.catch_up(job.arrivals(str(base_dir / "inbox")))

    ingest_batch(first_df)
    for commit_file in (base_dir / "checkpoints" / job_cls.name / "commits").iterdir():
        commit_file.unlink()
    return ingest_batch(second_df)


def test_each_distinct_raw_row_is_appended_once(spark, tmp_path):
    first_df = make_raw_transactions(
        spark, {}, {}, {"amount_inr": "0"}, {"state": None, "city": "X"}
    )
    second_df = make_raw_transactions(
        spark,
        {"received_at": datetime(2026, 1, 1)},
        {"transaction_type": "sip"},
        {"state": "X", "city": None},
    )
    clean_df = run_with_crash_before_commit(
        CleanTransactions, tmp_path, first_df, second_df
    )
    assert collect_rows(clean_df, "transaction_type", "city") == [
        ("SIP", None),
        ("SIP", "Northtown"),
        ("SIP", "Northtown"),
        ("SIP", "X"),
    ]


def test_delivery_counts_include_duplicates_and_every_failed_check(spark, tmp_path):
    invalid_row = {"amount_inr": None, "transaction_date": "?", "amfi_code": "?"}
    first_df = make_raw_transactions(spark, {}, {}, invalid_row)
    dates = ["2024-01-16 23:00:00", "2024-01-17", "2024-01-09", "2024-01-08"]
    second_df = make_raw_transactions(
        spark, *[{"transaction_date": txn_date} for txn_date in dates]
    )
    counts_df = run_with_crash_before_commit(
        DeliveryQuality, tmp_path, first_df, second_df
    )
    assert collect_rows(counts_df) == [(day(16), 7, 1, 1, 1, 1, 1)]


def test_csv_received_date_uses_file_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    mtime = datetime(2024, 1, 30, 12, tzinfo=timezone.utc).timestamp()
    os.utime(write_export(input_dir / "export.csv", {}), (mtime, mtime))
    job = DeliveryQuality(spark, str(tmp_path))
    counts_df = job.catch_up(job.arrivals(str(input_dir), "csv"))
    assert collect_rows(counts_df, "received_date", "n_late") == [(day(30), 1)]


def test_late_row_updates_flows_for_its_transaction_date(spark, tmp_path):
    first_df = make_transactions(
        spark, *[{"transaction_date": d} for d in (day(1), day(700), date(2099, 1, 1))]
    )
    second_df = make_transactions(
        spark, {"transaction_type": "Redemption", "amount_inr": 130}
    )
    assert collect_rows(
        run_with_crash_before_commit(DailyFundFlows, tmp_path, first_df, second_df)
    ) == [
        (7, day(1), 2, 100, 130, -30),
        (7, day(700), 1, 100, 0, 100),
    ]


def test_late_price_can_update_drawdown_peak(spark, tmp_path):
    first_df = make_price_history(spark, {1: [None, None, 200, 140], 2: [5]})
    second_df = make_price_history(spark, {1: [200, float("nan"), None, 150]})
    assert collect_rows(
        run_with_crash_before_commit(FundDrawdown, tmp_path, first_df, second_df)
    ) == [
        (1, day(4), 150.0, day(1), 200.0, -0.25),
        (2, day(1), 5.0, day(1), 5.0, 0.0),
    ]


def test_older_fetch_backfills_missing_date_without_overwriting(spark, tmp_path):
    first_payloads = [
        make_nav_payload(5, {"05-01-2024": "110", "01-01-2024": "50"}, hour=9),
        make_nav_payload(6, {"01-01-2024": "3"}, scheme_code=8),
        make_nav_payload(7, "cut off"),
    ]
    second_payloads = [make_nav_payload(1, {"05-01-2024": "999", "04-01-2024": "100"})]
    batches = [
        table(spark, "nav_payloads", rows) for rows in (first_payloads, second_payloads)
    ]
    assert_rows_equal(
        collect_rows(run_with_crash_before_commit(LatestNav, tmp_path, *batches)),
        [(7, day(5), 110.0, day(4), 0.1), (8, day(1), 3.0, None, None)],
    )
    assert collect_rows(skipped_answers(spark, str(tmp_path)).read(), "fetch_id") == [
        (7,)
    ]

"""Streaming jobs for incoming transaction files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fundloom.functions.numeric import MONEY_TOTAL_TYPE
from fundloom.operators import cleaning, flows
from fundloom.schemas import CLEAN_COLUMNS, MALFORMED_RECORD_COLUMN, ddl
from fundloom.sources import files
from fundloom.sources.csv_files import write_csv
from fundloom.streaming.base import StreamJob, UpsertJob


class CleanTransactions(StreamJob):
    """Cleans and deduplicates incoming rows, appending each distinct row exactly once.

    Each row is stored with a fingerprint of its raw values, so duplicates are detected however late
    they arrive. The output table is thus the only state, and replaying a batch is idempotent.
    CSV records with the wrong number of fields are quarantined under ``misshapen_records``.
    """

    name = "clean_transactions"
    source = "raw_transactions"

    def read(self) -> DataFrame:
        return self._stored(files.list_committed_folders(self.spark, self.path)).drop(
            "fingerprint"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._append)

    def _append(self, raw_df: DataFrame, batch_id: int) -> None:
        if MALFORMED_RECORD_COLUMN in raw_df.columns:
            quarantine_path = f"{self.output}/misshapen_records"
            write_csv(
                cleaning.misshapen_records(raw_df), quarantine_path, f"batch_{batch_id}"
            )
        partitions = files.list_committed_folders(self.spark, self.path)
        stored_df = self._stored(partitions)
        dates = raw_df.agg(cleaning.distinct_transaction_dates()).first()[0]
        new_df = cleaning.filter_new_rows(
            raw_df, dates, stored_df, self.cut_off
        ).select(*stored_df.columns)
        writer = new_df.sortWithinPartitions("transaction_date").write.mode("overwrite")
        writer.parquet(f"{self.path}/part={len(partitions)}")

    def _stored(self, partitions: list[str]) -> DataFrame:
        reader = self.spark.read.schema(ddl({**CLEAN_COLUMNS, "fingerprint": "binary"}))
        return reader.parquet(
            *[files.escape_glob(f"{self.path}/{name}") for name in partitions]
        )


class DeliveryQuality(UpsertJob):
    """Maintains counts of invalid, future-dated and late rows per received date."""

    name = "delivery_quality"
    source = "raw_transactions"
    keys = ("received_date",)
    columns = {
        "received_date": "date",
        "n_rows": "bigint",
        "bad_amounts": "bigint",
        "bad_dates": "bigint",
        "bad_codes": "bigint",
        "n_ahead": "bigint",
        "n_late": "bigint",
    }

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._upserting(cleaning.delivery_quality(stream_df))


class DailyFundFlows(UpsertJob):
    """Maintains each fund's daily purchases, redemptions and net flow, including late-arriving rows."""

    name = "daily_fund_flows"
    source = "investor_transactions"
    keys = ("amfi_code", "transaction_date")
    columns = {
        "amfi_code": "bigint",
        "transaction_date": "date",
        "txn_count": "bigint",
        "purchased": MONEY_TOTAL_TYPE,
        "redeemed": MONEY_TOTAL_TYPE,
        "net_flow": MONEY_TOTAL_TYPE,
    }

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = flows.filter_valid_transactions(stream_df, self.cut_off)
        return self._upserting(flows.daily_fund_flows(valid_df))

"""Streaming jobs for incoming NAV records and price API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundloom.jobs.nav_fetches import extracted_quotes, skipped_answers
from fundloom.operators.payloads import latest_nav
from fundloom.operators.prices import filter_usable_prices
from fundloom.operators.risk import compute_current_drawdown
from fundloom.streaming.base import UpsertJob


class FundDrawdown(UpsertJob):
    """Maintains each fund's latest NAV, peak NAV and current drawdown."""

    name = "fund_drawdown"
    source = "nav_history"
    keys = ("amfi_code",)
    columns = {
        "amfi_code": "bigint",
        "last_date": "date",
        "last_nav": "double",
        "peak_date": "date",
        "peak_nav": "double",
        "drawdown": "double",
    }

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._upserting(
            compute_current_drawdown(filter_usable_prices(stream_df))
        )


class LatestNav(UpsertJob):
    """Maintains each scheme's latest NAV and daily return.

    The output table is the only state. Each batch's quotes are merged with the two stored for each
    affected scheme, so replaying a batch is idempotent. Invalid responses are written to
    ``skipped_answers``.
    """

    name = "latest_nav"
    source = "nav_payloads"
    keys = ("scheme_code",)
    columns = {
        "scheme_code": "bigint",
        "nav_date": "date",
        "nav": "double",
        "previous_date": "date",
        "daily_return": "double",
        "last_quotes": "array<struct<date:date,fetched_at:timestamp_ntz,fetch_id:long,nav:double>>",
    }

    def read(self) -> DataFrame:
        return self.table.read().drop("last_quotes")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: self._merge(batch_df)
        )

    def _merge(self, responses: DataFrame) -> None:
        with extracted_quotes(
            responses, skipped_answers(self.spark, self.output)
        ) as incoming_quotes:
            scheme_codes = incoming_quotes.select("scheme_code").distinct()
            affected_df = self.table.read().join(scheme_codes, "scheme_code")
            existing_quotes = affected_df.select("scheme_code", F.inline("last_quotes"))
            self.table.upsert(latest_nav(existing_quotes.unionByName(incoming_quotes)))

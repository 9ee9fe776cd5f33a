"""Incrementally load batches of raw transactions into a warehouse with exactly-once semantics."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.conventions import CUTOFF_DATE
from fundloom.functions.dates import year_month
from fundloom.functions.numeric import MONEY_TOTAL_TYPE, money_sum
from fundloom.jobs.star_load import reconcile
from fundloom.operators import cleaning, constraints, star
from fundloom.operators.reconciliation import compute_control_totals
from fundloom.session import materialize, run_concurrently
from fundloom.sources.database import LOAD_LOG, AppendOnlyDatabase
from fundloom.star_schema import (
    DIMENSION_BY_KEY,
    REJECTED_TABLE_NAME,
    WAREHOUSE_TABLES,
    Table,
)

log = logging.getLogger(__name__)

SEEN_ROWS_TABLE = "seen_rows"
MALFORMED_TABLE = "misshapen_records"
_DIGEST_TYPE = "decimal(38,0)"

_TABLES = {
    **{
        name: WAREHOUSE_TABLES[name]
        for name in ("dim_fund", "dim_date", "fact_transactions")
    },
    REJECTED_TABLE_NAME: WAREHOUSE_TABLES[REJECTED_TABLE_NAME],
    SEEN_ROWS_TABLE: Table({"fingerprint": "binary", "transaction_date": "date"}),
    MALFORMED_TABLE: Table({"record": "string", "reject_reason": "string"}),
    LOAD_LOG: Table(
        {
            "batch": "string",
            "n_received": "bigint",
            "digest": _DIGEST_TYPE,
            "n_misshapen": "bigint",
            "n_new_rows": "bigint",
            "n_loaded": "bigint",
            "n_rejected": "bigint",
            "amount_loaded": MONEY_TOTAL_TYPE,
            "amount_rejected": MONEY_TOTAL_TYPE,
        }
    ),
}


class IncrementalLoader:
    """Loads named batches of raw transactions into an append-only warehouse.

    Rows are deduplicated by a fingerprint of their raw values, no matter how late a duplicate
    arrives. Each batch is committed atomically, and stored rows and IDs are immutable.
    """

    def __init__(self, warehouse: AppendOnlyDatabase, cut_off: date = CUTOFF_DATE):
        self.warehouse = warehouse
        self.cut_off = cut_off
        warehouse.create_tables(_TABLES)

    def load(self, batch_name: str, raw_df: DataFrame) -> bool:
        """Load one batch, or skip it and return False if it is already in the load log.

        A batch is identified by its name and an order-independent digest of its rows. A modified
        batch is reprocessed, and only its new rows are appended.
        """
        row_hash = F.xxhash64(F.to_json(F.struct(*sorted(raw_df.columns)))).cast(
            _DIGEST_TYPE
        )
        agg_exprs = F.count("*"), F.sum(row_hash), cleaning.distinct_transaction_dates()
        n_received, digest, dates = raw_df.agg(*agg_exprs).first()
        matches_batch = (F.col("batch") == batch_name) & F.col("digest").eqNullSafe(
            digest
        )
        log_summary_df = self.warehouse.read(LOAD_LOG).agg(
            F.bool_or(matches_batch), F.sum("n_loaded")
        )
        is_loaded, n_facts = log_summary_df.first()
        if is_loaded:
            log.info("Batch %s is already loaded", batch_name)
            return False

        load_id = self.warehouse.next_load_id()
        seen_df = self.warehouse.read(SEEN_ROWS_TABLE)
        malformed_df = cleaning.misshapen_records(raw_df)
        new_df, n_malformed = run_concurrently(
            self.warehouse.spark,
            [
                lambda: materialize(
                    cleaning.filter_new_rows(raw_df, dates, seen_df, self.cut_off)
                ),
                lambda: self.warehouse.stage(
                    load_id, MALFORMED_TABLE, malformed_df
                ).count(),
            ],
        )
        totals = reconcile(self._stage(load_id, new_df, first_id=(n_facts or 0) + 1))
        log_entry = {
            "batch": batch_name,
            "n_received": n_received,
            "digest": digest,
            "n_misshapen": n_malformed,
            "n_new_rows": totals["source"].n_rows,
            "n_loaded": totals["fact_transactions"].n_rows,
            "n_rejected": totals["rejected"].n_rows,
            "amount_loaded": totals["fact_transactions"].total_amount,
            "amount_rejected": totals["rejected"].total_amount,
        }
        self.warehouse.commit(load_id, log_entry)
        return True

    def load_by_year(self, raw_df: DataFrame) -> None:
        """Backfill historical data chronologically, with one batch per year of ``received_at``."""
        received_at = F.col("received_at")
        for (year,) in sorted(raw_df.select(F.year(received_at)).distinct().collect()):
            year_start = F.lit(date(year, 1, 1)).cast("timestamp_ntz")
            in_year = (received_at >= year_start) & (
                received_at < year_start + F.expr("INTERVAL 1 YEAR")
            )
            self.load(str(year), raw_df.filter(in_year))

    def monthly_summary(self) -> DataFrame:
        """Aggregate loaded transactions by fund and month, with the latest batch for each group."""
        monthly_df = (
            self.warehouse.read("fact_transactions")
            .groupBy("amfi_code", year_month("date_key").alias("year_month"))
            .agg(
                F.count("*").alias("txn_count"),
                money_sum("amount_inr").alias("total_amount"),
                F.sum("date_anomaly_flag").alias("flagged_count"),
                F.max("load_id").alias("load_id"),
            )
        )
        batches_df = self.warehouse.read(LOAD_LOG).selectExpr(
            "load_id", "batch AS last_batch"
        )
        return monthly_df.join(batches_df, "load_id").drop("load_id")

    def _stage(self, load_id: int, new_df: DataFrame, first_id: int) -> DataFrame:
        """Stage this load's rows for each table and return the control totals of the staged data."""
        validated_df = star.validate_fact_transactions(new_df)
        accepted_dfs = [constraints.filter_accepted_rows(validated_df)]
        stage = partial(self.warehouse.stage, load_id)

        def stage_new_dim_rows(join_key: str, dim_df: DataFrame) -> None:
            dim_table = DIMENSION_BY_KEY[join_key]
            stage(
                dim_table,
                dim_df.join(self.warehouse.read(dim_table), join_key, "left_anti"),
            )

        fact_df, rejected_df, *_ = run_concurrently(
            self.warehouse.spark,
            [
                lambda: stage(
                    "fact_transactions",
                    star.build_fact_transactions(validated_df, first_id),
                ),
                lambda: stage(REJECTED_TABLE_NAME, constraints.rejected(validated_df)),
                lambda: stage(
                    SEEN_ROWS_TABLE, new_df.sortWithinPartitions("transaction_date")
                ),
                lambda: stage_new_dim_rows(
                    "amfi_code", star.build_dim_fund(accepted_dfs)
                ),
                lambda: stage_new_dim_rows(
                    "date_key", star.build_dim_date(accepted_dfs)
                ),
            ],
        )
        return compute_control_totals(
            {"source": new_df, "fact_transactions": fact_df, "rejected": rejected_df}
        )

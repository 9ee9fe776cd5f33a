"""Bulk-load the transaction export into the typed flat table that the reports query."""

import logging

from pyspark.sql import DataFrame

from fundloom.errors import ReconciliationError
from fundloom.operators import flat_table
from fundloom.operators.constraints import REJECT_REASON
from fundloom.schemas import EXPORT_COLUMNS, TRANSACTION_COLUMNS
from fundloom.session import materialize_columns, run_concurrently
from fundloom.sources.csv_files import read_export
from fundloom.sources.database import Database
from fundloom.star_schema import Table

log = logging.getLogger(__name__)

FLAT_TABLE = "investor_transactions"
REJECTED_TABLE = "investor_transactions_rejected"

_TABLES = {
    FLAT_TABLE: Table(TRANSACTION_COLUMNS),
    REJECTED_TABLE: Table({**EXPORT_COLUMNS, REJECT_REASON: "string"}),
}


def load_flat_table(database: Database, export_path: str) -> DataFrame:
    """Overwrite the flat table with the export at ``export_path`` and return the loaded table.

    No cleaning is applied. Rows that fail schema validation are quarantined in
    ``investor_transactions_rejected``, with the names of the invalid fields.
    """
    database.create_tables(_TABLES)
    raw_df = read_export(database.spark, export_path)
    validated_df = materialize_columns(flat_table.cast_and_validate(raw_df))

    def overwrite_and_count(table: str, df: DataFrame) -> int:
        database.replace(table, df)
        return database.read(table).count()

    n_read, n_loaded, n_rejected = run_concurrently(
        database.spark,
        [
            validated_df.count,
            lambda: overwrite_and_count(
                FLAT_TABLE, flat_table.select_valid_rows(validated_df)
            ),
            lambda: overwrite_and_count(
                REJECTED_TABLE, flat_table.select_rejected_rows(validated_df)
            ),
        ],
    )
    summary = f"{n_read} rows read, {n_loaded} loaded, {n_rejected} rejected"
    if n_read != n_loaded + n_rejected:
        raise ReconciliationError(summary)
    log.info("Flat table: %s", summary)
    return database.read(FLAT_TABLE)

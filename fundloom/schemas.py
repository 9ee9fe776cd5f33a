"""Input table schemas, defined as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

TRANSACTION_COLUMNS: Columns = {
    "investor_id": "string",
    "transaction_date": "date",
    "amfi_code": "bigint",
    "transaction_type": "string",
    "amount_inr": "decimal(15,2)",
    "state": "string",
    "city": "string",
    "city_tier": "string",
    "age_group": "string",
    "gender": "string",
    "annual_income_lakh": "decimal(10,2)",
    "payment_mode": "string",
    "kyc_status": "string",
}

# Read the export as strings so invalid values reach the cleaning rules instead of becoming null.
EXPORT_COLUMNS: Columns = dict.fromkeys(TRANSACTION_COLUMNS, "string")

# Corrupt record column: CSV readers store records with too few or too many fields here.
MALFORMED_RECORD_COLUMN = "misshapen_record"

CLEAN_COLUMNS: Columns = {**TRANSACTION_COLUMNS, "date_anomaly_flag": "boolean"}

INPUT_TABLES: Mapping[str, Columns] = {
    "investor_transactions": TRANSACTION_COLUMNS,
    "raw_transactions": {**EXPORT_COLUMNS, "received_at": "timestamp_ntz"},
    "fund_master": {
        "amfi_code": "bigint",
        "fund_house": "string",
        "scheme_name": "string",
        "category": "string",
        "sub_category": "string",
        "plan": "string",
        "launch_date": "date",
        "benchmark": "string",
        "expense_ratio_pct": "double",
        "exit_load_pct": "double",
        "min_sip_amount": "int",
        "min_lumpsum_amount": "int",
        "fund_manager": "string",
        "risk_category": "string",
        "sebi_category_code": "string",
    },
    "nav_history": {"amfi_code": "bigint", "date": "date", "nav": "double"},
    "nav_payloads": {
        "fetch_id": "bigint",
        "scheme_code": "bigint",
        "scheme_name": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "scheme_performance": {
        "amfi_code": "bigint",
        "scheme_name": "string",
        "fund_house": "string",
        "category": "string",
        "plan": "string",
        "return_1yr_pct": "string",
        "return_3yr_pct": "string",
        "return_5yr_pct": "string",
        "benchmark_3yr_pct": "double",
        "alpha": "double",
        "beta": "double",
        "sharpe_ratio": "double",
        "sortino_ratio": "double",
        "std_dev_ann_pct": "double",
        "max_drawdown_pct": "double",
        "aum_crore": "bigint",
        "expense_ratio_pct": "string",
        "morningstar_rating": "int",
        "risk_grade": "string",
        "as_of_date": "date",
    },
    "portfolio_holdings": {
        "amfi_code": "bigint",
        "stock_symbol": "string",
        "stock_name": "string",
        "sector": "string",
        "weight_pct": "double",
        "market_value_cr": "double",
        "current_price_inr": "double",
        "portfolio_date": "date",
    },
    "benchmark_indices": {
        "index_name": "string",
        "date": "date",
        "close_value": "double",
    },
    "benchmark_map": {
        "benchmark": "string",
        "index_name": "string",
        "is_proxy": "boolean",
    },
    "market_holidays": {"holiday_date": "date", "occasion": "string"},
    "industry_files": {"file_name": "string", "content": "string"},
}


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

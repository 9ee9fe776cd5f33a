"""DuckDB SQL equivalents of the data quality plans."""

from fundloom.plans.shared_sql import CLEANING, FETCHES, KNOWN_KYC, KNOWN_TYPE

_HAS_AMOUNT_AND_DATE = "amount_inr IS NOT NULL AND transaction_date IS NOT NULL"

CLEANING_AUDIT = f"""
WITH {CLEANING}
SELECT (SELECT count(*) FROM raw_transactions) AS rows_loaded,
       (SELECT count(*) FROM raw_transactions) - count(*) AS duplicates_removed,
       count(*) FILTER (({KNOWN_TYPE}) IS NOT TRUE) AS unknown_types,
       count(*) FILTER (amount_inr IS NULL) AS bad_amounts,
       count(*) FILTER (amount_inr IS NOT NULL AND transaction_date IS NULL) AS bad_dates,
       count(*) FILTER ({_HAS_AMOUNT_AND_DATE} AND date_anomaly_flag) AS future_dated,
       min(transaction_date) FILTER ({_HAS_AMOUNT_AND_DATE} AND date_anomaly_flag) AS first_future,
       max(transaction_date) FILTER ({_HAS_AMOUNT_AND_DATE} AND date_anomaly_flag) AS last_future,
       count(*) FILTER ({_HAS_AMOUNT_AND_DATE} AND ({KNOWN_KYC}) IS NOT TRUE) AS unknown_kyc,
       count(*) FILTER ({_HAS_AMOUNT_AND_DATE} AND amfi_code IS NULL) AS bad_codes,
       (SELECT count(*) FROM clean) AS final_rows
FROM assessed
"""

ENUM_VALUE_COUNTS = f"""
WITH {CLEANING}
SELECT 'transaction_type' AS column_name, transaction_type AS value, count(*) AS n_rows,
       ({KNOWN_TYPE}) IS TRUE AS is_known
FROM assessed GROUP BY transaction_type
UNION ALL
SELECT 'kyc_status', kyc_status, count(*), ({KNOWN_KYC}) IS TRUE
FROM assessed WHERE {_HAS_AMOUNT_AND_DATE} GROUP BY kyc_status
"""

NAV_FETCH_OUTCOMES = f"""
WITH {FETCHES}
SELECT scheme_code, count(*) AS n_fetches,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'empty') AS n_empty,
       count(*) FILTER (outcome = 'usable') AS n_usable,
       first(outcome ORDER BY fetched_at DESC, fetch_id DESC) AS last_outcome,
       max(fetched_at) FILTER (outcome = 'usable') AS last_usable_at
FROM fetches GROUP BY scheme_code
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS position,
       replace(replace(lower(type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       (SELECT count(*) FROM {table}) AS n_rows,
       n_null + if(type = 'DOUBLE', n_nan, 0) AS n_missing
FROM pragma_table_info('{table}')
JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
    ON COLUMNS(*) INTO NAME name VALUE n_null
) USING (name)
JOIN (
    UNPIVOT (SELECT count(CASE WHEN COLUMNS(*)::VARCHAR = 'nan' THEN 1 END) FROM {table})
    ON COLUMNS(*) INTO NAME name VALUE n_nan
) USING (name)
"""
    for table in (
        "investor_transactions",
        "nav_history",
        "fund_master",
        "benchmark_indices",
        "scheme_performance",
        "portfolio_holdings",
    )
)

FUND_MASTER_VALUES = """
SELECT column_name, value, count(*) AS n_funds
FROM (
    UNPIVOT fund_master ON fund_house, category, sub_category, risk_category
    INTO NAME column_name VALUE value
)
GROUP BY ALL
"""

FUND_CODE_COVERAGE = """
WITH priced AS (
    SELECT amfi_code, count(*) AS nav_rows FROM nav_history WHERE amfi_code IS NOT NULL GROUP BY ALL
)
SELECT amfi_code,
       CASE WHEN m.amfi_code IS NULL THEN 'nav_only' WHEN p.amfi_code IS NULL THEN 'master_only'
            ELSE 'both' END AS status,
       coalesce(nav_rows, 0) AS nav_rows
FROM fund_master m FULL JOIN priced p USING (amfi_code)
"""

SERIES_HEALTH = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT {key_col}) AS n_series,
       min(date) AS first_date, max(date) AS last_date,
       (max(date) - min(date)) / 365.25::DOUBLE AS span_years,
       count(*) FILTER ({key_col} IS NULL) + count(*) FILTER (date IS NULL)
           + count(*) FILTER ({value_col} IS NULL OR isnan({value_col})) AS null_cells,
       count(*) - count(DISTINCT ({key_col}, date)) AS duplicate_rows,
       min(n) FILTER ({key_col} IS NOT NULL) AS min_series_rows,
       max(n) FILTER ({key_col} IS NOT NULL) AS max_series_rows,
       count(*) FILTER ({value_col} <= 0) AS non_positive_rows
FROM (SELECT *, count(*) OVER (PARTITION BY {key_col}) AS n FROM {table})
"""
    for table, key_col, value_col in (
        ("nav_history", "amfi_code", "nav"),
        ("benchmark_indices", "index_name", "close_value"),
    )
)

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT '{rule}' AS rule_name, count(*) AS n_rows, count(*) FILTER ({is_violation}) AS n_violations
FROM {table}
"""
    for rule, table, is_violation in (
        (
            "txn_required",
            "investor_transactions",
            "investor_id IS NULL OR transaction_date IS NULL OR amfi_code IS NULL "
            "OR transaction_type IS NULL OR amount_inr IS NULL",
        ),
        ("txn_amount", "investor_transactions", "amount_inr <= 0"),
        ("txn_type", "investor_transactions", f"NOT {KNOWN_TYPE}"),
        ("txn_kyc", "investor_transactions", f"NOT {KNOWN_KYC}"),
        (
            "nav_required",
            "nav_history",
            "amfi_code IS NULL OR date IS NULL OR nav IS NULL OR isnan(nav)",
        ),
        ("nav_positive", "nav_history", "nav <= 0"),
        (
            "expense_range",
            "fund_master",
            "NOT isnan(expense_ratio_pct) AND expense_ratio_pct NOT BETWEEN 0.1 AND 2.5",
        ),
        ("aum_not_negative", "scheme_performance", "aum_crore < 0"),
    )
)

DUPLICATE_KEYS = """
SELECT table_name, series, period, count(*) AS n_rows,
       count(DISTINCT value) FILTER (NOT isnan(value)) AS n_values
FROM (
    SELECT 'nav_history' AS table_name, amfi_code::VARCHAR AS series, date::VARCHAR AS period,
           nav AS value
    FROM nav_history
    UNION ALL
    SELECT 'benchmark_indices', index_name, date::VARCHAR, close_value FROM benchmark_indices
    UNION ALL
    SELECT 'scheme_performance', amfi_code::VARCHAR, strftime(as_of_date, '%Y-%m'), aum_crore
    FROM scheme_performance
)
WHERE series IS NOT NULL AND period IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_FUND_CODES = """
SELECT table_name, amfi_code, count(*) AS n_rows
FROM (
    SELECT 'investor_transactions' AS table_name, amfi_code FROM investor_transactions
    UNION ALL SELECT 'nav_history', amfi_code FROM nav_history
    UNION ALL SELECT 'scheme_performance', amfi_code FROM scheme_performance
    UNION ALL SELECT 'portfolio_holdings', amfi_code FROM portfolio_holdings
    UNION ALL SELECT 'nav_payloads', scheme_code FROM nav_payloads
)
WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM fund_master)
GROUP BY ALL
"""

BENCHMARK_MAPPING = """
SELECT benchmark, index_name AS benchmark_code, is_proxy,
       (index_name IN (SELECT index_name FROM benchmark_indices)) IS TRUE AS has_series, n_funds
FROM (SELECT benchmark, count(*) AS n_funds FROM fund_master GROUP BY ALL)
LEFT JOIN benchmark_map USING (benchmark)
"""

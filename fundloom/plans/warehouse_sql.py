"""DuckDB SQL equivalents of the warehouse plans."""

from fundloom.plans.shared_sql import (
    CLEANING,
    NUMBER_PATTERN,
    PRICES,
    VALID_TRANSACTIONS,
    parsed,
    strip_whitespace,
)


def _parse_in_range_sql(expr: str, min_value: float, max_value: float) -> str:
    parsed_expr = parsed(strip_whitespace(expr), NUMBER_PATTERN, "DOUBLE")
    return f"CASE WHEN {parsed_expr} BETWEEN {min_value} AND {max_value} THEN {parsed_expr} END"


_FILLED_PRICES_CTES = """
life_days AS (
    SELECT amfi_code,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date_key
    FROM prices GROUP BY amfi_code
),
filled AS (
    SELECT d.amfi_code, date_key, nav, (date < date_key)::INT AS was_forward_filled
    FROM life_days d ASOF JOIN prices p ON d.amfi_code = p.amfi_code AND d.date_key >= p.date
)"""

_PERFORMANCE_METRICS_CTES = f"""
sheet_rows AS (
    SELECT amfi_code, as_of_date AS date_key,
           [return_1yr_pct, return_3yr_pct, return_5yr_pct, expense_ratio_pct] AS given,
           [{_parse_in_range_sql("return_1yr_pct", -100, 500)},
            {_parse_in_range_sql("return_3yr_pct", -100, 500)},
            {_parse_in_range_sql("return_5yr_pct", -100, 500)},
            {_parse_in_range_sql("expense_ratio_pct", 0.1, 2.5)}] AS plausible
    FROM scheme_performance WHERE amfi_code IS NOT NULL
),
figures AS (
    SELECT amfi_code, date_key, max(plausible[1]) AS return_1y, max(plausible[2]) AS return_3y,
           max(plausible[3]) AS return_5y, max(plausible[4]) AS expense_ratio,
           bool_or(list_count(given) > list_count(plausible))::INT AS is_anomaly
    FROM sheet_rows GROUP BY ALL
)"""

_AUM_CTES = """
fund_months AS (
    SELECT amfi_code, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM valid), INTERVAL 1 MONTH
    )) AS up_to
    FROM valid GROUP BY amfi_code
),
assets AS (
    SELECT amfi_code, strftime(up_to, '%Y-%m') AS year_month,
           greatest(sum(signed_amount), 0)::DECIMAL(25,2) AS aum_inr
    FROM fund_months JOIN valid USING (amfi_code)
    WHERE month_start <= up_to
    GROUP BY ALL
)"""

BUILD_DIM_DATE = """
SELECT date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter,
       month(date_key)::INT AS month, monthname(date_key) AS month_name,
       day(date_key)::INT AS day, dayname(date_key) AS day_of_week,
       (isodow(date_key) > 5)::INT AS is_weekend,
       (date_key IN (SELECT holiday_date FROM market_holidays))::INT AS is_holiday
FROM (SELECT DISTINCT transaction_date AS date_key FROM investor_transactions)
WHERE date_key IS NOT NULL
"""

BUILD_DIM_FUND = """
SELECT amfi_code, scheme_name, fund_house, category, sub_category,
       CASE WHEN isfinite(expense_ratio_pct) AND expense_ratio_pct BETWEEN 0.1 AND 2.5
            THEN expense_ratio_pct END AS expense_ratio,
       launch_date AS inception_date
FROM (SELECT amfi_code FROM investor_transactions UNION SELECT amfi_code FROM nav_history)
LEFT JOIN fund_master USING (amfi_code)
WHERE amfi_code IS NOT NULL
"""

# IDs are omitted because their order within a fund and date is unspecified.
TRANSACTION_FACTS_WITHOUT_IDS = f"""
WITH {CLEANING}
SELECT investor_id, transaction_date AS date_key, amfi_code, transaction_type, amount_inr, state,
       city, city_tier, age_group, gender, annual_income_lakh, payment_mode, kyc_status,
       date_anomaly_flag::INT AS date_anomaly_flag
FROM admitted
"""

BUILD_FACT_NAV = f"""
WITH {PRICES}, {_FILLED_PRICES_CTES}
SELECT row_number() OVER (ORDER BY amfi_code, date_key) AS nav_id, * FROM filled
"""

BUILD_FACT_PERFORMANCE = f"""
WITH {_PERFORMANCE_METRICS_CTES}
SELECT row_number() OVER (ORDER BY amfi_code, date_key) AS performance_id, * FROM figures
"""

BUILD_FACT_AUM = f"""
WITH {VALID_TRANSACTIONS}, {_AUM_CTES}
SELECT row_number() OVER (ORDER BY amfi_code, year_month) AS aum_id, * FROM assets
"""

LOAD_FULL_WAREHOUSE = f"""
WITH {CLEANING}, {PRICES}, {_FILLED_PRICES_CTES}, {_PERFORMANCE_METRICS_CTES},
valid AS (
    SELECT amfi_code, date_trunc('month', transaction_date)::DATE AS month_start,
           if(transaction_type = 'Redemption', -amount_inr, amount_inr) AS signed_amount
    FROM admitted WHERE transaction_date <= DATE '2026-07-30'
), {_AUM_CTES},
facts AS (
    SELECT 'fact_transactions' AS table_name, amfi_code, transaction_date AS date_key,
           date_anomaly_flag::INT AS flag
    FROM admitted
    UNION ALL SELECT 'fact_nav', amfi_code, date_key, was_forward_filled FROM filled
    UNION ALL SELECT 'fact_performance', amfi_code, date_key, is_anomaly FROM figures
    UNION ALL SELECT 'fact_aum', amfi_code, NULL, NULL FROM assets
),
all_rows AS (
    SELECT * FROM facts
    UNION ALL SELECT DISTINCT 'dim_fund', amfi_code, NULL::DATE, NULL::INT FROM facts
    UNION ALL SELECT DISTINCT 'dim_date', NULL::BIGINT, date_key,
                     (date_key IN (SELECT holiday_date FROM market_holidays))::INT
              FROM facts WHERE date_key IS NOT NULL
)
SELECT table_name, count(all_rows.table_name) AS n_rows,
       CASE WHEN table_name <> 'dim_date' THEN count(DISTINCT amfi_code) END AS n_funds,
       min(date_key) AS first_date, max(date_key) AS last_date,
       CASE WHEN table_name NOT IN ('dim_fund', 'fact_aum') THEN count(*) FILTER (flag = 1) END
           AS n_flagged,
       0::BIGINT AS n_orphans
FROM unnest(
    ['dim_fund', 'dim_date', 'fact_transactions', 'fact_nav', 'fact_performance', 'fact_aum']
) AS star (table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
"""

INCREMENTAL_STAR_LOAD = f"""
WITH {CLEANING}
SELECT amfi_code, strftime(transaction_date, '%Y-%m') AS year_month, count(*) AS txn_count,
       sum(amount_inr)::DECIMAL(25,2) AS total_amount,
       count(*) FILTER (date_anomaly_flag) AS flagged_count,
       max(year(received_at))::INT AS last_batch
FROM admitted GROUP BY ALL
"""

TOP_FUNDS_BY_AUM = f"""
WITH {VALID_TRANSACTIONS}
SELECT amfi_code, (SELECT strftime(max(month_start), '%Y-%m') FROM valid) AS year_month,
       greatest(sum(signed_amount), 0)::DECIMAL(25,2) AS aum_inr
FROM valid GROUP BY amfi_code ORDER BY aum_inr DESC, amfi_code LIMIT 5
"""

# Left unrounded because an average at a rounding midpoint may round either up or down.
UNROUNDED_MONTHLY_AVG_NAV = f"""
WITH {PRICES}, {_FILLED_PRICES_CTES}
SELECT amfi_code, strftime(date_key, '%Y-%m') AS year_month, avg(nav) AS avg_nav
FROM filled GROUP BY ALL
"""

LOW_EXPENSE_FUNDS = f"""
WITH {_PERFORMANCE_METRICS_CTES}
SELECT amfi_code, expense_ratio FROM figures WHERE expense_ratio < 1
"""

TOP_FUNDS_BY_1Y_RETURN = f"""
WITH {_PERFORMANCE_METRICS_CTES}
SELECT amfi_code, return_1y FROM figures WHERE return_1y IS NOT NULL
ORDER BY return_1y DESC, amfi_code LIMIT 5
"""

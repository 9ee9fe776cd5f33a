"""DuckDB reference queries for the investor flow and holdings plans."""

from fundloom.plans.shared_sql import PRICES, VALID_TRANSACTIONS, percent

_PURCHASED_AND_REDEEMED = """
       sum(greatest(signed_amount, 0))::DECIMAL(25,2) AS purchased,
       sum(greatest(-signed_amount, 0))::DECIMAL(25,2) AS redeemed"""

_PRICED = f"""{VALID_TRANSACTIONS}, {PRICES},
priced AS (
    SELECT v.*, date AS nav_date, nav, signed_amount::DOUBLE / nav AS units
    FROM valid v ASOF LEFT JOIN prices p ON v.amfi_code = p.amfi_code AND transaction_date >= date
)"""

_SIP_MONTHS = f"""{VALID_TRANSACTIONS},
sip_months AS (
    SELECT investor_id, amfi_code, month_start, count(*) AS n_payments, sum(amount_inr) AS amount,
           lag(month_start) OVER (PARTITION BY investor_id, amfi_code ORDER BY month_start)
               AS previous_month
    FROM valid WHERE transaction_type = 'SIP'
    GROUP BY investor_id, amfi_code, month_start
)"""

DASHBOARD_TOTALS = f"""
WITH {VALID_TRANSACTIONS}
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(year) = 0, 'year', NULL),
           if(grouping(state) = 0, 'state', NULL),
           if(grouping(category) = 0, 'category', NULL),
           if(grouping(transaction_type) = 0, 'transaction_type', NULL)
       ), ''), 'all') AS grouped_by,
       year, state, category, transaction_type, count(*) AS txn_count,
       sum(amount_inr)::DECIMAL(25,2) AS total_amount, count(DISTINCT investor_id) AS n_investors
FROM (SELECT *, year(transaction_date)::INT AS year FROM valid)
LEFT JOIN fund_master USING (amfi_code)
GROUP BY CUBE (year, state, category, transaction_type)
HAVING count(*) > 0
"""

CATEGORY_NET_INFLOWS = f"""
WITH {VALID_TRANSACTIONS}
SELECT strftime(month_start, '%Y-%m') AS year_month, sub_category, {_PURCHASED_AND_REDEEMED},
       sum(signed_amount)::DECIMAL(25,2) AS net_inflow
FROM valid LEFT JOIN fund_master USING (amfi_code) GROUP BY ALL
"""

FOLIO_COUNTS = f"""
WITH {VALID_TRANSACTIONS},
folios AS (
    SELECT investor_id, amfi_code, category, min(month_start) AS opened
    FROM valid LEFT JOIN fund_master USING (amfi_code)
    WHERE signed_amount > 0 GROUP BY ALL
),
category_months AS (
    SELECT category, unnest(generate_series(
        min(opened), (SELECT max(opened) FROM folios), INTERVAL 1 MONTH
    )) AS up_to
    FROM folios GROUP BY category
)
SELECT m.category, strftime(up_to, '%Y-%m') AS year_month,
       count(*) FILTER (opened = up_to) AS new_folios, count(*) AS total_folios
FROM category_months m
JOIN folios f ON f.category IS NOT DISTINCT FROM m.category AND opened <= up_to
GROUP BY m.category, up_to
"""

MONTHLY_SIP_BOOK = f"""
WITH {_SIP_MONTHS},
book AS (
    SELECT month_start, sum(amount)::DECIMAL(25,2) AS sip_inflow, count(*) AS active_accounts,
           count(*) FILTER (previous_month IS NULL) AS new_accounts
    FROM sip_months GROUP BY ALL
)
SELECT strftime(book.month_start, '%Y-%m') AS year_month, book.* EXCLUDE (month_start),
       {percent("book.sip_inflow - earlier.sip_inflow", "earlier.sip_inflow")} AS yoy_growth_pct
FROM book LEFT JOIN book earlier ON earlier.month_start = book.month_start - INTERVAL 1 YEAR
"""

SIP_COHORT_RETENTION = f"""
WITH {_SIP_MONTHS},
starts AS (
    SELECT investor_id, amfi_code, month_start AS cohort,
           count(*) OVER (PARTITION BY month_start) AS cohort_size
    FROM sip_months WHERE previous_month IS NULL
),
paying AS (
    SELECT cohort, date_diff('month', cohort, month_start) AS months_later, count(*) AS n
    FROM sip_months JOIN starts USING (investor_id, amfi_code) GROUP BY ALL
),
cohorts AS (
    SELECT DISTINCT cohort, cohort_size,
           date_diff('month', cohort, (SELECT max(month_start) FROM sip_months)) AS age
    FROM starts
)
SELECT strftime(cohort, '%Y-%m') AS first_month, months_later::INT AS months_later,
       coalesce(n, 0) AS active_accounts,
       {percent("coalesce(n, 0)", "cohort_size")} AS retention_pct
FROM (SELECT *, unnest(range(age + 1)) AS months_later FROM cohorts)
LEFT JOIN paying USING (cohort, months_later)
"""

SIP_STREAKS = f"""
WITH {_SIP_MONTHS},
numbered AS (
    SELECT *, count(*) FILTER (previous_month + INTERVAL 1 MONTH < month_start)
              OVER (PARTITION BY investor_id, amfi_code ORDER BY month_start) AS n_breaks
    FROM sip_months
)
SELECT investor_id, amfi_code, strftime(min(month_start), '%Y-%m') AS first_month,
       strftime(max(month_start), '%Y-%m') AS last_month, count(*)::INT AS n_months,
       sum(n_payments)::BIGINT AS n_payments, sum(amount)::DECIMAL(25,2) AS total_amount,
       max(month_start) >= DATE '2026-06-01' AS is_running
FROM numbered GROUP BY investor_id, amfi_code, n_breaks
"""

PRICED_TRANSACTIONS = f"""
WITH {_PRICED}
SELECT investor_id, amfi_code, transaction_date, transaction_type, amount_inr, nav_date, nav, units
FROM priced
"""

INVESTOR_POSITIONS = f"""
WITH {_PRICED},
held AS (
    SELECT investor_id, amfi_code, {_PURCHASED_AND_REDEEMED},
           count(*) - count(nav) AS n_unpriced,
           CASE WHEN count(*) = count(nav) THEN if(abs(sum(units)) < 1e-6, 0, sum(units)) END
               AS units
    FROM priced GROUP BY investor_id, amfi_code
)
SELECT held.*, units * last_nav AS market_value
FROM held
LEFT JOIN (SELECT amfi_code, arg_max(nav, date) AS last_nav FROM prices GROUP BY ALL)
    USING (amfi_code)
"""

# Exact sorted amounts for validating the estimates from approx_ticket_percentiles.
SORTED_TICKETS = f"""
WITH {VALID_TRANSACTIONS}
SELECT amfi_code, transaction_type, list(amount_inr ORDER BY amount_inr) AS amounts
FROM valid GROUP BY ALL
"""

"""DuckDB SQL equivalents of the reports over the denormalised transaction table."""

from fundloom.plans.shared_sql import percent, rounded_ratio

_TOTAL = "sum(amount_inr)::DECIMAL(25,2)"

TOP_FUNDS_BY_TXN_VALUE = f"""
SELECT amfi_code, {_TOTAL} AS total_txn_value
FROM investor_transactions WHERE amfi_code IS NOT NULL
GROUP BY ALL ORDER BY total_txn_value DESC NULLS LAST, amfi_code LIMIT 5
"""

SIP_YOY_GROWTH = f"""
WITH yearly AS (
    SELECT strftime(transaction_date, '%Y') AS yr, {_TOTAL} AS sip_total
    FROM investor_transactions
    WHERE transaction_type = 'SIP' AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, {percent("sip_total - prev_year_total", "prev_year_total")} AS yoy_growth_pct
FROM (SELECT *, lag(sip_total) OVER (ORDER BY yr) AS prev_year_total FROM yearly)
"""

TXNS_BY_STATE = f"""
SELECT state, count(*) AS txn_count, {_TOTAL} AS total_amount
FROM investor_transactions GROUP BY ALL
"""

INVESTMENT_BY_STATE = f"""
SELECT state, {_TOTAL} AS total_investment, count(*) AS total_transactions
FROM investor_transactions GROUP BY ALL
"""

TXN_MIX_BY_CITY_TIER = f"""
SELECT *, {percent("total_amount", "sum(total_amount) OVER (PARTITION BY city_tier)")}
          AS pct_of_tier_value
FROM (
    SELECT city_tier, transaction_type, count(*) AS txn_count, {_TOTAL} AS total_amount
    FROM investor_transactions GROUP BY ALL
)
"""

KYC_FUNNEL_BY_AGE = f"""
SELECT *, {percent("investor_count", "sum(investor_count) OVER (PARTITION BY age_group)")}
          AS pct_within_age_group
FROM (
    SELECT age_group, kyc_status, count(*) AS investor_count FROM investor_transactions GROUP BY ALL
)
"""

AVG_TICKET_SIZE = f"""
SELECT payment_mode, transaction_type, count(*) AS txn_count,
       {rounded_ratio("sum(amount_inr)", "count(amount_inr)")}::DECIMAL(15,2) AS avg_ticket_size
FROM investor_transactions GROUP BY ALL
"""

LARGE_SIPS = """
SELECT investor_id, transaction_date, amount_inr, state, city
FROM investor_transactions WHERE transaction_type = 'SIP' AND amount_inr > 50000
"""

PENDING_KYC_TXNS = """
SELECT investor_id, state, kyc_status, transaction_type, amount_inr
FROM investor_transactions WHERE kyc_status = 'Pending'
"""

TXNS_BY_TYPE = f"""
SELECT transaction_type, count(*) AS transaction_count, {_TOTAL} AS total_amount
FROM investor_transactions GROUP BY ALL
"""

AVG_BY_AGE_GENDER = """
SELECT age_group, gender, avg(amount_inr)::DOUBLE AS avg_investment
FROM investor_transactions GROUP BY ALL
"""

HIGH_VALUE_STATES = f"""
SELECT state, {_TOTAL} AS total_investment
FROM investor_transactions GROUP BY ALL HAVING sum(amount_inr) > 300000000
"""

POPULAR_PAYMENT_MODES = """
SELECT payment_mode, count(*) AS usage_count
FROM investor_transactions GROUP BY ALL HAVING count(*) > 5000
"""

RANK_WITHIN_STATE = """
SELECT investor_id, state, amount_inr,
       rank() OVER (PARTITION BY state ORDER BY amount_inr DESC NULLS LAST) AS state_rank
FROM investor_transactions
"""

INVESTOR_RANK_WITHIN_STATE = f"""
SELECT state, investor_id, {_TOTAL} AS total_amount,
       rank() OVER (PARTITION BY state ORDER BY sum(amount_inr) DESC) AS state_rank
FROM investor_transactions WHERE investor_id IS NOT NULL AND amount_inr IS NOT NULL
GROUP BY state, investor_id
"""

RUNNING_TOTAL = """
SELECT transaction_date, amount_inr,
       (sum(amount_inr) OVER (ORDER BY transaction_date NULLS FIRST))::DECIMAL(25,2)
           AS running_total
FROM investor_transactions
"""

TYPE_SHARE = f"""
SELECT *, {percent("type_total", "sum(type_total) OVER ()")} AS pct_of_total
FROM (SELECT transaction_type, {_TOTAL} AS type_total FROM investor_transactions GROUP BY ALL)
"""

KYC_SUMMARY = f"""
SELECT *, {percent("total", "sum(total) OVER ()")} AS percentage
FROM (SELECT kyc_status, count(*) AS total FROM investor_transactions GROUP BY ALL)
"""

TOP_CITIES_BY_INVESTORS = """
SELECT city, count(DISTINCT investor_id) AS unique_investors
FROM investor_transactions GROUP BY ALL ORDER BY unique_investors DESC, city NULLS LAST LIMIT 5
"""

# The exact counts that approx_distinct_investors estimates.
EXACT_DISTINCT_INVESTORS = """
SELECT level, member, count(*) AS txn_count, count(DISTINCT investor_id) AS n_investors
FROM (
    SELECT investor_id, unnest(['city', 'fund', 'all']) AS level,
           unnest([city, amfi_code::VARCHAR, 'all']) AS member
    FROM investor_transactions
)
WHERE investor_id IS NOT NULL AND member IS NOT NULL
GROUP BY ALL
"""

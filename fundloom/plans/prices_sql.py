"""DuckDB SQL equivalents of the price history plans."""

from fundloom.conventions import MARKET_INDICES
from fundloom.plans.shared_sql import FETCHES, INDICES, PRICES

LAND_NAV_PAYLOADS = f"""
WITH {FETCHES}
SELECT nullif(date_text, '') AS date, nullif(nav_text, '') AS nav, scheme_name, scheme_code
FROM elements
WHERE fetch_id IN (
    SELECT first(fetch_id ORDER BY fetched_at DESC, fetch_id DESC)
    FROM fetches WHERE outcome = 'usable' GROUP BY scheme_code
)
"""

UPSERT_NAV_HISTORY = f"""
WITH {PRICES}, {FETCHES}
SELECT coalesce(p.amfi_code, w.scheme_code) AS amfi_code, coalesce(p.date, w.date) AS date,
       coalesce(w.nav, p.nav) AS nav,
       CASE WHEN p.nav IS NULL THEN 'inserted' WHEN w.nav <> p.nav THEN 'updated'
            ELSE 'unchanged' END AS change_type,
       fetch_id
FROM prices p FULL JOIN winners w ON p.amfi_code = w.scheme_code AND p.date = w.date
"""

_INDEX_COLUMNS = ", ".join(
    f"max(close_value) FILTER (index_name = '{name}') AS {name.lower()}"
    for name in MARKET_INDICES
)

INDEX_PANEL = f"""
WITH {INDICES}
SELECT date, {_INDEX_COLUMNS} FROM closes WHERE index_name IN {MARKET_INDICES} GROUP BY date
"""

NAV_PANEL_BY_HOUSE = f"""
WITH {PRICES},
housed AS (SELECT fund_house, amfi_code, date FROM prices JOIN fund_master USING (amfi_code))
SELECT fund_house, date, list(amfi_code ORDER BY amfi_code) AS amfi_codes,
       list(nav ORDER BY amfi_code) AS navs
FROM (SELECT DISTINCT fund_house, amfi_code FROM housed)
JOIN (SELECT DISTINCT fund_house, date FROM housed) USING (fund_house)
LEFT JOIN prices USING (amfi_code, date)
GROUP BY ALL
"""

DAILY_RETURNS = f"""
WITH {PRICES}, {INDICES}
SELECT 'fund' AS kind, amfi_code::VARCHAR AS series, date, previous_date, daily_return FROM returns
UNION ALL
SELECT 'index', index_name, date, previous_date, index_return FROM index_returns
"""

CALENDAR_RETURNS = f"""
WITH {PRICES},
grid AS (
    SELECT amfi_code, date, nav,
           last_value(nav IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY date) AS padded
    FROM (SELECT amfi_code, min(date) AS first_date FROM prices GROUP BY ALL)
    JOIN calendar ON date >= first_date
    LEFT JOIN prices USING (amfi_code, date)
)
SELECT amfi_code, date, padded / lag(padded) OVER w - 1 AS return_padded,
       nav / lag(nav) OVER w - 1 AS return_strict
FROM grid
WINDOW w AS (PARTITION BY amfi_code ORDER BY date)
QUALIFY row_number() OVER w > 1
"""

RETURN_DISTRIBUTION = f"""
WITH {PRICES}
SELECT count(*) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS std_return,
       min(r) AS min_return, quantile_cont(r, 0.01) AS p01, quantile_cont(r, 0.05) AS p05,
       quantile_cont(r, 0.5) AS p50, quantile_cont(r, 0.95) AS p95, quantile_cont(r, 0.99) AS p99,
       max(r) AS max_return, count(*) FILTER (abs(r) > 0.15) AS n_extreme
FROM (SELECT daily_return AS r FROM returns)
"""

EXTREME_RETURNS = f"""
WITH {PRICES}
SELECT * FROM returns WHERE abs(daily_return) > 0.15
"""

MISPLACED_DECIMALS = f"""
WITH {PRICES},
neighbours AS (
    SELECT amfi_code, date, lag(nav) OVER w AS previous_nav, nav, lead(nav) OVER w AS next_nav,
           row_number() OVER w AS place, count(*) OVER (PARTITION BY amfi_code) AS n_prices
    FROM prices WINDOW w AS (PARTITION BY amfi_code ORDER BY date)
),
nearest AS (
    SELECT amfi_code, date, greatest(1, least(place - 2, n_prices - 4)) + unnest(range(5)) AS place
    FROM neighbours WHERE n_prices >= 3
),
levels AS (
    SELECT amfi_code, nearest.date, median(nav) AS level
    FROM nearest JOIN neighbours USING (amfi_code, place) GROUP BY ALL
),
shifted AS (SELECT *, nav / pow(10, unnest(range(-20, 21))) AS corrected_nav FROM neighbours)
SELECT amfi_code, date, previous_nav, nav, next_nav, corrected_nav,
       place NOT IN (1, n_prices) AS is_confirmed
FROM shifted JOIN levels USING (amfi_code, date)
WHERE corrected_nav <> nav AND corrected_nav BETWEEN 0.85 * level AND 1.15 * level
"""

NAV_GAPS = f"""
WITH {PRICES},
days_between AS (
    SELECT amfi_code, previous_date, date AS next_date,
           unnest(generate_series(previous_date + 1, date - 1, INTERVAL 1 DAY))::DATE AS skipped
    FROM returns
)
SELECT amfi_code, previous_date, next_date, count(*)::INT AS missing_days
FROM days_between
WHERE isodow(skipped) <= 5 AND skipped NOT IN (SELECT holiday_date FROM market_holidays)
GROUP BY ALL
"""

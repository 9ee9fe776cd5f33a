"""DuckDB SQL equivalents of the performance plans."""

from fundloom.plans.shared_sql import INDICES, PRICES, metric_rank

_TRAILING = """
horizons AS (
    SELECT as_of_date, n_years, min(date) AS start_date
    FROM (SELECT max(date) AS as_of_date, unnest([1, 3, 5]) AS n_years
          FROM calendar GROUP BY date_trunc('month', date))
    JOIN calendar ON date >= as_of_date - to_years(n_years)
    WHERE as_of_date - to_years(n_years) >= (SELECT min(date) FROM calendar)
    GROUP BY ALL HAVING min(date) < as_of_date
),
growth_rates AS (
    SELECT e.amfi_code, e.date AS as_of_date, n_years,
           pow(e.nav / s.nav, 365.25::DOUBLE / (e.date - s.date)) - 1 AS cagr
    FROM prices e
    LEFT JOIN horizons h ON h.as_of_date = e.date
    LEFT JOIN prices s ON s.amfi_code = e.amfi_code AND s.date = h.start_date
    WHERE e.date IN (SELECT max(date) FROM calendar GROUP BY date_trunc('month', date))
),
trailing_growth AS (
    SELECT amfi_code, as_of_date, max(cagr) FILTER (n_years = 1) AS cagr_1y,
           max(cagr) FILTER (n_years = 3) AS cagr_3y, max(cagr) FILTER (n_years = 5) AS cagr_5y
    FROM growth_rates GROUP BY ALL
),
latest_growth AS (
    SELECT * FROM trailing_growth WHERE as_of_date = (SELECT max(date) FROM calendar)
)"""

_PRICED_FUNDS = """
priced_funds AS (SELECT * FROM fund_master WHERE amfi_code IN (SELECT amfi_code FROM prices))"""

_RATIOS = """
ratios AS (
    SELECT amfi_code,
           CASE WHEN spread >= 1e-12 THEN excess / spread * sqrt(252) END AS sharpe_ratio,
           CASE WHEN downside >= 1e-12 THEN excess / downside * sqrt(252) END AS sortino_ratio
    FROM (
        SELECT amfi_code, avg(daily_return) - 0.065::DOUBLE / 252 AS excess,
               stddev_samp(daily_return) AS spread,
               stddev_samp(daily_return) FILTER (daily_return < 0) AS downside
        FROM returns GROUP BY ALL
    )
)"""

_DRAWDOWNS = """
drawdowns AS (
    SELECT *, max(nav) OVER w AS running_max, nav / max(nav) OVER w - 1 AS drawdown
    FROM prices
    WINDOW w AS (PARTITION BY amfi_code ORDER BY date)
)"""

_ALIGNED = """
aligned AS (
    SELECT amfi_code, date, daily_return AS y, index_return AS x
    FROM returns
    JOIN fund_master USING (amfi_code)
    JOIN benchmark_map USING (benchmark)
    JOIN index_returns USING (index_name, date)
),
fits AS (
    SELECT amfi_code, count(*) AS n_obs,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) * 252 END AS alpha_annualized,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN least(regr_r2(y, x), 1) END
               AS r_squared
    FROM aligned GROUP BY amfi_code
),
three_years AS (
    SELECT min(date) AS start_date, max(date) AS end_date
    FROM calendar WHERE date >= (SELECT max(date) FROM calendar) - INTERVAL 3 YEAR
),
tracking AS (
    SELECT amfi_code, count(*) AS n_obs, avg(y - x) * 252 AS excess_return_3y,
           stddev_samp(y - x) * sqrt(252) AS tracking_error_3y
    FROM aligned JOIN three_years ON date BETWEEN start_date AND end_date
    GROUP BY amfi_code
)"""


def _build_scored_ctes(partition_key: str = "true") -> str:
    """Build the CTEs up to ``scored`` and ``top_five``, scoring funds per ``partition_key``."""

    def build_percentile_rank(metric: str) -> str:
        value = f"round(if(isnan({metric}), NULL, {metric}), 9)"
        window_spec = f"PARTITION BY {partition_key} ORDER BY {value} NULLS LAST"
        mean_rank = f"(rank() OVER ({window_spec}) + count(*) OVER ({window_spec})) / 2"
        n_values = f"count({value}) OVER (PARTITION BY {partition_key})"
        return f"CASE WHEN {value} IS NOT NULL THEN 100 * {mean_rank} / {n_values} END"

    return f"""{PRICES}, {INDICES}, {_TRAILING}, {_RATIOS}, {_DRAWDOWNS}, {_ALIGNED},
scores AS (
    SELECT amfi_code, scheme_name, category, sub_category, benchmark,
           cagr_3y, sharpe_ratio, alpha_annualized, expense_ratio_pct, max_drawdown,
           {build_percentile_rank("cagr_3y")} AS score_3y_return,
           {build_percentile_rank("sharpe_ratio")} AS score_sharpe,
           {build_percentile_rank("alpha_annualized")} AS score_alpha,
           {build_percentile_rank("-expense_ratio_pct")} AS score_expenseinv,
           {build_percentile_rank("max_drawdown")} AS score_maxddinv
    FROM fund_master
    LEFT JOIN latest_growth USING (amfi_code)
    LEFT JOIN ratios USING (amfi_code)
    LEFT JOIN fits USING (amfi_code)
    LEFT JOIN (SELECT amfi_code, min(drawdown) AS max_drawdown FROM drawdowns GROUP BY ALL)
        USING (amfi_code)
),
scored AS (
    SELECT *, 0.30 * score_3y_return + 0.25 * score_sharpe + 0.20 * score_alpha
              + 0.15 * score_expenseinv + 0.10 * score_maxddinv AS fund_scorecard
    FROM scores
),
top_five AS (
    SELECT * FROM scored WHERE fund_scorecard IS NOT NULL
    ORDER BY round(fund_scorecard, 9) DESC, amfi_code LIMIT 5
)"""


CAGR_TABLE = f"""
WITH {PRICES}, {_TRAILING}, {_PRICED_FUNDS}
SELECT amfi_code, scheme_name, category, cagr_1y, cagr_3y, cagr_5y
FROM priced_funds LEFT JOIN latest_growth USING (amfi_code)
"""

MONTHLY_TRAILING_RETURNS = f"WITH {PRICES}, {_TRAILING} SELECT * FROM trailing_growth"

SHARPE_SORTINO_RANKING = f"""
WITH {PRICES}, {_RATIOS}, {_PRICED_FUNDS}
SELECT amfi_code, sharpe_ratio, sortino_ratio, scheme_name, category,
       {metric_rank("sharpe_ratio")} AS sharpe_rank
FROM priced_funds LEFT JOIN ratios USING (amfi_code)
"""

VALUE_AT_RISK = f"""
WITH {PRICES}
SELECT amfi_code, n_returns, 0 - list_max(tail) AS value_at_risk,
       0 - list_avg(tail) AS expected_shortfall
FROM (
    SELECT amfi_code, count(*) AS n_returns,
           list_slice(list(daily_return ORDER BY daily_return), 1, (count(*) + 19) // 20) AS tail
    FROM returns GROUP BY amfi_code HAVING count(*) >= 60
)
"""

ROLLING_RISK = f"""
WITH {PRICES},
moments AS (
    SELECT amfi_code, date, avg(daily_return) OVER w AS mean,
           stddev_samp(daily_return) OVER w AS spread
    FROM returns
    WINDOW w AS (PARTITION BY amfi_code ORDER BY date ROWS 251 PRECEDING)
    QUALIFY count(*) OVER w = 252
)
SELECT amfi_code, date, if(spread < 1e-9, 0, spread * sqrt(252)) AS volatility,
       (mean * 252 - 0.065) / nullif(volatility, 0) AS sharpe_ratio
FROM moments
"""

DRAWDOWN_SERIES = f"WITH {PRICES}, {_DRAWDOWNS} SELECT * FROM drawdowns"

MAX_DRAWDOWN = f"""
WITH {PRICES}, {_DRAWDOWNS},
troughs AS (
    SELECT *, (SELECT min(date) FROM prices WHERE amfi_code = d.amfi_code AND nav = d.running_max)
              AS peak_date
    FROM drawdowns d
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY drawdown, date) = 1
)
SELECT amfi_code, scheme_name, drawdown AS max_drawdown, peak_date, date AS trough_date,
       (date - peak_date)::INT AS drawdown_days, {metric_rank("drawdown")} AS maxdd_rank
FROM troughs JOIN fund_master USING (amfi_code)
"""

DRAWDOWN_EPISODES = f"""
WITH {PRICES}, {_DRAWDOWNS},
peaks AS (
    SELECT amfi_code, date AS peak_date, nav AS peak_nav,
           lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS recovery_date
    FROM drawdowns WHERE nav = running_max
)
SELECT p.amfi_code, peak_date, first(date ORDER BY nav, date) AS trough_date,
       min(nav) / peak_nav - 1 AS depth, recovery_date,
       (coalesce(recovery_date, max(date)) - peak_date)::INT AS days_under
FROM prices p ASOF JOIN peaks ON p.amfi_code = peaks.amfi_code AND date >= peak_date
WHERE date > peak_date
GROUP BY p.amfi_code, peak_date, peak_nav, recovery_date
"""

# The p-value is the tail probability of Student's t-distribution. In terms of the correlation's
# arcsine, the density is a power of the cosine, integrated numerically with the midpoint rule.
ALPHA_BETA = f"""
WITH {PRICES}, {INDICES}, {_ALIGNED}, {_PRICED_FUNDS},
significance AS (
    SELECT amfi_code,
           sum(pow(cos(angle + step * (pi() / 2 - angle)), n_obs - 3) * (1 - angle / (pi() / 2)))
               / sum(pow(cos(step * pi() / 2), n_obs - 3)) AS p_value
    FROM (SELECT *, asin(sqrt(r_squared)) AS angle, (unnest(range(50000)) + 0.5) / 50000 AS step
          FROM fits WHERE n_obs > 2)
    GROUP BY amfi_code
)
SELECT amfi_code, scheme_name, benchmark, index_name AS benchmark_series_used, alpha_annualized,
       beta, r_squared, round(p_value, 4) AS p_value, coalesce(n_obs, 0) AS n_obs,
       {metric_rank("alpha_annualized")} AS alpha_rank
FROM priced_funds
LEFT JOIN benchmark_map USING (benchmark)
LEFT JOIN fits USING (amfi_code)
LEFT JOIN significance USING (amfi_code)
"""

FUND_SCORECARD = f"""
WITH {_build_scored_ctes()}
SELECT * EXCLUDE (sub_category, benchmark), {metric_rank("fund_scorecard")} AS overall_rank
FROM scored
"""

FUND_LEADERBOARDS = f"WITH {_build_scored_ctes()}" + " UNION ALL ".join(
    f"""
SELECT '{leaderboard}' AS board,
       (row_number() OVER (ORDER BY round({metric}, 9) {direction}, amfi_code))::INT AS position,
       amfi_code, scheme_name, {metric} AS value
FROM scored WHERE {metric} IS NOT NULL QUALIFY position <= {limit}
"""
    for leaderboard, metric, direction, limit in (
        ("cagr_top", "cagr_3y", "DESC", 10),
        ("sharpe_top", "sharpe_ratio", "DESC", 10),
        ("sharpe_bottom", "sharpe_ratio", "ASC", 5),
        ("alpha_top", "alpha_annualized", "DESC", 10),
        ("drawdown_mildest", "max_drawdown", "DESC", 5),
        ("drawdown_worst", "max_drawdown", "ASC", 5),
        ("scorecard_top", "fund_scorecard", "DESC", 10),
    )
)

CATEGORY_PEER_SCORES = f"""
WITH {_build_scored_ctes("sub_category")}
SELECT amfi_code, sub_category, fund_scorecard AS peer_score,
       {metric_rank("fund_scorecard", "PARTITION BY sub_category")} AS peer_rank,
       count(fund_scorecard) OVER (PARTITION BY sub_category) AS n_scored
FROM scored
"""

REBASED_GROWTH = f"""
WITH {_build_scored_ctes()}
SELECT kind, series, date,
       100 * nav / first(nav) OVER (PARTITION BY kind, series ORDER BY date) AS growth
FROM (
    SELECT 'fund' AS kind, amfi_code::VARCHAR AS series, date, nav
    FROM prices JOIN top_five USING (amfi_code)
    UNION ALL
    SELECT 'index', * FROM closes WHERE index_name IN ('KORVEX50', 'KORVEX100')
)
JOIN three_years ON date BETWEEN start_date AND end_date
"""

TRACKING_ERROR_TOP5 = f"""
WITH {_build_scored_ctes()}
SELECT amfi_code, scheme_name, benchmark, tracking_error_3y
FROM top_five LEFT JOIN tracking USING (amfi_code)
"""

TRACKING_ERROR_ALL_FUNDS = f"""
WITH {PRICES}, {INDICES}, {_ALIGNED}
SELECT amfi_code, coalesce(n_obs, 0) AS n_obs, excess_return_3y, tracking_error_3y
FROM fund_master LEFT JOIN tracking USING (amfi_code)
"""

CAPTURE_RATIOS = f"""
WITH {PRICES}, {INDICES}, {_ALIGNED}
SELECT amfi_code, count(*) FILTER (x > 0) AS n_up_days,
       sum(y) FILTER (x > 0) / sum(x) FILTER (x > 0) AS up_capture,
       count(*) FILTER (x < 0) AS n_down_days,
       sum(y) FILTER (x < 0) / sum(x) FILTER (x < 0) AS down_capture
FROM aligned GROUP BY amfi_code
"""

BEST_FIT_BENCHMARK = f"""
WITH {PRICES}, {INDICES},
candidates AS (
    SELECT amfi_code, index_name AS best_index, corr(daily_return, index_return) AS correlation,
           count(*) AS n_obs
    FROM returns JOIN index_returns USING (date)
    GROUP BY ALL
    HAVING count(*) >= 60 AND count(DISTINCT daily_return) > 1 AND count(DISTINCT index_return) > 1
)
SELECT candidates.*, index_name AS assigned_index, (best_index = index_name) IS TRUE AS is_match
FROM candidates JOIN fund_master USING (amfi_code) LEFT JOIN benchmark_map USING (benchmark)
QUALIFY 1 = row_number() OVER (
    PARTITION BY amfi_code ORDER BY round(correlation, 9) DESC, best_index
)
"""

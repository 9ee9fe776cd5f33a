"""DuckDB reference queries for the portfolio holdings and fund house AUM plans."""

from fundloom.plans.shared_sql import percent

_PORTFOLIOS = """
portfolios AS (
    SELECT DISTINCT * FROM portfolio_holdings
    QUALIFY portfolio_date = max(portfolio_date) OVER (PARTITION BY amfi_code)
        AND isfinite(weight_pct) AND weight_pct > 0
),
weights AS (
    SELECT amfi_code, fund_house, stock_symbol, sum(weight_pct) AS weight
    FROM portfolios JOIN fund_master USING (amfi_code)
    WHERE stock_symbol IS NOT NULL GROUP BY ALL
),
fund_pairs AS (
    SELECT a.amfi_code AS code_a, b.amfi_code AS code_b, fund_house, count(*) AS n_common,
           sum(least(a.weight, b.weight)) AS overlap_pct
    FROM weights a JOIN weights b USING (fund_house, stock_symbol)
    WHERE a.amfi_code < b.amfi_code GROUP BY ALL
)"""

FUND_HOUSE_AUM = f"""
WITH houses AS (
    SELECT as_of_date, fund_house, count(*) AS num_schemes, sum(assets)::BIGINT AS aum_crore
    FROM (
        SELECT amfi_code, as_of_date, max(aum_crore) AS assets
        FROM scheme_performance WHERE amfi_code IS NOT NULL AND aum_crore >= 0 GROUP BY ALL
    )
    LEFT JOIN fund_master USING (amfi_code) GROUP BY ALL
)
SELECT *, {percent("aum_crore", "sum(aum_crore) OVER (PARTITION BY as_of_date)")} AS share_pct,
       (rank() OVER (PARTITION BY as_of_date ORDER BY aum_crore DESC))::INT AS house_rank
FROM houses
"""

SECTOR_EXPOSURE = f"""
WITH {_PORTFOLIOS}
SELECT *, weight_pct / sum(weight_pct) OVER (PARTITION BY amfi_code) AS share
FROM (
    SELECT amfi_code, sector, portfolio_date, count(DISTINCT stock_symbol) AS n_stocks,
           sum(weight_pct) AS weight_pct
    FROM portfolios GROUP BY ALL
)
"""

PORTFOLIO_OVERLAP = f"WITH {_PORTFOLIOS} SELECT * FROM fund_pairs"

LOOKALIKE_FUND_GROUPS = f"""
WITH RECURSIVE {_PORTFOLIOS},
links AS (
    SELECT unnest([code_a, code_b]) AS reached, unnest([code_b, code_a]) AS neighbour
    FROM fund_pairs WHERE round(overlap_pct, 6) >= 40
),
reachable AS (
    SELECT DISTINCT amfi_code, amfi_code AS reached FROM weights
    UNION
    SELECT amfi_code, neighbour FROM reachable JOIN links USING (reached)
)
SELECT amfi_code, min(reached) AS group_code, count(*) AS group_size FROM reachable GROUP BY ALL
"""

"""Shared CTEs and SQL expression builders for the plans' DuckDB queries."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
KNOWN_TYPE = "transaction_type IN ('SIP', 'Lumpsum', 'Redemption')"
KNOWN_KYC = "kyc_status IN ('Verified', 'Pending', 'Rejected')"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims Unicode whitespace and converts empty strings to null."""
    whitespace = r"[\p{Z}\t-\r\x{85}]+"
    return f"nullif(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def parsed(expr: str, pattern: str, data_type: str) -> str:
    """Return SQL that casts ``expr``, yielding null on a pattern mismatch or failed cast."""
    matches_pattern = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {matches_pattern} THEN TRY_CAST({expr} AS {data_type}) END"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL that rounds a ratio half away from zero to 2 decimals using integer arithmetic."""
    num = f"(({numerator}) * 100)::HUGEINT"
    denom = f"nullif(({denominator}) * 100, 0)::HUGEINT"
    hundredths = f"(200 * abs({num}) + abs({denom})) // (2 * abs({denom}))"
    return f"((sign({num}) * sign({denom}) * ({hundredths}))::DECIMAL(18,0) * 0.01)::DECIMAL(18,2)"


def percent(part: str, total: str) -> str:
    """Return SQL for ``part`` as a percentage of ``total``, rounded to 2 decimals."""
    return rounded_ratio(f"100 * ({part})", total)


def metric_rank(metric: str, partition_clause: str = "") -> str:
    """Return SQL for a metric's descending competition rank at 9 decimals, preserving nulls."""
    rank = (
        f"rank() OVER ({partition_clause} ORDER BY round({metric}, 9) DESC NULLS LAST)"
    )
    return f"CASE WHEN {metric} IS NOT NULL THEN {rank} END::INT"


PRICES = """
prices AS (
    SELECT amfi_code, date, max(nav) AS nav
    FROM nav_history
    WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND isfinite(nav) AND nav > 0
    GROUP BY ALL
),
calendar AS (SELECT DISTINCT date FROM prices),
returns AS (
    SELECT amfi_code, date, lag(date) OVER w AS previous_date, lag(nav) OVER w AS previous_nav, nav,
           nav / lag(nav) OVER w - 1 AS daily_return
    FROM prices
    WINDOW w AS (PARTITION BY amfi_code ORDER BY date)
    QUALIFY daily_return IS NOT NULL
)"""

INDICES = """
closes AS (
    SELECT index_name, date, max(close_value) AS close_value
    FROM benchmark_indices
    WHERE index_name IS NOT NULL AND date IS NOT NULL AND isfinite(close_value) AND close_value > 0
    GROUP BY ALL
),
index_returns AS (
    SELECT index_name, date, lag(date) OVER w AS previous_date,
           close_value / lag(close_value) OVER w - 1 AS index_return
    FROM closes
    WINDOW w AS (PARTITION BY index_name ORDER BY date)
    QUALIFY index_return IS NOT NULL
)"""

_VALID_ROW_PREDICATE = f"""
    investor_id IS NOT NULL AND amfi_code IS NOT NULL AND transaction_date <= DATE '2026-07-30'
    AND amount_inr > 0 AND {KNOWN_TYPE}"""

VALID_TRANSACTIONS = f"""
valid AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month_start,
           if(transaction_type = 'Redemption', -amount_inr, amount_inr) AS signed_amount
    FROM investor_transactions
    WHERE {_VALID_ROW_PREDICATE}
)"""

CLEANING = f"""
distinct_raw AS (
    SELECT * EXCLUDE (received_at), min(received_at) AS received_at
    FROM raw_transactions
    GROUP BY ALL
),
texts AS (SELECT {strip_whitespace("COLUMNS(* EXCLUDE (received_at))")}, received_at FROM distinct_raw),
typed AS (
    SELECT *, {parsed("transaction_date", TIMESTAMP_PATTERN, "TIMESTAMP")} AS moment,
           {parsed("amfi_code", NUMBER_PATTERN, "DECIMAL(38,18)")} AS code,
           {parsed("amount_inr", NUMBER_PATTERN, "DECIMAL(15,2)")} AS amount
    FROM texts
),
assessed AS (
    SELECT investor_id, moment::DATE AS transaction_date,
           CASE WHEN code = floor(code) THEN TRY_CAST(code AS BIGINT) END AS amfi_code,
           CASE lower(transaction_type)
               WHEN 'sip' THEN 'SIP'
               WHEN 'lumpsum' THEN 'Lumpsum'
               WHEN 'redemption' THEN 'Redemption'
               ELSE transaction_type
           END AS transaction_type,
           CASE WHEN amount > 0 THEN amount END AS amount_inr,
           state, city, city_tier, age_group, gender,
           {parsed("annual_income_lakh", NUMBER_PATTERN, "DECIMAL(10,2)")} AS annual_income_lakh,
           payment_mode, upper(kyc_status[1]) || lower(kyc_status[2:]) AS kyc_status,
           moment > TIMESTAMP '2026-07-30' AS date_anomaly_flag, received_at
    FROM typed
),
clean AS (
    SELECT * FROM assessed
    WHERE amount_inr IS NOT NULL AND transaction_date IS NOT NULL AND amfi_code IS NOT NULL
),
admitted AS (
    SELECT * FROM clean
    WHERE investor_id IS NOT NULL AND {KNOWN_TYPE} AND coalesce({KNOWN_KYC}, true)
)"""

FETCHES = """
bodies AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM nav_payloads),
fetches AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(json_type(doc, '$.data'), 'NULL') = 'NULL' THEN 'empty'
        WHEN json_type(doc, '$.data') <> 'ARRAY' THEN 'malformed'
        WHEN json_array_length(doc, '$.data') = 0 THEN 'empty'
        WHEN list_distinct(json_type(doc, '$.data[*]')) <> ['OBJECT'] THEN 'malformed'
        ELSE 'usable'
    END AS outcome
    FROM bodies
),
elements AS (
    SELECT * EXCLUDE (item), item ->> 'date' AS date_text, item ->> 'nav' AS nav_text
    FROM (
        SELECT fetch_id, scheme_code, scheme_name, fetched_at,
               unnest(json_extract(doc, '$.data[*]')) AS item
        FROM fetches
        WHERE http_status = 200
    )
),
quotes AS (
    SELECT scheme_code, try_strptime(date_text, '%d-%m-%Y')::DATE AS date,
           TRY_CAST(nav_text AS DOUBLE) AS nav, fetched_at, fetch_id
    FROM elements
    WHERE regexp_full_match(date_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND regexp_full_match(nav_text, '[0-9]+([.][0-9]+)?')
),
winners AS (
    SELECT * FROM quotes
    WHERE date IS NOT NULL AND nav > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scheme_code, date ORDER BY fetched_at DESC, fetch_id DESC, nav DESC
    )
)"""

"""Business conventions that operators use as their defaults."""

from datetime import date

# Reporting date. Later records are future-dated; the system clock is never used.
CUTOFF_DATE = date(2026, 7, 30)

# Expected categorical values in the transaction export.
SIP, LUMPSUM, REDEMPTION = TRANSACTION_TYPES = ("SIP", "Lumpsum", "Redemption")
KYC_STATUSES = ("Verified", "Pending", "Rejected")
PAYMENT_MODES = ("UPI", "Net Banking", "Cheque", "Mandate")
CITY_TIERS = ("T30", "B30")
AGE_GROUPS = ("18-25", "26-35", "36-45", "46-55", "56+")

CRORE = 10_000_000

# Annualisation uses trading days for daily metrics and calendar days for elapsed time.
TRADING_DAYS = 252
DAYS_PER_YEAR = 365.25
RISK_FREE_RATE = 0.065

# Minimum number of daily returns required to evaluate a fund.
MIN_OBSERVATIONS = 60

# Outlier threshold, as a fraction: a larger absolute daily return suggests a pricing error.
EXTREME_RETURN = 0.15

# Plausible ranges for reported metrics, in percent (bounds inclusive).
EXPENSE_RANGE = (0.1, 2.5)
RETURN_RANGE = (-100.0, 500.0)

# Market indices available in the price feed, and the two used as benchmarks in charts.
MARKET_INDICES = (
    "KORVEX50",
    "KORVEX100",
    "KORVEX400",
    "KORVEX_MID",
    "TALDRIN_SMALL",
    "OSMERE_CASH",
    "OSMERE_BOND",
)
HEADLINE_INDICES = ("KORVEX50", "KORVEX100")

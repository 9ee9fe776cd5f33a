"""The warehouse star schema: two dimension tables, four fact tables and their constraints."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from fundloom.conventions import EXPENSE_RANGE, KYC_STATUSES, TRANSACTION_TYPES
from fundloom.schemas import Columns


@dataclass(frozen=True)
class Table:
    """The schema and constraints of a warehouse table.

    ``checks`` maps constraint names to SQL predicates, ``references`` maps foreign keys to their
    dimension tables, and ``flag`` is the table's 0/1 indicator column, which defaults to 0. If
    ``by_year`` is set, the table is partitioned by the year of its ``date_key``.
    """

    columns: Columns
    required: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    flag: str | None = None
    by_year: bool = False


def _in_list_sql(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


_EXPENSE_CHECK = {
    "expense_range": "expense_ratio BETWEEN {} AND {}".format(*EXPENSE_RANGE)
}

DIMENSION_BY_KEY = {"amfi_code": "dim_fund", "date_key": "dim_date"}

TRANSACTION_FACT_COLUMNS: Columns = {
    "investor_id": "string",
    "date_key": "date",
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
    "date_anomaly_flag": "int",
}

DIMENSIONS = {
    "dim_fund": Table(
        columns={
            "amfi_code": "bigint",
            "scheme_name": "string",
            "fund_house": "string",
            "category": "string",
            "sub_category": "string",
            "expense_ratio": "double",
            "inception_date": "date",
        },
        required=("amfi_code",),
        checks=_EXPENSE_CHECK,
        unique=(("amfi_code",),),
    ),
    "dim_date": Table(
        columns={
            "date_key": "date",
            "year": "int",
            "quarter": "int",
            "month": "int",
            "month_name": "string",
            "day": "int",
            "day_of_week": "string",
            "is_weekend": "int",
            "is_holiday": "int",
        },
        required=(
            "date_key",
            "year",
            "quarter",
            "month",
            "month_name",
            "day",
            "day_of_week",
            "is_weekend",
        ),
        unique=(("date_key",),),
        flag="is_holiday",
    ),
}

FACTS = {
    "fact_transactions": Table(
        columns={"transaction_id": "bigint", **TRANSACTION_FACT_COLUMNS},
        required=(
            "investor_id",
            "date_key",
            "amfi_code",
            "transaction_type",
            "amount_inr",
        ),
        checks={
            "known_type": _in_list_sql("transaction_type", TRANSACTION_TYPES),
            "positive_amount": "amount_inr > 0",
            "known_kyc_status": _in_list_sql("kyc_status", KYC_STATUSES),
        },
        unique=(("transaction_id",),),
        references=DIMENSION_BY_KEY,
        flag="date_anomaly_flag",
        by_year=True,
    ),
    "fact_nav": Table(
        columns={
            "nav_id": "bigint",
            "amfi_code": "bigint",
            "date_key": "date",
            "nav": "double",
            "was_forward_filled": "int",
        },
        required=("amfi_code", "date_key", "nav"),
        checks={"positive_nav": "nav > 0 AND NOT isnan(nav)"},
        unique=(("nav_id",), ("amfi_code", "date_key")),
        references=DIMENSION_BY_KEY,
        flag="was_forward_filled",
        by_year=True,
    ),
    "fact_performance": Table(
        columns={
            "performance_id": "bigint",
            "amfi_code": "bigint",
            "date_key": "date",
            "return_1y": "double",
            "return_3y": "double",
            "return_5y": "double",
            "expense_ratio": "double",
            "is_anomaly": "int",
        },
        required=("amfi_code", "date_key"),
        checks=_EXPENSE_CHECK,
        unique=(("performance_id",),),
        references=DIMENSION_BY_KEY,
        flag="is_anomaly",
    ),
    "fact_aum": Table(
        columns={
            "aum_id": "bigint",
            "amfi_code": "bigint",
            "year_month": "string",
            "aum_inr": "decimal(25,2)",
        },
        required=("amfi_code", "year_month", "aum_inr"),
        checks={"aum_not_negative": "aum_inr >= 0"},
        unique=(("aum_id",), ("amfi_code", "year_month")),
        references={"amfi_code": "dim_fund"},
    ),
}

STAR_TABLES = {**DIMENSIONS, **FACTS}

# Cleaned transactions that violate a fact table constraint are quarantined outside the star schema.
REJECTED_TABLE_NAME = "rejected_transactions"
REJECTED_TABLE = Table({**TRANSACTION_FACT_COLUMNS, "reject_reason": "string"})

WAREHOUSE_TABLES = {**STAR_TABLES, REJECTED_TABLE_NAME: REJECTED_TABLE}

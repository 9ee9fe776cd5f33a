"""Casting of the raw export to the flat table's schema, without cleaning it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.parsing import parse_decimal, parse_digits, parse_moment
from fundloom.functions.text import empty_to_null
from fundloom.operators.constraints import (
    REJECT_REASON,
    filter_accepted_rows,
    violated_rule_names,
    rejected,
)
from fundloom.schemas import (
    EXPORT_COLUMNS,
    MALFORMED_RECORD_COLUMN,
    TRANSACTION_COLUMNS,
)

# Maximum length of each string column in characters, including padding.
TEXT_LIMITS = {
    "investor_id": 20,
    "transaction_type": 20,
    "state": 50,
    "city": 50,
    "city_tier": 10,
    "age_group": 10,
    "gender": 10,
    "payment_mode": 20,
    "kyc_status": 20,
}


def _cast_column(column: str) -> Column:
    trimmed = F.trim(column)
    data_type = TRANSACTION_COLUMNS[column]
    match data_type:
        case "string":
            return F.when(F.length(column) <= TEXT_LIMITS[column], F.col(column))
        case "date":
            return parse_moment(trimmed).cast("date")
        case "bigint":
            return parse_digits(trimmed)
        case _:
            return parse_decimal(trimmed, data_type)


def cast_and_validate(raw_df: DataFrame) -> DataFrame:
    """Add a ``typed`` struct of cast values and a ``reject_reason`` listing the invalid fields.

    Nulls are always valid, as are quoted empty fields, which become null in non-string columns.
    Only the four non-string fields are trimmed.
    """
    typed_row = F.struct(
        *[_cast_column(name).alias(name) for name in TRANSACTION_COLUMNS]
    )
    rules = {
        name: empty_to_null(name).isNull() | F.isnotnull(f"typed.{name}")
        for name in TRANSACTION_COLUMNS
    }
    if MALFORMED_RECORD_COLUMN in raw_df.columns:
        rules["field_count"] = F.isnull(MALFORMED_RECORD_COLUMN)
    return raw_df.withColumn("typed", typed_row).withColumn(
        REJECT_REASON, violated_rule_names(rules)
    )


def select_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows with the flat table's 13 typed columns."""
    return filter_accepted_rows(validated_df).select("typed.*")


def select_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their 13 raw columns and the reject reason."""
    return rejected(validated_df).select(*EXPORT_COLUMNS, REJECT_REASON)

"""Not-null, check, unique and foreign-key constraints, which Parquet does not enforce itself.

A rule is a named predicate that valid rows satisfy. As with a SQL ``CHECK``, a null result passes.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.conventions import EXPENSE_RANGE, KYC_STATUSES, TRANSACTION_TYPES
from fundloom.functions.numeric import nan_to_null
from fundloom.functions.text import empty_to_null
from fundloom.operators.frames import union_with_label, union_all
from fundloom.star_schema import DIMENSION_BY_KEY, FACTS, STAR_TABLES, Table

Rules = Mapping[str, Column]

REJECT_REASON = "reject_reason"


def required(*columns: str) -> Column:
    """Return a predicate that is true when none of the columns is null."""
    return reduce(
        lambda left, right: left & right, [F.isnotnull(name) for name in columns]
    )


def get_row_rules(table: Table) -> Rules:
    """Return the not-null and check rules of a warehouse table."""
    not_null_rules = {
        f"{column}_required": required(column) for column in table.required
    }
    return not_null_rules | {
        name: F.expr(condition) for name, condition in table.checks.items()
    }


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of the rules that a row violates; null for a valid row."""
    return empty_to_null(
        F.concat_ws(",", *[F.when(~rule, name) for name, rule in rules.items()])
    )


def filter_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Keep the rows with a null ``reject_reason`` and drop that column."""
    return validated_df.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a ``reject_reason``."""
    return validated_df.filter(F.col(REJECT_REASON).isNotNull())


def count_rule_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single pass."""
    counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("n_rows"),
            F.count_if(~rule).alias("n_violations"),
        )
        for name, rule in rules.items()
    ]
    return df.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``n_rows``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")


def find_orphan_keys(
    tables: Mapping[str, DataFrame], dimension: DataFrame, key: str
) -> DataFrame:
    """Return the non-null keys missing from ``dimension``, with ``n_rows`` per ``table_name``.

    Rows are aggregated before the join, so a hot key is reduced to one row and cannot skew it.
    """
    return (
        union_with_label(
            "table_name", {name: df.select(key) for name, df in tables.items()}
        )
        .filter(F.col(key).isNotNull())
        .groupBy("table_name", key)
        .agg(F.count("*").alias("n_rows"))
        .join(dimension.select(key), key, "left_anti")
        .select("table_name", key, "n_rows")
    )


def count_table_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per failing not-null, check or unique rule in the star schema tables given."""

    def count_violations(df: DataFrame, table: Table) -> DataFrame:
        duplicate_counts = [
            find_duplicate_keys(df, keys).agg(
                F.lit("_".join(["unique", *keys])).alias("rule_name"),
                F.count("*").alias("n_violations"),
            )
            for keys in table.unique
        ]
        return union_all(
            [
                count_rule_violations(df, get_row_rules(table)).drop("n_rows"),
                *duplicate_counts,
            ]
        )

    violations = {
        name: count_violations(df, STAR_TABLES[name]) for name, df in tables.items()
    }
    return union_with_label("table_name", violations).filter("n_violations > 0")


def count_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the orphan rows for each violated foreign key in the star schema."""
    orphans = {}
    for key, dimension in DIMENSION_BY_KEY.items():
        referencing_facts = {
            name: tables[name] for name, fact in FACTS.items() if key in fact.references
        }
        orphans[f"{key}_in_{dimension}"] = find_orphan_keys(
            referencing_facts, tables[dimension], key
        ).drop(key)
    by_rule = union_with_label("rule_name", orphans).groupBy("table_name", "rule_name")
    return by_rule.agg(F.sum("n_rows").alias("n_violations"))


def count_source_violations(
    transactions: DataFrame,
    nav_history: DataFrame,
    master: DataFrame,
    vendor_sheets: DataFrame,
) -> DataFrame:
    """Count the source rows that would violate each of the warehouse's not-null and check rules."""
    transaction_rules = {
        "txn_required": required(
            "investor_id",
            "transaction_date",
            "amfi_code",
            "transaction_type",
            "amount_inr",
        ),
        "txn_amount": F.col("amount_inr") > 0,
        "txn_type": F.col("transaction_type").isin(*TRANSACTION_TYPES),
        "txn_kyc": F.col("kyc_status").isin(*KYC_STATUSES),
    }
    price_rules = {
        "nav_required": required("amfi_code", "date", "nav") & ~F.isnan("nav"),
        "nav_positive": nan_to_null(F.col("nav")) > 0,
    }
    expense_ratio = nan_to_null(F.col("expense_ratio_pct"))
    return union_all(
        [
            count_rule_violations(transactions, transaction_rules),
            count_rule_violations(nav_history, price_rules),
            count_rule_violations(
                master, {"expense_range": expense_ratio.between(*EXPENSE_RANGE)}
            ),
            count_rule_violations(
                vendor_sheets, {"aum_not_negative": F.col("aum_crore") >= 0}
            ),
        ]
    )

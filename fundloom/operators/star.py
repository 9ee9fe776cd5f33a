"""Build the dimension and fact tables of the star schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.conventions import EXPENSE_RANGE, RETURN_RANGE
from fundloom.functions.dates import is_weekend
from fundloom.functions.numeric import null_if_out_of_range
from fundloom.functions.parsing import parse_double
from fundloom.functions.text import strip
from fundloom.operators.cleaning import ROW_WEIGHT
from fundloom.operators.constraints import (
    REJECT_REASON,
    filter_accepted_rows,
    violated_rule_names,
    get_row_rules,
)
from fundloom.operators.flows import compute_monthly_aum
from fundloom.operators.frames import union_all
from fundloom.operators.ordering import assign_surrogate_key, with_cumulative_weight
from fundloom.operators.prices import daily_prices, forward_fill, filter_usable_prices
from fundloom.operators.sizing import estimate_task_count
from fundloom.star_schema import DIMENSIONS, FACTS, TRANSACTION_FACT_COLUMNS

# Maps each performance metric to its vendor source column and valid range.
PERFORMANCE_FIGURES = {
    "return_1y": ("return_1yr_pct", RETURN_RANGE),
    "return_3y": ("return_3yr_pct", RETURN_RANGE),
    "return_5y": ("return_5yr_pct", RETURN_RANGE),
    "expense_ratio": ("expense_ratio_pct", EXPENSE_RANGE),
}


def _get_distinct_keys(tables: Iterable[DataFrame], key: str) -> DataFrame:
    all_keys = union_all(df.select(key) for df in tables if key in df.columns)
    return all_keys.filter(F.col(key).isNotNull()).distinct()


def build_dim_date(tables: Iterable[DataFrame]) -> DataFrame:
    """Derive calendar attributes for each distinct ``date_key``, with ``is_holiday`` set to 0."""
    return _get_distinct_keys(tables, "date_key").select(
        "date_key",
        F.year("date_key").alias("year"),
        F.quarter("date_key").alias("quarter"),
        F.month("date_key").alias("month"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.dayofmonth("date_key").alias("day"),
        F.date_format("date_key", "EEEE").alias("day_of_week"),
        is_weekend("date_key").cast("int").alias("is_weekend"),
        F.lit(0).alias("is_holiday"),
    )


def mark_holidays(dim_date: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set ``is_holiday`` for dates in the market holiday list."""
    holiday_dates = holidays.select("holiday_date").distinct()
    return (
        dim_date.join(holiday_dates, F.col("date_key") == F.col("holiday_date"), "left")
        .withColumn("is_holiday", F.col("holiday_date").isNotNull().cast("int"))
        .drop("holiday_date")
    )


def build_dim_fund(tables: Iterable[DataFrame]) -> DataFrame:
    """Return one row per distinct ``amfi_code`` in ``tables``, with null attributes."""
    columns = DIMENSIONS["dim_fund"].columns
    null_attributes = {
        name: F.lit(None).cast(columns[name]) for name in columns if name != "amfi_code"
    }
    return _get_distinct_keys(tables, "amfi_code").withColumns(null_attributes)


def enrich_dim_fund(dim_fund: DataFrame, fund_master: DataFrame) -> DataFrame:
    """Populate attributes from the fund master, setting out-of-range expense ratios to null."""
    attributes = fund_master.select(
        "amfi_code",
        "scheme_name",
        "fund_house",
        "category",
        "sub_category",
        null_if_out_of_range(F.col("expense_ratio_pct"), EXPENSE_RANGE).alias(
            "expense_ratio"
        ),
        F.col("launch_date").alias("inception_date"),
    )
    return dim_fund.select("amfi_code").join(attributes, "amfi_code", "left")


def validate_fact_transactions(cleaned: DataFrame) -> DataFrame:
    """Conform cleaned rows to the fact schema and set ``reject_reason`` on rule violations."""
    conformed = (
        cleaned.withColumnRenamed("transaction_date", "date_key")
        .withColumn("date_anomaly_flag", F.col("date_anomaly_flag").cast("int"))
        .select(*TRANSACTION_FACT_COLUMNS)
    )
    return conformed.withColumn(
        REJECT_REASON, violated_rule_names(get_row_rules(FACTS["fact_transactions"]))
    )


def build_fact_transactions(validated: DataFrame, first_id: int = 1) -> DataFrame:
    """Sort accepted transactions by fund, then date, and assign surrogate keys."""
    accepted = filter_accepted_rows(validated)
    sort_cols = ["amfi_code", "date_key"]
    n_tasks = estimate_task_count(accepted.sparkSession, accepted.count() * ROW_WEIGHT)
    return assign_surrogate_key(
        accepted, "transaction_id", sort_cols, first_id, n_tasks
    )


def to_flat_transactions(fact_transactions: DataFrame) -> DataFrame:
    """Restore the flat table's column names, which the report operators expect."""
    return fact_transactions.withColumnRenamed("date_key", "transaction_date")


def _code_bucket(amfi_code: Column) -> Column:
    """Bucket codes into ranges of 256. Codes are sequential, so their magnitudes are similar."""
    return F.shiftright(amfi_code, 8)


def build_fact_nav(nav_history: DataFrame) -> DataFrame:
    """Forward-fill each fund's NAV over its date range, with ids ordered by fund, then date.

    Every calendar day is present, so an id is the total day count of all lower fund codes plus
    the offset from the fund's first date. This avoids a global sort of the large filled table.
    """
    date_ranges = (
        filter_usable_prices(nav_history)
        .groupBy("amfi_code")
        .agg(
            F.min("date").alias("first_date"),
            (F.datediff(F.max("date"), F.min("date")) + 1).alias("n_days"),
        )
    )
    offsets = with_cumulative_weight(
        date_ranges, "amfi_code", "n_days", band_of=_code_bucket
    )
    nav_id = F.col("weight_before") + F.datediff("date_key", "first_date") + 1
    filled = forward_fill(daily_prices(nav_history).join(offsets, "amfi_code"))
    return filled.withColumn("nav_id", nav_id).select(*FACTS["fact_nav"].columns)


def parse_performance_figures(scheme_performance: DataFrame) -> DataFrame:
    """Return the maximum valid value of each metric per fund and as-of date, in percent.

    ``is_anomaly`` is 1 if any non-null source value in the group is non-numeric or out of range.
    """

    def parse_metric(source_col: str, bounds: tuple[float, float]) -> Column:
        return null_if_out_of_range(parse_double(strip(F.col(source_col))), bounds)

    metrics = {
        name: parse_metric(*definition)
        for name, definition in PERFORMANCE_FIGURES.items()
    }
    n_raw_values = sum(
        F.count(source_col) for source_col, _ in PERFORMANCE_FIGURES.values()
    )
    n_valid_values = sum(F.count(name) for name in metrics)
    return (
        scheme_performance.filter(F.col("amfi_code").isNotNull())
        .withColumns(metrics)
        .groupBy("amfi_code", F.col("as_of_date").alias("date_key"))
        .agg(
            *[F.max(name).alias(name) for name in metrics],
            (n_raw_values > n_valid_values).cast("int").alias("is_anomaly"),
        )
    )


def build_fact_performance(scheme_performance: DataFrame) -> DataFrame:
    """Parse performance metrics and assign surrogate keys by fund, then date."""
    sort_cols = ["amfi_code", "date_key"]
    return assign_surrogate_key(
        parse_performance_figures(scheme_performance), "performance_id", sort_cols
    )


def build_fact_aum(valid_transactions: DataFrame) -> DataFrame:
    """Compute monthly AUM from valid transactions and assign surrogate keys by fund, then month."""
    return assign_surrogate_key(
        compute_monthly_aum(valid_transactions), "aum_id", ["amfi_code", "year_month"]
    )

"""Fund inflows and outflows.

Apply ``filter_valid_transactions`` first; the other operators expect its output.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.conventions import CUTOFF_DATE, REDEMPTION, TRANSACTION_TYPES
from fundloom.functions.dates import month_start, month_sequence, year_month
from fundloom.functions.numeric import MONEY_TOTAL_TYPE, money_sum, money_sum_or_zero
from fundloom.operators.cube import cube_with_distinct
from fundloom.operators.sizing import broadcast_if_small

DASHBOARD_FILTERS = ("year", "state", "category", "transaction_type")
TICKET_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def filter_valid_transactions(
    transactions: DataFrame, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Keep rows dated up to ``cut_off`` with an investor, fund, known type and positive amount."""
    return transactions.filter(
        F.col("investor_id").isNotNull()
        & F.col("amfi_code").isNotNull()
        & (F.col("transaction_date") <= cut_off)
        & (F.col("amount_inr") > 0)
        & F.col("transaction_type").isin(*TRANSACTION_TYPES)
    )


def is_redemption() -> Column:
    """Return whether a valid transaction is a redemption."""
    return F.col("transaction_type") == REDEMPTION


def signed_amount() -> Column:
    """Return the signed amount: positive for a purchase, negative for a redemption."""
    return F.when(is_redemption(), -F.col("amount_inr")).otherwise(F.col("amount_inr"))


def purchase_and_redemption_sums() -> list[Column]:
    """Return the ``purchased`` and ``redeemed`` sum aggregates, each 0 if no rows match."""
    amount = F.col("amount_inr")
    return [
        money_sum_or_zero(F.when(~is_redemption(), amount)).alias("purchased"),
        money_sum_or_zero(F.when(is_redemption(), amount)).alias("redeemed"),
    ]


def with_fund_attribute(df: DataFrame, master: DataFrame, attribute: str) -> DataFrame:
    """Add a column from the fund master; it is null for funds missing from the master."""
    return df.join(master.select("amfi_code", attribute), "amfi_code", "left")


def compute_monthly_running_totals(
    monthly_df: DataFrame, key: str, delta_col: str, last_month: Column
) -> DataFrame:
    """Compute each key's running total for every ``month`` from its first to ``last_month``.

    ``monthly_df`` has one row per key and active month. Missing months are filled with 0 in
    ``delta_col``, and ``balance`` is the cumulative sum of that column.
    """
    month_window = Window.partitionBy(key).orderBy("month")
    intervals = monthly_df.select(
        key,
        delta_col,
        F.col("month").alias("changed_in"),
        F.add_months(F.lead("month").over(month_window), -1).alias("held_until"),
        F.sum(delta_col).over(month_window).alias("balance"),
    ).withColumn("held_until", F.coalesce("held_until", last_month))
    monthly_delta = F.when(
        F.col("month") == F.col("changed_in"), F.col(delta_col)
    ).otherwise(0)
    filled_df = intervals.withColumn(
        "month", F.explode(month_sequence("changed_in", "held_until"))
    )
    return filled_df.select(key, "month", monthly_delta.alias(delta_col), "balance")


def compute_monthly_aum(valid_df: DataFrame) -> DataFrame:
    """Compute each fund's cumulative net inflow at every month end, as a proxy for AUM.

    A negative balance is reported as 0 but still carries over to later months.
    """
    monthly_df = valid_df.groupBy(
        "amfi_code", month_start("transaction_date").alias("month")
    ).agg(F.sum(signed_amount()).alias("net_inflow"))
    return _balances_to_aum(
        compute_monthly_running_totals(
            monthly_df, "amfi_code", "net_inflow", _last_month(valid_df)
        )
    )


def compute_latest_aum(valid_df: DataFrame) -> DataFrame:
    """Return the last month of ``compute_monthly_aum`` without computing the earlier months."""
    balances = valid_df.groupBy("amfi_code").agg(
        F.sum(signed_amount()).alias("balance")
    )
    return _balances_to_aum(balances.withColumn("month", _last_month(valid_df)))


def _last_month(valid_df: DataFrame) -> Column:
    return valid_df.agg(month_start(F.max("transaction_date"))).scalar()


def _balances_to_aum(balances: DataFrame) -> DataFrame:
    return balances.select(
        "amfi_code",
        year_month("month").alias("year_month"),
        F.greatest("balance", F.lit(0)).cast(MONEY_TOTAL_TYPE).alias("aum_inr"),
    )


def daily_fund_flows(valid_df: DataFrame) -> DataFrame:
    """Aggregate purchases, redemptions and net flow per fund and day. Supports streaming."""
    return valid_df.groupBy("amfi_code", "transaction_date").agg(
        F.count("*").alias("txn_count"),
        *purchase_and_redemption_sums(),
        money_sum(signed_amount()).alias("net_flow"),
    )


def compute_category_net_inflows(valid_df: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate purchases, redemptions and net inflow per month and fund sub-category."""
    fund_totals = valid_df.groupBy(
        "amfi_code", month_start("transaction_date").alias("month"), "transaction_type"
    ).agg(F.sum("amount_inr").alias("amount_inr"))
    return (
        with_fund_attribute(fund_totals, master, "sub_category")
        .groupBy(year_month("month").alias("year_month"), "sub_category")
        .agg(
            *purchase_and_redemption_sums(),
            money_sum(signed_amount()).alias("net_inflow"),
        )
    )


def count_folios(valid_df: DataFrame, master: DataFrame) -> DataFrame:
    """Count new and cumulative folios per fund category and month.

    A folio is an investor-fund pair. It opens with the first purchase and never closes.
    """
    folios = (
        valid_df.filter(~is_redemption())
        .groupBy("investor_id", "amfi_code")
        .agg(month_start(F.min("transaction_date")).alias("month"))
    )
    monthly_df = (
        with_fund_attribute(folios, master, "category")
        .groupBy("category", "month")
        .agg(F.count("*").alias("new_folios"))
    )
    last_month = folios.agg(F.max("month")).scalar()
    return compute_monthly_running_totals(
        monthly_df, "category", "new_folios", last_month
    ).select(
        "category",
        year_month("month").alias("year_month"),
        "new_folios",
        F.col("balance").alias("total_folios"),
    )


def compute_dashboard_totals(valid_df: DataFrame, master: DataFrame) -> DataFrame:
    """Build a cube of count, amount and exact distinct investors over ``DASHBOARD_FILTERS``.

    ``grouped_by`` lists each row's grouping set, which distinguishes a null in the data from a
    rolled-up dimension.
    """
    funds = broadcast_if_small(master, F.octet_length("category"))
    enriched_df = with_fund_attribute(valid_df, funds, "category").withColumns(
        {
            "year": F.year("transaction_date"),
            "txn_count": F.lit(1),
            "total_amount": F.col("amount_inr"),
        }
    )
    measures = ["txn_count", "total_amount"]
    return (
        cube_with_distinct(
            enriched_df, DASHBOARD_FILTERS, measures, member="investor_id", home="state"
        )
        .withColumn("total_amount", F.col("total_amount").cast(MONEY_TOTAL_TYPE))
        .withColumnRenamed("n_distinct", "n_investors")
    )


def approx_ticket_percentiles(valid_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate amount percentiles per fund and type, with a rank error of about ``1 / accuracy``."""
    percentiles = F.percentile_approx(
        "amount_inr", list(TICKET_PERCENTILES.values()), accuracy
    )
    return valid_df.groupBy("amfi_code", "transaction_type").agg(
        F.count("*").alias("txn_count"),
        *[percentiles[i].alias(name) for i, name in enumerate(TICKET_PERCENTILES)],
    )

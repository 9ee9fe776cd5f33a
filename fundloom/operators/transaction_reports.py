"""Reports over booked transactions.

All rows are included, even duplicates and future-dated ones. Strings are compared exactly and
nulls form their own group. Redemption amounts are also positive, so totals measure turnover, not
net flow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.conventions import CRORE, SIP
from fundloom.functions.numeric import (
    MONEY_TOTAL_TYPE,
    money_sum,
    percent_of,
    rounded_ratio,
)
from fundloom.operators.frames import join_lookup
from fundloom.operators.ordering import with_competition_rank, sort_with_salt
from fundloom.schemas import TRANSACTION_COLUMNS

# 2^14 registers give the HyperLogLog sketches a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def compute_totals_by(transactions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``txn_count`` and ``total_amount`` for each group."""
    return transactions.groupBy(*group_cols).agg(
        F.count("*").alias("txn_count"), money_sum("amount_inr").alias("total_amount")
    )


def _percent_of_total(column: str, partition_cols: Sequence[str] = ()) -> Column:
    """Return each group's percentage of the total; the window runs over aggregated rows only."""
    return percent_of(
        F.col(column), F.sum(column).over(Window.partitionBy(*partition_cols))
    )


def top_funds_by_value(transactions: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` funds by total amount; break ties by lower code."""
    totals = compute_totals_by(
        transactions.filter(F.col("amfi_code").isNotNull()), "amfi_code"
    )
    return totals.orderBy(F.desc("total_amount"), "amfi_code").limit(count)


def sip_yoy_growth(transactions: DataFrame) -> DataFrame:
    """Compute each year's SIP total and its growth over the latest prior year with SIP rows."""
    sips = transactions.filter(
        (F.col("transaction_type") == SIP) & F.col("transaction_date").isNotNull()
    )
    prev_total = F.col("prev_year_total")
    return (
        compute_totals_by(sips, F.year("transaction_date").alias("yr"))
        .withColumn("prev_year_total", F.lag("total_amount").over(Window.orderBy("yr")))
        .withColumn(
            "yoy_growth_pct", percent_of(F.col("total_amount") - prev_total, prev_total)
        )
        .orderBy("yr")
        .withColumn("yr", F.format_string("%04d", "yr"))
    )


def totals_by_state(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per state, largest amount first."""
    return compute_totals_by(transactions, "state").orderBy(
        F.desc("total_amount"), "state"
    )


def compute_totals_by_type(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per type, highest count first."""
    totals = compute_totals_by(transactions, "transaction_type")
    return totals.orderBy(F.desc("txn_count"), "transaction_type")


def mix_by_city_tier(transactions: DataFrame) -> DataFrame:
    """Return each transaction type's count, amount and share of the amount within a city tier."""
    return (
        compute_totals_by(transactions, "city_tier", "transaction_type")
        .withColumn(
            "pct_of_tier_value", _percent_of_total("total_amount", ["city_tier"])
        )
        .orderBy("city_tier", F.desc("total_amount"), "transaction_type")
    )


def kyc_funnel_by_age(transactions: DataFrame) -> DataFrame:
    """Return each KYC status's share of the transactions within an age group."""
    return (
        compute_totals_by(transactions, "age_group", "kyc_status")
        .withColumn(
            "pct_within_age_group", _percent_of_total("txn_count", ["age_group"])
        )
        .orderBy("age_group", "kyc_status")
    )


def avg_ticket_size(transactions: DataFrame) -> DataFrame:
    """Compute the mean amount per payment mode and transaction type, rounded to the paisa."""
    avg_amount = rounded_ratio(F.sum("amount_inr"), F.count("amount_inr"))
    return (
        transactions.groupBy("payment_mode", "transaction_type")
        .agg(
            F.count("*").alias("txn_count"),
            money_sum("amount_inr").alias("total_amount"),
            avg_amount.cast(TRANSACTION_COLUMNS["amount_inr"]).alias("avg_ticket_size"),
        )
        .orderBy("payment_mode", "transaction_type")
    )


def compute_avg_by_age_gender(transactions: DataFrame) -> DataFrame:
    """Compute the unrounded mean amount per age group and gender."""
    avg_amount = F.try_divide(F.sum("amount_inr").cast("double"), F.count("amount_inr"))
    averages = transactions.groupBy("age_group", "gender").agg(
        avg_amount.alias("avg_investment")
    )
    return averages.orderBy("age_group", "gender")


def filter_large_sips(transactions: DataFrame, above: int = 50_000) -> DataFrame:
    """Return SIP transactions whose amount exceeds ``above``, largest first."""
    large_sips = transactions.filter(
        (F.col("transaction_type") == SIP) & (F.col("amount_inr") > above)
    )
    projected = large_sips.select(
        "investor_id", "transaction_date", "amount_inr", "state", "city"
    )
    return sort_with_salt(projected, F.desc("amount_inr"), has_copies=True)


def filter_pending_kyc(transactions: DataFrame) -> DataFrame:
    """Return transactions with a pending KYC status."""
    return transactions.filter(F.col("kyc_status") == "Pending").select(
        "investor_id", "state", "kyc_status", "transaction_type", "amount_inr"
    )


def find_high_value_states(
    transactions: DataFrame, above: int = 30 * CRORE
) -> DataFrame:
    """Return states whose total amount exceeds ``above``, largest first."""
    high_value_states = totals_by_state(transactions).filter(
        F.col("total_amount") > above
    )
    return high_value_states.select(
        "state", F.col("total_amount").alias("total_investment")
    )


def find_popular_payment_modes(
    transactions: DataFrame, above: int = 5_000
) -> DataFrame:
    """Return payment modes whose transaction count exceeds ``above``, most used first."""
    usage_counts = transactions.groupBy("payment_mode").agg(
        F.count("*").alias("usage_count")
    )
    return usage_counts.filter(F.col("usage_count") > above).orderBy(
        F.desc("usage_count"), "payment_mode"
    )


def compute_type_share(transactions: DataFrame) -> DataFrame:
    """Return each transaction type's total amount and its percentage of the grand total."""
    return compute_totals_by(transactions, "transaction_type").select(
        "transaction_type",
        F.col("total_amount").alias("type_total"),
        _percent_of_total("total_amount").alias("pct_of_total"),
    )


def summarise_kyc_status(transactions: DataFrame) -> DataFrame:
    """Return the count and percentage of transactions for each KYC status."""
    return compute_totals_by(transactions, "kyc_status").select(
        "kyc_status",
        F.col("txn_count").alias("total"),
        _percent_of_total("txn_count").alias("percentage"),
    )


def rank_within_state(transactions: DataFrame) -> DataFrame:
    """Rank transactions by amount within each state, with null amounts last."""
    projected = transactions.select("investor_id", "state", "amount_inr")
    return with_competition_rank(
        projected, F.col("amount_inr"), "state_rank", ["state"]
    )


def rank_investors_within_state(transactions: DataFrame) -> DataFrame:
    """Rank investors by their total amount within each state they appear in."""
    non_null = transactions.filter(
        F.col("investor_id").isNotNull() & F.col("amount_inr").isNotNull()
    )
    totals = compute_totals_by(non_null, "state", "investor_id").drop("txn_count")
    return with_competition_rank(totals, F.col("total_amount"), "state_rank", ["state"])


def running_total(transactions: DataFrame) -> DataFrame:
    """Return each transaction with the running total up to and including its date, in date order.

    Null dates sort first. The cumulative sum runs over daily aggregates, and only those rows are
    broadcast.
    """
    projected = transactions.select("transaction_date", "amount_inr")
    cumulative_sum = F.sum("total_amount").over(Window.orderBy("transaction_date"))
    daily_totals = compute_totals_by(projected, "transaction_date").select(
        "transaction_date", cumulative_sum.cast(MONEY_TOTAL_TYPE).alias("running_total")
    )
    with_totals = join_lookup(
        projected, F.broadcast(daily_totals), ["transaction_date"]
    )
    return sort_with_salt(with_totals, "transaction_date", has_copies=True)


def find_top_cities_by_investors(transactions: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` city names by distinct investors; break ties by name."""
    cities = transactions.groupBy("city").agg(
        F.count_distinct("investor_id").alias("unique_investors")
    )
    return cities.orderBy(F.desc("unique_investors"), F.asc_nulls_last("city")).limit(
        count
    )


def approx_distinct_investors(transactions: DataFrame) -> DataFrame:
    """Estimate distinct investors per city, per fund and overall in a single scan.

    Only bounded-size HyperLogLog sketches are shuffled, never the investor ids. The overall sketch
    is the union of the city sketches, including the one for rows with a null city.
    """
    level = F.col("level")
    member = F.col("member")
    all_label = F.lit("all")
    group_keys = F.create_map(
        F.lit("city"), "city", F.lit("fund"), F.col("amfi_code").cast("string")
    )
    sketches = (
        transactions.filter(F.col("investor_id").isNotNull())
        .select(
            F.xxhash64("investor_id").alias("id"),
            F.explode(group_keys).alias("level", "member"),
        )
        .groupBy(member, level)
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    rollup_keys = F.when(
        level == "city", F.create_map(level, member, all_label, all_label)
    )
    rollup_keys = rollup_keys.otherwise(F.create_map(level, member))
    return (
        sketches.select("n", "sketch", F.explode(rollup_keys).alias("level", "member"))
        .filter(member.isNotNull())
        .groupBy(level, member)
        .agg(
            F.sum("n").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_investors"),
        )
    )

"""Reports over the full denormalised transaction table."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import transaction_reports as reports
from fundloom.sources.tables import read_table


def _load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "investor_transactions")


def top_funds_by_txn_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five funds by total transaction value."""
    top_funds_df = reports.top_funds_by_value(_load_transactions(spark, folder))
    return top_funds_df.selectExpr("amfi_code", "total_amount AS total_txn_value")


def sip_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly SIP totals and their growth over the previous year with data."""
    yearly_df = reports.sip_yoy_growth(_load_transactions(spark, folder))
    return yearly_df.drop("txn_count").withColumnRenamed("total_amount", "sip_total")


def txns_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction count and total amount per state."""
    return reports.totals_by_state(_load_transactions(spark, folder))


def investment_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total investment and transaction count per state."""
    return reports.totals_by_state(_load_transactions(spark, folder)).selectExpr(
        "state", "total_amount AS total_investment", "txn_count AS total_transactions"
    )


def txn_mix_by_city_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction type's count, value and share of value within each city tier."""
    return reports.mix_by_city_tier(_load_transactions(spark, folder))


def kyc_funnel_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KYC status breakdown per age group; ``investor_count`` counts transactions."""
    funnel_df = reports.kyc_funnel_by_age(_load_transactions(spark, folder))
    return funnel_df.drop("total_amount").withColumnRenamed(
        "txn_count", "investor_count"
    )


def avg_ticket_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average transaction amount per payment mode and transaction type."""
    return reports.avg_ticket_size(_load_transactions(spark, folder)).drop(
        "total_amount"
    )


def large_sips(spark: SparkSession, folder: str) -> DataFrame:
    """Return SIP transactions above 50,000 rupees."""
    return reports.filter_large_sips(_load_transactions(spark, folder))


def pending_kyc_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions with a pending KYC status."""
    return reports.filter_pending_kyc(_load_transactions(spark, folder))


def txns_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction count and total amount per transaction type."""
    totals_df = reports.compute_totals_by_type(_load_transactions(spark, folder))
    return totals_df.withColumnRenamed("txn_count", "transaction_count")


def avg_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average transaction amount per age group and gender."""
    return reports.compute_avg_by_age_gender(_load_transactions(spark, folder))


def high_value_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return states whose total transaction value exceeds 30 crore rupees."""
    return reports.find_high_value_states(_load_transactions(spark, folder))


def popular_payment_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment modes used in more than 5,000 transactions."""
    return reports.find_popular_payment_modes(_load_transactions(spark, folder))


def rank_within_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rank individual transactions by amount within each state."""
    return reports.rank_within_state(_load_transactions(spark, folder))


def investor_rank_within_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rank investors by total transaction value within each state."""
    return reports.rank_investors_within_state(_load_transactions(spark, folder))


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running total of transaction value by date, with one row per transaction."""
    return reports.running_total(_load_transactions(spark, folder))


def type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction type's share of total transaction value."""
    return reports.compute_type_share(_load_transactions(spark, folder))


def kyc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of transactions per KYC status."""
    return reports.summarise_kyc_status(_load_transactions(spark, folder))


def top_cities_by_investors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five cities by distinct investor count."""
    return reports.find_top_cities_by_investors(_load_transactions(spark, folder))


def approx_distinct_investors(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct investor counts per city, per fund and overall."""
    return reports.approx_distinct_investors(_load_transactions(spark, folder))

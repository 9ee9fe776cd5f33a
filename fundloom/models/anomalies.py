"""Anomaly scoring for validated transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.conventions import LUMPSUM, SIP
from fundloom.operators.constraints import violated_rule_names
from fundloom.operators.frames import skewed_lookup

REVIEW_THRESHOLD = 3.0

# Weight of the fund-level prior, as an equivalent number of the investor's other transactions.
PRIOR_WEIGHT = 2.0

# Floor on the standard deviation of log amounts, so a step-up in a fixed SIP is not flagged.
MIN_STDDEV = 0.35


def score_transactions(
    valid_df: DataFrame, master: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return every valid transaction with its ``anomaly_score``, ``reasons`` and ``needs_review``.

    Amounts are compared on a log scale within each transaction type. ``fund_z`` is the z-score
    against the fund's amounts. ``investor_z`` is the z-score against the investor's other amounts,
    whose statistics are shrunk towards the fund's when there are few. The score is the geometric
    mean of the two if they have the same sign, else 0, so a large amount is not anomalous for an
    investor whose amounts are always large. Transactions that conflict with the fund master are
    also flagged for review.
    """
    txns = valid_df.select(
        "investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr"
    )
    with_log_amount = txns.withColumn("size", F.log("amount_inr"))
    investor_keys = ["investor_id", "transaction_type"]
    fund_keys = ["amfi_code", "transaction_type"]
    terms = F.struct("launch_date", "min_sip_amount", "min_lumpsum_amount").alias(
        "terms"
    )
    investor_stats = with_log_amount.groupBy(*investor_keys).agg(
        _amount_stats().alias("investor")
    )
    fund_stats = with_log_amount.groupBy(*fund_keys).agg(_amount_stats().alias("fund"))
    fund_stats = fund_stats.join(master.select("amfi_code", terms), "amfi_code", "left")
    z_product = F.greatest(F.col("investor_z") * F.col("fund_z"), F.lit(0.0))
    return (
        with_log_amount.transform(
            skewed_lookup, investor_stats, investor_keys, "investor.n"
        )
        .transform(skewed_lookup, fund_stats, fund_keys, "fund.n")
        .withColumns({"investor_z": _investor_z_score(), "fund_z": _fund_z_score()})
        .withColumn("anomaly_score", F.sqrt(z_product))
        .withColumn("reasons", _anomaly_reasons(review_threshold))
        .withColumn("needs_review", F.col("reasons").isNotNull())
        .select(
            *txns.columns,
            "investor_z",
            "fund_z",
            "anomaly_score",
            "reasons",
            "needs_review"
        )
    )


def _amount_stats() -> Column:
    return F.struct(
        F.count("*").alias("n"),
        F.avg("size").alias("mean"),
        F.var_pop("size").alias("variance"),
    )


def _z_score(mean: Column, variance: Column) -> Column:
    return (F.col("size") - mean) / F.greatest(F.sqrt(variance), F.lit(MIN_STDDEV))


def _fund_z_score() -> Column:
    return _z_score(F.col("fund.mean"), F.col("fund.variance"))


def _investor_z_score() -> Column:
    """Compute a leave-one-out z-score, so that an outlier cannot mask itself."""
    investor = F.col("investor")
    fund = F.col("fund")
    log_amount = F.col("size")
    n_others = investor["n"] - 1
    correction = F.pow(log_amount - investor["mean"], 2) / F.greatest(
        n_others, F.lit(1)
    )
    others_sum_sq = F.greatest(
        investor["n"] * (investor["variance"] - correction), F.lit(0.0)
    )
    others_sum = investor["n"] * investor["mean"] - log_amount
    total_weight = n_others + PRIOR_WEIGHT
    return _z_score(
        (others_sum + PRIOR_WEIGHT * fund["mean"]) / total_weight,
        (others_sum_sq + PRIOR_WEIGHT * fund["variance"]) / total_weight,
    )


def _anomaly_reasons(review_threshold: float) -> Column:
    txn_type = F.col("transaction_type")
    is_anomalous = F.col("anomaly_score") >= review_threshold
    min_amount = F.when(txn_type == SIP, F.col("terms.min_sip_amount")).when(
        txn_type == LUMPSUM, F.col("terms.min_lumpsum_amount")
    )
    violations = {
        "unusually_large": is_anomalous & (F.col("fund_z") > 0),
        "unusually_small": is_anomalous & (F.col("fund_z") < 0),
        "unknown_fund": F.col("terms").isNull(),
        "before_launch": F.col("transaction_date") < F.col("terms.launch_date"),
        "below_minimum": F.col("amount_inr") < min_amount,
    }
    return violated_rule_names(
        {name: ~is_violated for name, is_violated in violations.items()}
    )

"""Predict which active SIP accounts will lapse, using logistic regression on payment history."""

import math
from datetime import date
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.conventions import AGE_GROUPS, CITY_TIERS, KYC_STATUSES, PAYMENT_MODES
from fundloom.functions.dates import month_diff
from fundloom.operators.ordering import with_cumulative_weight
from fundloom.operators.sips import ACCOUNT, in_month_order, paying_months
from fundloom.session import materialize

# An account has lapsed when this many months pass without a payment.
LAPSE_MONTHS = 3

# Lapse rates drift, so by default train on only this many months with a known outcome.
TRAINING_MONTHS = 24

ATTRIBUTE_VALUES = {
    "payment_mode": PAYMENT_MODES,
    "kyc_status": KYC_STATUSES,
    "city_tier": CITY_TIERS,
    "age_group": AGE_GROUPS,
}
TENURE_THRESHOLDS = (1, 3, 6, 12, 24, 36)

# Ridge penalty strength, in account-months. Shrinks rare features towards the overall lapse rate.
_PRIOR_STRENGTH = 5.0


def predict_lapse_probability(
    payments: DataFrame, month: date, training_months: int | None = TRAINING_MONTHS
) -> DataFrame:
    """Return ``lapse_probability`` and the ``lapsed`` label for accounts that paid in ``month``.

    ``month`` must be the first day of a month. To avoid leakage, features are backward-looking and
    training uses only months whose outcome was known by the end of ``month``, so later payments
    affect only the label. The latest ``training_months`` of those months are used, or all if None.
    """
    months_ago = month_diff(F.lit(month), "month")
    is_train = months_ago >= LAPSE_MONTHS
    if training_months is not None:
        is_train &= months_ago < LAPSE_MONTHS + training_months
    history = materialize(
        _build_account_history(payments).filter(is_train | (months_ago == 0))
    )
    log_odds = _fit_log_odds(history.filter(is_train))
    return history.filter(months_ago == 0).select(
        *ACCOUNT, "lapsed", (1 / (1 + F.exp(-log_odds))).alias("lapse_probability")
    )


def _investor_features() -> list[Column]:
    return [
        F.col(name) == value
        for name, values in ATTRIBUTE_VALUES.items()
        for value in values
    ]


def _account_features() -> list[Column]:
    tenure_flags = [F.col("tenure") >= threshold for threshold in TENURE_THRESHOLDS]
    return [*tenure_flags, F.col("since_previous") > 1, F.col("n_payments") > 1]


def _pack_feature_bits(bits: Column, features: list[Column]) -> Column:
    return reduce(
        lambda acc, feature: acc * 2 + F.when(feature, 1).otherwise(0), features, bits
    )


def _build_account_history(payments: DataFrame) -> DataFrame:
    """Return the feature bitmask (``traits``) and ``lapsed`` label per account and paying month."""
    window = in_month_order()
    investor_bits = F.max(_pack_feature_bits(F.lit(0), _investor_features())).alias(
        "investor_bits"
    )
    account_months = paying_months(payments, investor_bits).withColumns(
        {
            "tenure": month_diff("month", F.min("month").over(window)),
            "since_previous": month_diff("month", F.lag("month").over(window)),
            "until_next": month_diff(F.lead("month").over(window), "month"),
        }
    )
    return account_months.select(
        *ACCOUNT,
        "month",
        _pack_feature_bits(F.col("investor_bits"), _account_features()).alias("traits"),
        F.coalesce(F.col("until_next") > LAPSE_MONTHS, F.lit(True)).alias("lapsed"),
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return its log odds as an expression over ``traits``.

    Examples are aggregated by feature combination, of which there are at most about ten thousand.
    Fitting on these counts in a fixed order makes the result independent of partitioning.
    """
    aggregated = examples.groupBy("traits").agg(
        F.count("*").alias("n_examples"), F.count_if("lapsed").alias("n_lapsed")
    )
    counts = materialize(aggregated.repartition(1).sortWithinPartitions("traits"))
    n_examples, n_lapsed = (
        counts.agg(F.sum("n_examples"), F.sum("n_lapsed")).fillna(0).first()
    )
    if n_lapsed in (0, n_examples):
        return F.lit(math.log((n_lapsed + 1) / (n_examples - n_lapsed + 1)))

    n_features = len(_investor_features()) + len(_account_features())
    features = [
        F.getbit("traits", F.lit(bit)).cast("double") for bit in range(n_features)
    ]
    lapse_rates = counts.select(
        array_to_vector(F.array(*features)).alias("features"),
        (F.col("n_lapsed") / F.col("n_examples")).alias("label"),
        "n_examples",
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="n_examples", regParam=_PRIOR_STRENGTH / n_lapsed
    ).fit(lapse_rates)
    terms = [
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))


def compute_roc_auc(scores: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a lapsed account scores above a retained one.

    Ties count as half.
    """
    counts_by_score = scores.groupBy("lapse_probability").agg(
        F.count_if("lapsed").alias("lapsed"),
        F.count_if(~F.col("lapsed")).alias("stayed"),
    )
    concordant_pairs = F.sum(
        F.col("lapsed") * (F.col("weight_before") + F.col("stayed") / 2)
    )
    total_pairs = F.sum("lapsed").cast("double") * F.sum("stayed")
    cumulative_counts = with_cumulative_weight(
        counts_by_score, "lapse_probability", "stayed"
    )
    return cumulative_counts.agg(F.try_divide(concordant_pairs, total_pairs)).first()[0]

"""Model fitting plans. Predictive models also log their metrics on holdout data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.conventions import CUTOFF_DATE
from fundloom.models import anomalies, risk_classes, sip_forecast, sip_lapse, style
from fundloom.operators.flows import filter_valid_transactions
from fundloom.operators.prices import compute_daily_returns
from fundloom.operators.sips import sip_payments
from fundloom.session import materialize
from fundloom.sources.tables import read_table

log = logging.getLogger(__name__)


def _get_last_training_month(cut_off: date) -> date:
    """Return the last training month for the SIP models, holding out three full months."""
    year, month = divmod(12 * cut_off.year + cut_off.month - 5, 12)
    return date(year, month + 1, 1)


def _load_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return compute_daily_returns(read_table(spark, folder, "nav_history"))


def _load_valid_transactions(
    spark: SparkSession, folder: str, cut_off: date
) -> DataFrame:
    return filter_valid_transactions(
        read_table(spark, folder, "investor_transactions"), cut_off
    )


def fund_style_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the index weights that best replicate each fund's returns."""
    indices = read_table(spark, folder, "benchmark_indices")
    return style.fit_style_weights(_load_daily_returns(spark, folder), indices)


def fund_risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group funds into five clusters by observed return and volatility."""
    return risk_classes.cluster_funds_by_risk(_load_daily_returns(spark, folder))


def predict_risk_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict risk categories from prices to impute missing labels and flag suspect ones."""
    master = read_table(spark, folder, "fund_master")
    predictions = risk_classes.predict_risk_category(
        _load_daily_returns(spark, folder), master
    )
    log.info(
        "Risk categories on the test funds: %s",
        risk_classes.compute_holdout_accuracy(predictions),
    )
    return predictions


def sip_lapse_scores(
    spark: SparkSession,
    folder: str,
    cut_off: date = CUTOFF_DATE,
    training_months: int | None = sip_lapse.TRAINING_MONTHS,
) -> DataFrame:
    """Predict the probability that each active SIP account lapses within three months."""
    payments = sip_payments(_load_valid_transactions(spark, folder, cut_off))
    scores = sip_lapse.predict_lapse_probability(
        payments, _get_last_training_month(cut_off), training_months
    )
    log.info(
        "Area under the ROC curve of the lapse scores: %s",
        sip_lapse.compute_roc_auc(scores),
    )
    return scores


def sip_inflow_forecast(
    spark: SparkSession, folder: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Return three months of forecast and actual SIP inflows per fund sub-category."""
    payments = sip_payments(_load_valid_transactions(spark, folder, cut_off))
    master = read_table(spark, folder, "fund_master")
    train_end = _get_last_training_month(cut_off)
    forecasts = materialize(sip_forecast.forecast_inflows(payments, master, train_end))
    log.info("SIP inflow in rupees: %s", sip_forecast.compute_forecast_error(forecasts))
    return forecasts.drop("baseline")


def unusual_transactions(
    spark: SparkSession, folder: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Compute anomaly scores for valid transactions relative to their investor and fund."""
    master = read_table(spark, folder, "fund_master")
    return anomalies.score_transactions(
        _load_valid_transactions(spark, folder, cut_off), master
    )

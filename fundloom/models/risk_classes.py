"""Cluster funds by risk and predict the fund master's risk categories from price features."""

import math
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.conventions import EXTREME_RETURN, MIN_OBSERVATIONS
from fundloom.functions.statistics import annualised_volatility, annualised_mean
from fundloom.session import materialize

SEED = 17

# Labelled funds whose code is a multiple of this are held out to test the classifier.
TEST_SPLIT_MODULUS = 5


class Accuracy(NamedTuple):
    """Test-set accuracy of the model and of the majority-class baseline."""

    n_test: int
    model: float | None
    baseline: float | None


def cluster_funds_by_risk(returns: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Cluster funds by annual return and volatility using k-means.

    Clusters are numbered by ascending volatility. Extreme returns are excluded as pricing errors,
    and both features are scaled to unit variance.
    """
    features = ["annual_return", "volatility"]
    profiles = materialize(
        returns.filter(F.abs("daily_return") <= EXTREME_RETURN)
        .groupBy("amfi_code")
        .agg(
            annualised_mean("daily_return").alias("annual_return"),
            annualised_volatility("daily_return").alias("volatility"),
            F.count("*").alias("n_returns"),
        )
        .filter(F.col("n_returns") >= MIN_OBSERVATIONS)
        .drop("n_returns")
    )
    n_points, *stddevs = profiles.agg(
        F.count_distinct(*features), *map(F.stddev, features)
    ).first()
    if n_points < 2:
        return profiles.withColumn("cluster", F.lit(1))

    scaled = [F.col(name) / (stddev or 1.0) for name, stddev in zip(features, stddevs)]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    k_means = KMeans(
        k=min(n_clusters, n_points), initSteps=n_clusters, maxIter=100, seed=SEED
    )
    clustered = k_means.fit(features_df).transform(features_df)
    ranks = (
        clustered.groupBy("prediction")
        .agg(F.avg("volatility").alias("level"))
        .withColumn(
            "cluster", F.row_number().over(Window.orderBy("level", "prediction"))
        )
    )
    return clustered.join(F.broadcast(ranks), "prediction").select(
        *profiles.columns, "cluster"
    )


def predict_risk_category(returns: DataFrame, master: DataFrame) -> DataFrame:
    """Return each fund's ``predicted_category``, master category and dataset split (``role``).

    A shallow decision tree is fitted on the ``train`` split, using price features only.
    ``test`` funds are held out for evaluation, and ``unlabelled`` funds get an imputed category.
    """
    split = (
        F.when(F.col("risk_category").isNull(), "unlabelled")
        .when(F.col("amfi_code") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    labels = master.select("amfi_code", "risk_category", split.alias("role"))
    funds = materialize(_build_price_features(returns).join(labels, "amfi_code"))
    train = funds.filter("role = 'train'")
    n_train = train.count()
    if n_train == 0:
        return funds.select(
            *labels.columns, F.lit(None).cast("string").alias("predicted_category")
        )

    indexer = StringIndexer(inputCol="risk_category", outputCol="label").fit(train)
    # Scale the minimum leaf size with the training set to avoid overfitting a few noisy labels.
    tree = DecisionTreeClassifier(
        maxDepth=4,
        maxBins=64,
        minInstancesPerNode=math.isqrt(n_train) // 2 or 1,
        seed=SEED,
    )
    predictions = tree.fit(indexer.transform(train)).transform(funds)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return label_converter.transform(predictions).select(
        *labels.columns, "predicted_category"
    )


def _build_price_features(returns: DataFrame) -> DataFrame:
    """Build volatility features for funds with enough history, treating extreme returns as zero."""
    cleaned = F.when(
        F.abs("daily_return") <= EXTREME_RETURN, F.col("daily_return")
    ).otherwise(0.0)
    downside = F.least(cleaned, F.lit(0))
    features = F.array(
        annualised_volatility(cleaned), F.avg(F.abs(cleaned)), F.avg(downside)
    )
    return (
        returns.groupBy("amfi_code")
        .agg(
            F.count("*").alias("n_returns"), array_to_vector(features).alias("features")
        )
        .filter(F.col("n_returns") >= MIN_OBSERVATIONS)
    )


def compute_holdout_accuracy(predictions: DataFrame) -> Accuracy:
    """Compute test-set accuracy for ``predict_risk_category`` and the majority-class baseline."""
    class_counts = predictions.filter("role = 'train'").groupBy("risk_category").count()
    majority_class = class_counts.orderBy(F.desc("count"), "risk_category").select(
        "risk_category"
    )
    test = predictions.filter("role = 'test'").withColumn(
        "guess", majority_class.limit(1).scalar()
    )
    matches = [
        F.col("risk_category") == F.col(name)
        for name in ("predicted_category", "guess")
    ]
    return Accuracy(
        *test.agg(F.count("*"), *[F.avg(col.cast("int")) for col in matches]).first()
    )

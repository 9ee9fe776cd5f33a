"""Returns-based style analysis: the weighted mix of indices that tracks a fund most closely."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.conventions import MIN_OBSERVATIONS
from fundloom.models import simplex
from fundloom.operators.benchmarks import index_returns
from fundloom.session import materialize

# Serialise the solver with the UDF so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(simplex)


def fit_style_weights(
    returns: DataFrame,
    index_history: DataFrame,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Return one row per fund and index with the index's ``weight`` and the fit's ``rms_error``.

    Weights are non-negative, sum to 1, and are fitted on the dates when the fund and all indices
    have a return. The tracking residual is therefore the weighted sum of the fund's excess returns
    over each index. Excess returns are stored as one array per fund and day, which supports any
    number of indices. The solver's input size per fund is bounded by the number of dates.
    """
    index_returns_df = materialize(index_returns(index_history))
    index_names = sorted(
        name for (name,) in index_returns_df.select("index_name").distinct().collect()
    )
    sorted_returns = F.sort_array(
        F.collect_list(F.struct("index_name", "index_return"))
    )
    indices_by_date = index_returns_df.groupBy("date").agg(
        sorted_returns["index_return"].alias("indices")
    )
    excess_returns = F.transform(
        "indices", lambda index_return: F.col("daily_return") - index_return
    )
    fund_histories = (
        returns.join(
            indices_by_date.where(F.size("indices") == len(index_names)), "date"
        )
        .groupBy("amfi_code")
        .agg(
            F.count("*").alias("n_obs"),
            F.flatten(F.collect_list(excess_returns)).alias("gaps"),
        )
        .where(F.col("n_obs") >= min_observations)
    )
    weights_by_index = F.map_from_arrays(
        F.lit(index_names).cast("array<string>"), "fit.weights"
    )
    return fund_histories.withColumn(
        "fit", _make_style_fit_udf(len(index_names))("gaps")
    ).select(
        "amfi_code",
        F.explode(weights_by_index).alias("index_name", "weight"),
        "n_obs",
        "fit.rms_error",
    )


def _make_style_fit_udf(n_indices: int) -> Callable[[str], Column]:
    """Build a UDF that computes weights and RMS error from a fund's flattened excess returns."""

    def fit_fund(excess_returns: np.ndarray) -> tuple[np.ndarray, float]:
        daily_excess = excess_returns.reshape(-1, n_indices)
        weights = simplex.solve_min_norm_weights(
            daily_excess.T @ daily_excess / len(daily_excess)
        )
        return weights, np.mean((daily_excess @ weights) ** 2) ** 0.5

    @F.pandas_udf("weights array<double>, rms_error double")
    def fit_batch(fund_histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_fund, fund_histories), columns=["weights", "rms_error"]
        )

    return fit_batch

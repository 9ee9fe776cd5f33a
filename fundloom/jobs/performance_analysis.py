"""Build the ranked fund scorecard and related reports from price, master and index files."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.conventions import HEADLINE_INDICES
from fundloom.errors import ConstraintError
from fundloom.jobs.ingest import log_coverage
from fundloom.operators import benchmarks, profiling, risk, scorecard
from fundloom.operators.frames import union_with_label
from fundloom.operators.growth import (
    cagr_table,
    compute_rebased_growth,
    collect_trading_days,
)
from fundloom.operators.prices import (
    FUNDS,
    INDICES,
    daily_prices,
    with_corrected_decimals,
)
from fundloom.session import materialize, materialize_columns, run_concurrently
from fundloom.sources.csv_files import write_csv, write_report
from fundloom.sources.tables import read_csv_dataset

log = logging.getLogger(__name__)

INPUTS = ("nav_history", "fund_master", "benchmark_indices")


def analyse_performance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    headline_indices: Sequence[str] = HEADLINE_INDICES,
    mapping_df: DataFrame | None = None,
    repair: bool = False,
    metric_reports: bool = True,
) -> DataFrame:
    """Score all funds from the CSV ``INPUTS`` in ``input_dir`` and return the unrounded scorecard.

    Writes to ``output_dir`` the scorecard, the regressions, the tracking error and growth of the
    top five funds and, if ``metric_reports`` is set, the CAGR, risk ratio and drawdown tables.
    Data quality issues are reported under ``validation`` and do not fail the run, except that
    ``strict`` requires the fund codes in the master and the prices to match.

    ``mapping_df`` maps each benchmark to its index and defaults to the input ``benchmark_map``.
    With ``repair``, misplaced decimal points are corrected first, listed in ``repairs.csv`` and
    counted in the scorecard's ``n_repaired``. The input files are never modified.
    """

    def read_input(name: str) -> DataFrame:
        if name == "benchmark_map" and mapping_df is not None:
            return mapping_df
        return materialize_columns(read_csv_dataset(spark, input_dir, name))

    read_tasks = [partial(read_input, name) for name in (*INPUTS, "benchmark_map")]
    nav_df, master_df, indices_df, benchmark_map_df = run_concurrently(
        spark, read_tasks
    )
    funds_df = benchmarks.map_benchmarks(master_df, benchmark_map_df)
    prices_df, repairs_df = (
        _repair_prices(nav_df, output_dir) if repair else (nav_df, None)
    )
    calendar, _ = run_concurrently(
        spark,
        [
            lambda: collect_trading_days(prices_df),
            lambda: _reconcile_fund_codes(
                master_df, nav_df, f"{output_dir}/validation", strict
            ),
        ],
    )
    tasks = [
        lambda: _score(
            prices_df, calendar, funds_df, indices_df, headline_indices, output_dir
        ),
        lambda: _validate_inputs(
            nav_df, master_df, funds_df, indices_df, f"{output_dir}/validation"
        ),
    ]
    if metric_reports:
        tasks.append(
            lambda: _write_metric_reports(prices_df, calendar, master_df, output_dir)
        )
    ranked_df, *_ = run_concurrently(spark, tasks)
    if repairs_df is None:
        return ranked_df
    joined_df = ranked_df.join(
        repairs_df.groupBy("amfi_code").count(), "amfi_code", "left"
    )
    n_repaired = F.zeroifnull("count").alias("n_repaired")
    return joined_df.select(*ranked_df.columns[:3], n_repaired, *ranked_df.columns[3:])


def write_alpha_beta(report_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``alpha_beta.csv`` in rank order, and return its rows unrounded."""
    return _write_in_rank_order(report_df, "alpha_rank", output_dir, "alpha_beta")


def write_tracking_error(
    nav_df: DataFrame,
    top_funds_df: DataFrame,
    indices_df: DataFrame,
    output_dir: str,
    calendar: Sequence[date] = (),
) -> DataFrame:
    """Write ``tracking_error_top5.csv``, and return its rows unrounded."""
    report_df = materialize(
        scorecard.compute_top_funds_tracking_error(
            nav_df, top_funds_df, indices_df, calendar
        )
    )
    write_report(report_df, output_dir, "tracking_error_top5")
    return report_df


def _write_in_rank_order(
    df: DataFrame, rank_col: str, output_dir: str, name: str
) -> DataFrame:
    materialized_df = materialize(df)
    write_report(
        materialized_df.orderBy(F.asc_nulls_last(rank_col), "amfi_code"),
        output_dir,
        name,
    )
    return materialized_df


def _repair_prices(nav_df: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fix misplaced decimal points, write ``repairs.csv`` and return the prices and repairs."""
    checked_df = materialize_columns(with_corrected_decimals(daily_prices(nav_df)))
    repairs_df = checked_df.withColumnsRenamed(
        {"nav": "old_nav", "corrected_nav": "new_nav"}
    ).dropna()
    write_csv(repairs_df.orderBy("amfi_code", "date"), output_dir, "repairs")
    return (
        checked_df.selectExpr(
            "amfi_code", "date", "coalesce(corrected_nav, nav) AS nav"
        ),
        repairs_df,
    )


def _write_metric_reports(
    nav_df: DataFrame, calendar: Sequence[date], master_df: DataFrame, output_dir: str
) -> None:
    prices_df = daily_prices(nav_df)
    reports = {
        "cagr_table": cagr_table(nav_df, master_df, calendar=calendar),
        "sharpe_sortino_ranking": risk.rank_by_risk_ratios(prices_df, master_df),
        "max_drawdown": risk.max_drawdown(prices_df, master_df),
    }
    for name, report_df in reports.items():
        write_report(report_df.orderBy("amfi_code"), output_dir, name)


def _score(
    nav_df: DataFrame,
    calendar: Sequence[date],
    funds_df: DataFrame,
    indices_df: DataFrame,
    headline_indices: Sequence[str],
    output_dir: str,
) -> DataFrame:
    metrics_df = scorecard.compute_fund_metrics(nav_df, funds_df, indices_df, calendar)
    scored_df = materialize(scorecard.score_funds(metrics_df))
    top_funds_df = scorecard.top_funds(scored_df)
    growth_df = compute_rebased_growth(
        nav_df, indices_df, top_funds_df, headline_indices, calendar=calendar
    )
    ranked_df, *_ = run_concurrently(
        nav_df.sparkSession,
        [
            lambda: _write_in_rank_order(
                scorecard.fund_scorecard(scored_df),
                "overall_rank",
                output_dir,
                "fund_scorecard",
            ),
            lambda: write_alpha_beta(
                benchmarks.build_regression_report(metrics_df), output_dir
            ),
            lambda: write_tracking_error(
                nav_df, top_funds_df, indices_df, output_dir, calendar
            ),
            lambda: write_report(
                growth_df.orderBy("kind", "series", "date"), output_dir, "growth_top5"
            ),
        ],
    )
    return ranked_df


def _reconcile_fund_codes(
    master_df: DataFrame, nav_df: DataFrame, output_dir: str, strict: bool
) -> None:
    coverage_df = materialize(profiling.code_coverage(master_df, nav_df))
    report_path = write_report(
        coverage_df.filter("status <> 'both'"), output_dir, "one_sided_codes"
    )
    summary = log_coverage(coverage_df)
    if strict and (summary.master_only or summary.nav_only):
        raise ConstraintError(
            f"The master and the prices know different funds; see {report_path}"
        )


def _validate_inputs(
    nav_df: DataFrame,
    master_df: DataFrame,
    funds_df: DataFrame,
    indices_df: DataFrame,
    output_dir: str,
) -> None:
    health_reports = {
        "nav_history": profiling.series_health(nav_df, FUNDS),
        "benchmark_indices": profiling.series_health(indices_df, INDICES),
    }
    write_report(
        union_with_label("table_name", health_reports), output_dir, "series_health"
    )
    write_report(profiling.column_profile(master_df), output_dir, "master_columns")
    write_report(
        benchmarks.unmapped_benchmarks(funds_df), output_dir, "unmapped_benchmarks"
    )
    log.info("Findings about the inputs are in %s", output_dir)

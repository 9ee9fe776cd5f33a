"""Price histories of funds and indices, and their daily returns.

Raw histories are first deduplicated to one price per series and date. That aggregation uses a
map-side combine and includes the date in its shuffle key. Each series then has at most one row per
calendar day, so per-series windows stay small regardless of skew in the raw data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.conventions import EXTREME_RETURN
from fundloom.functions.dates import is_weekend, weekdays_between
from fundloom.functions.numeric import is_finite_positive
from fundloom.operators.frames import join_lookup
from fundloom.operators.percentiles import compute_exact_percentiles
from fundloom.operators.sizing import prepare_repartition
from fundloom.session import materialize_columns

RETURN_PERCENTILES = (1, 5, 50, 95, 99)


@dataclass(frozen=True)
class SeriesSpec:
    """The series kind and the key and value columns of a long-format price table."""

    kind: str
    key: str
    value: str

    def in_date_order(self) -> WindowSpec:
        """Return a window partitioned by series and ordered by ascending date."""
        return Window.partitionBy(self.key).orderBy("date")

    def up_to_date(self) -> WindowSpec:
        """Return an expanding window from a series' first date to the current row."""
        return self.in_date_order().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def labels(self) -> list[Column]:
        """Return the ``kind`` and ``series`` columns that let funds and indices share a table."""
        return [
            F.lit(self.kind).alias("kind"),
            F.col(self.key).cast("string").alias("series"),
        ]


FUNDS = SeriesSpec("fund", "amfi_code", "nav")
INDICES = SeriesSpec("index", "index_name", "close_value")


def filter_usable_prices(history: DataFrame, series: SeriesSpec = FUNDS) -> DataFrame:
    """Keep rows with a series key, a date and a finite positive value; duplicates may remain."""
    return history.select(series.key, "date", series.value).filter(
        F.col(series.key).isNotNull()
        & F.col("date").isNotNull()
        & is_finite_positive(F.col(series.value))
    )


def daily_prices(history: DataFrame, series: SeriesSpec = FUNDS) -> DataFrame:
    """Deduplicate to the highest usable price per series and date."""
    by_day = filter_usable_prices(history, series).groupBy(series.key, "date")
    return by_day.agg(F.max(series.value).alias(series.value))


def build_price_calendar(nav_history: DataFrame) -> DataFrame:
    """Return each ``date`` on which any fund has a price. The size is independent of fund count."""
    return filter_usable_prices(nav_history).select("date").distinct()


def with_returns(prices: DataFrame, series: SeriesSpec = FUNDS) -> DataFrame:
    """Add the previous price, its date and the ``daily_return`` since then, even across gaps."""
    previous_col = f"previous_{series.value}"
    return prices.withColumns(
        {
            "previous_date": F.lag("date").over(series.in_date_order()),
            previous_col: F.lag(series.value).over(series.in_date_order()),
        }
    ).withColumn("daily_return", F.col(series.value) / F.col(previous_col) - 1)


def compute_daily_returns(history: DataFrame, series: SeriesSpec = FUNDS) -> DataFrame:
    """Compute each series' return on every price date except its first.

    The output is partitioned by series, and the partition count scales with table size, so
    downstream windows need neither another shuffle nor more memory.
    """
    keys = [series.key, "date"]
    deduplicate = partial(daily_prices, series=series)
    usable, n_tasks = prepare_repartition(
        filter_usable_prices(history, series), keys, deduplicate
    )
    prices = deduplicate(usable.repartition(n_tasks, *keys)).repartition(
        n_tasks, series.key
    )
    return with_returns(prices, series).dropna(subset="daily_return")


def extreme_returns(returns: DataFrame, threshold: float = EXTREME_RETURN) -> DataFrame:
    """Select fund returns above ``threshold`` in absolute value, with both underlying prices."""
    return returns.filter(F.abs("daily_return") > threshold).select(
        "amfi_code", "date", "previous_date", "previous_nav", "nav", "daily_return"
    )


def with_corrected_decimals(
    prices: DataFrame, tolerance: float = EXTREME_RETURN
) -> DataFrame:
    """Add ``corrected_nav`` where a price is off by a power of ten; null elsewhere.

    Each price is compared with a centred rolling median of five prices, or the nearest five at
    either end of the series. It is corrected if rescaling by a power of ten brings it within the
    relative ``tolerance`` of that median. Unit splits are not corrected, because the median shifts
    with them. Series with fewer than three prices are skipped.
    """
    nav, n_nearest = F.col("nav"), F.size("nearest")
    nearby_navs = F.array(
        *[F.lag(nav, lag).over(FUNDS.in_date_order()) for lag in range(4, -5, -1)]
    )
    n_before = F.size(F.array_compact(F.slice("around", 1, 4)))
    slice_start = F.greatest(
        F.least(n_before - 1, F.size(F.array_compact("around")) - 4), F.lit(1)
    )
    low, high = (
        F.get("nearest", F.shiftright(n_nearest - offset, 1)) for offset in (1, 0)
    )
    median = F.col("level")
    decimal_shift = F.rint(F.log10(nav) - F.log10("level"))
    factor = F.pow(10, F.abs(decimal_shift))
    rescaled = F.when(decimal_shift > 0, nav / factor).when(
        decimal_shift < 0, nav * factor
    )
    is_near_median = rescaled.between(
        (1 - tolerance) * median, (1 + tolerance) * median
    )
    return (
        prices.withColumn("around", nearby_navs)
        .withColumn(
            "nearest", F.sort_array(F.slice(F.array_compact("around"), slice_start, 5))
        )
        .withColumn("level", F.when(n_nearest >= 3, low / 2 + high / 2))
        .select(
            *prices.columns, F.when(is_near_median, rescaled).alias("corrected_nav")
        )
    )


def find_misplaced_decimals(
    prices: DataFrame, tolerance: float = EXTREME_RETURN
) -> DataFrame:
    """Return the prices that ``with_corrected_decimals`` corrects, with their adjacent prices.

    ``is_confirmed`` is false for a fund's first or last price, where a unit split looks the same.
    """
    return (
        with_corrected_decimals(with_returns(prices), tolerance)
        .withColumn("next_nav", F.lead("nav").over(FUNDS.in_date_order()))
        .filter(F.isnotnull("corrected_nav"))
        .select("amfi_code", "date", "previous_nav", "nav", "next_nav", "corrected_nav")
        .withColumn(
            "is_confirmed", F.isnotnull("previous_nav") & F.isnotnull("next_nav")
        )
    )


def compute_return_distribution(
    returns: DataFrame, threshold: float = EXTREME_RETURN
) -> DataFrame:
    """Summarise all returns in one row: descriptive stats, exact percentiles and outlier count."""
    all_returns = materialize_columns(returns.select("daily_return"))
    fractions = {f"p{percent:02d}": percent / 100 for percent in RETURN_PERCENTILES}
    percentiles = compute_exact_percentiles(
        all_returns, "daily_return", fractions
    ).select(F.struct("*"))
    return (
        all_returns.agg(
            F.count("*").alias("n_returns"),
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("std_return"),
            F.min("daily_return").alias("min_return"),
            F.max("daily_return").alias("max_return"),
            F.count_if(F.abs("daily_return") > threshold).alias("n_extreme"),
        )
        .withColumn("percentiles", percentiles.scalar())
        .select(
            "n_returns",
            "mean_return",
            "std_return",
            "min_return",
            "percentiles.*",
            "max_return",
            "n_extreme",
        )
    )


def approx_return_percentiles(
    returns: DataFrame,
    percents: Sequence[int] = RETURN_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate return percentiles in one pass, one per row; rank error is about ``1 / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    estimates = returns.agg(
        F.lit(list(percents)).alias("percentile"),
        F.count("*").alias("n_returns"),
        F.percentile_approx("daily_return", fractions, accuracy).alias("value"),
    )
    exploded = estimates.select(
        "n_returns", F.inline(F.arrays_zip("percentile", "value"))
    )
    return exploded.select("percentile", "n_returns", "value")


def compute_calendar_returns(nav_history: DataFrame) -> DataFrame:
    """Compute fund returns on every date of the shared calendar after the fund's first price.

    ``return_padded`` forward-fills missing prices, so a day without a price has a return of 0.
    ``return_strict`` is null unless the fund is priced on both the date and the prior trading day.
    """
    calendar = build_price_calendar(nav_history).select(
        "date",
        F.row_number().over(Window.orderBy("date")).alias("day"),
        F.count("*").over(Window.partitionBy()).cast("int").alias("last_day"),
    )
    fund_window = FUNDS.in_date_order()
    indexed_prices = daily_prices(nav_history).join(F.broadcast(calendar), "date")
    intervals = with_returns(indexed_prices).select(
        "amfi_code",
        "daily_return",
        F.col("day").alias("priced_day"),
        F.lag("day").over(fund_window).alias("previous_day"),
        F.coalesce(F.lead("day").over(fund_window) - 1, "last_day").alias("held_until"),
    )
    is_priced = F.col("day") == F.col("priced_day")
    is_consecutive = is_priced & (F.col("previous_day") == F.col("day") - 1)
    return (
        intervals.withColumn("day", F.explode(F.sequence("priced_day", "held_until")))
        .join(F.broadcast(calendar), "day")
        .select(
            "amfi_code",
            "date",
            F.when(is_priced, F.col("daily_return"))
            .otherwise(0.0)
            .alias("return_padded"),
            F.when(is_consecutive, F.col("daily_return")).alias("return_strict"),
        )
        .dropna(subset="return_padded")
    )


def forward_fill(prices: DataFrame) -> DataFrame:
    """Forward-fill prices over every calendar day from a fund's first price to its last.

    ``was_forward_filled`` is 1 where the price is carried forward from an earlier day.
    """
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("date").over(FUNDS.in_date_order()), 1), "date"
    )
    return (
        prices.withColumn("days_held", F.datediff(fill_end_date, "date"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "days_held")))
        .withColumn("date_key", F.date_add("date", "age"))
        .withColumn("was_forward_filled", (F.col("age") > 0).cast("int"))
        .drop("date", "days_held", "age")
    )


def find_price_gaps(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find gaps of one or more trading days between a fund's consecutive prices."""
    weekday_holidays = (
        holidays.filter(~is_weekend("holiday_date"))
        .agg(F.collect_set("holiday_date"))
        .scalar()
    )
    intervals = prices.select(
        "amfi_code",
        F.lag("date").over(FUNDS.in_date_order()).alias("previous_date"),
        F.col("date").alias("next_date"),
    ).withColumn("weekdays", weekdays_between("previous_date", "next_date"))
    holidays_in_gap = F.filter(
        "closed_days",
        lambda day: (day > F.col("previous_date")) & (day < F.col("next_date")),
    )
    return (
        intervals.filter(F.col("weekdays") > 0)
        .withColumn("closed_days", weekday_holidays)
        .withColumn(
            "missing_days", (F.col("weekdays") - F.size(holidays_in_gap)).cast("int")
        )
        .filter(F.col("missing_days") > 0)
        .select("amfi_code", "previous_date", "next_date", "missing_days")
    )


def pivot_series(
    history: DataFrame, series: SeriesSpec, keys: Sequence[str | int]
) -> DataFrame:
    """Pivot to one row per date and one column per series in ``keys``, named in lower case."""
    key_col = F.col(series.key)
    pivot_exprs = [
        F.max(F.when(key_col == key, F.col(series.value))).alias(str(key).lower())
        for key in keys
    ]
    return (
        filter_usable_prices(history, series)
        .filter(key_col.isin(*keys))
        .groupBy("date")
        .agg(*pivot_exprs)
    )


def build_panel_by_house(prices: DataFrame, master: DataFrame) -> DataFrame:
    """Build the date-by-fund price matrix of each fund house, with one row per house and date.

    ``amfi_codes`` lists the house's priced funds and ``navs`` their prices in the same order, with
    null for missing prices. Each group collects only the data for its single output row.
    """
    fund_houses = master.select("amfi_code", "fund_house").dropna(subset="fund_house")
    prices_with_house = prices.join(fund_houses, "amfi_code")
    funds_by_house = (
        fund_houses.join(prices.select("amfi_code").distinct(), "amfi_code")
        .groupBy("fund_house")
        .agg(F.sort_array(F.collect_list("amfi_code")).alias("amfi_codes"))
    )
    daily_house_prices = prices_with_house.groupBy("date", "fund_house").agg(
        F.collect_list(F.struct("amfi_code", "nav")).alias("priced")
    )
    unpriced = F.transform(
        F.array_except("amfi_codes", "priced.amfi_code"),
        lambda code: F.struct(
            code.alias("amfi_code"), F.lit(None).cast("double").alias("nav")
        ),
    )
    navs = F.sort_array(F.concat("priced", unpriced))["nav"]
    return join_lookup(daily_house_prices, funds_by_house, ["fund_house"]).select(
        "fund_house", "date", "amfi_codes", navs.alias("navs")
    )

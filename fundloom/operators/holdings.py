"""Fund holdings analytics: sector exposure, turnover and portfolio overlap within a fund house."""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fundloom.functions.numeric import is_finite_positive, zero_if_negligible
from fundloom.operators import overlap_tile
from fundloom.operators.components import label_components
from fundloom.operators.frames import join_lookup
from fundloom.session import materialize

# Fund houses with more funds than this are split into several tiles, each needing about 100 MB.
FUNDS_PER_BLOCK = 1_024

# Minimum overlap percentage for two funds to count as similar, and the decimal places compared.
LOOKALIKE_OVERLAP = 40.0
OVERLAP_PLACES = 6

# Serialize the tile module with the UDFs so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(overlap_tile)


def get_latest_portfolios(holdings: DataFrame) -> DataFrame:
    """Return distinct rows with a finite positive weight on each fund's latest disclosure date."""
    latest_dates = holdings.groupBy("amfi_code").agg(
        F.max("portfolio_date").alias("portfolio_date")
    )
    valid_holdings = holdings.where(is_finite_positive(F.col("weight_pct"))).distinct()
    return valid_holdings.join(latest_dates, ["amfi_code", "portfolio_date"])


def compute_sector_exposure(portfolios: DataFrame) -> DataFrame:
    """Compute the stock count, weight and ``share`` of total fund weight per fund and sector."""
    sectors = portfolios.groupBy("amfi_code", "sector", "portfolio_date").agg(
        F.count_distinct("stock_symbol").alias("n_stocks"),
        F.sum("weight_pct").alias("weight_pct"),
    )
    fund_total = F.sum("weight_pct").over(Window.partitionBy("amfi_code"))
    return sectors.withColumn("share", F.col("weight_pct") / fund_total)


def aggregate_stock_weights(holdings: DataFrame, *groups: str) -> DataFrame:
    """Sum holdings into one ``weight`` per fund, stock and any additional ``groups`` columns."""
    with_symbol = holdings.where(F.col("stock_symbol").isNotNull())
    by_stock = with_symbol.groupBy("amfi_code", *groups, "stock_symbol")
    return by_stock.agg(F.sum("weight_pct").alias("weight"))


def get_registered_stock_weights(portfolios: DataFrame, master: DataFrame) -> DataFrame:
    """Return ``aggregate_stock_weights`` for the registered funds, with their fund house."""
    fund_houses = master.select("amfi_code", "fund_house")
    return aggregate_stock_weights(portfolios).join(fund_houses, "amfi_code")


def compute_portfolio_turnover(holdings: DataFrame) -> DataFrame:
    """Compute turnover and stocks entered, exited and kept between a fund's consecutive portfolios.

    ``turnover_pct`` is half the sum of absolute weight changes, including those due to price moves.
    """
    portfolio_keys = ["amfi_code", "portfolio_date"]
    valid_holdings = holdings.where(is_finite_positive(F.col("weight_pct"))).distinct()
    weight_map = F.map_from_entries(
        F.collect_list(F.struct("stock_symbol", "weight"))
    ).alias("newer")
    fund_window = Window.partitionBy("amfi_code").orderBy("portfolio_date")
    changes = F.map_zip_with(
        "newer", "older", lambda _, a, b: F.zeroifnull(a) - F.zeroifnull(b)
    )
    total_abs_change = F.aggregate(
        "changes", F.lit(0.0), lambda acc, change: acc + F.abs(change)
    )
    n_current, n_previous, n_union = (
        F.size(c).cast("bigint") for c in ("newer", "older", "changes")
    )
    return (
        aggregate_stock_weights(valid_holdings, "portfolio_date")
        .groupBy(*portfolio_keys)
        .agg(weight_map)
        .withColumn("previous_date", F.lag("portfolio_date").over(fund_window))
        .withColumn("older", F.lag("newer").over(fund_window))
        .where(F.isnotnull("older"))
        .withColumn("changes", F.map_values(changes))
        .select(
            *portfolio_keys,
            "previous_date",
            (n_union - n_previous).alias("n_entered"),
            (n_union - n_current).alias("n_exited"),
            (n_current + n_previous - n_union).alias("n_kept"),
            zero_if_negligible(total_abs_change / 2, 1e-9).alias("turnover_pct"),
        )
    )


def compute_portfolio_overlap(
    weights: DataFrame, funds_per_block: int = FUNDS_PER_BLOCK
) -> DataFrame:
    """Sum the smaller weight in each shared stock for every pair of funds within a fund house.

    Only funds with stocks in common are paired. Holdings are shuffled once into tiles of two fund
    blocks, and all aggregation happens within a tile. Fund pairs are never shuffled, and a large
    fund house is distributed across many tasks.
    """
    schema = "code_a bigint, code_b bigint, fund_house string, n_common bigint, overlap_pct double"
    return _tiles(weights, funds_per_block).applyInPandas(overlap_tile.overlaps, schema)


def _tiles(weights: DataFrame, funds_per_block: int) -> GroupedData:
    """Hash each house's funds into blocks and replicate holdings to their tiles (block pairs)."""
    block_counts = weights.groupBy("fund_house").agg(
        F.ceil(F.count_distinct("amfi_code") / funds_per_block).alias("n_blocks")
    )
    return (
        join_lookup(
            weights.where(F.col("fund_house").isNotNull()), block_counts, ["fund_house"]
        )
        .withColumn("block", F.pmod(F.xxhash64("amfi_code"), "n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            "fund_house",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
            "block",
            "amfi_code",
            # pandas truncates string group keys at a NUL character, but compares bytes in full.
            F.col("stock_symbol").cast("binary").alias("stock"),
            "weight",
        )
        .groupBy("fund_house", "low_block", "high_block")
    )


def group_similar_funds(
    weights: DataFrame,
    min_overlap: float = LOOKALIKE_OVERLAP,
    funds_per_block: int = FUNDS_PER_BLOCK,
) -> DataFrame:
    """Group each house's funds into connected components, linking pairs that meet ``min_overlap``.

    ``group_code`` is the lowest fund code in the group. Funds with identical portfolios are
    deduplicated to one representative before comparison. A fund is pruned from the comparison if
    the stocks it shares within its house cannot reach the threshold. Each tile emits at most one
    edge per fund, regardless of how many of its funds are similar.
    """

    def build_tile_edges(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        pairs = overlap_tile.overlaps(key, tile)
        meets_threshold = pairs["overlap_pct"].round(OVERLAP_PLACES) >= min_overlap
        return overlap_tile.build_spanning_edges(pairs[meets_threshold])

    has_min_weight = F.round(F.sum("weight"), OVERLAP_PLACES) >= min_overlap
    materialized = materialize(weights)
    portfolio_keys = ["fund_house", "digest_1", "digest_2"]
    funds = materialized.groupBy("amfi_code", "fund_house").agg(
        F.bit_xor(F.xxhash64("stock_symbol", "weight")).alias("digest_1"),
        F.bit_xor(F.xxhash64("weight", "stock_symbol")).alias("digest_2"),
        (F.col("fund_house").isNotNull() & has_min_weight).alias("can_link"),
    )
    representatives = materialize(
        funds.where("can_link")
        .groupBy(*portfolio_keys)
        .agg(F.min("amfi_code").alias("stand_in"))
    )
    deduplicated = materialized.join(
        representatives, F.col("amfi_code") == F.col("stand_in"), "left_semi"
    )
    tiles = _tiles(
        _filter_overlap_candidates(deduplicated, min_overlap), funds_per_block
    )
    edges = tiles.applyInPandas(build_tile_edges, "code_a bigint, code_b bigint")
    nodes = join_lookup(funds, representatives, portfolio_keys).select(
        "amfi_code", F.coalesce("stand_in", "amfi_code").alias("group")
    )
    members = materialize(label_components(nodes, "group", edges))
    groups = members.groupBy("group").agg(
        F.min("amfi_code").alias("group_code"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["group"]).drop("group")


def _filter_overlap_candidates(weights: DataFrame, min_overlap: float) -> DataFrame:
    """Keep holdings shared within a house, for funds whose shared weight meets ``min_overlap``."""
    stock_keys = ["fund_house", "stock_symbol"]
    holder_counts = weights.groupBy(*stock_keys).count()
    shared_holdings = materialize(
        join_lookup(weights, holder_counts, stock_keys).where("count > 1")
    )
    upper_bounds = shared_holdings.groupBy("amfi_code").agg(
        F.sum("weight").alias("bound")
    )
    candidates = upper_bounds.where(F.col("bound") >= min_overlap - 10**-OVERLAP_PLACES)
    return shared_holdings.join(candidates, "amfi_code", "left_semi").select(
        *weights.columns
    )

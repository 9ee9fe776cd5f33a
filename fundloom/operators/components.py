"""Connected components of a graph represented as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.operators.frames import join_lookup
from fundloom.session import materialize


def label_components(df: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with the label of its connected component.

    ``edges`` has two columns of node ids. Uses randomised contraction (Bögeholz, Brand and
    Todor, "In-database connected component analysis"): each node merges into the lowest-hash node
    in its neighbourhood, with a different hash in each iteration. The graph shrinks by a constant
    factor per iteration, even for a path graph, and no neighbourhood is ever collected.
    """
    remaining_edges = materialize(_deduplicate_edges(edges.toDF("a", "b")))
    iteration = 0
    while not remaining_edges.isEmpty():
        merges = materialize(_choose_merges(remaining_edges, iteration))
        df = _apply_merges(df, column, merges)
        remaining_edges = materialize(
            _deduplicate_edges(
                _apply_merges(_apply_merges(remaining_edges, "a", merges), "b", merges)
            )
        )
        iteration += 1
    return df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a <> b").distinct()


def _choose_merges(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        # The first iteration orders by node id, which contracts stars centred on their lowest id.
        priority = (
            F.xxhash64(endpoint, F.lit(iteration)) if iteration else F.col(endpoint)
        )
        return F.struct(priority.alias("draw"), F.col(endpoint).alias("node"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("_merged_into"))


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined_df = join_lookup(df, merges.withColumnRenamed("node", column), [column])
    return joined_df.withColumn(column, F.coalesce("_merged_into", column)).drop(
        "_merged_into"
    )

"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup
from wardlake.sources.storage import cut_lineage


def build_shared_value_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges (`high`, `low`) that connect all nodes sharing a non-null value.

    Each node is linked to the smallest node in its group, so n nodes produce n - 1 edges instead of all pairs.
    """
    non_null_df = df.where(F.col(value_col).isNotNull())
    groups = non_null_df.groupBy(value_col).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_top")
    )
    shared_values = groups.where(F.col("low") < F.col("_top")).drop("_top")
    return (
        lookup(non_null_df, shared_values, value_col, "inner")
        .select(F.col(node_col).alias("high"), "low")
        .where("high > low")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Edges must satisfy `high > low`. Root nodes have no row of their own in the result.
    """
    edges = cut_lineage(edges.distinct())
    while not _is_star_forest(edges):
        edges = cut_lineage(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    joined = lookup(edges, _smallest_neighbours(edges, "low"), "low")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _smallest_neighbours(edges, "high"), "high", "inner")
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("degree")
    )
    return nodes.where("points_down = 1 AND degree > 1").isEmpty()

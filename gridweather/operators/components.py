"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.operators.joins import salted_join
from gridweather.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column DataFrame of undirected edges.

    The component ID is its minimum node, which has no output row of its own. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): the edge count never grows, and even a long chain converges in a logarithmic
    number of iterations. Neighbours are aggregated to their minimum rather than collected, and
    joins are salted to handle skew from high-degree nodes.
    """
    oriented_df = materialize(_orient_edges(edges_df.toDF("node", "parent")))
    while not _is_star_forest(oriented_df):
        oriented_df = materialize(_small_star(materialize(_large_star(oriented_df))))
    return oriented_df.withColumnRenamed("parent", "component")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = ("node", "parent")
    oriented_df = edges_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    return oriented_df.filter(F.col("node") != F.col("parent")).distinct()


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    return salted_join(edges_df, grandparents_df, ["parent"], "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = salted_join(edges_df, _get_min_parents(edges_df), ["node"], "left")
    return _orient_edges(
        joined_df.select(child.alias("node"), F.col("lowest").alias("parent"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("up")).union(
        edges_df.select("parent", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("up").alias("parents"), F.count("*").alias("degree")
    )
    return degrees_df.filter((F.col("parents") > 0) & (F.col("degree") > 1)).isEmpty()

"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
flattens a path of length n in about log(n) iterations and never exceeds the input edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tieout.operators.scaling import join_on_hot_key
from tieout.sources.workspace import materialize


def component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node."""
    links = materialize(ordered_links(edges, src_col, dst_col).distinct())
    while not is_star_forest(links):
        links = materialize(large_star(links))
        links = materialize(_small_star(links))
    return links.select(col("high").alias("node"), col("low").alias("root"))


def ordered_links(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Normalize edges to ``(high, low)`` pairs and drop self-loops."""
    return edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )


def large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_lowest_neighbour(links, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    with_lowest = _with_lowest_neighbour(links, "high")
    return with_lowest.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _with_lowest_neighbour(links: DataFrame, join_key: str) -> DataFrame:
    lowest = links.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))
    return join_on_hot_key(
        links, lowest.withColumnRenamed("node", join_key), join_key, how="left"
    )


def is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        (bool_or(col("end") == "high") & (count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()

"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases. Each step is a per-node minimum followed by a join, so no task has to
hold a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return `(node, root)` for each non-root node; `root` is the smallest node in its component."""
    endpoints = F.col(src_col), F.col(dst_col)
    oriented_edges = edges.filter(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    current_edges = materialize(oriented_edges.distinct(), "links")
    while not _has_converged(current_edges):
        current_edges = materialize(
            _small_star(_large_star(current_edges)), "links", replacing=current_edges
        )
    return current_edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_skewed(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_skewed(edges, _get_min_neighbours(edges), "high")
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has either a single edge to its root or only incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("out"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("out") > 0) & (F.col("all") > 1)).isEmpty()

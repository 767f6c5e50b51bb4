"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so high-degree nodes are handled by map-side aggregation
and skew join splitting. The number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickframe.llm.corpus import RollingCheckpoint, join_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Self-loops, duplicate edges and null endpoints are ignored.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    checkpoint = RollingCheckpoint(edges.sparkSession, "links")
    current_edges = checkpoint.store(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint.store(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_aggregate(edges, min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    new_edges = join_aggregate(edges, min_neighbours, "node").select(new_src, "lowest")
    return new_edges.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()

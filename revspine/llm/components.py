"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's neighbours never have to be collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.operators.joins import skew_join
from revspine.workspace import Scratch


def find_connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Nodes that are their own root are omitted. The number of iterations is logarithmic in the length
    of the longest path, and each iteration is materialised in ``scratch``.
    """
    oriented_edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("root"),
    )
    edges = scratch.store(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = skew_join(edges.withColumnRenamed("root", "via"), min_neighbours, ["via"])
    return joined.select("node", F.coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_join(edges, min_neighbours, ["node"], "inner")
        .select(source_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("degree") > 1)).count() == 0

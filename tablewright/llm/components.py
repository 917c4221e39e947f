"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.documents import stored


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two columns of node ids. Large-star and small-star steps alternate until every
    component is a star, which takes a number of iterations roughly logarithmic in the component
    size. See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    edges = stored(_orient_edges(edge_list), "links")
    while not _has_converged(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return (
        edges.select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("node", "root")
        .distinct()
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbors(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbors = _min_neighbors(edges)
    return _orient_edges(
        edges.join(min_neighbors, "node").select("root", "lowest").union(min_neighbors)
    )


def _has_converged(edges: DataFrame) -> bool:
    sources = edges.select("node", F.lit(True).alias("points"))
    endpoints = sources.union(edges.select("root", F.lit(False)))
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter(F.col("points") & (F.col("n") > 1)).isEmpty()

"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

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

from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two integer columns. The number of steps is logarithmic in the number of
    nodes, and no step collects all of a node's neighbours in a single task.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("other"),
    )
    for step in cycle((_large_star_step, _small_star_step)):
        edges = materialize(edges.filter(col("node") != col("other")).distinct())
        if _has_converged(edges):
            break
        edges = step(edges)
    return edges.withColumnRenamed("other", "root")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "other")
    joined = salted_lookup_join(edges, min_neighbours, ["other"], "left")
    return joined.select("node", coalesce("least", "other").alias("other"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup_join(edges, _get_min_neighbours(edges), ["node"])
    node = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return joined.select(node.alias("node"), col("least").alias("other"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        (F.max("is_larger") * count("*")).alias("degree")
    )
    return degrees.filter(col("degree") > 1).count() == 0

"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from wardlight.operators.skew import lookup_join
from wardlight.workspace import checkpoint_as_table


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each node of the (`doc_id`, `other_id`) edge list to the smallest ID in its component.

    The smallest node of each component is omitted from the result.

    In each iteration, every node takes its smallest neighbour as its parent and is linked to its grandparent, and
    its other edges move to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve, the edge
    count never grows, and the algorithm converges when every component is a star. Each iteration is checkpointed
    to shared storage.
    """
    edges = _checkpoint_edges(pairs.withColumn("moved", lit(True)))
    while not edges.where("moved").isEmpty():
        parents = checkpoint_as_table(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        low_parents = parents.toDF("low", "parent_of_low")
        joined = lookup_join(
            lookup_join(edges, parents, ["high"], ["low"]),
            low_parents,
            ["low"],
            ["high"],
            probe=edges,
        )
        is_parent_edge = col("low") == col("parent")
        edges = _checkpoint_edges(
            joined.select(
                when(is_parent_edge, col("high"))
                .otherwise(col("parent"))
                .alias("doc_id"),
                coalesce("parent_of_low", "low").alias("other_id"),
                (~is_parent_edge | col("parent_of_low").isNotNull()).alias("moved"),
            )
        )
    return edges.select(col("high").alias("doc_id"), col("low").alias("component_id"))


def _checkpoint_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("doc_id", "other_id").alias("high"), least(
        "doc_id", "other_id"
    ).alias("low")
    without_self_loops = edges.where(col("doc_id") != col("other_id"))
    return checkpoint_as_table(
        without_self_loops.groupBy(*endpoints).agg(bool_or("moved").alias("moved"))
    )

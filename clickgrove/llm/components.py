"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from clickgrove.llm.rows import checkpoint_step, checkpoint_as_table


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges ``(a, b)`` to its ``root``, the smallest node in its component.

    Root nodes have no output row. Neighbours are only aggregated or joined, never collected into a list, so there is
    no limit on node degree. A chain of n nodes converges in about log n iterations.
    """
    edges = edges.filter(col("a") != col("b"))
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges = checkpoint_as_table(edges.distinct())
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        nodes = checkpoint_step(
            symmetric_edges.groupBy("node").agg(
                least(F.min("other"), col("node")).alias("lowest"),
                count("*").alias("degree"),
            )
        )
        if not nodes.filter(
            (col("lowest") < col("node")) & (col("degree") > 1)
        ).count():
            break
        reversed_edges = edges.select(
            col("other").alias("node"), col("node").alias("higher")
        ).join(nodes, "node")
        large_star = checkpoint_step(
            reversed_edges.select(
                col("higher").alias("node"), col("lowest").alias("other")
            )
        )
        edges = checkpoint_as_table(_small_star(large_star))
    return edges.withColumnRenamed("other", "root")


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component roots."""
    joined = df.join(roots, col(column) == col("node"), "left")
    return joined.withColumn(column, coalesce("root", column)).drop("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them. Edges must point from larger to smaller."""
    min_neighbours = checkpoint_step(
        edges.groupBy("node").agg(F.min("other").alias("lowest"))
    )
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return (
        edges.join(min_neighbours, "node")
        .select(source.alias("node"), col("lowest").alias("other"))
        .distinct()
    )

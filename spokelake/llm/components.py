"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from spokelake.llm.tables import lookup
from spokelake.sources.scratch import Scratch


def find_connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node reachable from it.

    ``input_edges`` has the integer columns ``one`` and ``other``. In each iteration, a node's
    smallest neighbour becomes its parent. The edge to the parent is redirected to the grandparent,
    and every other edge is redirected to the parents of its endpoints. Path lengths halve and the
    edge count never grows. High-degree nodes are only ever aggregated or joined, so their edges
    are not collected into a single task.
    """
    high = greatest("one", "other").alias("high")
    low = least("one", "other").alias("low")
    edges = input_edges.filter(col("one") != col("other")).select(high, low)
    while True:
        parents = lookup(
            edges.groupBy("high").agg(F.min("low").alias("parent")), scratch
        )
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "above_low"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        updated_edges = joined.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("one"),
            coalesce("above_low", "low").alias("other"),
            (~is_parent_edge | col("above_low").isNotNull()).alias("moved"),
        )
        edges, metrics = scratch.save_measured(
            updated_edges.filter(col("one") != col("other")).select(high, low, "moved"),
            moves=count_if("moved"),
        )
        if not metrics["moves"]:
            return parents.toDF("node", "component")

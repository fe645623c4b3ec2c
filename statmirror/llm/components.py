"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.operators.skew import Lookup, join_lookup
from statmirror.scratch import materialize_measured


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node of ``edge_list`` (two id columns) with the minimum id in its component.

    Returns ``node`` and ``component_id`` for every node except each component's minimum.

    Edges point from the larger id to the smaller. Each iteration links a node's other parents to
    its minimum parent and links the node to that parent's parent, like the small-star and
    large-star steps of Kiveris et al. (2014). Depth halves each time, so even a chain converges to
    a star in a few iterations. An iteration is a partial aggregation and two skew-resistant joins,
    so no task has to hold an entire neighbourhood or component.
    """
    pairs = edge_list.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges, n_changed = materialize_measured(edges, "links", F.count("*"))
    while n_changed:
        edges, n_changed = materialize_measured(
            _propagate_min_labels(edges), "links", F.count_if("moved")
        )
    return edges.select("node", F.col("parent").alias("component_id"))


def with_components(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag marking rows whose id equals their component id."""
    labels = components.withColumnRenamed("node", id_column)
    return (
        join_lookup(df, labels, [id_column], "left")
        .withColumn("component_id", F.coalesce("component_id", id_column))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_column)))
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    min_parents = Lookup.measure(
        edges.groupBy("node").agg(F.min("parent").alias("least"))
    )
    grandparents = Lookup(
        min_parents.rows.toDF("parent", "grandparent"), min_parents.size_bytes
    )
    is_non_min = F.col("parent") != F.col("least")
    return (
        join_lookup(
            join_lookup(edges, min_parents, ["node"]), grandparents, ["parent"], "left"
        )
        .groupBy(
            F.when(is_non_min, F.col("parent")).otherwise(F.col("node")).alias("node"),
            F.coalesce(
                F.when(is_non_min, F.col("least")), "grandparent", "parent"
            ).alias("parent"),
        )
        .agg(F.max(is_non_min | F.isnotnull("grandparent")).alias("moved"))
    )

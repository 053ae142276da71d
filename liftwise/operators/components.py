"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.session import ensure_checkpoint_dir


def _point_to_roots(parents: DataFrame) -> DataFrame:
    """Let every node of a forest (`node`, `parent`) point to its root, by taking the parent's
    parent until nothing changes: the logarithm of the tree's depth in steps."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_up"))
        parents = (
            parents.join(up, "parent", "left")
            .select("node", F.coalesce("_up", "parent").alias("parent"), F.col("_up").isNotNull().alias("_moved"))
            .checkpoint()
        )
        moved = parents.where("_moved").limit(1).count()
        parents = parents.drop("_moved")
        if not moved:
            return parents


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component: (`node`, `label`) from `node` and (`src`, `dst`).

    Each round joins every node to its smallest neighbour, if that is smaller, contracts the trees
    that arise, and goes on with the edges left between them. Long chains contract in one round.
    Checkpoints cut the lineage.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    ordered = lambda e: e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src != dst").distinct().checkpoint()
    edges, labels = ordered(edges), None
    while edges.limit(1).count():
        roots = _point_to_roots(edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("parent")))
        for end in ("src", "dst"):
            moved = roots.select(F.col("node").alias(end), "parent")
            edges = edges.join(moved, end, "left").withColumn(end, F.coalesce("parent", end)).drop("parent")
        edges = ordered(edges)
        if labels is not None:
            moved = roots.select(F.col("node").alias("label"), "parent")
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("parent", "label").alias("label"))
            labels = labels.unionByName(roots.withColumnRenamed("parent", "label"))
        else:
            labels = roots.withColumnRenamed("parent", "label")
    if labels is None:
        return nodes.select("node", F.col("node").alias("label"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))

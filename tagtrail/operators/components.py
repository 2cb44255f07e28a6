"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.session import shared_dir


def _roots(pointers: DataFrame) -> DataFrame:
    """Follow pointers (node, to) to their ends, doubling the distance each time."""
    while True:
        ahead = pointers.select(F.col("node").alias("to"), F.col("to").alias("end"))
        moved = pointers.join(ahead, "to", "left").select(
            "node", F.coalesce("end", "to").alias("to"), F.col("end").isNotNull().alias("moved")
        )
        moved = moved.checkpoint()
        if moved.where("moved").isEmpty():
            return moved.select("node", "to")
        pointers = moved.select("node", "to")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node with an edge to another; the label is the component's smallest node.

    ``edges`` has the columns ``src`` and ``dst``. In every round each node
    that has a smaller neighbour is merged into the smallest one, and only the
    edges between what is left go on, so the graph shrinks until no edge
    remains. A node with very many edges is only ever the key of a plain join
    against a table with unique keys, which adaptive execution can split.
    Every round's tables are checkpointed to the shared folder.
    """
    shared_dir(edges.sparkSession)
    ordered = [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")]
    edges = edges.where(F.col("src") != F.col("dst")).select(*ordered).distinct().checkpoint()
    labels = None
    while True:
        # The smaller end of an edge never points along it.
        pointers = edges.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("to"))
        roots = _roots(pointers.checkpoint())
        if labels is None:
            nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
            labels = nodes.withColumn("label", F.col("node"))
        by_label = roots.select(F.col("node").alias("label"), F.col("to").alias("root"))
        labels = labels.join(by_label, "label", "left").select("node", F.coalesce("root", "label").alias("label")).checkpoint()
        for end in ("src", "dst"):
            to = roots.select(F.col("node").alias(end), F.col("to").alias("root"))
            edges = edges.join(to, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        edges = edges.where(F.col("src") != F.col("dst")).select(*ordered).distinct().checkpoint()
        if edges.isEmpty():
            return labels

"""Connected components of an undirected graph given as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, class_id`` for every node of ``links`` (``a, b``): the smallest node it reaches.

    Each round takes the smallest label among a node's neighbours and then the label of that
    label, so labels travel twice as far every round. Rounds are checkpointed to the session's
    shared checkpoint folder.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("class_id"))
    labels = labels.checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("class_id").alias("near"))
        )
        met = labels.join(near, "node").select(
            "node", F.col("class_id").alias("old"), F.least("class_id", "near").alias("label")
        )
        ahead = labels.select(F.col("node").alias("label"), F.col("class_id").alias("next"))
        moved = (
            met.join(ahead, "label", "left")
            .select("node", "old", F.least("label", F.coalesce("next", "label")).alias("class_id"))
            .checkpoint()
        )
        labels = moved.select("node", "class_id")
        if moved.where("class_id <> old").isEmpty():
            return labels

"""Connected components of a link table, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.text import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for each id in ``links`` (``a``, ``b``).

    Each round takes the smallest label among the neighbours, then the label of
    that label, so long chains shorten by half and stars end after two rounds.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = keep(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        step = (labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        ahead = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        moved = keep(step.join(ahead, "label").select("id", "old", F.least("label", "next").alias("label")), "labels")
        labels = moved.select("id", "label")
        if moved.filter("old != label").isEmpty():
            return labels.withColumnRenamed("label", "component_id")

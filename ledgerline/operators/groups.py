"""Groups of ids that are connected by values they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.session import checkpoint_root


def linked_groups(members: DataFrame, key: str, shared: str) -> DataFrame:
    """``key``, ``group_id`` (the group's smallest key) and ``n_ids`` for every key linked to another one.

    Keys with the same ``shared`` value are linked, and so is whoever they are linked to.
    Each round passes the smallest label on through the shared values, then replaces labels
    by their own label, which shortens long chains.  Labels are combined per value before
    they travel, so a value may have any number of keys and no pairs are formed.
    """
    checkpoint_root(members.sparkSession)
    pairs = members.where(F.col(key).isNotNull() & F.col(shared).isNotNull()).select(
        F.col(key).alias("id"), F.col(shared).alias("value")).distinct()
    linking = pairs.groupBy("value").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    pairs = pairs.join(linking, "value", "left_semi").checkpoint()
    labels = pairs.select("id", F.col("id").alias("label")).distinct()
    while True:
        lowest = pairs.join(labels, "id").groupBy("value").agg(F.min("label").alias("label"))
        near = (pairs.join(lowest, "value").groupBy("id").agg(F.min("label").alias("near"))
                .join(labels, "id").withColumnRenamed("label", "old"))
        ahead = labels.select(F.col("id").alias("near"), "label")
        step = near.join(ahead, "near").select("id", "old", F.least("near", "label").alias("label")).checkpoint()
        labels = step.select("id", "label")
        if step.where("old != label").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("n_ids"))
    return labels.join(sizes, "label").select(F.col("id").alias(key), F.col("label").alias("group_id"), "n_ids")

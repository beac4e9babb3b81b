"""Dense ranking and top-k by rank, without funnelling a table into one task.

* ``top_k_dense`` and ``top_k_dense_per_group`` filter a dense rank to <= k.
  Spark plans the filter as a partial ``WindowGroupLimit`` in every task before
  the shuffle, so only each task's top-k rows (ties included) travel, in one
  pass over the input.
* ``dense_rank_desc`` ranks a whole table with no cut-off.  Distinct values
  are range partitioned and numbered per partition; a table with one row per
  partition turns local numbers into global ranks, so no task sees the whole
  table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.session import checkpoint_root


def top_k_dense(df: DataFrame, value: str, k: int, rank_name: str | None = None) -> DataFrame:
    """Rows whose ``value`` has dense rank <= k in descending order, NULL ranked last.

    Ties can return more than k rows; fewer than k distinct values return
    every row, NULL values included.
    """
    name = rank_name or "_dense_rank"
    ranked = df.withColumn(name, F.dense_rank().over(Window.orderBy(F.col(value).desc_nulls_last())))
    ranked = ranked.where(F.col(name) <= k)
    return ranked if rank_name else ranked.drop(name)


def top_k_dense_per_group(df: DataFrame, groups: Sequence[str], value: str, k: int,
                          rank_name: str = "rank") -> DataFrame:
    """Rows with dense rank <= k of ``value`` (descending, NULL last) within each group."""
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(rank_name, F.dense_rank().over(w)).where(F.col(rank_name) <= k)


def dense_rank_desc(df: DataFrame, value: str, rank_name: str = "rank",
                    partitions: int | None = None) -> DataFrame:
    """Every row with the dense rank of ``value`` in descending order, NULL last.

    The input is read twice (for its distinct values and for the rows), so it
    is first saved to the checkpoint folder; pass an aggregated table, not a
    raw fact.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.checkpoint()
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc_nulls_last()
    distinct = (df.select(value).distinct()
                .repartitionByRange(n, order)
                .withColumn("_part", F.spark_partition_id()))
    # Saved, since range boundaries are sampled: computed twice, the two uses below could differ.
    local = distinct.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order))).checkpoint()
    # One row per range partition: how many distinct values precede it.
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    ranked = (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
              .select(F.col(value).alias("_ranked_value"),
                      (F.col("_local") + F.col("_offset")).cast("int").alias(rank_name)))
    return (df.join(ranked, F.col(value).eqNullSafe(F.col("_ranked_value")), "inner")
            .drop("_ranked_value"))

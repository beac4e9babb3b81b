"""Which delivered sales files were taken back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.pipelines.store import Store

RECALLS = "file_id long, complete boolean"


def recalls_folder(store: Store) -> str:
    """Small table of recalled files: one row when a recall begins, one when it is complete."""
    return store.path("bronze", "recalled_sales_files")


def recalled_files(spark: SparkSession, store: Store) -> DataFrame:
    """``file_id`` and whether its recall is ``complete``, for every recalled file."""
    try:
        notes = spark.read.schema(RECALLS).parquet(recalls_folder(store))
    except AnalysisException:
        notes = spark.createDataFrame([], RECALLS)
    return notes.groupBy("file_id").agg(F.max("complete").alias("complete"))


def note_recalls(store: Store, file_ids: DataFrame, complete: bool) -> None:
    (file_ids.select(F.col("file_id").cast("long"), F.lit(complete).alias("complete"))
     .coalesce(1).write.mode("append").parquet(recalls_folder(store)))


def without_recalled(spark: SparkSession, store: Store, sale_files: DataFrame) -> DataFrame:
    """The files that count.  While a recall is half done, the fact and its watermark don't agree, so that is an error."""
    recalled = recalled_files(spark, store)
    if not recalled.where("not complete").isEmpty():
        raise RuntimeError("a recall of sales files has stopped half way; run recall_files again first")
    return sale_files.join(recalled, "file_id", "left_anti")

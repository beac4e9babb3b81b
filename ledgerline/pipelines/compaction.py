"""Replacing months of the sales fact by a copy in fewer files.

The copy is complete before anything is replaced, and a small table notes whether it is in
place.  Every job that changes the fact first finishes what a stopped one left.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from ledgerline.functions.schemas import PARTITION_COLUMNS, SALE_LINE_COLUMNS
from ledgerline.pipelines.store import SALES_TABLE, Store

ROWS_PER_FILE = 500_000
NOTES = "copy string, complete boolean"


def notes_folder(store: Store) -> str:
    """Small table of compactions: one row when the copy is written, one when it is in place."""
    return store.path("silver", "sales_compactions")


def note(spark: SparkSession, store: Store, copy: str, complete: bool) -> None:
    spark.createDataFrame([(copy, complete)], NOTES).coalesce(1).write.mode("append").parquet(notes_folder(store))


def files_for(rows: Column) -> Column:
    """How many files a partition of so many rows needs at most."""
    return F.floor(rows / F.lit(ROWS_PER_FILE)) + 1


def in_months(months: list[Row]) -> Column:
    """Whether a row belongs to one of the partitions, as literals, so that only these are read."""
    chosen = F.lit(False)
    for month in months:
        own = F.lit(True)
        for column in PARTITION_COLUMNS:
            own = own & F.col(column).eqNullSafe(F.lit(month[column]))
        chosen = chosen | own
    return chosen


def count_files(spark: SparkSession, store: Store) -> DataFrame:
    """Rows and data files of every month of the fact."""
    return (spark.read.schema(SALES_TABLE.schema).parquet(store.path(SALES_TABLE.folder))
            .groupBy(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
            .groupBy(*PARTITION_COLUMNS).agg(F.sum("n").alias("n_rows"), F.count("*").alias("files")))


def put_in_place(spark: SparkSession, store: Store, copy: str) -> None:
    """Replace the months that ``copy`` holds by its rows."""
    rows = spark.read.schema(SALES_TABLE.schema).parquet(copy)
    sizes = rows.groupBy(*PARTITION_COLUMNS).agg(files_for(F.count("*")).alias("files"))
    same = F.lit(True)
    for column in PARTITION_COLUMNS:
        same = same & F.col(f"r.{column}").eqNullSafe(F.col(f"s.{column}"))
    dealt = (rows.alias("r").join(F.broadcast(sizes.alias("s")), same).select("r.*", "files")  # one row per month
             .withColumn("file", F.pmod(F.xxhash64(*SALE_LINE_COLUMNS), F.col("files"))))
    (dealt.repartition(*PARTITION_COLUMNS, "file").drop("files", "file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(store.path(SALES_TABLE.folder)))
    spark.catalog.refreshTable(store.table_name(SALES_TABLE))
    note(spark, store, copy, True)


def finish_compactions(spark: SparkSession, store: Store) -> None:
    """Put the copies of stopped compactions in place; nothing is appended to the fact before."""
    try:
        notes = spark.read.schema(NOTES).parquet(notes_folder(store))
        stopped = notes.groupBy("copy").agg(F.max("complete").alias("done")).where("not done").collect()
    except AnalysisException:
        return
    for row in stopped:
        put_in_place(spark, store, row["copy"])

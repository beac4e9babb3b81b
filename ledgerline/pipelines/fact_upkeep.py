"""Upkeep of the sales fact: lines that came late, and small files.

Both are safe to stop at any point.  A backfill is an append like those of the load, kept
in the silver zone and completed by the next start.  A compaction first writes a whole
copy of the partitions that it is about to replace; the next start puts it in place again
if the replacement didn't finish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.columns import audit_columns, partition_columns
from ledgerline.functions.schemas import PARTITION_COLUMNS, SALE_LINE_COLUMNS
from ledgerline.pipelines.compaction import count_files, files_for, in_months, note, put_in_place
from ledgerline.pipelines.recalls import without_recalled
from ledgerline.pipelines.sales_job import SETTLED, append_gold, finish_appends, settled_folder, silver_folder
from ledgerline.pipelines.store import SALES_TABLE, StageRun, Store
from ledgerline.plans import sales


def missing_lines(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of the delivered ``lines`` that the fact lacks, as often as they are missing.

    A line belongs in the fact as often as it stands in the file that has it most often:
    repeats within a file count, the same line in a re-sent file does not.  Only the months
    of the lines are read from the fact.
    """
    months = lines.select(*(c.alias(n) for n, c in partition_columns(F.col("order_date")).items())).distinct().collect()
    wanted = (lines.groupBy("file_id", *SALE_LINE_COLUMNS).agg(F.count("*").alias("copies"))
              .groupBy(*SALE_LINE_COLUMNS).agg(F.max("copies").alias("copies")))
    there = fact.where(in_months(months)).groupBy(*SALE_LINE_COLUMNS).agg((-F.count("*")).alias("copies"))
    # Grouping takes NULLs as equal, a join would not.
    missing = (wanted.unionByName(there).groupBy(*SALE_LINE_COLUMNS).agg(F.sum("copies").alias("missing"))
               .where("missing > 0"))
    return missing.select(*SALE_LINE_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "missing"))).drop("col")


def add_lines(spark: SparkSession, store: Store, lines: DataFrame, start: dt.datetime) -> None:
    """Write lines to the silver zone as an increment of ``start``, then append it to the fact."""
    rows = lines.withColumns(audit_columns(F.lit(start))).withColumns(partition_columns(F.col("order_date")))
    rows.write.mode("errorifexists").parquet(silver_folder(store, start))
    append_gold(spark, store, start)


def backfill_late_sales(spark: SparkSession, store: Store, sale_files: DataFrame, sale_rows: DataFrame,
                        delivery_contract: DataFrame) -> None:
    """Add the late and undated lines that the watermark held back; a second backfill adds nothing.

    Files that no load has settled yet are left to the next load.
    """
    finish_appends(spark, store)
    settled = spark.read.schema(SETTLED).parquet(settled_folder(store))
    known = without_recalled(spark, store, sale_files).join(settled, "file_id", "left_semi")
    verdicts = sales.file_verdicts(known, *sales.contract_of(delivery_contract))
    with StageRun(spark, store, "sales_backfill", "gold") as run:
        accepted = sales.sales_bronze(sale_rows, verdicts)
        add_lines(spark, store, missing_lines(store.read(spark, SALES_TABLE), accepted), run.start)
        run.message = "Added the late sales lines that the fact lacked."


def compact_fact(spark: SparkSession, store: Store) -> DataFrame:
    """Rewrite the months that get by with fewer files.

    Returns per month its rows and its data files before and after.
    """
    finish_appends(spark, store)
    before = count_files(spark, store).checkpoint()
    with StageRun(spark, store, "sales_compaction", "gold") as run:
        crowded = before.where(F.col("files") > files_for(F.col("n_rows"))).select(*PARTITION_COLUMNS).collect()
        if crowded:
            copy = store.path("silver", "sales_compaction", f"id={run.start.strftime('%Y%m%dT%H%M%S%f')}")
            fact = spark.read.schema(SALES_TABLE.schema).parquet(store.path(SALES_TABLE.folder))
            fact.where(in_months(crowded)).write.mode("errorifexists").parquet(copy)
            note(spark, store, copy, False)
            put_in_place(spark, store, copy)
        run.message = f"Rewrote {len(crowded)} months of the sales fact."
    after = count_files(spark, store).withColumnRenamed("files", "files_after").alias("a")
    same = F.lit(True)
    for column in PARTITION_COLUMNS:
        same = same & F.col(f"a.{column}").eqNullSafe(F.col(f"b.{column}"))
    return before.alias("b").join(after, same).select(
        *(f"b.{c}" for c in PARTITION_COLUMNS), "b.n_rows", F.col("files").alias("files_before"), "files_after")

"""Taking wrongly delivered files back out of the sales fact.

A file leaves more behind than its own lines: it may have moved the watermark, so that
lines of later files counted as late.  So the loads are planned again without the recalled
files, and the months of the fact that come out differently are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from ledgerline.functions.schemas import PARTITION_COLUMNS, SALE_LINE_COLUMNS
from ledgerline.pipelines.compaction import in_months, note, put_in_place
from ledgerline.pipelines.config_job import set_watermark
from ledgerline.pipelines.recalls import note_recalls, recalled_files
from ledgerline.pipelines.sales_job import SETTLED, finish_appends, settled_folder
from ledgerline.pipelines.store import SALES_TABLE, Store, failure_logged, log_frame
from ledgerline.plans import sales

STAGE = "sales_recall"


def differing_months(fact: DataFrame, wanted: DataFrame) -> list[Row]:
    """Months whose lines differ between the two, with the number of lines wanted (``n_rows``).

    A month is compared by its number of lines and two sums of their hashes, so only one row
    per task and month is shuffled.
    """
    sides = (fact.select(*SALE_LINE_COLUMNS, *PARTITION_COLUMNS, F.lit(-1).alias("side"))
             .unionByName(wanted.select(*SALE_LINE_COLUMNS, *PARTITION_COLUMNS, F.lit(1).alias("side"))))
    sums = [F.sum(F.when(F.col("side") > 0, h).otherwise(-h)).alias(f"h{i}")
            for i, h in ((1, sales.line_hash(1)), (2, sales.line_hash(2)))]
    return (sides.groupBy(*PARTITION_COLUMNS)
            .agg(F.sum("side").alias("more"), *sums, F.count_if(F.col("side") > 0).alias("n_rows"))
            .where("more != 0 or h1 != 0 or h2 != 0").select(*PARTITION_COLUMNS, "n_rows").collect())


def empty_month(spark: SparkSession, store: Store, month: Row) -> None:
    """Overwrite one month of the fact with no rows."""
    values = ", ".join(f"{c} = {'NULL' if month[c] is None else month[c]}" for c in PARTITION_COLUMNS)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in SALES_TABLE.schema.fields
                        if f.name not in PARTITION_COLUMNS)
    spark.sql(f"INSERT OVERWRITE {store.qualified(SALES_TABLE)} PARTITION ({values}) SELECT {nothing} WHERE false")


def recall_files(spark: SparkSession, store: Store, recalled: DataFrame, sale_files: DataFrame, sale_rows: DataFrame,
                 delivery_contract: DataFrame, first_watermark: dt.date | None) -> None:
    """Make the fact and the watermark what loads without the ``recalled`` files (``file_id``) would have left.

    ``first_watermark`` is the one that was in force before the very first load.  Later loads
    skip the recalled files; recalling them again changes nothing.  After a stop, the next
    call finishes the recall, whichever files it is given; until then loads refuse to run.
    Lines from a backfill or a repair leave the months that are replaced: run it again afterwards.
    """
    finish_appends(spark, store)
    new = recalled.select("file_id").where("file_id is not null").distinct()
    note_recalls(store, new.join(recalled_files(spark, store), "file_id", "left_anti"), False)
    taken_back = recalled_files(spark, store)
    unfinished = taken_back.where("not complete").select("file_id").checkpoint()
    if unfinished.isEmpty():
        return
    with failure_logged(spark, store, STAGE, "gold") as start:
        settled = spark.read.schema(SETTLED).parquet(settled_folder(store))
        left = sale_files.join(settled, "file_id", "left_semi").join(taken_back, "file_id", "left_anti")
        verdicts = sales.file_verdicts(left, *sales.contract_of(delivery_contract))
        accepted = sales.sales_bronze(sale_rows, verdicts)
        planned = sales.plan_sales_runs(accepted, verdicts, first_watermark)
        runs = spark.createDataFrame(planned.runs.collect(), planned.runs.schema)  # one row per run day
        rows = sales.sales_fact(sales.plan_sales_runs(accepted, verdicts, first_watermark, runs=runs), F.lit(start))

        changed = differing_months(store.read(spark, SALES_TABLE), rows)
        kept = [month for month in changed if month["n_rows"]]
        if kept:
            copy = store.path("silver", "sales_recall", f"id={start.strftime('%Y%m%dT%H%M%S%f')}")
            rows.where(in_months(kept)).write.mode("errorifexists").parquet(copy)
            note(spark, store, copy, False)
            put_in_place(spark, store, copy)
        for month in changed:
            if not month["n_rows"]:
                empty_month(spark, store, month)
        store.register(spark, SALES_TABLE, store.path(SALES_TABLE.folder))
        set_watermark(spark, store, "sales", runs.agg(F.max("watermark_after")).first()[0] or first_watermark)

        names = unfinished.join(sale_files.select("file_id", "file_name"), "file_id", "left")
        message = F.concat(F.lit("Recalled file "), F.col("file_id").cast("string"), F.lit(" from the sales fact."))
        store.append_log(names.select(*log_frame(store, STAGE, "gold", F.lit("success"), start, message, F.col("file_name"))))
        note_recalls(store, unfinished, True)

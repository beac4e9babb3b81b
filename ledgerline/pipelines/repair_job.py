"""Loading the sales of rejected files whose columns can still be told apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators.contract import compare_with_contract, reading_obstacles
from ledgerline.pipelines.fact_upkeep import add_lines, missing_lines
from ledgerline.pipelines.recalls import without_recalled
from ledgerline.pipelines.sales_job import REPAIRS, SETTLED, finish_appends, repairs_folder, settled_folder
from ledgerline.pipelines.store import SALES_TABLE, Store, failure_logged, log_frame
from ledgerline.plans import sales

STAGE = "sales_repair"
OTHER_NAMES = {"cust_id": "customer_id", "qty": "quantity", "unit_price": "price"}  # used by some senders


def repair_rejected_files(spark: SparkSession, store: Store, sale_files: DataFrame, sale_rows: DataFrame,
                          delivery_contract: DataFrame, other_names: dict[str, str] = OTHER_NAMES) -> None:
    """Add the lines of rejected files that can be read after all, whatever their date.

    A second repair adds nothing, and a file sent again doesn't count twice.  The watermark
    stays.  The audit log says for every rejected file that it was repaired, or why not.
    """
    finish_appends(spark, store)
    header, types = sales.contract_of(delivery_contract)
    settled = spark.read.schema(SETTLED).parquet(settled_folder(store))
    known = without_recalled(spark, store, sale_files).join(settled, "file_id", "left_semi")
    rejected = (compare_with_contract(known, header, types).where(~F.col("conforms"))
                .select("file_id", "file_name", F.array_join(
                    reading_obstacles(F.col("header"), F.col("types"), header, types, other_names), ", ").alias("obstacles")))
    with failure_logged(spark, store, STAGE, "gold") as start:
        lines = sale_rows.join(rejected.where("obstacles = ''"), "file_id", "left_semi")
        spark.createDataFrame([(start,)], REPAIRS).coalesce(1).write.mode("append").parquet(repairs_folder(store))
        add_lines(spark, store, missing_lines(store.read(spark, SALES_TABLE), lines), start)
        repaired = F.col("obstacles") == ""
        message = F.when(repaired, "Repaired the file.").otherwise(F.concat(F.lit("Not repaired: "), "obstacles"))
        store.append_log(rejected.select(*log_frame(
            store, STAGE, "gold", F.when(repaired, "success").otherwise("fail"), start, message, F.col("file_name"))))

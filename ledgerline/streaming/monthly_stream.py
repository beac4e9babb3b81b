"""Maintain monthly sales totals continuously as fact rows arrive.

Structured Streaming cannot keep a distinct count in an aggregation, so the
totals are kept with ``foreachBatch``: every micro-batch is aggregated per
month, its (month, order) pairs not seen in earlier batches are counted as new
orders and recorded, and the previous totals are combined with the batch's.
Pairs and totals are written under the stream's and the micro-batch's id and read as of
before the batch, so a replayed batch does not count twice and a stream with a new
checkpoint adds to what earlier ones counted (give it new input only).  The stream follows
the increments that loads append to the fact, as the fact's own files can be rewritten.  The pairs table is a
distributed table joined by a shuffle, so it can grow with the number of
orders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import sales_amount
from ledgerline.functions.schemas import SALES_FACT
from ledgerline.pipelines.store import Store, TableSpec
from ledgerline.session import checkpoint_root
from ledgerline.streaming.dimension_stream import stream_id

MONTH = ["part_year", "part_month"]
MONTHLY = T.StructType([
    T.StructField("part_year", T.IntegerType()), T.StructField("part_month", T.IntegerType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_orders", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("sales_amount", T.DecimalType(28, 6)),
])
MONTHLY_TABLE = TableSpec("monthly_sales", "reports/monthly_sales", MONTHLY, versioned=True)
PAIRS = T.StructType([T.StructField("part_year", T.IntegerType()), T.StructField("part_month", T.IntegerType()),
                      T.StructField("order_id", T.LongType()), T.StructField("stream", T.StringType()),
                      T.StructField("load_batch", T.LongType())])


def _add(a: Column, b: Column) -> Column:
    """Sum that skips NULLs and stays NULL only when both sides are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def _same_month(left: str, right: str) -> Column:
    return (F.col(f"{left}.part_year").eqNullSafe(F.col(f"{right}.part_year"))
            & F.col(f"{left}.part_month").eqNullSafe(F.col(f"{right}.part_month")))


class MonthlyTotalsLoader:
    def __init__(self, store: Store):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = stream_id(spark)
        tag = f"stream-{stream}-{batch_id}"
        rows = batch.withColumn("sales_amount", sales_amount(F.col("price"), F.col("quantity")))
        per_month = rows.groupBy(*MONTH).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("sales_amount").cast("decimal(28,6)").alias("sales_amount"))
        pairs = rows.where(F.col("order_id").isNotNull()).select(*MONTH, "order_id").distinct()
        pairs_path = self.store.path("state", "monthly_sales_orders")
        try:
            seen = spark.read.schema(PAIRS).parquet(pairs_path).where(
                (F.col("stream") != stream) | (F.col("load_batch") < batch_id))
            fresh = pairs.alias("p").join(
                seen.alias("s"), _same_month("p", "s") & (F.col("p.order_id") == F.col("s.order_id")), "left_anti")
        except AnalysisException:
            fresh = pairs
        own_path = f"{pairs_path}/stream={stream}/load_batch={batch_id}"
        fresh.select(*MONTH, "order_id").write.mode("overwrite").parquet(own_path)
        fresh = spark.read.schema(T.StructType(PAIRS.fields[:3])).parquet(own_path)
        new_orders = fresh.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("n_new"))
        delta = per_month.alias("m").join(new_orders.alias("o"), _same_month("m", "o"), "full_outer").select(
            F.coalesce(F.col("m.part_year"), F.col("o.part_year")).alias("part_year"),
            F.coalesce(F.col("m.part_month"), F.col("o.part_month")).alias("part_month"),
            F.coalesce(F.col("m.n_rows"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.col("o.n_new"), F.lit(0)).alias("n_orders"),
            F.col("m.quantity").alias("quantity"), F.col("m.sales_amount").alias("sales_amount"))
        previous = self.store.read_version(spark, MONTHLY_TABLE, skip_tag=tag)
        if previous is None:
            totals = delta
        else:
            totals = previous.alias("t").join(delta.alias("d"), _same_month("t", "d"), "full_outer").select(
                F.coalesce(F.col("t.part_year"), F.col("d.part_year")).alias("part_year"),
                F.coalesce(F.col("t.part_month"), F.col("d.part_month")).alias("part_month"),
                (F.coalesce(F.col("t.n_rows"), F.lit(0)) + F.coalesce(F.col("d.n_rows"), F.lit(0))).alias("n_rows"),
                (F.coalesce(F.col("t.n_orders"), F.lit(0)) + F.coalesce(F.col("d.n_orders"), F.lit(0)))
                .alias("n_orders"),
                _add(F.col("t.quantity"), F.col("d.quantity")).alias("quantity"),
                _add(F.col("t.sales_amount"), F.col("d.sales_amount")).alias("sales_amount"))
        out = totals.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MONTHLY.fields])
        self.store.write_version(spark, MONTHLY_TABLE, out, tag=tag)


def start_monthly_sales_stream(spark: SparkSession, store: Store, increments: str, checkpoint: str, available_now: bool = True,
                               files_per_trigger: int = 4) -> StreamingQuery:
    """Stream appended fact rows (files below ``increments``, a path or glob) into the monthly totals table."""
    checkpoint_root(spark)
    stream = (spark.readStream.schema(SALES_FACT).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(increments))
    writer = stream.writeStream.foreachBatch(MonthlyTotalsLoader(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def monthly_totals(spark: SparkSession, store: Store) -> DataFrame:
    """The current monthly totals."""
    return store.read(spark, MONTHLY_TABLE)

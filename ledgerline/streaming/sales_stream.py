"""Load sales lines as a stream of arriving delivery files.

Lines arrive file by file (a file source with one file per trigger keeps
arrival order).  Each micro-batch is handled by ``foreachBatch`` with the same
rules as the batch load: lines of non-conforming files go to quarantine;
accepted lines belong to the run of their file's UTC delivery day and load
when dated strictly after the watermark in force for that run; the watermark
then advances in the config table.

A delivery day can span several micro-batches, so the job keeps a small
state table: per micro-batch, the latest accepted order date of each run day
it saw, plus the starting watermark.  The watermark of a run is the running
maximum over earlier days, exactly as in the batch load.

State, quarantine and increment are written under the stream's and the micro-batch's id
and replace only that batch's folders; the state is read "as of before this batch".
The increment is then appended to the same fact as that of the batch load, by the same
notes: an append that stopped half way is completed, a finished one is not repeated.
Together with the checkpoint, input is neither lost nor repeated across stops and restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import audit_columns, partition_columns
from ledgerline.functions.schemas import SALE_LINE_COLUMNS, SALES_FACT
from ledgerline.operators.watermark import newer_than, run_watermarks
from ledgerline.pipelines.config_job import set_watermark
from ledgerline.pipelines.sales_job import append_increment, finish_appends, is_appended
from ledgerline.pipelines.store import FEED_CONFIG_TABLE, Store, log_frame, one_row
from ledgerline.plans import sales
from ledgerline.plans.config import sales_start_watermark
from ledgerline.session import checkpoint_root
from ledgerline.streaming.dimension_stream import stream_id

SALE_ROW = T.StructType([T.StructField("file_id", T.LongType())] + [
    f for f in SALES_FACT.fields if f.name in SALE_LINE_COLUMNS])

STATE = T.StructType([T.StructField("run_day", T.DateType()), T.StructField("latest_order_date", T.DateType()),
                      T.StructField("batch", T.LongType())])
INCREMENTS = "silver", "sales_stream"
START_BATCH = -1  # state rows of this batch id hold the starting watermark


class SalesStreamLoader:
    """The per-micro-batch logic of the streaming sales load."""

    def __init__(self, store: Store, read_files: Callable[[], DataFrame], header: list[str], types: list[str]):
        self.store, self.read_files, self.contract = store, read_files, (header, types)

    def _folder(self, spark: SparkSession, *parts: str) -> str:
        return self.store.path(*parts, f"stream={stream_id(spark)}")

    def _state_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        try:
            state = spark.read.schema(STATE).parquet(self._folder(spark, "state", "sales_stream"))
        except AnalysisException:
            return None
        return state.where(F.col("batch") < batch_id)

    def _write_state(self, rows: DataFrame) -> None:
        (rows.select(*STATE.fieldNames()).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(self._folder(rows.sparkSession, "state", "sales_stream")))

    def _start_mark(self, spark: SparkSession, state: DataFrame | None) -> dt.date | None:
        if state is not None:
            start = state.where(F.col("batch") == START_BATCH).collect()
            if start:
                return start[0]["latest_order_date"]
        config = self.store.read(spark, FEED_CONFIG_TABLE)
        mark = sales_start_watermark(config) if config is not None else None
        self._write_state(one_row(spark, STATE, None, mark, START_BATCH))
        return mark

    def _arrived_files(self, batch: DataFrame) -> DataFrame:
        """The files that a micro-batch has lines of, with their verdict by the list of deliveries as it is now."""
        verdicts = sales.file_verdicts(self.read_files(), *self.contract)
        latest = batch.groupBy("file_id").agg(F.max("order_date").alias("latest_order_date"))
        listed = verdicts.select("file_id", "file_name", F.col("delivered_day").alias("run_day"), "conforms",
                                 F.lit(True).alias("listed"))
        return latest.join(listed, "file_id", "left").withColumns(
            {c: F.coalesce(F.col(c), F.lit(False)) for c in ("conforms", "listed")})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        instant = dt.datetime.now(dt.timezone.utc)
        state = self._state_before(spark, batch_id)
        start = self._start_mark(spark, state)
        files = self._arrived_files(batch).checkpoint()  # one row per file, from which all but the lines follows
        lines = batch.select("file_id", *SALE_LINE_COLUMNS)

        # Quarantine lines of files that do not conform (and of unknown files).
        rejected = files.where(~F.col("conforms"))
        if not rejected.isEmpty():
            same_file = F.col("l.file_id").eqNullSafe(F.col("r.file_id"))
            (lines.alias("l").join(F.broadcast(rejected.select("file_id").alias("r")), same_file).select("l.*")
             .withColumn("load_batch", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_batch")
             .option("header", "true").csv(self._folder(spark, "quarantine", "sales")))

        accepted = files.where(F.col("conforms"))
        seen = accepted.groupBy("run_day").agg(F.max("latest_order_date").alias("latest_order_date")) \
            .withColumn("batch", F.lit(batch_id).cast("long"))
        self._write_state(seen)
        days = seen if state is None else state.where(F.col("batch") != START_BATCH).unionByName(seen)
        per_day = days.groupBy("run_day").agg(F.max("latest_order_date").alias("latest_order_date"))
        runs = run_watermarks(per_day, start).checkpoint()

        marks = accepted.select("file_id", "run_day").join(F.broadcast(runs), "run_day").select("file_id", "watermark")
        loaded = lines.join(F.broadcast(marks), "file_id").where(newer_than(F.col("order_date"), F.col("watermark")))
        increment = f"{self._folder(spark, *INCREMENTS)}/batch={batch_id}"
        finish_appends(spark, self.store)
        if not is_appended(spark, self.store, increment):
            (loaded.select(*SALE_LINE_COLUMNS).withColumns(audit_columns(F.lit(instant)))
             .withColumns(partition_columns(F.col("order_date"))).write.mode("overwrite").parquet(increment))
            append_increment(spark, self.store, increment)

        after = runs.agg(F.max("watermark_after")).first()[0]
        if after is not None and after != start:
            set_watermark(spark, self.store, "sales", after)

        status = F.when(F.col("conforms"), F.lit("success")).otherwise(F.lit("fail"))
        message = F.when(F.col("conforms"), F.concat(F.lit("Streamed "), F.col("file_name"), F.lit(" into the fact.")))\
            .otherwise(F.concat(F.lit("Quarantined "), F.col("file_name"), F.lit(": schema does not match.")))
        stage = F.when(F.col("conforms"), F.lit("sales_gold")).otherwise(F.lit("sales_bronze"))
        zone = F.when(F.col("conforms"), F.lit("gold")).otherwise(F.lit("bronze"))
        self.store.append_log(files.where("listed").select(
            *log_frame(self.store, stage, zone, status, instant, message, F.col("file_name"))))


def start_sales_stream(spark: SparkSession, store: Store, landing: str, checkpoint: str,
                       read_files: Callable[[], DataFrame], delivery_contract: DataFrame, available_now: bool = True,
                       files_per_trigger: int = 1) -> StreamingQuery:
    """Start the streaming sales load over delivery files landing under ``landing`` (a path or glob).

    ``read_files`` gives the list of delivered files; every micro-batch calls it, so files
    that are delivered while the stream runs are known.
    """
    checkpoint_root(spark)
    loader = SalesStreamLoader(store, read_files, *sales.contract_of(delivery_contract))
    stream = (spark.readStream.schema(SALE_ROW).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    writer = stream.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_increments(store: Store) -> str:
    """Where the streams leave what they appended, as a glob for streams that follow them."""
    return store.path(*INCREMENTS, "*", "*", "*.parquet")

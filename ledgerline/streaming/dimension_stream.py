"""Keep the customer and customer weather dimensions current from streams of API responses.

Responses arrive in fetch order (a file source, one landing file per
trigger).  Each micro-batch is parsed and checked exactly like the batch
loads, its records land in silver (and rejected customers in quarantine)
under a folder of that batch, and the batch's latest record per key is merged
into the dimension as a new version tagged with the stream's and the batch's id.  A replayed
batch merges into the version that preceded its first attempt and rewrites
its own folders, so replays neither lose nor repeat records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.schemas import CUSTOMER_COLUMNS, WEATHER_COLUMNS
from ledgerline.operators.merge import assert_unique_keys, upsert
from ledgerline.session import checkpoint_root
from ledgerline.pipelines.store import CUSTOMERS_TABLE, WEATHER_TABLE, Store, TableSpec
from ledgerline.plans import customers, weather

RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def stream_id(spark: SparkSession) -> str:
    """The id of the stream that runs this micro-batch.

    Its checkpoint keeps it over restarts.  A stream with a new checkpoint has a
    new one, so its batches, counted from 0 again, are no replays of older ones.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    writer = (df.withColumns({"stream": F.lit(stream_id(df.sparkSession)), "load_batch": F.lit(batch_id).cast("long")})
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("stream", "load_batch"))
    writer.parquet(path)


def _merge(spark: SparkSession, store: Store, spec: TableSpec, source: DataFrame, key: str, columns: list[str],
           instant: dt.datetime, batch_id: int) -> None:
    tag = f"stream-{stream_id(spark)}-{batch_id}"
    current = store.read_version(spark, spec, skip_tag=tag)
    rows = source if current is None else upsert(current, source, key, columns, F.lit(instant))
    store.write_version(spark, spec, rows, tag=tag)


class CustomerStreamLoader:
    def __init__(self, store: Store):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        instant = dt.datetime.now(dt.timezone.utc)
        checked = customers.checked_customers(batch, F.lit(instant)).checkpoint()
        _write_batch(customers.customer_silver(checked), self.store.path("silver", "customers_stream"), batch_id)
        rejected = customers.customer_quarantine(checked)
        if not rejected.isEmpty():
            _write_batch(rejected, self.store.path("quarantine", "customers_stream"), batch_id)
        source = customers.customer_dimension(checked, F.lit(instant))
        _merge(spark, self.store, CUSTOMERS_TABLE, source, "id", CUSTOMER_COLUMNS, instant, batch_id)


class WeatherStreamLoader:
    def __init__(self, store: Store):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        instant = dt.datetime.now(dt.timezone.utc)
        conditions = weather.weather_conditions(batch, F.lit(instant)).checkpoint()
        _write_batch(weather.weather_silver(conditions), self.store.path("silver", "weather_stream"), batch_id)
        source = weather.weather_dimension(conditions, F.lit(instant))
        assert_unique_keys(source, "customer_id")
        _merge(spark, self.store, WEATHER_TABLE, source, "customer_id", WEATHER_COLUMNS, instant, batch_id)


def _start(spark: SparkSession, loader, landing: str, checkpoint: str, schema: T.StructType,
           available_now: bool, files_per_trigger: int) -> StreamingQuery:
    checkpoint_root(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    writer = stream.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def start_customer_stream(spark: SparkSession, store: Store, landing: str, checkpoint: str,
                          available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Stream customer API responses landing under ``landing`` into the customer dimension."""
    schema = T.StructType([f for f in RESPONSE.fields if f.name != "customer_id"])
    return _start(spark, CustomerStreamLoader(store), landing, checkpoint, schema, available_now, files_per_trigger)


def start_weather_stream(spark: SparkSession, store: Store, landing: str, checkpoint: str,
                         available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Stream weather responses landing under ``landing`` into the customer weather dimension."""
    schema = T.StructType([f for f in RESPONSE.fields if f.name != "request_url"])
    return _start(spark, WeatherStreamLoader(store), landing, checkpoint, schema, available_now, files_per_trigger)

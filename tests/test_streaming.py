"""The streaming loads equal the batch loads, across stops and restarts."""

import glob
import json
import os
import uuid
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from ledgerline import queries as q
from ledgerline.pipelines.config_job import load_feed_config
from ledgerline.pipelines.fact_upkeep import compact_fact
from ledgerline.pipelines.store import CUSTOMERS_TABLE, RUN_LOG_TABLE, SALES_TABLE, Store
from ledgerline.sources.tables import Inputs
from ledgerline.streaming.dimension_stream import start_customer_stream
from ledgerline.streaming.monthly_stream import monthly_totals, start_monthly_sales_stream
from ledgerline.streaming.sales_stream import SalesStreamLoader, start_sales_stream, streamed_increments
from tests.builders import CONTRACT_HEADER, CONTRACT_TYPES, RESPONSES, SALE_FILES, SALE_ROWS, customer, d, ts
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def same_rows(a, b, drop=("lh_created_date", "lh_updated_date")):
    cols = [c for c in b.columns if c not in drop]
    return a.select(cols).exceptAll(b.select(cols)).count() == 0 and \
        b.select(cols).exceptAll(a.select(cols)).count() == 0


def land(df, path):
    df.coalesce(1).write.mode("errorifexists").parquet(path)


def test_sales_stream_with_restart_equals_batch_load(spark, tmp_path, folder):
    src = Inputs(spark, folder)
    store = Store(str(tmp_path / "store"), database=f"stream_{uuid.uuid4().hex[:8]}")
    load_feed_config(spark, store, src.feed_config)
    order = [r[0] for r in src.sale_files.orderBy("delivered_at", "file_id").select("file_id").collect()]
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    half, known = len(order) // 2, []  # files that the list of deliveries has by now
    listed = lambda: src.sale_files.where(F.col("file_id").isin(known))
    for part in (order[:half], order[half:]):
        known += part
        for file_id in part:
            land(src.sale_rows.where(F.col("file_id") == file_id), f"{landing}/{order.index(file_id):04d}")
        start_sales_stream(spark, store, f"{landing}/*/*.parquet", checkpoint, listed,
                           src.delivery_contract).awaitTermination()
    compact_fact(spark, store)
    for name in ("old", "new"):  # each checkpoint has half of the batches
        increments = [f for i, f in enumerate(sorted(glob.glob(streamed_increments(store)))) if i % 2 == (name == "new")]
        for i, file in enumerate(increments):
            land(spark.read.parquet(file), f"{tmp_path}/{name}/{i}")
        start_monthly_sales_stream(spark, store, f"{tmp_path}/{name}/*/*.parquet",
                                   str(tmp_path / f"{name}_checkpoint")).awaitTermination()
    assert same_rows(store.read(spark, SALES_TABLE), q.sales_fact(spark, folder))
    assert same_rows(monthly_totals(spark, store), q.monthly_sales(spark, folder))


def test_a_micro_batch_keeps_notes_of_its_files_only(spark, tmp_path, folder):
    files = [(1, "good.csv", ts(2024, 1, 1), CONTRACT_HEADER, CONTRACT_TYPES),
             (2, "short.csv", ts(2024, 1, 1), CONTRACT_HEADER[:3], CONTRACT_TYPES[:3])]
    lines = [(file_id, n, 1, 1, 1, 1.0, d("2024-01-01")) for file_id in (1, 2, 3, None) for n in range(50)]  # made up
    store = Store(str(tmp_path / "store"), database=f"notes_{uuid.uuid4().hex[:8]}")
    first_load = Inputs(spark, folder).feed_config.withColumn("last_load_date", F.lit(None).cast("string"))
    load_feed_config(spark, store, first_load)
    loader = SalesStreamLoader(store, lambda: spark.createDataFrame(files, SALE_FILES), CONTRACT_HEADER, CONTRACT_TYPES)
    kept, checkpoint = [], DataFrame.checkpoint

    def counted(frame, *args):
        kept.append(checkpoint(frame, *args))
        return kept[-1]

    with mock.patch.object(DataFrame, "checkpoint", counted):
        loader(spark.createDataFrame(lines, SALE_ROWS), 0)
    assert max(frame.count() for frame in kept) <= 4
    assert sorted(r.order_id for r in store.read(spark, SALES_TABLE).collect()) == list(range(50))
    quarantine = spark.read.option("header", "true").csv(store.path("quarantine", "sales"))
    assert {(r.file_id, r["count"]) for r in quarantine.groupBy("file_id").count().collect()} == {
        ("2", 50), ("3", 50), (None, 50)}
    log = store.read(spark, RUN_LOG_TABLE).where("file_name IS NOT NULL").collect()
    assert sorted((r.file_name, r.notebook_status) for r in log) == [("good.csv", "success"), ("short.csv", "fail")]


def test_customer_stream_equals_batch_dimension(spark, tmp_path, folder):
    src = Inputs(spark, folder)
    store = Store(str(tmp_path / "store"), database=f"cstream_{uuid.uuid4().hex[:8]}")
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    days = sorted(r[0] for r in src.customer_responses.select(F.to_date("fetched_at").alias("d")).distinct().collect())
    for i, day in enumerate(days):
        land(src.customer_responses.where(F.to_date("fetched_at") == day), f"{landing}/{i:04d}")
        start_customer_stream(spark, store, f"{landing}/*/*.parquet", checkpoint).awaitTermination()
    assert same_rows(store.read(spark, CUSTOMERS_TABLE), q.customer_dimension(spark, folder))


def test_a_new_checkpoint_keeps_what_the_last_stream_merged(spark, tmp_path):
    store = Store(str(tmp_path / "store"), database=f"cstream_{uuid.uuid4().hex[:8]}")
    for cid in (1, 2):  # made-up customers, each in a stream of its own
        page = json.dumps([customer(cid, "a@x.test")])
        land(spark.createDataFrame([(cid, "u", ts(2024, 1, cid), 200, page)], RESPONSES), f"{tmp_path}/landing{cid}/0")
        start_customer_stream(spark, store, f"{tmp_path}/landing{cid}/*/*.parquet",
                              f"{tmp_path}/checkpoint{cid}").awaitTermination()
    assert sorted(r.id for r in store.read(spark, CUSTOMERS_TABLE).collect()) == [1, 2]
    silver = spark.read.parquet(store.path("silver", "customers_stream"))
    assert sorted(r.id for r in silver.collect()) == [1, 2]

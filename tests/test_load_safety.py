"""Loads that stop half way, reuse file names or are switched off lose and repeat nothing."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from ledgerline import queries as q
from ledgerline.operators.merge import upsert
from ledgerline.pipelines import sales_job
from ledgerline.pipelines.config_job import load_feed_config
from ledgerline.pipelines.sales_job import load_sales
from ledgerline.pipelines.store import CUSTOMERS_TABLE, SALES_TABLE, Store
from ledgerline.plans.sales import FACT_COLUMNS
from ledgerline.sources.tables import Inputs
from tests.test_pipelines import folder, new_store, same_rows

__all__ = ["folder"]


def test_half_finished_append_is_completed(spark, tmp_path, folder):
    src = Inputs(spark, folder)
    store = new_store(tmp_path, "half")
    load_feed_config(spark, store, src.feed_config)
    append = sales_job.append_rows

    def half(spark, store, rows):
        append(spark, store, rows.where("order_id % 2 = 0"))
        raise RuntimeError("stopped")

    with mock.patch.object(sales_job, "append_rows", half), pytest.raises(RuntimeError, match="stopped"):
        load_sales(spark, store, src.sale_files, src.sale_rows, src.delivery_contract)
    load_sales(spark, store, src.sale_files, src.sale_rows, src.delivery_contract)
    assert same_rows(store.read(spark, SALES_TABLE).select(*FACT_COLUMNS), q.sales_fact(spark, folder))


def test_reused_file_names_load(spark, tmp_path, folder):
    src = Inputs(spark, folder)
    store = new_store(tmp_path, "names")
    load_feed_config(spark, store, src.feed_config)
    files = src.sale_files.withColumn("file_name", F.lit("sales.csv"))
    days = len(load_sales(spark, store, files.where("delivered_at < '2023-01-01'"), src.sale_rows, src.delivery_contract).run_days)
    later = load_sales(spark, store, files, src.sale_rows, src.delivery_contract).run_days
    assert days and later and str(later[0]) >= "2023-01-01"
    assert same_rows(store.read(spark, SALES_TABLE).select(*FACT_COLUMNS), q.sales_fact(spark, folder))


def test_inactive_feed_is_skipped(spark, tmp_path, folder):
    src = Inputs(spark, folder)
    store = new_store(tmp_path, "inactive")
    load_feed_config(spark, store, src.feed_config.withColumn("is_active", F.lit("false")))
    assert load_sales(spark, store, src.sale_files, src.sale_rows, src.delivery_contract).run_days == []
    assert store.read(spark, SALES_TABLE) is None


def test_table_rewrite_after_a_stopped_one(spark, tmp_path):
    store: Store = new_store(tmp_path, "rewrite")
    rows = spark.createDataFrame([], CUSTOMERS_TABLE.schema)
    with mock.patch.object(type(store), "exists", side_effect=RuntimeError("stopped")), pytest.raises(RuntimeError):
        store.write_version(spark, CUSTOMERS_TABLE, rows)
    with mock.patch.object(type(spark), "createDataFrame", side_effect=RuntimeError("stopped")), pytest.raises(RuntimeError):
        store.write_version(spark, CUSTOMERS_TABLE, rows)
    assert store.write_version(spark, CUSTOMERS_TABLE, rows)


def test_null_keys_pass_through_a_merge(spark):
    schema = "k int, v string, lh_created_date int, lh_updated_date int"
    old = spark.createDataFrame([(1, "a", 1, 1), (None, "b", 1, 1)], schema)
    new = spark.createDataFrame([(1, "c", 2, 2), (None, "d", 2, 2), (3, "e", 2, 2)], schema)
    merged = {tuple(r) for r in upsert(old, new, "k", ["k", "v"], F.lit(9)).collect()}
    assert merged == {(1, "c", 9, 9), (None, "b", 1, 1), (None, "d", 2, 2), (3, "e", 2, 2)}

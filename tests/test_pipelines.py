"""Laws of the stateful loads, on the smallest sample folder."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline import queries as q
from ledgerline.pipelines.config_job import load_feed_config, merge_config
from ledgerline.pipelines.sales_job import load_sales
from ledgerline.pipelines.store import (FEED_CONFIG_TABLE, RUN_LOG_TABLE, SALES_TABLE,
                                        Store)
from ledgerline.plans.config import typed_feed_config
from ledgerline.plans.sales import FACT_COLUMNS
from ledgerline.sources.tables import Inputs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def new_store(tmp_path, name):
    return Store(str(tmp_path / name), database=f"{name}_{uuid.uuid4().hex[:8]}")


def same_rows(a, b, drop=("lh_created_date", "lh_updated_date")):
    cols = [c for c in a.columns if c not in drop]
    return a.select(cols).exceptAll(b.select(cols)).count() == 0 and \
        b.select(cols).exceptAll(a.select(cols)).count() == 0 and a.count() == b.count()


def test_sales_load_in_one_go_equals_day_by_day_and_replays_add_nothing(spark, tmp_path, folder):
    src = Inputs(spark, folder)
    expected = q.sales_fact(spark, folder)
    one_go = new_store(tmp_path, "one_go")
    load_feed_config(spark, one_go, src.feed_config)
    load_sales(spark, one_go, src.sale_files, src.sale_rows, src.delivery_contract)
    assert same_rows(one_go.read(spark, SALES_TABLE).select(*FACT_COLUMNS), expected)

    daily = new_store(tmp_path, "daily")
    load_feed_config(spark, daily, src.feed_config)
    while load_sales(spark, daily, src.sale_files, src.sale_rows, src.delivery_contract, max_runs=1).run_days:
        pass
    assert same_rows(daily.read(spark, SALES_TABLE).select(*FACT_COLUMNS), expected)

    # Running again finds nothing pending; the watermark is the fact's latest date.
    assert load_sales(spark, daily, src.sale_files, src.sale_rows, src.delivery_contract).run_days == []
    latest = expected.agg(F.max("order_date")).first()[0]
    config = daily.read(spark, FEED_CONFIG_TABLE)
    assert config.where("source = 'sales' AND is_active").first().last_load_date == latest
    log = daily.read(spark, RUN_LOG_TABLE)
    assert log.where("notebook_name = 'sales_gold' AND notebook_status = 'success'").count() > 0


def test_reloading_the_config_keeps_the_stored_watermark(spark):
    rows = [(1, "2021-01-01", "true"), (2, "2021-01-01", "true")]
    raw = spark.createDataFrame(rows, "config_key int, last_load_date string, is_active string")
    for c in ["project", "source", "source_type", "source_desc", "source_file_name", "source_format",
              "index_if_excel", "endpoint_if_api", "api_qry_parm", "source_query_if_db", "data_nature",
              "adls_storage_account", "adls_container", "adls_inbound_path", "adls_path", "bronze_nb",
              "silver_nb", "gold_nb", "target_schema", "target_table", "created_date", "updated_date"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    current = typed_feed_config(raw).withColumn(
        "last_load_date", F.when(F.col("config_key") == 1, F.lit("2024-01-01").cast("date"))
        .otherwise(F.col("last_load_date")))
    incoming = typed_feed_config(raw.where("config_key = 1").unionByName(
        raw.where("config_key = 1").withColumn("config_key", F.lit(3))))
    import datetime as dt
    merged = {r.config_key: r for r in merge_config(current, incoming, dt.date(2025, 1, 1)).collect()}
    assert merged[1].last_load_date == dt.date(2024, 1, 1) and merged[1].updated_date == dt.date(2025, 1, 1)
    assert merged[2].last_load_date == dt.date(2021, 1, 1)
    assert merged[3].last_load_date == dt.date(2021, 1, 1) and merged[3].updated_date is None
    reset = {r.config_key: r for r in merge_config(current, incoming, dt.date(2025, 1, 1), True).collect()}
    assert reset[1].last_load_date == dt.date(2021, 1, 1)


def test_silver_day_writes_even_an_empty_increment(spark, tmp_path, folder):
    import datetime as dt

    from ledgerline.pipelines.sales_job import write_silver_day

    src = Inputs(spark, folder)
    store = new_store(tmp_path, "silver_day")
    load_feed_config(spark, store, src.feed_config)
    latest = write_silver_day(spark, store, src.sale_files, src.sale_rows, src.delivery_contract)
    assert same_rows(latest.select(*FACT_COLUMNS), q.sales_silver(spark, folder))
    empty = write_silver_day(spark, store, src.sale_files, src.sale_rows, src.delivery_contract,
                             run_day=dt.date(1999, 1, 1))
    assert empty.count() == 0 and empty.columns[:6] == FACT_COLUMNS[:6]

"""Shapes of the physical plans that matter at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from ledgerline import queries as q
from ledgerline.plans import sales
from tests.builders import SALE_ROWS, d


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_lines(plan: str, table: str) -> list[str]:
    return [block for block in plan.split("\n\n") if f"{table}.parquet" in block and "Scan parquet" in block]


def test_status_filter_reaches_the_scan(spark, small_folder):
    plan = plan_text(q.weather_silver(spark, small_folder))
    scans = scan_lines(plan, "weather_responses")
    assert scans and all("EqualTo(status_code,200)" in s for s in scans)


def test_unused_columns_are_not_read(spark, small_folder):
    plan = plan_text(q.product_totals(spark, small_folder))
    for block in scan_lines(plan, "sale_rows"):
        schema = re.search(r"ReadSchema: (struct<[^\n]*>)", block).group(1)
        assert "customer_id" not in schema and "order_id" not in schema


def test_lines_are_never_shuffled_by_delivery_day(spark, small_folder):
    plan = plan_text(q.sales_fact(spark, small_folder))
    # Only the per-day aggregation (one partial row per task and day) is exchanged by day.
    assert plan.count("hashpartitioning(run_day") <= 1
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["top_customers", "top_products", "top_products_per_month",
                                  "top_customers_per_city"])
def test_top_k_limits_each_task_before_the_shuffle(spark, small_folder, name):
    plan = plan_text(getattr(q, name)(spark, small_folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["consolidated_sales", "customer_sales", "weather_sales", "sales_load_reconciliation",
                                  "customer_dimension", "weather_dimension", "monthly_sales", "unmatched_sales"])
def test_declarative_plans_stay_in_the_jvm(spark, small_folder, name):
    plan = plan_text(getattr(q, name)(spark, small_folder))
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_more_sale_lines_are_grouped_by_more_tasks(spark, monkeypatch):
    # Made-up lines, each twice.
    lines = spark.createDataFrame([(1, n % 2000, 1, 1, 1, 1.5, d("2024-01-01")) for n in range(4000)], SALE_ROWS)
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100)
    found = sales.duplicate_sale_lines(lines)
    assert re.search(r"hashpartitioning\(.*, 41\)", plan_text(found))
    assert found.select(F.spark_partition_id()).distinct().count() > 30
    assert found.count() == 2000 and found.where("copies != 2").isEmpty()

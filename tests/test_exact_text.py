"""Text and times that pass through the customer load unchanged (all values are made up for the tests)."""

import datetime as dt
import json

import pytest

from ledgerline.functions.json_values import parse_json_text
from ledgerline.operators.ranking import dense_rank_desc
from ledgerline.pipelines.customer_job import load_customers
from ledgerline.pipelines.store import CUSTOMERS_TABLE, Store
from ledgerline.plans import customers
from tests.builders import RESPONSES, customer, ts


@pytest.mark.parametrize("body, parses", [
    ('{"a": 1}', True), (' [1, 2]\n', True), ('"text"', True), ("null", True), ("[]", True),
    ("[] trailing", False), ("[1], 2", False), ("[1]]", False), ("{} {}", False), ("1,", False), ("", False),
    ("[1", False), (None, False)])
def test_only_one_whole_json_value_parses(spark, body, parses):
    row = spark.createDataFrame([(body,)], "body string").select(parse_json_text("body").isNotNull().alias("ok")).first()
    assert row.ok is parses


def test_quarantine_keeps_text_and_the_latest_microsecond_wins(spark, tmp_path):
    odd = customer(2, "", name=' two\r\nlines, "quoted" \\ ')
    old, new = customer(1, "a@x.test", name="old"), customer(1, "a@x.test", name="new")
    at = ts(2024, 1, 1, 5)
    responses = spark.createDataFrame(
        [(1, "u", at + dt.timedelta(microseconds=7), 200, json.dumps([new, odd])),
         (2, "u", at + dt.timedelta(microseconds=3), 200, json.dumps([old]))], RESPONSES)
    store = Store(str(tmp_path / "lake"), database="exact_text")
    load_customers(spark, store, responses)
    assert [r.name for r in store.read(spark, CUSTOMERS_TABLE).collect()] == ["new"]
    kept = spark.table("exact_text.customer_quarantine").collect()
    assert [(r.name, r.email) for r in kept] == [(odd["name"], "")]


def test_customer_changes_compare_the_last_record_of_each_page(spark):
    def page(number, *names):
        return (number, "u", ts(2024, 1, number), 200, json.dumps([customer(1, "a@x.test", name=n) for n in names]))

    responses = spark.createDataFrame([page(1, "A", "B"), page(2, "C", "B"), page(3, "D")], RESPONSES)
    found = customers.customer_changes(customers.checked_customers(responses)).collect()
    assert [(r.response_id, r.field, r.old_value, r.new_value) for r in found] == [(3, "name", "B", "D")]


def test_dense_rank_does_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = dense_rank_desc(spark.range(20_000).selectExpr("id div 2 as total"), "total").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert all(r["rank"] == 10_000 - r.total for r in ranked)

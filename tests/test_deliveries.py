"""Loading delivered CSV files: whole files are accepted or rejected, and none is loaded twice."""

import contextlib
import datetime as dt
import io
import os
import re

import pytest

from ledgerline.pipelines.config_job import load_feed_config
from ledgerline.pipelines.sales_job import load_sales_folder
from ledgerline.pipelines.store import RUN_LOG_TABLE, SALES_TABLE, Store
from ledgerline.sources.deliveries import list_files, read_deliveries, split_header
from ledgerline.sources.tables import read_raw

HEADER = "order_id,customer_id,product_id,quantity,price,order_date"
TYPES = ["bigint", "bigint", "bigint", "int", "double", "date"]
GOOD = f"{HEADER}\n1,7,3,2,9.75,2024-05-01\n1,7,3,2,9.75,2024-05-01\n2,,3,,,2024-05-02\n"
FILES = {
    "a/sales_1.csv": (GOOD, TYPES),
    "b/sales_1.csv": (f"{HEADER}\r\n3,8,3,1,1e2,2024-05-03\r\n", TYPES),  # the same name on another day
    "c/sales_2.csv": (f"{HEADER}\n4,8,3,1,cheap,2024-05-04\n5,8,3,1,2.5,2024-05-04\n", [*TYPES[:4], "string", "date"]),
    "d/sales_3.csv": (GOOD.replace("price", "Price"), None),
    "e/sales_4.csv": (f"{HEADER}\n6,8,3,1,2.5,2024-05-04,extra\n", ["string"] * 6),
    "f/sales_5.csv": (f"{HEADER}\n7,8,3,1,2.5,2024-05-04\n{HEADER}\n", ["string"] * 6),
    "g/sales_6.csv": (HEADER, TYPES),
    "h/sales_7.csv": ("", None),  # nothing written yet
    "i/other.txt": (GOOD, None),
}


@pytest.fixture
def inbound(tmp_path):
    for day, (name, (text, _)) in enumerate(FILES.items(), start=1):
        path = tmp_path / "inbound" / name
        path.parent.mkdir(parents=True)
        path.write_text(text, newline="")
        at = dt.datetime(2024, 5, day, 6, tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (at, at))
    return str(tmp_path / "inbound")


def test_each_file_gets_a_verdict(spark, inbound):
    found = read_deliveries(list_files(spark, inbound, "*.csv"), HEADER.split(","), TYPES)
    rows = {"/".join(r.path.split("/")[-2:]): r for r in found.files.collect()}
    assert set(rows) == {name for name, (text, _) in FILES.items() if text and name.endswith(".csv")}
    for name, row in rows.items():
        if FILES[name][1]:
            assert (row.header, row.types) == (HEADER.split(","), FILES[name][1]), name
    assert rows["d/sales_3.csv"].header[4] == "Price"
    assert rows["b/sales_1.csv"].delivered_at.day == 2


def test_lines_are_not_shuffled_by_their_file(spark, inbound):
    lines = read_deliveries(list_files(spark, inbound, "*.csv"), HEADER.split(","), TYPES).lines
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        lines.explain()
    joins = re.findall(r"(\w+Join) \[path", out.getvalue())
    assert joins and joins[0] == "BroadcastHashJoin"


def test_folder_is_loaded_once(spark, inbound, odd_folder, tmp_path):
    store = Store(str(tmp_path / "lake"), database="csv_folder")
    load_feed_config(spark, store, read_raw(spark, odd_folder, "feed_config"))
    contract = read_raw(spark, odd_folder, "delivery_contract")
    for _ in range(2):
        load_sales_folder(spark, store, inbound, contract)
        loaded = store.read(spark, SALES_TABLE)
        assert sorted(r.order_id for r in loaded.collect()) == [1, 1, 2, 3]
    second = loaded.where("order_id = 2").first()
    assert (second.customer_id, second.price, second.part_month) == (None, None, 5)
    log = store.read(spark, RUN_LOG_TABLE).where("notebook_name = 'sales_bronze'")
    failed = {r.log_message for r in log.where("notebook_status = 'fail'").collect()}
    assert len(failed) == 4 and any("retyped price" in m for m in failed) and any("missing price extra Price" in m for m in failed)
    # A file that comes later is loaded by itself.
    late = tmp_path / "inbound" / "z" / "sales_9.csv"
    late.parent.mkdir()
    late.write_text(f"{HEADER}\n9,7,3,2,9.75,2024-06-01\n")
    load_sales_folder(spark, store, inbound, contract)
    assert store.read(spark, SALES_TABLE).count() == 5


def test_nothing_delivered(spark, odd_folder, tmp_path):
    store = Store(str(tmp_path / "lake"), database="csv_empty")
    load_feed_config(spark, store, read_raw(spark, odd_folder, "feed_config"))
    result = load_sales_folder(spark, store, str(tmp_path / "none"), read_raw(spark, odd_folder, "delivery_contract"))
    assert result.run_days == []


def test_quoted_header(spark):
    line = spark.createDataFrame([('a,"b,c","d ""e""",,f ',)], "line string")
    assert line.select(split_header(line.line)).first()[0] == ["a", "b,c", 'd "e"', "", "f "]

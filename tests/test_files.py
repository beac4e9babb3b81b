"""Delivered CSV files, column-name normalisation and the file writers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import normalize_name, normalized_column_name
from ledgerline.operators.quality import ColumnNameClash, normalize_columns
from ledgerline.plans import sales
from ledgerline.sources.files import append_partitioned, read_csv_folder, read_parquet, write_partitioned
from tests.builders import CONTRACT_HEADER, CONTRACT_TYPES, SALE_ROWS, d


def test_csv_delivery_round_trip(spark, tmp_path):
    rows = [(1, 10, 100, 2, 3.5, d("2024-01-02")), (2, None, 101, None, 1.25, d("2024-01-03")),
            (2, 11, 101, -1, 0.0, None)]
    df = spark.createDataFrame([(7,) + r for r in rows], SALE_ROWS).drop("file_id")
    path = str(tmp_path / "sales_1.csv")
    df.coalesce(1).write.option("header", "true").csv(path)
    file_row, lines = sales.delivery_from_csv(spark, path, 7, dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc))
    assert file_row.first().header == CONTRACT_HEADER
    assert file_row.first().types == ["int", "int", "int", "int", "double", "date"]
    verdict = sales.delivery_schema_report(file_row, CONTRACT_HEADER, CONTRACT_TYPES).first()
    assert verdict.conforms is False and verdict.retyped_columns == ["order_id", "customer_id", "product_id"]
    assert sorted(map(tuple, lines.drop("file_id").collect()), key=str) == sorted(rows, key=str)
    folder = read_csv_folder(spark, path)
    assert folder.count() == 3 and folder.select("source_file").distinct().count() == 1


def test_csv_delivery_missing_and_renamed_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, 5, 2.5)], "Order_ID long, quantity int, price double")
    path = str(tmp_path / "odd.csv")
    df.coalesce(1).write.option("header", "true").csv(path)
    file_row, lines = sales.delivery_from_csv(spark, path, 1, dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc))
    report = sales.delivery_schema_report(file_row, CONTRACT_HEADER, CONTRACT_TYPES).first()
    assert report.missing_columns == ["order_id", "customer_id", "product_id", "order_date"]
    assert report.extra_columns == ["Order_ID"]
    line = lines.first()
    assert line.order_id is None and line.quantity == 5 and line.price == 2.5


def test_python_and_spark_normalisation_agree(spark):
    names = ["Unit Price (€)", "a - b", " x ", "Ünï_Näme", "__a__", "Qty2", "été.été", "a\tb", "１２"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
           .select(normalize_name(F.col("n"))).collect()]
    assert got == [normalized_column_name(n) for n in names]


def test_normalize_columns_renames_and_rejects_clashes(spark):
    df = spark.createDataFrame([(1, 2)], "`Order ID` int, `Unit Price (€)` int")
    assert normalize_columns(df).columns == ["order_id", "unit_price"]
    with pytest.raises(ColumnNameClash):
        normalize_columns(spark.createDataFrame([(1, 2)], "`a - b` int, `A_B` int"))


def test_partitioned_overwrite_and_append(spark, tmp_path):
    df = spark.createDataFrame([(1, 2024, 1), (2, 2024, 2), (3, None, None)], "v int, y int, m int")
    path = str(tmp_path / "fact")
    write_partitioned(df, "parquet", path, ["y", "m"])
    append_partitioned(df.where("v = 1"), "parquet", path, ["y", "m"])
    back = read_parquet(spark, path)
    assert back.count() == 4
    assert back.select("y", "m").distinct().count() == 3

"""Merges into a dimension stored in parts, against plain Python."""

import os
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F, types as T
from ledgerline.pipelines.parted_table import MergeCounts, PartedTable
from ledgerline.session import scratch_folder

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("lh_created_date", T.TimestampType()),
                       T.StructField("lh_updated_date", T.TimestampType())])


def batch(spark, rows):
    return (spark.createDataFrame(rows, "id long, name string")
            .withColumns({"lh_created_date": F.current_timestamp(), "lh_updated_date": F.current_timestamp()}))


def held(table):
    return Counter((r.id, r.name) for r in table.read().collect())


def stored_files(folder):
    return {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_merges_equal_a_dictionary(spark):
    table = PartedTable(spark, scratch_folder(spark, "parts"), SCHEMA, "id", parts=8)
    assert table.merge(batch(spark, []), F.current_timestamp()) == MergeCounts()
    assert table.read().count() == 0
    rows = [(i, f"n{i}") for i in range(500)] + [(None, "x"), (None, "x"), (None, None)]
    assert table.merge(batch(spark, rows), F.current_timestamp()) == MergeCounts(0, 0, 503, 503, 8)
    before = stored_files(table.folder)

    counts = table.merge(batch(spark, [(7, None), (900, "new")]), F.current_timestamp())
    expected = Counter(r for r in rows if r[0] != 7) + Counter([(7, None), (900, "new")])
    assert held(table) == expected
    assert (counts.rows_before, counts.rows_updated, counts.rows_inserted, counts.rows_after) == (503, 1, 1, 504)
    assert counts.parts_replaced <= 2

    assert table.remove_replaced() == [] and held(table) == expected
    gone = {os.path.dirname(f) for f in before - stored_files(table.folder)}
    assert len(gone) == counts.parts_replaced  # the other parts keep their files

    again = PartedTable(spark, table.folder, SCHEMA, "id", parts=8)
    again.merge(batch(spark, [(None, "x"), (7, "seven")]), F.current_timestamp())
    assert held(again) == expected - Counter([(7, None)]) + Counter([(None, "x"), (7, "seven")])
    files = stored_files(table.folder)
    assert again.remove_replaced() and stored_files(table.folder) == files  # an earlier run's parts stay


def test_a_stopped_merge_changes_nothing(spark):
    table = PartedTable(spark, scratch_folder(spark, "parts"), SCHEMA, "id", parts=4)
    table.merge(batch(spark, [(1, "a"), (2, "b")]), F.current_timestamp())
    with mock.patch.object(PartedTable, "_publish", side_effect=RuntimeError("stopped")), pytest.raises(RuntimeError):
        table.merge(batch(spark, [(1, "c"), (3, "d")]), F.current_timestamp())
    assert held(table) == Counter([(1, "a"), (2, "b")])
    table.merge(batch(spark, [(1, "c"), (3, "d")]), F.current_timestamp())
    assert held(table) == Counter([(1, "c"), (2, "b"), (3, "d")])

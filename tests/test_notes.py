"""Single rows that the loads append to their small tables."""

from ledgerline.pipelines.store import RUN_LOG, VERSIONS, one_row
from tests.builders import ts


def test_a_single_row_takes_no_python_worker(spark):
    at = ts(2024, 2, 3, 4, 5, 6, 789)
    row = one_row(spark, VERSIONS, 3, "folder", at, None)
    assert [(f.name, f.dataType) for f in row.schema] == [(f.name, f.dataType) for f in VERSIONS]
    assert row.collect() == spark.createDataFrame([(3, "folder", at, None)], VERSIONS).collect()
    assert "ExistingRDD" not in row._jdf.queryExecution().toString()
    assert row.rdd.getNumPartitions() == 1


def test_a_single_row_keeps_text_as_it_is(spark):
    message = "it's 100 % \\ \"quoted\"\n`x` ${y}"
    values = ("p", None, "stage", "/jobs/x", "fail", "gold", ts(2024, 1, 1), ts(2024, 1, 2), message)
    assert one_row(spark, RUN_LOG, *values).first().log_message == message

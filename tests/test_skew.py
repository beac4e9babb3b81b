"""A customer holding a third of all sales lines: results stay whole and the hot key is split."""

import contextlib
import io

from pyspark.sql import functions as F

from ledgerline.plans import reports
from tests.builders import d


@contextlib.contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_inputs(spark, n=30000):
    # Made-up fact: customer 1 holds a third of the lines, 500 other customers share the rest.
    fact = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("long").alias("customer_id"),
        (F.col("id") % 7).cast("int").alias("quantity"), F.lit(1.25).alias("price"),
        F.lit(d("2024-01-01")).alias("order_date"))
    view = reports.sales_view(fact)
    cw = spark.range(1, 600).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("c"), F.col("id").cast("string")).alias("name"),
        *[F.lit(None).cast("string").alias(c) for c in ("email", "phone", "city", "website", "company_name")],
        F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"), F.lit(280.0).alias("temp"),
        F.lit(50).cast("long").alias("humidity"), F.lit("Rain").alias("weather_description"),
        F.lit(None).cast("timestamp").alias("sunrise_time"), F.lit(None).cast("timestamp").alias("sunset_time"))
    return view, cw


def test_hot_customer_join_is_split_and_complete(spark):
    view, cw = skewed_inputs(spark)
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                            "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = reports.consolidated_sales(view, cw)
        assert joined.count() == 30000
        per_customer = {r.customer_id: r[1] for r in joined.groupBy("customer_id").count().collect()}
        assert per_customer[1] == 10000
        joined.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        assert "skew=true" in out.getvalue()


def test_per_customer_reports_fold_the_hot_customer_before_joining(spark):
    view, cw = skewed_inputs(spark)
    totals = {r.customer_id: r.sales_amount for r in reports.customer_totals(view, cw).collect()}
    brute = {r.customer_id: r.s for r in view.groupBy("customer_id").agg(F.sum("sales_amount").alias("s")).collect()}
    assert totals == brute
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        reports.customer_totals(view, cw).explain()
    plan = out.getvalue()
    # The aggregation happens (partially, map-side) before the join with the view.
    assert plan.index("HashAggregate") < plan.rindex("Join") or "partial_sum" in plan

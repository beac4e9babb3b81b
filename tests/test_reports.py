"""Reports on small made-up facts, with results worked out by hand."""

import contextlib
import datetime as dt
import io
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import reports, sales

FACT = "order_id long, customer_id long, product_id long, order_date date, part_year int, part_month int"


def fact(spark, rows):
    return spark.createDataFrame([(o, c, p, dt.date(*day) if day else None, *((day or (None, None))[:2]))
                                  for o, c, p, day in rows], FACT)


def test_repeat_customers(spark):
    rows = [(1, 1, 1, (2023, 12, 5)), (2, 2, 1, (2023, 12, 9)), (3, 1, 1, (2024, 1, 2)), (3, 1, 2, (2024, 1, 2)),
            (4, None, 1, (2024, 1, 3)), (5, 3, 1, (2024, 1, 4)), (6, 2, 1, (2024, 2, 1)), (7, None, 1, (2024, 4, 1)),
            (8, 3, 1, None)]
    got = {tuple(r) for r in reports.repeat_customers(fact(spark, rows)).collect()}
    assert got == {(2023, 12, 2, 0), (2024, 1, 2, 1), (2024, 2, 1, 0), (2024, 4, 0, 0)}


def test_products_bought_together(spark):
    day = (2024, 1, 1)
    rows = [(1, 1, 10, day), (1, 1, 20, day), (1, 1, 20, day), (1, 1, 30, day), (2, 2, 20, day), (2, 3, 10, None),
            (3, 1, 10, day), (None, 1, 10, day), (None, 1, 20, day), (4, 1, None, day), (4, 1, 10, day)]
    expected = {(10, 20, 2), (10, 30, 1), (20, 30, 1)}
    for per_task in (1000, 1):  # in chunks of one product, too
        got = [tuple(r) for r in reports.products_bought_together(fact(spark, rows), per_task).collect()]
        assert sorted(got) == sorted(expected)


def test_watermark_on_days_without_accepted_files(spark):
    days = [dt.date(2024, 1, d) for d in (1, 8, 15, 22)]
    mark = dt.date(2023, 12, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 20)
    lines = spark.createDataFrame([(days[0], "rejected"), (days[1], "loaded"), (days[1], "late"), (days[2], "rejected"),
                                   (days[3], "loaded")], "run_day date, status string")
    runs = spark.createDataFrame([(days[1], mark[0], mark[1]), (days[3], mark[1], mark[2])],
                                 "run_day date, watermark date, watermark_after date")
    got = sales.watermark_history(sales.SalesRuns(lines, runs, None)).orderBy("run_day")
    assert [tuple(r) for r in got.collect()] == [
        (days[0], mark[0], mark[0], 0, 0, 1), (days[1], mark[0], mark[1], 1, 1, 0),
        (days[2], mark[1], mark[1], 0, 0, 1), (days[3], mark[1], mark[2], 1, 0, 0)]


def test_the_sales_cube_counts_ids_without_repeating_them_for_every_level(spark):
    cities = {1: "Ulm", 2: "Ulm", 3: None}  # made-up customers and sales; customer 4 is unknown
    lines = [(y, m, p, c, o) for n, (y, m) in enumerate([(2023, 1), (2023, 2), (2024, 1), (None, None)])
             for p in (7, 8, None) for c, o in ((1, 1), (2, 1), (3, 2 + n), (4, None), (None, 9))] * 2
    sales = spark.createDataFrame([(*line, 1, Decimal("0.5")) for line in lines],
                                  "part_year int, part_month int, product_id long, customer_id long, order_id long, "
                                  "quantity int, sales_amount decimal(28,6)")
    cube = reports.sales_cube(sales, spark.createDataFrame(list(cities.items()), "id long, city string"))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        cube.explain()
    assert "Expand" not in plan.getvalue()
    expected = {}
    for period, by_product, by_city in itertools.product(("all", "year", "month"), (True, False), (True, False)):
        for y, m, p, c, o in lines:
            key = (period, by_product, by_city, y if period != "all" else None, m if period == "month" else None,
                   p if by_product else None, cities.get(c) if by_city else None)
            expected.setdefault(key, []).append((o, c))
    found = {tuple(row)[:7]: tuple(row)[7:] for row in cube.collect()}
    assert found == {key: (len(ids), len({o for o, _ in ids} - {None}), len({c for _, c in ids} - {None}), len(ids),
                           Decimal(len(ids)) / 2) for key, ids in expected.items()}

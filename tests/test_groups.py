"""Linked ids against a search in plain Python, and customer versions on the day of a sale."""

import datetime as dt
import json
import random

from ledgerline.operators.groups import linked_groups
from ledgerline.plans import customers
from tests.builders import RESPONSES, customer, ts


def searched_groups(pairs):
    """Every id's group, found by walking from id to id."""
    found = {}
    for start in sorted({i for i, v in pairs if i is not None and v is not None}):
        if start in found:
            continue
        group, waiting = set(), {start}
        while waiting:
            group |= waiting
            values = {v for i, v in pairs if i in waiting and v is not None}
            waiting = {i for i, v in pairs if v in values and i is not None} - group
        found |= {i: (start, len(group)) for i in group}
    return {i: g for i, g in found.items() if g[1] > 1}


def test_linked_groups(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1040))
    rng.shuffle(chain)
    pairs = [(i, f"c{n + d}") for n, i in enumerate(chain) for d in (0, 1)]
    pairs += [(rng.randrange(200), f"v{rng.randrange(150)}") for _ in range(160)]
    pairs += [(i, "busy") for i in range(300, 400)] + [(7, None), (None, "busy"), (None, "v1"), (5000, "alone")] * 2
    got = {r.id: (r.group_id, r.n_ids) for r in linked_groups(
        spark.createDataFrame(pairs, "id long, value string"), "id", "value").collect()}
    assert got == searched_groups(pairs)
    assert linked_groups(spark.createDataFrame([], "id long, value string"), "id", "value").count() == 0


def test_duplicate_customers(spark):
    pages = [[customer(1, "A@x.test "), customer(2, "b@x.test"), customer(3, "@"), customer(4, " @ ")],
             [customer(1, "b@x.test"), customer(5, "a@X.test"), customer(6, "Ä@x.test"), customer(7, "ä@x.test"),
              customer(None, "b@x.test"), customer(8, "none"), customer(9, "none")]]
    responses = spark.createDataFrame([(n, "", ts(2024, 1, n + 1), 200, json.dumps(p)) for n, p in enumerate(pages)], RESPONSES)
    got = {tuple(r) for r in customers.duplicate_customers(customers.checked_customers(responses)).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (5, 1, 3)}


def test_version_on_the_day_of_the_sale(spark):
    versions = spark.createDataFrame(
        [(1, 1, "a", ts(2024, 1, 5, 1)), (1, 2, "b", ts(2024, 1, 5, 9)), (1, 3, None, ts(2024, 2, 1)), (2, 1, "z", ts(2024, 1, 1))],
        "id long, version int, email string, valid_from timestamp")
    versions = versions.selectExpr("*", "email phone", "email city", "email company_name")
    days = [(1, dt.date(2024, 1, 4)), (1, dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 31)), (1, dt.date(2024, 2, 1)),
            (1, None), (None, dt.date(2024, 2, 1)), (3, dt.date(2024, 2, 1)), (2, dt.date(2024, 2, 1))]
    sales = spark.createDataFrame([(n, c, 1, d, 1.0) for n, (c, d) in enumerate(days)],
                                  "order_id long, customer_id long, product_id long, order_date date, sales_amount double")
    got = {r.order_id: (r.version, r.email) for r in customers.sales_with_customer_version(sales, versions).collect()}
    none = (None, None)
    assert got == {0: none, 1: (2, "b"), 2: (2, "b"), 3: (3, None), 4: none, 5: none, 6: none, 7: (1, "z")}

"""Edge cases of the building blocks, each against a plain-Python expectation."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators.contract import compare_with_contract
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.merge import RepeatedKeyError, assert_unique_keys, upsert
from ledgerline.operators.quality import email_rule
from ledgerline.operators.ranking import dense_rank_desc, top_k_dense, top_k_dense_per_group
from ledgerline.operators.watermark import newer_than, run_watermarks
from ledgerline.plans import customers, weather
from tests.builders import CONTRACT_HEADER, CONTRACT_TYPES, RESPONSES, WEATHER, customer, ts, weather_body


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_email_rule(spark):
    df = one_column(spark, [None, "", "no-at", "@", "A@B", " x@y "], "string")
    got = [r[0] for r in df.select(email_rule(F.col("v"))).collect()]
    assert got == [False, False, False, True, True, True]


def test_normalize_name_examples_and_idempotence(spark):
    names = ["Unit Price (€)", "a - b", "  Order ID ", "Ünïcode_Näme", "x__y", "_lead", "qty2", "A.B.C"]
    df = one_column(spark, names, "string").withColumn("n", C.normalize_name(F.col("v")))
    df = df.withColumn("nn", C.normalize_name(F.col("n")))
    rows = {r.v: (r.n, r.nn) for r in df.collect()}
    assert rows["Unit Price (€)"][0] == "unit_price"
    assert rows["a - b"][0] == "a_b"
    assert rows["  Order ID "][0] == "order_id"
    assert rows["Ünïcode_Näme"][0] == "ünïcode_näme"
    assert rows["x__y"][0] == "x_y"
    assert rows["A.B.C"][0] == "a_b_c"
    assert all(n == nn for n, nn in rows.values())


def test_scrub_message(spark):
    # A made-up log message with quotes, a tab, a carriage return and non-ASCII text.
    msg = "Loaded 'f.csv'\tinto \"bronze\".\r\nDone — ok ünd 42."
    got = one_column(spark, [msg, None], "string").select(C.scrub_message(F.col("v"))).collect()
    assert got[0][0] == "Loaded f.csvinto bronze.\nDone  ok nd 42."
    assert got[1][0] is None


def test_config_text_typing(spark):
    flags = one_column(spark, ["true", "TRUE", " yes ", "0", "f", "", None, "maybe"], "string")
    assert [r[0] for r in flags.select(C.parse_flag(F.col("v"))).collect()] == [
        True, True, True, False, False, None, None, None]
    days = one_column(spark, ["2021-01-01", "2021-1-5", "31/12/2020", "", None, "2021-02-30", " 2021-01-01"],
                      "string")
    assert [r[0] for r in days.select(C.parse_day(F.col("v"))).collect()] == [
        dt.date(2021, 1, 1), dt.date(2021, 1, 5), None, None, None, None, None]


def test_sales_amount_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.0000005, 1), (-0.0000005, 1), (2.675, 1), (None, 3), (1.5, None), (0.1, -3)],
                               "price double, quantity int")
    got = [r[0] for r in df.select(C.sales_amount(F.col("price"), F.col("quantity"))).collect()]
    assert got == [Decimal("0.000001"), Decimal("-0.000001"), Decimal("2.675000"), None, None,
                   Decimal("-0.300000")]


def test_seconds_between_truncates_toward_zero(spark):
    df = spark.createDataFrame([(ts(2021, 1, 1, 0, 0, 0), dt.datetime(2021, 1, 1, 0, 0, 1, 900000,
                                                                       tzinfo=dt.timezone.utc)),
                                (ts(2021, 1, 1, 0, 0, 2), dt.datetime(2021, 1, 1, 0, 0, 0, 500000,
                                                                       tzinfo=dt.timezone.utc)),
                                (ts(2021, 1, 1), None)], "s timestamp, e timestamp")
    assert [r[0] for r in df.select(C.seconds_between(F.col("s"), F.col("e"))).collect()] == [1, -1, None]


def test_url_template(spark):
    df = spark.createDataFrame([("1.5", "2.5"), (None, "3")], "lat string, lng string")
    url = C.fill_url_template(F.lit("?lat=%s&lon=%s&appid=%s&pct=100%"), F.col("lat"), F.col("lng"), F.lit(""))
    assert [r[0] for r in df.select(url).collect()] == ["?lat=1.5&lon=2.5&appid=&pct=100%",
                                                        "?lat=null&lon=3&appid=&pct=100%"]


def test_contract_differences(spark):
    files = [
        (1, CONTRACT_HEADER, CONTRACT_TYPES),
        (2, ["customer_id", "order_id", "product_id", "quantity", "price", "order_date"],
         ["bigint", "bigint", "bigint", "int", "double", "date"]),
        (3, ["Order_ID", "customer_id", "product_id", "quantity", "price"], ["bigint", "bigint", "bigint", "int",
                                                                            "double"]),
        (4, CONTRACT_HEADER + ["note"], CONTRACT_TYPES + ["string"]),
        (5, CONTRACT_HEADER, ["int", "bigint", "bigint", "int", "string", "date"]),
        (6, CONTRACT_HEADER, ["string"] * 6),
        (7, ["order_id", "order_id", "customer_id", "product_id", "quantity", "price", "order_date"],
         ["bigint", "string", "bigint", "bigint", "int", "double", "date"]),
    ]
    df = spark.createDataFrame(files, "file_id long, header array<string>, types array<string>")
    got = {r.file_id: (r.conforms, r.missing_columns, r.extra_columns, r.retyped_columns)
           for r in compare_with_contract(df, CONTRACT_HEADER, CONTRACT_TYPES).collect()}
    assert got[1] == (True, [], [], [])
    assert got[2] == (False, [], [], [])
    assert got[3] == (False, ["order_id", "order_date"], ["Order_ID"], [])
    assert got[4] == (False, [], ["note"], [])
    assert got[5] == (False, [], [], ["order_id", "price"])
    assert got[6] == (False, [], [], CONTRACT_HEADER)
    assert got[7][0] is False and got[7][3] == []


def test_latest_per_key_and_rewritten_flag(spark):
    rows = [(1, ts(2021, 1, 1), 10, "a"), (1, ts(2022, 1, 1), 20, "b"), (2, ts(2021, 1, 1), 10, "c"),
            (2, ts(2021, 1, 1), 10, "d"), (None, ts(2021, 1, 1), 10, "e")]
    df = spark.createDataFrame(rows, "k long, t timestamp, batch long, v string")
    df = df.withColumn("pos", F.monotonically_increasing_id())
    got = {r.k: (r.v, r.rewritten) for r in latest_per_key(df, "k", ["t", "batch", "pos"], ["v"], "batch").collect()}
    assert got == {1: ("b", True), 2: ("d", False)}


def test_upsert_semantics(spark):
    sentinel = dt.datetime(1900, 1, 1)
    old = dt.datetime(2020, 1, 1)
    target = spark.createDataFrame([(1, "a", old, sentinel), (2, "b", old, sentinel), (3, "c", old, sentinel),
                                    (None, "z", old, sentinel)],
                                   "id long, v string, lh_created_date timestamp, lh_updated_date timestamp")
    source = spark.createDataFrame([(1, "a2", old, sentinel), (2, None, old, sentinel), (4, "d", old, sentinel),
                                    (None, "y", old, sentinel)],
                                   "id long, v string, lh_created_date timestamp, lh_updated_date timestamp")
    now = dt.datetime(2024, 5, 5)
    out = upsert(target, source, "id", ["id", "v"], F.lit(now)).collect()
    got = sorted(((r.id, r.v, r.lh_updated_date) for r in out), key=lambda x: (x[0] is None, x[0] or 0, x[1] or ""))
    assert got == [(1, "a2", now), (2, None, now), (3, "c", sentinel), (4, "d", sentinel),
                   (None, "y", sentinel), (None, "z", sentinel)]
    with pytest.raises(RepeatedKeyError):
        assert_unique_keys(source.unionByName(source), "id")


def brute_dense_rank(values):
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    rank = {v: i + 1 for i, v in enumerate(distinct)}
    return [rank[v] if v is not None else len(distinct) + 1 for v in values]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dense_rank_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.choice([None, rnd.randint(0, 30)]) if rnd.random() < 0.1 else rnd.randint(0, 30)
              for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    got = {r.id: r.rank for r in dense_rank_desc(df, "v", partitions=5).collect()}
    want = dict(enumerate(brute_dense_rank(values)))
    assert got == want


@pytest.mark.parametrize("values,k", [([5, 5, 4, 3, 3, 2, 1, 0], 5), ([7, None, 7], 5), ([3, 2, None, 1], 2),
                                      ([None, None], 1), ([], 5)])
def test_top_k_dense_matches_brute_force(spark, values, k):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    got = sorted(r.id for r in top_k_dense(df, "v", k).collect())
    ranks = brute_dense_rank(values)
    assert got == sorted(i for i, r in enumerate(ranks) if r <= k)


def test_top_k_per_group(spark):
    rows = [("a", i, v) for i, v in enumerate([9, 9, 8, 7, 6, 5, 4])] + [("b", 10, None), ("b", 11, 1)] + \
           [(None, 12, 3)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = sorted((r.g or "", r.id, r.rank) for r in top_k_dense_per_group(df, ["g"], "v", 5).collect())
    assert got == [("", 12, 1), ("a", 0, 1), ("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("a", 4, 4), ("a", 5, 5),
                   ("b", 10, 2), ("b", 11, 1)]


def sequential_watermarks(days, start):
    """Load the runs one after another, as the contract describes."""
    w, out = start, {}
    for day, dates in sorted(days.items()):
        out[day] = w
        kept = [x for x in dates if w is None or (x is not None and x > w)]
        dated = [x for x in kept if x is not None]
        if dated:
            w = max([w] + dated) if w is not None else max(dated)
    return out


@pytest.mark.parametrize("seed,start", [(1, None), (2, dt.date(2021, 3, 1)), (3, dt.date(2030, 1, 1))])
def test_running_watermark_equals_sequential_runs(spark, seed, start):
    rnd = random.Random(seed)
    base = dt.date(2021, 1, 1)
    days = {base + dt.timedelta(days=7 * i): [None if rnd.random() < 0.05 else
                                              base + dt.timedelta(days=rnd.randint(0, 7 * i + 7))
                                              for _ in range(rnd.randint(0, 20))] for i in range(12)}
    lines = spark.createDataFrame([(day, x) for day, xs in days.items() for x in xs], "run_day date, order_date date")
    per_run = lines.groupBy("run_day").agg(F.max("order_date").alias("latest_order_date"))
    got = {r.run_day: r.watermark for r in run_watermarks(per_run, start).collect()}
    want = sequential_watermarks({k: v for k, v in days.items() if v}, start)
    assert got == want
    kept = lines.join(run_watermarks(per_run, start), "run_day").where(newer_than(F.col("order_date"),
                                                                                 F.col("watermark")))
    expected = sum(1 for day, xs in days.items() for x in xs
                   if want.get(day) is None or (x is not None and x > want[day]))
    assert kept.count() == expected


def test_customer_pages_edge_cases(spark):
    # Made-up API pages: a good one, a truncated one, a failed one, and odd records.
    good = json.dumps([customer(1, "a@x"), {**customer(None, "b@x")}, {"id": 2, "email": None, "extra": 1},
                       {"id": 3, "name": "x", "address": None, "company": None, "email": "@"}])
    rows = [(1, "u", ts(2024, 1, 1), 200, good), (2, "u", ts(2024, 1, 1), 200, good[:40]),
            (3, "u", ts(2024, 1, 1), 500, None), (4, "u", ts(2024, 1, 1), 200, "[]"),
            (5, "u", ts(2024, 1, 1), 200, None)]
    responses = spark.createDataFrame(rows, RESPONSES)
    bronze = customers.customer_bronze(responses).collect()
    assert [(r.response_id, r.position, r.id) for r in bronze] == [(1, 0, 1), (1, 1, None), (1, 2, 2), (1, 3, 3)]
    checked = customers.checked_customers(responses)
    silver = {r.position: r for r in customers.customer_silver(checked).collect()}
    assert sorted(silver) == [0, 1, 3]
    assert silver[3].city is None and silver[3].lat is None and silver[3].company_name is None
    assert [r.position for r in customers.customer_quarantine(checked).collect()] == [2]
    summary = customers.customer_quarantine_summary(responses).first()
    assert (summary.responses, summary.failed_responses, summary.records, summary.accepted,
            summary.quarantined, summary.null_ids) == (5, 3, 4, 3, 1, 1)


def test_weather_responses_edge_cases(spark):
    # Made-up weather answers covering each way a response can be unusable.
    fractional = weather_body(["Rain"], humidity=41.5)
    unknown = json.dumps({**json.loads(weather_body(["Snow"])), "surprise": {"a": 1}})
    missing_sys = json.dumps({k: v for k, v in json.loads(weather_body(["Fog"])).items() if k != "sys"})
    rows = [(1, 1, ts(2024, 1, 1), 200, weather_body(["Rain", "Mist"])), (2, 2, ts(2024, 1, 1), 200, None),
            (3, 3, ts(2024, 1, 1), 200, "{not json"), (4, 4, ts(2024, 1, 1), 200, weather_body([])),
            (5, 5, ts(2024, 1, 1), 200, fractional), (6, 6, ts(2024, 1, 1), 200, unknown),
            (7, 7, ts(2024, 1, 1), 200, missing_sys), (8, 8, ts(2024, 1, 1), 401, weather_body(["Rain"])),
            (9, 1, ts(2024, 2, 1), 500, None)]
    responses = spark.createDataFrame(rows, WEATHER)
    conditions = weather.weather_conditions(responses)
    silver = sorted((r.response_id, r.condition_pos, r.weather_description, r.humidity)
                    for r in weather.weather_silver(conditions).collect())
    assert silver == [(1, 0, "Rain", 50), (1, 1, "Mist", 50), (5, 0, "Rain", None), (6, 0, "Snow", 50),
                      (7, 0, "Fog", 50)]
    no_sun = [r for r in conditions.collect() if r.response_id == 7][0]
    assert no_sun.sunrise_time is None
    dim = {r.customer_id: r.weather_description for r in weather.weather_dimension(conditions).collect()}
    assert dim == {1: "Rain", 5: "Rain", 6: "Snow", 7: "Fog"}
    failures = {r.customer_id: (r.outcome, r.has_weather)
                for r in weather.weather_fetch_failures(responses, weather.weather_dimension(conditions)).collect()}
    assert failures == {1: ("http_error", True), 2: ("unreadable", False), 3: ("unreadable", False),
                        4: ("empty", False), 8: ("http_error", False)}


def test_resent_files_compare_whole_multisets(spark):
    from ledgerline.plans.sales import resent_files
    from tests.builders import SALE_FILES, SALE_ROWS

    x = (1, None, 10, 1, 2.5, None)
    y = (2, 7, 11, 2, 1.0, dt.date(2024, 1, 1))
    z = (3, 7, 11, 2, 1.0, dt.date(2024, 1, 1))
    lines = {1: [x, y, y], 2: [y, x, y], 3: [x, y, z], 4: [x, y], 5: [y, x, y]}
    rows = [(f,) + line for f, ls in lines.items() for line in ls]
    files = [(f, f"f{f}.csv", ts(2024, 1, f), ["h"], ["t"]) for f in (1, 2, 3, 4, 5, 6)]
    got = {r.file_id: (r.original_file_id, r.n_rows) for r in resent_files(
        spark.createDataFrame(files, SALE_FILES), spark.createDataFrame(rows, SALE_ROWS)).collect()}
    assert got == {2: (1, 3), 5: (1, 3)}


def test_identical_row_is_restamped_by_a_merge(spark):
    sentinel = dt.datetime(1900, 1, 1)
    row = [(1, "same", dt.datetime(2020, 1, 1), sentinel)]
    ddl = "id long, v string, lh_created_date timestamp, lh_updated_date timestamp"
    now = dt.datetime(2024, 5, 5)
    out = upsert(spark.createDataFrame(row, ddl), spark.createDataFrame(row, ddl), "id", ["id", "v"],
                 F.lit(now)).collect()
    assert [(r.id, r.v, r.lh_created_date, r.lh_updated_date) for r in out] == [(1, "same", now, now)]


def test_customer_fields_of_the_wrong_json_type_are_null(spark):
    # A made-up page: wrong JSON types, a fractional id, and elements that are not objects.
    page = json.dumps([{"id": 1, "name": 5, "email": True, "phone": "555", "address": "Main St",
                        "company": {"name": ["x"], "bs": "bs"}},
                       None, 7, "text", {"id": 2.5, "email": "a@b", "address": {"geo": {"lat": 1.5, "lng": "2"}}},
                       {"id": "3", "email": "c@d"}])
    responses = spark.createDataFrame([(1, "u", ts(2024, 1, 1), 200, page)], RESPONSES)
    rows = {r.position: r for r in customers.customer_bronze(responses).collect()}
    assert sorted(rows) == [0, 4, 5]
    first = rows[0]
    assert (first.id, first.name, first.email, first.phone, first.address) == (1, None, None, "555", None)
    assert first.company.name is None and first.company.bs == "bs"
    assert rows[4].id is None and rows[4].address.geo.lat is None and rows[4].address.geo.lng == "2"
    assert rows[5].id is None and rows[5].email == "c@d"

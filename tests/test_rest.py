"""Executor-side fetching with a stand-in service."""

import json
import sys
import urllib.parse

from pyspark import cloudpickle

from ledgerline.pipelines.customer_job import fetch_customer_pages, load_customers
from ledgerline.pipelines.store import CUSTOMERS_TABLE, QUARANTINE_TABLE, RUN_LOG_TABLE, WEATHER_TABLE, Store
from ledgerline.pipelines.weather_job import fetch_weather, fetch_with_retry_rounds, load_weather
from ledgerline.session import checkpoint_root
from ledgerline.sources.rest import TRANSPORT_ERROR, HttpTransport, call_with_retries, fetch_by_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StandInService:
    """Made-up answers: customer 2 is refused, customer 3 needs a retry, the rest answer at once.

    Attempts are told apart by a marker file per URL, so the answer changes between calls
    even though every call runs in a Python worker.
    """

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url):
        import os

        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        cid = int(query["id"])
        if cid == 2:
            return 404, "not found"
        if cid == 3:
            marker = os.path.join(self.folder, f"seen-{cid}")
            if not os.path.exists(marker):
                open(marker, "w").close()
                return 503, None
        body = {"coord": {"lat": 1.0, "lon": 2.0}, "weather": [{"main": "Clear", "description": "clear"}],
                "main": {"temp": 280.0, "humidity": 40}, "sys": {"sunrise": 1, "sunset": 2}}
        return 200, json.dumps(body)


def requests_frame(spark):
    rows = [(1, "https://w.test/?id=1&appid="), (2, "https://w.test/?id=2&appid="),
            (3, "https://w.test/?id=3&appid="), (1, "https://w.test/?id=1&appid=")]
    return spark.createDataFrame(rows, "customer_id long, url string")


def test_fetch_by_key_collapses_keys_and_retries(spark, tmp_path):
    got = {r.key: r for r in fetch_by_key(requests_frame(spark), "customer_id", "url",
                                          StandInService(str(tmp_path)), partitions=2,
                                          backoff_seconds=0.01).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].status_code, got[1].attempts) == (200, 1)
    assert (got[2].status_code, got[2].body, got[2].attempts) == (404, None, 1)
    assert (got[3].status_code, got[3].attempts) == (200, 2)


def test_fetch_land_and_load(spark, tmp_path):
    store = Store(str(tmp_path / "store"), database="rest_test")
    landed = fetch_weather(spark, store, requests_frame(spark), StandInService(str(tmp_path)), partitions=2,
                           backoff_seconds=0.01)
    assert landed.count() == 3
    load_weather(spark, store, landed)
    dim = {r.customer_id: r.weather_description for r in store.read(spark, WEATHER_TABLE).collect()}
    assert dim == {1: "Clear", 3: "Clear"}


def test_retry_rounds(spark, tmp_path):
    store = Store(str(tmp_path / "store"), database="rest_rounds")
    out = {r.customer_id: (r.outcome, r.attempts) for r in fetch_with_retry_rounds(
        spark, store, requests_frame(spark), StandInService(str(tmp_path)), rounds=3,
        backoff_seconds=0.01).collect()}
    assert out == {1: ("ok", 1), 2: ("failed", 1), 3: ("ok", 2)}


def test_unreachable_service_is_recorded_not_raised():
    # Nothing listens on the discard port, so the request fails without an HTTP answer.
    transport = HttpTransport(api_key="made-up-key", timeout=0.5)
    status, body, attempts, error, _ = call_with_retries(transport, "http://127.0.0.1:9/?id=1&appid=", 2, 0.01)
    assert (status, body, attempts) == (TRANSPORT_ERROR, None, 2)
    assert error and "made-up-key" not in error


class StandInPages:
    """Made-up customer API: page 1 lists two customers, page 2 fails, page 3 is the empty last page."""

    def __init__(self, refuse=()):
        self.refuse = refuse

    def __call__(self, url):
        page = int(dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))["page"])
        if page in self.refuse:
            return 404, None
        if page == 1:
            return 200, json.dumps([{"id": 1, "email": "a@x.test"}, {"id": 2, "email": "no-at"}])
        if page == 2:
            return 500, None
        return 200, "[]"


def test_customer_pages_fetch_and_load(spark, tmp_path):
    store = Store(str(tmp_path / "store"), database="rest_pages")
    checkpoint_root(spark)
    pages = spark.createDataFrame([(f"https://crm.test/customers?page={p}",) for p in (1, 2, 3)], "url string")
    fetch_customer_pages(spark, store, "monday", pages, StandInPages(), partitions=2, backoff_seconds=0.01)
    # The same refresh once more: only the page that failed is asked for again.
    responses = fetch_customer_pages(spark, store, "monday", pages, StandInPages(refuse=(1, 3)), backoff_seconds=0.01)
    assert sorted(r.status_code for r in responses.collect()) == [200, 200, 500]
    load_customers(spark, store, responses)
    assert [r.id for r in store.read(spark, CUSTOMERS_TABLE).collect()] == [1]
    assert store.read(spark, QUARANTINE_TABLE).count() == 1
    failures = store.read(spark, RUN_LOG_TABLE).where("notebook_status = 'fail'").count()
    assert failures == 1


class CoordinateService:
    """Made-up weather service answering every request with the coordinates it was asked about."""

    def __call__(self, url):
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        if query.get("lat") in (None, "null") or query.get("lon") in (None, "null"):
            return 400, None
        body = {"coord": {"lat": float(query["lat"]), "lon": float(query["lon"])},
                "weather": [{"main": "Clear", "description": "clear"}], "main": {"temp": 280.0, "humidity": 40},
                "sys": {"sunrise": 1, "sunset": 2}}
        return 200, json.dumps(body)


def test_nothing_to_fetch_keeps_the_old_landing(spark, tmp_path):
    store = Store(str(tmp_path / "store"), database="rest_empty")
    empty = spark.createDataFrame([], "customer_id long, url string")
    assert fetch_by_key(empty, "customer_id", "url", StandInService(str(tmp_path))).count() == 0
    assert fetch_weather(spark, store, empty, StandInService(str(tmp_path))) is None

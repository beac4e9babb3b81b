"""HTTP lookups run on the executors, one request per key.

The transport is any picklable callable ``transport(url) -> (status, body)``, to which it
may add when the service answered and the answer's number, if the service says so;
``HttpTransport`` is the real one.  Keys are de-duplicated before fetching,
requests are spread over ``partitions`` tasks (which bounds the number of
concurrent requests), and each request is sent once with a timeout and a
bounded number of retries for transient failures.  Results land as rows of
``(key, url-free status and body)``; the body is NULL unless the status is 200.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

# The fetch function runs in Python workers; shipping this module by value means
# the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RETRYABLE = {429, 500, 502, 503, 504}
TRANSPORT_ERROR = 599  # status recorded when no HTTP answer came back (timeout, refused, ...)

FETCH_SCHEMA = ("key long, fetched_at timestamp, status_code int, body string, attempts int, error string, "
                "answer_id long")


class TransportFailure(ConnectionError):
    """No HTTP answer came back; the message never contains the request URL."""


class HttpTransport:
    """GET with a timeout; the API key is appended here and never stored in a column."""

    def __init__(self, api_key: str | None = None, key_param: str | None = None, timeout: float = 10.0):
        self.api_key, self.key_param, self.timeout = api_key, key_param, timeout

    def __call__(self, url: str) -> tuple[int, str | None]:
        if self.api_key:
            if self.key_param:
                sep = "&" if "?" in url else "?"
                url = f"{url}{sep}{urllib.parse.urlencode({self.key_param: self.api_key})}"
            else:
                url = url + urllib.parse.quote(self.api_key)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, None
        except urllib.error.URLError as err:
            # The URL carries the key, so only the reason is passed on.
            raise TransportFailure(str(err.reason)) from None
        except Exception as err:
            raise TransportFailure(type(err).__name__) from None


def call_with_retries(transport: Callable[[str], tuple], url: str, max_attempts: int, backoff_seconds: float,
                      until_ok: bool = False) -> tuple[int, str | None, int, str | None, list]:
    """One request, retried with exponential back-off while the failure is transient.

    With ``until_ok`` every failure is retried.  Returns status, body (only for 200),
    attempts, an error text and what else the transport said.  A
    transport that raises (timeout, refused connection) is recorded as status
    ``TRANSPORT_ERROR`` with the exception's text, never as a failed task.
    """
    attempt = 0
    while True:
        attempt += 1
        try:
            status, body, *said = transport(url)
            error = None if status == 200 else f"HTTP {status}"
        except Exception as exc:
            status, body, error, said = TRANSPORT_ERROR, None, f"{type(exc).__name__}: {exc}", []
        final = status == 200 or not (until_ok or status in RETRYABLE | {TRANSPORT_ERROR})
        if final or attempt >= max_attempts:
            return status, (body if status == 200 else None), attempt, error, said
        time.sleep(backoff_seconds * (2 ** (attempt - 1)))


def _fetcher(transport, max_attempts: int, backoff_seconds: float, until_ok: bool):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, url in zip(batch["key"], batch["url"]):
                status, body, attempts, error, said = call_with_retries(transport, url, max_attempts, backoff_seconds,
                                                                        until_ok)
                at, number = [*said, None, None][:2]
                rows.append((key, at or dt.datetime.now(dt.timezone.utc), status, body, attempts, error, number))
            yield pd.DataFrame(rows, columns=["key", "fetched_at", "status_code", "body", "attempts", "error",
                                              "answer_id"]).astype({"answer_id": "Int64"})
    return fetch


def fetch_by_key(requests: DataFrame, key: str, url: str, transport, partitions: int = 8,
                 max_attempts: int = 3, backoff_seconds: float = 0.5, until_ok: bool = False) -> DataFrame:
    """Fetch ``url`` for every distinct ``key`` on the executors.

    Returns ``key``, ``fetched_at``, ``status_code``, ``body`` (NULL unless
    200), ``attempts``, ``error`` and ``answer_id``.  The result is lazy: land it once (write or
    checkpoint) before using it twice, or every action would fetch again.
    """
    keyed = (requests.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"))
             .dropDuplicates(["key"]).repartition(partitions))
    return keyed.mapInPandas(_fetcher(transport, max_attempts, backoff_seconds, until_ok), FETCH_SCHEMA)

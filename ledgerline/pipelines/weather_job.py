"""Fetch weather per customer and load it into the customer weather dimension.

``fetch_weather`` sends one request per current customer from the executors
and lands the answers.  ``load_weather`` takes landed responses through
bronze (JSON text), silver (every condition with its position) and gold (the
first condition of each customer's latest usable response, merged on
``customer_id``).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.schemas import WEATHER_COLUMNS
from ledgerline.operators.merge import assert_unique_keys
from ledgerline.pipelines.customer_job import land_responses, merge_dimension
from ledgerline.session import checkpoint_root
from ledgerline.pipelines.store import WEATHER_TABLE, StageRun, Store
from ledgerline.plans import weather
from ledgerline.sources.rest import RETRYABLE, TRANSPORT_ERROR, fetch_by_key


def fetch_weather(spark: SparkSession, store: Store, requests: DataFrame, transport, partitions: int = 8,
                  max_attempts: int = 3, backoff_seconds: float = 0.5) -> DataFrame | None:
    """Send each request once (with bounded retries) on the executors and land the answers.

    ``requests`` has ``customer_id`` and ``url``.  Returns the landed
    responses (``response_id``, ``customer_id``, ``fetched_at``,
    ``status_code``, ``body``), or None when nothing came back, in which case
    the previous landing is kept.
    """
    fetched = fetch_by_key(requests, "customer_id", "url", transport, partitions, max_attempts, backoff_seconds)
    target = store.path("landing", "weather")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    batch = f"{target}/batch={stamp}"
    # Land once: every later action reads the files instead of fetching again.
    fetched.write.mode("errorifexists").parquet(batch)
    landed = spark.read.parquet(batch)
    if landed.isEmpty():
        return None
    return landed.select(
        F.xxhash64(F.lit(stamp), F.col("key")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("response_id"),
        F.col("key").alias("customer_id"), "fetched_at", "status_code", "body")


def load_weather(spark: SparkSession, store: Store, responses: DataFrame) -> None:
    """Run bronze, silver and gold for a batch of weather responses."""
    checkpoint_root(spark)
    instant = dt.datetime.now(dt.timezone.utc)
    with StageRun(spark, store, "weather_bronze", "bronze") as run:
        landed = land_responses(spark, store, responses, "weather", "weather_bronze", weather.readable_object)
        run.message = "Landed the weather responses."

    with StageRun(spark, store, "weather_silver", "silver") as run:
        conditions = weather.weather_conditions(landed, F.lit(instant)).checkpoint()
        if conditions.isEmpty():
            run.message = "No weather conditions; silver kept as it was."
        else:
            weather.weather_silver(conditions).write.mode("overwrite").parquet(store.path("silver", "weather"))
            run.message = "Wrote every reported condition to silver."

    with StageRun(spark, store, "weather_gold", "gold") as run:
        source = weather.weather_dimension(conditions, F.lit(instant))
        assert_unique_keys(source, "customer_id")
        merge_dimension(spark, store, WEATHER_TABLE, source, "customer_id", WEATHER_COLUMNS, instant)
        run.message = "Merged the customer weather dimension."


def fetch_with_retry_rounds(spark: SparkSession, store: Store, requests: DataFrame, transport, rounds: int = 3,
                            backoff_seconds: float = 1.0, partitions: int = 8) -> DataFrame:
    """Request every customer's weather, then re-request transient failures in bounded rounds.

    Each round sends one attempt per pending request from the executors and
    lands the answers before deciding what is still pending, so no request is
    sent twice in a round.  Rounds are separated by exponential back-off.
    Returns one row per customer: the final ``status_code`` and ``body``,
    ``attempts`` and ``outcome`` (``ok``, ``failed`` for a permanent error, or
    ``gave_up`` when the rounds ran out).
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    base = store.path("landing", "weather_retry", f"run={stamp}")
    pending = requests.select("customer_id", "url").dropDuplicates(["customer_id"])
    transient = list(RETRYABLE | {TRANSPORT_ERROR})
    for round_no in range(1, rounds + 1):
        fetched = fetch_by_key(pending, "customer_id", "url", transport, partitions, max_attempts=1)
        fetched.withColumn("round", F.lit(round_no)).write.mode("errorifexists").parquet(f"{base}/round={round_no}")
        landed = spark.read.parquet(f"{base}/round={round_no}")
        retry = landed.where(F.col("status_code").isin(transient)).select(F.col("key").alias("customer_id"))
        pending = requests.join(retry, "customer_id", "left_semi").select("customer_id", "url")
        if round_no == rounds or retry.isEmpty():
            break
        time.sleep(backoff_seconds * (2 ** (round_no - 1)))
    answers = spark.read.parquet(base)
    final = answers.groupBy("key").agg(
        F.max(F.struct("round", "status_code", "body", "fetched_at")).alias("last"),
        F.count(F.lit(1)).alias("attempts"))
    return final.select(
        F.col("key").alias("customer_id"), F.col("last.fetched_at").alias("fetched_at"),
        F.col("last.status_code").alias("status_code"), F.col("last.body").alias("body"),
        F.col("attempts").cast("int").alias("attempts"),
        F.when(F.col("last.status_code") == 200, F.lit("ok"))
        .when(F.col("last.status_code").isin(transient), F.lit("gave_up")).otherwise(F.lit("failed"))
        .alias("outcome"))

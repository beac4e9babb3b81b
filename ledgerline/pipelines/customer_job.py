"""Load customer API responses into the customer dimension.

Stages: bronze lands each successful body as JSON text (one folder per load
and fetch day) and logs a failure per unusable response; silver writes the accepted
records and quarantine the rejected ones (unchanged, only when there are
any); gold merges the run's latest record per id into the dimension,
creating and registering it on the first run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerline.functions.columns import utc_date
from ledgerline.functions.schemas import CUSTOMER_COLUMNS
from ledgerline.operators.merge import upsert
from ledgerline.pipelines.store import CUSTOMERS_TABLE, QUARANTINE_TABLE, StageRun, Store, log_frame
from ledgerline.plans import customers
from ledgerline.session import checkpoint_root
from ledgerline.sources.rest import fetch_by_key


def land_responses(spark: SparkSession, store: Store, responses: DataFrame, feed: str, stage: str,
                   readable) -> DataFrame:
    """Land successful bodies as JSON text (one folder per load and fetch day) and log
    one failure row per unusable response.

    Returns the landed rows read back from storage, so later stages do not
    depend on the source being readable (or a fetch being repeated).
    """
    start = dt.datetime.now(dt.timezone.utc)
    base = store.path("bronze", feed, f"load_id={start.strftime('%Y%m%dT%H%M%S%f')}")
    rows = responses.withColumn("fetch_day", utc_date(F.col("fetched_at")))
    ok = rows.where(F.col("status_code") == 200)
    (ok.write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .partitionBy("fetch_day").json(base))
    failed = rows.where(~F.coalesce(readable(F.col("status_code"), F.col("body")), F.lit(False)))
    message = F.concat(F.lit("Response "), F.col("response_id").cast("string"),
                       F.when(F.col("status_code") != 200,
                              F.concat(F.lit(" failed with status "), F.col("status_code").cast("string")))
                       .otherwise(F.lit(" has an unreadable body")))
    store.append_log(failed.select(*log_frame(store, stage, "bronze", F.lit("fail"), start, message,
                                              F.lit(None).cast("string"))))
    schema = T.StructType(list(responses.schema.fields) + [T.StructField("fetch_day", T.DateType())])
    return spark.read.schema(schema).json(base).drop("fetch_day")


def merge_dimension(spark: SparkSession, store: Store, spec, source: DataFrame, key: str,
                    columns: list[str], instant: dt.datetime) -> None:
    """Create the dimension from ``source`` on the first run, merge on ``key`` later."""
    current = store.read(spark, spec)
    if current is None:
        store.write_version(spark, spec, source)
    else:
        store.write_version(spark, spec, upsert(current, source, key, columns, F.lit(instant)))


def load_customers(spark: SparkSession, store: Store, responses: DataFrame, one_batch: bool = False) -> None:
    """Run bronze, silver with quarantine, and gold for customer API responses.

    Each response is a batch of its own, or all are one: that decides which rows count as updated.
    """
    checkpoint_root(spark)
    instant = dt.datetime.now(dt.timezone.utc)
    with StageRun(spark, store, "customer_bronze", "bronze") as run:
        landed = land_responses(spark, store, responses, "customers", "customer_bronze",
                                customers.readable_page)
        run.message = "Landed the customer API responses."

    with StageRun(spark, store, "customer_silver", "silver") as run:
        # Parsed once and saved to the checkpoint folder: silver, quarantine and gold all read it.
        checked = customers.checked_customers(landed, F.lit(instant)).checkpoint()
        accepted = customers.customer_silver(checked)
        if accepted.isEmpty():
            run.message = "No accepted customer records; silver kept as it was."
        else:
            accepted.write.mode("overwrite").parquet(store.path("silver", "customers"))
            run.message = "Wrote accepted customer records to silver."
        rejected = customers.customer_quarantine(checked)
        if not rejected.isEmpty():
            rejected.write.mode("append").parquet(store.path(QUARANTINE_TABLE.folder))
            store.register(spark, QUARANTINE_TABLE, store.path(QUARANTINE_TABLE.folder))
            spark.catalog.refreshTable(store.table_name(QUARANTINE_TABLE))

    with StageRun(spark, store, "customer_gold", "gold") as run:
        source = customers.customer_dimension(checked, F.lit(instant), one_batch)
        merge_dimension(spark, store, CUSTOMERS_TABLE, source, "id", CUSTOMER_COLUMNS, instant)
        run.message = "Merged the customer dimension."


def pages_folder(store: Store, refresh: str) -> str:
    """Answers of one refresh, as they came."""
    return store.path("landing", "customers", f"refresh={refresh}")


def fetch_customer_pages(spark: SparkSession, store: Store, refresh: str, pages: DataFrame, transport,
                         partitions: int = 4, max_attempts: int = 4, backoff_seconds: float = 0.5) -> DataFrame:
    """Fetch the customer API's ``pages`` (``url``) from the executors and land the answers.

    A page is requested until it answers with 200, ``max_attempts`` times at most.  Pages
    that an earlier attempt at the same ``refresh`` has landed are not requested again.
    Returns rows shaped like recorded responses (``response_id``, ``request_url``,
    ``fetched_at``, ``status_code``, ``body``), one per page: its good answer, else its last failure.
    """
    folder = pages_folder(store, refresh)
    number = F.xxhash64("url").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    wanted = pages.select(number.alias("key"), "url").distinct()
    try:
        landed = spark.read.parquet(folder).where("status_code = 200").select("key")
        missing = wanted.join(landed, "key", "left_anti")
    except AnalysisException:
        missing = wanted
    missing = missing.checkpoint()  # the folder that it is computed from is about to change
    fetched = fetch_by_key(missing, "key", "url", transport, partitions, max_attempts, backoff_seconds, until_ok=True)
    fetched.join(missing, "key").write.mode("append").parquet(folder)
    best = F.struct((F.col("status_code") == 200).alias("ok"), "fetched_at", "status_code", "body", "answer_id")
    answers = spark.read.parquet(folder).groupBy("key", F.col("url").alias("request_url")).agg(F.max(best).alias("a"))
    own_number = F.xxhash64(F.lit(refresh), F.col("key")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return answers.select(F.coalesce("a.answer_id", own_number).alias("response_id"), "request_url",
                          "a.fetched_at", "a.status_code", "a.body")


def refresh_customers(spark: SparkSession, store: Store, refresh: str, pages: DataFrame, transport, **fetching) -> None:
    """One refresh: fetch all pages and merge them into the customer dimension as one batch.

    ``refresh`` names it (a date, say), so that a refresh that was stopped goes on with the
    pages it lacks.  Customers on pages that stay missing keep their row.
    """
    checkpoint_root(spark)
    load_customers(spark, store, fetch_customer_pages(spark, store, refresh, pages, transport, **fetching), one_batch=True)

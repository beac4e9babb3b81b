"""Load every active feed as its config row says.

The config row alone decides where a feed's zones lie, what its table and its stages are
called and which files belong to it.  Rows that are inactive are skipped; rows that leave
open what to load are refused with an audit row, and their tables stay as they are.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from ledgerline.pipelines.config_job import load_feed_config
from ledgerline.pipelines.customer_job import load_customers
from ledgerline.pipelines.sales_job import load_sales
from ledgerline.pipelines.store import CUSTOMERS_TABLE, SALES_TABLE, WEATHER_TABLE, Store
from ledgerline.pipelines.weather_job import load_weather
from ledgerline.plans.config import LOADABLE, ZONE_COLUMNS, feed_outcomes
from ledgerline.sources.tables import Inputs

TARGETS = {"sales": SALES_TABLE, "customer": CUSTOMERS_TABLE, "weather": WEATHER_TABLE}
REFUSED = {"unclear": "Refused feed {}: a stage name is missing, or another active row has the same source or stage.",
           "unsupported": "Refused feed {}: there is no load for this source."}
OUTCOMES = "config_key int, source string, target_table string, outcome string, n_rows long"


def feed_store(store: Store, feed: Row) -> Store:
    """The store as one feed sees it: zones, table and stages as its config row names them."""
    spec = TARGETS[feed.source]
    stages = tuple((f"{feed.source}_{zone}", feed[column]) for zone, column in ZONE_COLUMNS.items())
    table = f"{feed.target_schema or store.database}.{feed.target_table or spec.name}"
    return replace(store, feed_folder=feed.adls_path or "", tables=((spec.name, table),), stages=stages)


def load_feed(spark: SparkSession, store: Store, feed: Row, inputs: Inputs) -> int:
    """Run one feed's stages; returns how many rows its table then has."""
    own = feed_store(store, feed)
    if feed.source == "sales":
        fits = F.lit(True) if feed.source_file_name is None else F.col("file_name").rlike(
            f"^{fnmatch.translate(feed.source_file_name)}")
        load_sales(spark, own, inputs.sale_files.where(fits), inputs.sale_rows, inputs.delivery_contract)
    elif feed.source == "customer":
        answers = inputs.customer_responses
        if feed.endpoint_if_api is not None:
            answers = answers.where(F.col("request_url").startswith(feed.endpoint_if_api))
        load_customers(spark, own, answers)
    else:
        load_weather(spark, own, inputs.weather_responses)
    table = own.read(spark, TARGETS[feed.source])
    return 0 if table is None else table.count()


def load_feeds(spark: SparkSession, store: Store, inputs: Inputs) -> DataFrame:
    """Load the config, then every feed it activates, customers before weather.

    Returns one row per config row with its ``outcome`` and, for a loaded feed, ``n_rows``.
    """
    config = load_feed_config(spark, store, inputs.feed_config)
    rows = feed_outcomes(config).collect()  # one row per feed
    results = []
    for feed in sorted(rows, key=lambda r: LOADABLE.index(r.source) if r.outcome == "load" else -1):
        if feed.outcome in REFUSED:
            store.log_rows(spark, "feed_selection", "config", "fail", dt.datetime.now(dt.timezone.utc),
                           REFUSED[feed.outcome].format(feed.source))
        loaded = feed.outcome == "load"
        results.append((feed.config_key, feed.source, feed.target_table, "loaded" if loaded else feed.outcome,
                        load_feed(spark, store, feed, inputs) if loaded else None))
    return spark.createDataFrame(results, OUTCOMES)

"""Load the feed config into its typed table and make sure the audit log exists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.functions.schemas import FEED_CONFIG
from ledgerline.pipelines.store import FEED_CONFIG_TABLE, StageRun, Store
from ledgerline.plans.config import typed_feed_config

STAGE = "feed_config_load"


def merge_config(current: DataFrame, incoming: DataFrame, load_day: dt.date,
                 reset_watermark: bool = False) -> DataFrame:
    """Upsert config rows on ``config_key``.

    A matched row takes the file's values with ``updated_date`` = the load day
    and keeps its stored ``last_load_date`` unless a reset is asked, so that
    reloading the file cannot move a feed's watermark backwards by accident.
    """
    cols = [f.name for f in FEED_CONFIG.fields]
    t = current.select(*cols).withColumn("_in_t", F.lit(True)).alias("t")
    s = incoming.select(*cols).withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, F.col("t.config_key") == F.col("s.config_key"), "full_outer")
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    matched = in_s & F.coalesce(F.col("t._in_t"), F.lit(False))
    out = []
    for c in cols:
        value = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        if c == "updated_date":
            value = F.when(matched, F.lit(load_day)).otherwise(value)
        if c == "last_load_date" and not reset_watermark:
            value = F.when(matched, F.col(f"t.{c}")).otherwise(value)
        out.append(value.alias(c))
    return joined.select(*out)


def load_feed_config(spark: SparkSession, store: Store, raw_config: DataFrame,
                     reset_watermark: bool = False) -> DataFrame:
    """Create the database, the audit log and the config table if absent, then upsert the config."""
    store.ensure_database(spark)
    store.ensure_run_log(spark)
    with StageRun(spark, store, STAGE, "config") as run:
        incoming = typed_feed_config(raw_config)
        current = store.read(spark, FEED_CONFIG_TABLE)
        rows = incoming if current is None else merge_config(
            current, incoming, dt.datetime.now(dt.timezone.utc).date(), reset_watermark)
        store.write_version(spark, FEED_CONFIG_TABLE, rows)
        run.message = "Loaded the feed config."
    return store.read(spark, FEED_CONFIG_TABLE)


def update_where(spark: SparkSession, store: Store, spec, predicate: Column, assignments: dict[str, Column]) -> None:
    """Set columns on the rows that match ``predicate``, as a new version of a rewritten table."""
    table = store.read(spark, spec)
    updated = table.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})
    store.write_version(spark, spec, updated)


def set_watermark(spark: SparkSession, store: Store, source: str, watermark: dt.date) -> None:
    """Move the active row of ``source`` to a new ``last_load_date`` (a new config version)."""
    active = (F.col("source") == source) & F.coalesce(F.col("is_active"), F.lit(False))
    update_where(spark, store, FEED_CONFIG_TABLE, active, {"last_load_date": F.lit(watermark).cast("date")})

"""The feed config: typing it and resolving which row drives each stage job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.functions.columns import parse_day, parse_flag
from ledgerline.functions.schemas import CONFIG_TEXT_COLUMNS

ZONE_COLUMNS = {"bronze": "bronze_nb", "silver": "silver_nb", "gold": "gold_nb"}


def typed_feed_config(raw: DataFrame) -> DataFrame:
    """Type the config as delivered: dates and the active flag become typed values.

    Text columns keep their values exactly.  Dates are ``yyyy-M-d`` text, and
    anything else is NULL; the flag accepts the usual spellings of yes and no.
    """
    return raw.select(
        F.col("config_key").cast("int").alias("config_key"),
        *[F.col(c).cast("string").alias(c) for c in CONFIG_TEXT_COLUMNS],
        parse_day(F.col("last_load_date")).alias("last_load_date"),
        parse_flag(F.col("is_active")).alias("is_active"),
        parse_day(F.col("created_date")).alias("created_date"),
        parse_day(F.col("updated_date")).alias("updated_date"),
    )


def active_feed(config: DataFrame, source: str) -> DataFrame:
    """Active config rows of one source (normally exactly one)."""
    return config.where((F.col("source") == source) & F.coalesce(F.col("is_active"), F.lit(False)))


def feed_setting(config: DataFrame, source: str, column: str):
    """One setting of the single active row of ``source``; None when there is no such row.

    Config is a handful of rows, so reading one value to the driver is cheap.
    Several active rows for one source are an error rather than a silent pick.
    """
    rows = active_feed(config, source).select(column).limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"more than one active config row for source {source!r}")
    return rows[0][0] if rows else None


def sales_start_watermark(config: DataFrame) -> dt.date | None:
    """``last_load_date`` of the active sales feed."""
    return feed_setting(config, "sales", "last_load_date")


def feed_setting_column(config: DataFrame, source: str, column: str) -> Column:
    """One setting of the active row of ``source`` as a scalar subquery (NULL when absent).

    The value is read while the query runs, not while it is built; several
    active rows make the query fail.
    """
    return active_feed(config, source).select(column).scalar()


class StageConfigError(LookupError):
    """A stage job does not resolve to exactly one active config row."""


def config_for_stage(config: DataFrame, zone: str, stage: str):
    """The single active config row that drives ``stage`` in ``zone`` (a Row).

    Inactive rows are skipped; no row or several active rows are an error
    rather than a silent pick.
    """
    column = ZONE_COLUMNS[zone]
    rows = (config.where((F.col(column) == stage) & F.coalesce(F.col("is_active"), F.lit(False)))
            .limit(2).collect())
    if len(rows) != 1:
        raise StageConfigError(f"{len(rows)} active config rows drive {zone} stage {stage!r}")
    return rows[0]


def stage_config_lookup(config: DataFrame) -> DataFrame:
    """For every stage job name and zone, the single active row that drives it.

    ``status`` is ``ok`` (exactly one active row), ``missing`` or ``ambiguous``;
    inactive rows never resolve a stage even when they share its name.
    """
    stages = None
    for zone, column in ZONE_COLUMNS.items():
        part = config.select(F.col(column).alias("stage_name"), F.lit(zone).alias("zone"),
                             "config_key", F.coalesce(F.col("is_active"), F.lit(False)).alias("active"))
        stages = part if stages is None else stages.unionByName(part)
    return (stages.where(F.col("stage_name").isNotNull())
            .groupBy("stage_name", "zone")
            .agg(F.count(F.when(F.col("active"), 1)).alias("n_active"),
                 F.max(F.when(F.col("active"), F.col("config_key"))).alias("active_key"))
            .select("stage_name", "zone",
                    F.when(F.col("n_active") == 1, F.col("active_key")).cast("int").alias("config_key"),
                    F.col("n_active").cast("bigint").alias("n_active"),
                    F.when(F.col("n_active") == 1, "ok").when(F.col("n_active") == 0, "missing")
                    .otherwise("ambiguous").alias("status")))


LOADABLE = ("sales", "customer", "weather")  # in the order in which their loads depend on each other


def feed_outcomes(config: DataFrame, supported: tuple[str, ...] = LOADABLE) -> DataFrame:
    """What a refresh does with every config row: ``inactive``, ``unclear``, ``unsupported`` or ``load``.

    An active row is unclear when it lacks a stage name, or shares its source or a stage
    name of the same zone with another active row: nothing then says which of them counts.
    """
    active = F.coalesce(F.col("is_active"), F.lit(False))

    def shared(column: str) -> Column:
        return F.col(column).isNotNull() & (F.count_if(active).over(Window.partitionBy(column)) > 1)

    unclear = shared("source")
    for column in ZONE_COLUMNS.values():
        unclear = unclear | F.col(column).isNull() | shared(column)
    supported_source = F.coalesce(F.col("source").isin(*supported), F.lit(False))
    return config.withColumn("outcome", F.when(~active, "inactive").when(unclear, "unclear")
                             .when(~supported_source, "unsupported").otherwise("load"))

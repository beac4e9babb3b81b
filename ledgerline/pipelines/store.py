"""Where the loads keep their data, and how tables are created, rewritten and logged.

Layout under one shared root folder:

``bronze/<feed>``, ``silver/<feed>``
    raw landings and cleaned increments, partitioned by run;
``gold/sales``
    the append-only fact, partitioned by ``part_year`` and ``part_month``;
``gold/customers``, ``gold/customer_weather``, ``config/feed_config``
    rewritten tables, kept as numbered versions (``v000001``...) with an
    append-only ``_versions`` list.  A rewrite computes the new contents from
    the current version and writes the next one, so a job never overwrites
    the folder it is reading; the catalog table is then pointed at it;
``config/run_log``
    the append-only audit log of stage runs;
``quarantine/customers``
    rejected customer records, unchanged.

Parquet gives no multi-writer transactions: one writer per table is assumed.
A crash can leave an unlisted version folder or a partly appended fact batch;
the loads are written so that re-running them is safe (see ``sales_job``).
"""

from __future__ import annotations

import contextlib
import datetime as dt
import traceback
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ledgerline.functions.columns import scrub_message
from ledgerline.functions.schemas import (CUSTOMER_DIMENSION, FEED_CONFIG, PARTITION_COLUMNS, RUN_LOG,
                                          SALES_FACT, WEATHER_DIMENSION)
from ledgerline.session import local_path

QUARANTINE = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("position", T.IntegerType())]
    + list(CUSTOMER_DIMENSION.fields)
    + [T.StructField("data_quality", T.StringType()), T.StructField("quality_violation", T.StringType())])


FEED_ZONES = ("landing", "bronze", "silver", "gold", "quarantine")


@dataclass(frozen=True)
class TableSpec:
    """A catalog table kept by the loads."""

    name: str
    folder: str
    schema: T.StructType
    versioned: bool = False
    partition_by: tuple[str, ...] = ()


FEED_CONFIG_TABLE = TableSpec("feed_config", "config/feed_config", FEED_CONFIG, versioned=True)
RUN_LOG_TABLE = TableSpec("run_log", "config/run_log", RUN_LOG)
SALES_TABLE = TableSpec("sales", "gold/sales", SALES_FACT, partition_by=tuple(PARTITION_COLUMNS))
CUSTOMERS_TABLE = TableSpec("customers", "gold/customers", CUSTOMER_DIMENSION, versioned=True)
WEATHER_TABLE = TableSpec("customer_weather", "gold/customer_weather", WEATHER_DIMENSION, versioned=True)
QUARANTINE_TABLE = TableSpec("customer_quarantine", "quarantine/customers", QUARANTINE)

ALL_TABLES = (FEED_CONFIG_TABLE, SALES_TABLE, CUSTOMERS_TABLE, QUARANTINE_TABLE, WEATHER_TABLE, RUN_LOG_TABLE)

VERSIONS = T.StructType([T.StructField("version", T.IntegerType()),
                         T.StructField("location", T.StringType()),
                         T.StructField("committed_at", T.TimestampType()),
                         T.StructField("tag", T.StringType())])


def one_row(spark: SparkSession, schema: T.StructType, *values) -> DataFrame:
    """A single row to append to a small table; unlike ``createDataFrame``, it takes no Python worker."""
    return spark.range(0, 1, 1, 1).select(*[
        F.lit(value).cast(field.dataType).alias(field.name) for field, value in zip(schema.fields, values)])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass(frozen=True)
class Store:
    """A root folder for the zones and the catalog database that names its tables.

    A feed can keep its zones in a folder of its own (``feed_folder``, below the root)
    and have its own names for tables (``schema.table``) and stages; config and audit log
    stay shared.
    """

    root: str
    database: str = "retail_sales"
    project: str = "retail"
    feed_folder: str = ""
    tables: tuple[tuple[str, str], ...] = ()
    stages: tuple[tuple[str, str], ...] = ()

    def path(self, *parts: str) -> str:
        own = [self.feed_folder.strip("/")] if self.feed_folder and parts[0].split("/")[0] in FEED_ZONES else []
        return "/".join([self.root.rstrip("/"), *own, *parts])

    def table_name(self, spec: TableSpec) -> str:
        return dict(self.tables).get(spec.name, f"{self.database}.{spec.name}")

    def stage_name(self, stage: str) -> str:
        return dict(self.stages).get(stage, stage)

    def qualified(self, spec: TableSpec) -> str:
        return ".".join(f"`{part}`" for part in self.table_name(spec).split("."))

    # --- catalog -----------------------------------------------------------------

    def ensure_database(self, spark: SparkSession, database: str | None = None) -> None:
        database = database or self.database
        folder = self.path("_catalog" if database == self.database else f"_catalog_{database}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")

    def exists(self, spark: SparkSession, spec: TableSpec) -> bool:
        """Whether the catalog has the table; an entry that points at another store's folder is taken out."""
        if not spark.catalog.tableExists(self.table_name(spec)):
            return False
        if spec.name in dict(self.tables):
            location = (spark.sql(f"DESCRIBE FORMATTED {self.qualified(spec)}").where("col_name = 'Location'")
                        .first()["data_type"])
            if f"{local_path(self.path(spec.folder))}/" not in f"{local_path(location)}/":
                spark.sql(f"DROP TABLE {self.qualified(spec)}")  # an external table: its files stay
                return False
        return True

    def register(self, spark: SparkSession, spec: TableSpec, location: str | None = None) -> None:
        """Create the table over its folder if it is absent; make every partition visible."""
        self.ensure_database(spark, self.table_name(spec).split(".")[0])
        self.exists(spark, spec)
        location = location or self.current_location(spark, spec)
        if location is None:
            return
        cols = [f for f in spec.schema.fields if f.name not in spec.partition_by]
        parts = [f for f in spec.schema.fields if f.name in spec.partition_by]
        ddl = _ddl(T.StructType(cols + parts))
        partitioned = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(spec)} ({ddl}) USING parquet"
                  f"{partitioned} LOCATION '{location}'")
        if spec.partition_by:
            spark.catalog.recoverPartitions(self.table_name(spec))
        spark.catalog.refreshTable(self.table_name(spec))

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame | None:
        """The table's current rows, or None when it was never written."""
        if not self.exists(spark, spec):
            if self.current_location(spark, spec) is None:
                return None
            self.register(spark, spec)
        return spark.table(self.table_name(spec))

    # --- versions of rewritten tables -----------------------------------------------

    def current_location(self, spark: SparkSession, spec: TableSpec, skip_tag: str | None = None) -> str | None:
        """Folder of the table's current contents (for a rewritten table, its newest version).

        ``skip_tag`` ignores versions written under that tag, so a replayed
        micro-batch reads the table as it was before its own first attempt.
        """
        base = self.path(spec.folder)
        if not spec.versioned:
            try:
                spark.read.schema(spec.schema).parquet(base)
            except AnalysisException:
                return None
            return base
        try:
            versions = spark.read.schema(VERSIONS).parquet(f"{base}/_versions")
            if skip_tag is not None:
                versions = versions.where(~F.coalesce(F.col("tag") == skip_tag, F.lit(False)))
            latest = versions.orderBy(F.col("version").desc()).select("location").limit(1).collect()
        except AnalysisException:
            return None
        return latest[0][0] if latest else None

    def read_version(self, spark: SparkSession, spec: TableSpec, skip_tag: str) -> DataFrame | None:
        """The newest version not written under ``skip_tag`` (None when there is none)."""
        location = self.current_location(spark, spec, skip_tag)
        if location is None:
            return None
        return spark.read.schema(spec.schema).parquet(location)

    def write_version(self, spark: SparkSession, spec: TableSpec, rows: DataFrame, tag: str | None = None) -> str:
        """Write the next version of a rewritten table and point the catalog at it."""
        base = self.path(spec.folder)
        try:
            versions = spark.read.schema(VERSIONS).parquet(f"{base}/_versions").agg(F.max("version")).first()[0]
        except AnalysisException:
            versions = None
        version = (versions or 0) + 1
        # A stopped write leaves its folder behind; a name of its own keeps it out of later writes' way.
        location = f"{base}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        rows.select(*[f.name for f in spec.schema.fields]).write.mode("errorifexists").parquet(location)
        spark.createDataFrame([(version, location, dt.datetime.now(dt.timezone.utc), tag)], VERSIONS) \
            .coalesce(1).write.mode("append").parquet(f"{base}/_versions")
        if self.exists(spark, spec):
            spark.sql(f"ALTER TABLE {self.qualified(spec)} SET LOCATION '{location}'")
            spark.catalog.refreshTable(self.table_name(spec))
        else:
            self.register(spark, spec, location)
        return location

    # --- audit log -----------------------------------------------------------------

    def ensure_run_log(self, spark: SparkSession) -> None:
        """Create the empty audit log table if it is absent."""
        base = self.path(RUN_LOG_TABLE.folder)
        if self.current_location(spark, RUN_LOG_TABLE) is None:
            one_row(spark, RUN_LOG, *[None] * len(RUN_LOG)).where("false").write.mode("append").parquet(base)
        self.register(spark, RUN_LOG_TABLE, base)

    def append_log(self, rows: DataFrame) -> None:
        """Append audit rows (``RUN_LOG`` columns); failure messages are scrubbed of odd characters."""
        clean = rows.withColumn(
            "log_message",
            F.when(F.col("notebook_status") == "fail", scrub_message(F.col("log_message")))
            .otherwise(F.col("log_message")))
        # Rebalance lets adaptive execution write one file for a few rows and several
        # for many (failure rows per API response grow with the data).
        clean.select(*[f.name for f in RUN_LOG.fields]).hint("rebalance") \
            .write.mode("append").parquet(self.path(RUN_LOG_TABLE.folder))
        spark = rows.sparkSession
        if self.exists(spark, RUN_LOG_TABLE):
            spark.catalog.refreshTable(self.table_name(RUN_LOG_TABLE))

    def log_rows(self, spark: SparkSession, stage: str, zone: str, status: str, start: dt.datetime,
                 message: str, file_name: str | None = None) -> None:
        """Append one audit row for a stage run."""
        end, stage = dt.datetime.now(dt.timezone.utc), self.stage_name(stage)
        self.append_log(one_row(spark, RUN_LOG, self.project, file_name, stage, f"/jobs/{zone}/{stage}", status, zone,
                                start, end, message))


class StageRun:
    """Times one stage run and appends its audit row; on an error it logs, then re-raises."""

    def __init__(self, spark: SparkSession, store: Store, stage: str, zone: str, file_name: str | None = None):
        self.spark, self.store, self.stage, self.zone, self.file_name = spark, store, stage, zone, file_name
        self.message = f"{stage} finished."

    def __enter__(self) -> "StageRun":
        self.start = dt.datetime.now(dt.timezone.utc)
        return self

    def __exit__(self, exc_type, exc, tb) -> bool:
        if exc is None:
            self.store.log_rows(self.spark, self.stage, self.zone, "success", self.start, self.message,
                                self.file_name)
            return False
        detail = "".join(traceback.format_exception_only(exc_type, exc)).strip()
        self.store.log_rows(self.spark, self.stage, self.zone, "fail", self.start, detail, self.file_name)
        return False


@contextlib.contextmanager
def failure_logged(spark: SparkSession, store: Store, stage: str, zone: str, file_name: str | None = None):
    """Append a fail row for the stage if the block raises, then re-raise; yields the start instant."""
    start = dt.datetime.now(dt.timezone.utc)
    try:
        yield start
    except Exception as exc:
        detail = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        store.log_rows(spark, stage, zone, "fail", start, detail, file_name)
        raise


def log_frame(store: Store, stage: Column | str, zone: Column | str, status: Column, start: dt.datetime,
              message: Column, file_name: Column) -> list[Column]:
    """Column list that shapes per-file rows of a DataFrame as audit rows."""
    stage_col = F.lit(store.stage_name(stage)) if isinstance(stage, str) else stage
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return [F.lit(store.project).alias("project_name"), file_name.alias("file_name"),
            stage_col.alias("notebook_name"),
            F.concat(F.lit("/jobs/"), zone_col, F.lit("/"), stage_col).alias("notebook_path"),
            status.alias("notebook_status"), zone_col.alias("zone"), F.lit(start).alias("start_time"),
            F.current_timestamp().alias("end_time"), message.alias("log_message")]

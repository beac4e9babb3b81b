"""Load delivered sales files into the monthly partitioned fact, run by run.

A run is one UTC delivery day.  For the days it is asked to load, the job

1. checks every delivered file against the contract and logs each rejected one
   (bronze stage): conforming files land unchanged as delimited text with a
   header, one folder per run day;
2. keeps the lines dated strictly after the watermark in force for each run
   and writes them with audit and partition columns as Parquet, one folder
   per run day (silver stage);
3. reads those increments back and appends them to the fact, partitioned by
   ``part_year`` and ``part_month``, creating and registering the table on
   the first run; then moves the sales watermark in the config table to the
   greatest date now in the fact.

Every stage logs one success per run.

A backlog of days loads in one pass (see ``ledgerline.operators.watermark``),
which equals loading the days one at a time.  Restarts are safe: the job
first completes an append that stopped half way, then resumes at the first run
day with a file that no load has settled.  The watermark it starts from is never
below the fact's own latest order date, so a run whose append finished before a
crash adds nothing when it is replayed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerline.functions.columns import audit_columns, partition_columns, utc_date
from ledgerline.functions.schemas import SALE_LINE_COLUMNS
from ledgerline.pipelines.compaction import finish_compactions
from ledgerline.pipelines.config_job import set_watermark
from ledgerline.pipelines.recalls import without_recalled
from ledgerline.pipelines.store import FEED_CONFIG_TABLE, SALES_TABLE, Store, failure_logged, log_frame, one_row
from ledgerline.plans import sales
from ledgerline.plans.config import active_feed, sales_start_watermark
from ledgerline.session import checkpoint_root
from ledgerline.sources.deliveries import list_files, read_deliveries

SETTLED = "file_id long"
APPENDS = T.StructType([T.StructField("increment", T.StringType()), T.StructField("complete", T.BooleanType())])
REPAIRS = "lh_created_date timestamp"
BRONZE, SILVER, GOLD = "sales_bronze", "sales_silver", "sales_gold"


@dataclass(frozen=True)
class SalesLoadResult:
    run_days: list[dt.date]
    watermark: dt.date | None


def fact_latest_date(spark: SparkSession, store: Store, mark: dt.date | None) -> dt.date | None:
    """Greatest order date that loads brought into the fact, if it is after ``mark``.

    Months before the mark are not read.  Lines of repaired files don't count: they are
    added whatever their date and must not hold back later deliveries.
    """
    fact = store.read(spark, SALES_TABLE)
    if fact is None:
        return None
    if mark is not None:
        year, month = F.col("part_year"), F.col("part_month")
        fact = fact.where(((year > mark.year) | ((year == mark.year) & (month >= mark.month))) & (F.col("order_date") > mark))
    try:
        repairs = spark.read.schema(REPAIRS).parquet(repairs_folder(store))
        fact = fact.join(F.broadcast(repairs), "lh_created_date", "left_anti")  # one row per repair
    except AnalysisException:
        pass
    return fact.agg(F.max("order_date")).first()[0]


def repairs_folder(store: Store) -> str:
    """Small table with the instant of each repair of rejected files, which all its fact rows carry."""
    return store.path("silver", "sales_repairs")


def pending_run_days(spark: SparkSession, store: Store, verdicts: DataFrame) -> list[dt.date]:
    """Delivery days from the first day that still has an unsettled file, in order.

    A file is settled once a load has taken or rejected it.  Files are known by
    their id, as a later delivery may reuse a file name.
    """
    days = [r[0] for r in verdicts.select("delivered_day").distinct().orderBy("delivered_day").collect()]
    try:
        settled = spark.read.schema(SETTLED).parquet(settled_folder(store)).distinct()
    except AnalysisException:
        return days
    first_open = verdicts.join(settled, "file_id", "left_anti").agg(F.min("delivered_day")).first()[0]
    if first_open is None:
        return []
    return [d for d in days if d >= first_open]


def settled_folder(store: Store) -> str:
    """Small table with the ids of all files that loads have taken or rejected."""
    return store.path("bronze", "settled_sales_files")


def _day_frame(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], "run_day date")


def land_bronze(store: Store, plan: sales.SalesRuns, start: dt.datetime, report: DataFrame) -> None:
    """Write conforming files' lines per run day and log every rejected file with its differences."""
    accepted = plan.lines.where(F.col("conforms")).select("file_id", *SALE_LINE_COLUMNS, "run_day")
    (accepted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_day").option("header", "true").option("compression", "gzip").csv(store.path("bronze", "sales")))
    differences = F.concat_ws(
        "; ",
        F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing "), F.concat_ws(", ", "missing_columns"))),
        F.when(F.size("extra_columns") > 0, F.concat(F.lit("extra "), F.concat_ws(", ", "extra_columns"))),
        F.when(F.size("retyped_columns") > 0, F.concat(F.lit("retyped "), F.concat_ws(", ", "retyped_columns"))))
    message = F.concat(F.lit("Schema of file "), F.col("file_name"), F.lit(" does not match the contract: "),
                       F.when(differences == "", F.lit("reordered columns")).otherwise(differences))
    store.append_log(report.where(~F.col("conforms")).select(
        *log_frame(store, BRONZE, "bronze", F.lit("fail"), start, message, F.col("file_name"))))


def log_runs(store: Store, stage: str, zone: str, run_files: DataFrame, start: dt.datetime, done: str) -> None:
    """One success row for each run day of a finished stage."""
    per_run = run_files.groupBy("delivered_day").agg(F.count_if("conforms").alias("n"))
    message = F.concat(F.lit(f"{done} of run "), F.col("delivered_day").cast("string"), F.lit(": "),
                       F.col("n").cast("string"), F.lit(" accepted files."))
    store.append_log(per_run.select(*log_frame(store, stage, zone, F.lit("success"), start, message,
                                               F.lit(None).cast("string"))))


def silver_folder(store: Store, instant: dt.datetime) -> str:
    """Each load writes its increments under its own folder, one sub-folder per run day."""
    return store.path("silver", "sales", f"load_id={instant.strftime('%Y%m%dT%H%M%S%f')}")


def write_silver(store: Store, plan: sales.SalesRuns, instant: dt.datetime) -> None:
    """Write each run's increment (loaded lines with audit and partition columns)."""
    increment = (plan.lines.where(F.col("status") == sales.LOADED)
                 .select(*SALE_LINE_COLUMNS, "run_day")
                 .withColumns(audit_columns(F.lit(instant)))
                 .withColumns(partition_columns(F.col("order_date"))))
    increment.write.mode("errorifexists").partitionBy("run_day").parquet(silver_folder(store, instant))


def write_silver_day(spark: SparkSession, store: Store, sale_files: DataFrame, sale_rows: DataFrame,
                     delivery_contract: DataFrame, run_day: dt.date | None = None) -> DataFrame:
    """The silver stage on its own: one delivery day's increment above the configured watermark.

    The increment is written to ``silver/sales_day/run_day=<day>`` even when it
    is empty (an empty write keeps the schema, so readers see zero rows rather
    than a missing folder).  ``run_day`` defaults to the latest delivery day.
    Returns the written rows read back.
    """
    config = store.read(spark, FEED_CONFIG_TABLE)
    if config is None:
        raise RuntimeError("the feed config is not loaded; run load_feed_config first")
    header, types = sales.contract_of(delivery_contract)
    verdicts = sales.file_verdicts(sale_files, header, types)
    day = run_day or sale_files.select(F.max(utc_date(F.col("delivered_at")))).first()[0]
    target = store.path("silver", "sales_day", f"run_day={day.isoformat()}")
    with failure_logged(spark, store, SILVER, "silver") as start:
        increment = sales.sales_silver(sale_rows, verdicts, day, sales_start_watermark(config), F.lit(start))
        increment.write.mode("overwrite").parquet(target)
        store.log_rows(spark, SILVER, "silver", "success", start, f"Wrote the increment of {day} to silver.")
    return spark.read.schema(SALES_TABLE.schema).parquet(target)


def append_gold(spark: SparkSession, store: Store, instant: dt.datetime, files: DataFrame | None = None) -> None:
    """Append this load's written increments to the fact."""
    append_increment(spark, store, silver_folder(store, instant), files)


def append_increment(spark: SparkSession, store: Store, increment: str, files: DataFrame | None = None) -> None:
    """Append a written increment, noting when the append begins and when it is complete.

    ``files`` (``run_day``, ``file``) names the runs that share data files; by default all do.
    """
    note_append(spark, store, increment, False)
    rows = spark.read.schema(SALES_TABLE.schema).parquet(increment)
    if files is None:
        append_rows(spark, store, rows.select(*sales.FACT_COLUMNS))
    else:
        # A task has the rows of one file and of every twelfth month, so no two files are merged.
        month = F.coalesce(F.col("part_month"), F.lit(0)) % 12
        dealt = rows.join(F.broadcast(files), "run_day").withColumn("task", (F.col("file") * 12 + month).cast("int"))
        n_tasks = 12 * (files.agg(F.max("file")).first()[0] + 1)
        write_fact(spark, store, dealt.repartitionById(n_tasks, F.col("task")).select(*sales.FACT_COLUMNS))
    note_append(spark, store, increment, True)


def is_appended(spark: SparkSession, store: Store, increment: str) -> bool:
    try:
        notes = spark.read.schema(APPENDS).parquet(appends_folder(store))
        return not notes.where((F.col("increment") == increment) & F.col("complete")).isEmpty()
    except AnalysisException:
        return False


def append_rows(spark: SparkSession, store: Store, rows: DataFrame) -> None:
    # One task per monthly partition would serialise a hot month; rebalance spreads
    # the rows over right-sized files instead.
    write_fact(spark, store, rows.hint("rebalance", *SALES_TABLE.partition_by))


def write_fact(spark: SparkSession, store: Store, rows: DataFrame) -> None:
    """Append rows to the fact, in files as the rows are dealt to tasks."""
    (rows.write.mode("append")
     .partitionBy(*SALES_TABLE.partition_by).parquet(store.path(SALES_TABLE.folder)))
    store.register(spark, SALES_TABLE, store.path(SALES_TABLE.folder))


def appends_folder(store: Store) -> str:
    """Small table of fact appends: one row when an append begins, one when it is complete."""
    return store.path("silver", "sales_appends")


def note_append(spark: SparkSession, store: Store, increment: str, complete: bool) -> None:
    one_row(spark, APPENDS, increment, complete).write.mode("append").parquet(appends_folder(store))


def finish_appends(spark: SparkSession, store: Store) -> int:
    """Complete fact appends that stopped half way, after compactions; returns how many appends there were.

    The increment is still in the silver zone, and all its rows carry the load's own
    instant, so exactly the lines that the fact lacks are appended.
    """
    finish_compactions(spark, store)
    try:
        notes = spark.read.schema(APPENDS).parquet(appends_folder(store))
        stopped = [r[0] for r in notes.groupBy("increment").agg(F.max("complete").alias("done")).where("not done").collect()]
    except AnalysisException:
        return 0
    for increment in stopped:
        rows = spark.read.schema(SALES_TABLE.schema).parquet(increment).select(*sales.FACT_COLUMNS)
        # The catalog may not know partitions of the stopped append yet, so the fact's folder is read.
        folder = store.path(SALES_TABLE.folder)
        if store.current_location(spark, SALES_TABLE) is not None:
            instants = F.broadcast(rows.select("lh_created_date").distinct())  # one for the whole load
            there = (spark.read.schema(SALES_TABLE.schema).parquet(folder)
                     .join(instants, "lh_created_date", "left_semi").select(*sales.FACT_COLUMNS))
            rows = rows.exceptAll(there)
        append_rows(spark, store, keep_rows(spark, rows))
        note_append(spark, store, increment, True)
    return len(stopped)


def keep_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Checkpoint rows that are computed from the table they are about to change."""
    checkpoint_root(spark)
    return rows.checkpoint()


def load_sales(spark: SparkSession, store: Store, sale_files: DataFrame, sale_rows: DataFrame,
               delivery_contract: DataFrame, max_runs: int | None = None,
               runs_per_file: int | None = None) -> SalesLoadResult:
    """Load every pending delivery day (or the next ``max_runs`` of them) into the fact.

    With ``runs_per_file``, every so many runs get data files of their own, as if they had
    been loaded one after another; by default a load writes as few files as it can.

    An append that an earlier load left half-finished is completed first.  A feed
    without an active config row is skipped, and so are recalled files.
    """
    config = store.read(spark, FEED_CONFIG_TABLE)
    if config is None:
        raise RuntimeError("the feed config is not loaded; run load_feed_config first")
    if active_feed(config, "sales").isEmpty():
        return SalesLoadResult([], None)
    finish_appends(spark, store)
    sale_files = without_recalled(spark, store, sale_files)
    header, types = sales.contract_of(delivery_contract)
    verdicts = sales.file_verdicts(sale_files, header, types)
    days = pending_run_days(spark, store, verdicts)
    if max_runs is not None:
        days = days[:max_runs]
    if not days:
        return SalesLoadResult([], sales_start_watermark(config))

    configured = sales_start_watermark(config)
    fact_latest = fact_latest_date(spark, store, configured)
    start_mark = max([d for d in (configured, fact_latest) if d is not None], default=None)
    instant = dt.datetime.now(dt.timezone.utc)
    day_rows = _day_frame(spark, days)
    planned = sales.plan_sales_runs(sale_rows, verdicts, start_mark, run_days=day_rows)
    # One row per run day: computed once and reused by the bronze, silver and gold steps.
    runs = spark.createDataFrame(planned.runs.collect(), planned.runs.schema)
    plan = sales.plan_sales_runs(sale_rows, verdicts, start_mark, run_days=day_rows, runs=runs)
    run_files = verdicts.join(day_rows.withColumnRenamed("run_day", "delivered_day"), "delivered_day", "left_semi")
    report = (sales.delivery_schema_report(sale_files, header, types)
              .join(run_files.select("file_id"), "file_id", "left_semi"))

    with failure_logged(spark, store, BRONZE, "bronze") as start:
        land_bronze(store, plan, start, report)
        log_runs(store, BRONZE, "bronze", run_files, start, "Landed the files")

    with failure_logged(spark, store, SILVER, "silver") as start:
        write_silver(store, plan, instant)
        log_runs(store, SILVER, "silver", run_files, start, "Wrote the increment")

    with failure_logged(spark, store, GOLD, "gold") as start:
        files = None if runs_per_file is None else spark.createDataFrame(
            [(day, i // runs_per_file) for i, day in enumerate(days)], "run_day date, file int")
        append_gold(spark, store, instant, files)
        after = plan.runs.agg(F.max("watermark_after")).first()[0]
        if after is not None and after != configured:
            set_watermark(spark, store, "sales", after)
        log_runs(store, GOLD, "gold", run_files, start, "Appended the increment")
        run_files.select("file_id").coalesce(1).write.mode("append").parquet(settled_folder(store))
    return SalesLoadResult(days, after if after is not None else configured)


def load_sales_folder(spark: SparkSession, store: Store, folder: str, delivery_contract: DataFrame,
                      pattern: str = "*.csv") -> SalesLoadResult:
    """Load the CSV files below ``folder`` that no earlier load has settled.

    Each file is checked as a whole, header and values, before any of its lines is
    written.  What was found is kept with the bronze zone, so the load works from one
    list of files however often it reads their lines.
    """
    finish_appends(spark, store)
    files = list_files(spark, folder, pattern)
    try:
        settled = spark.read.schema(SETTLED).parquet(settled_folder(store))
        files = files.join(settled, "file_id", "left_anti") if files is not None else None
    except AnalysisException:
        pass
    if files is None or files.isEmpty():
        config = store.read(spark, FEED_CONFIG_TABLE)
        return SalesLoadResult([], sales_start_watermark(config) if config is not None else None)
    delivered = read_deliveries(files, *sales.contract_of(delivery_contract))
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    found = store.path("bronze", "sales_deliveries", f"load_id={stamp}")
    delivered.files.select("file_id", "file_name", "delivered_at", "header", "types").write.parquet(found)
    return load_sales(spark, store, spark.read.parquet(found), delivered.lines, delivery_contract)

"""The sales feed: delivered files -> schema check -> bronze -> silver -> monthly fact.

A delivered file is accepted only when its header and types equal the
contract's.  Accepted lines are loaded in runs, one per UTC delivery day; a
run keeps the lines dated strictly after the watermark in force, and the
watermark then moves to the greatest date loaded so far.  The whole sequence
of runs is computed in one pass (see ``ledgerline.operators.watermark``), which
is what lets a backlog of deliveries load in one job and still equal a
day-by-day load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.functions.columns import as_column, audit_columns, normalize_name, partition_columns, utc_date
from ledgerline.functions.schemas import SALE_LINE_COLUMNS
from ledgerline.operators.contract import compare_with_contract
from ledgerline.operators.watermark import newer_than, run_watermarks

FACT_COLUMNS = SALE_LINE_COLUMNS + ["lh_created_date", "lh_updated_date", "part_year", "part_month"]

LINES_PER_TASK = 500_000  # lines that one task groups

LOADED, LATE, REJECTED = "loaded", "late", "rejected"


def contract_of(delivery_contract: DataFrame, feed: str = "sales") -> tuple[list[str], list[str]]:
    """The agreed header and types of a feed (a single configuration row)."""
    rows = delivery_contract.where(F.col("feed") == feed).select("header", "types").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one delivery contract for feed {feed!r}, found {len(rows)}")
    return list(rows[0]["header"]), list(rows[0]["types"])


def contract_columns(delivery_contract: DataFrame, feed: str = "sales") -> tuple[Column, Column]:
    """The agreed header and types of a feed as scalar subqueries (one contract row per feed)."""
    row = delivery_contract.where(F.col("feed") == feed)
    return row.select("header").scalar(), row.select("types").scalar()


def delivery_from_csv(spark, path: str, file_id: int, delivered_at) -> tuple[DataFrame, DataFrame]:
    """Read one delivered CSV file as a ``sale_files`` row and its ``sale_rows`` lines.

    The header and the types the columns infer to become the file row, so the
    contract check sees exactly what was delivered.  Lines are read by column
    name into the six data columns; a column the file lacks is NULL, and a
    value that does not read as the column's type is NULL.
    """
    from pyspark.sql import types as T

    from ledgerline.functions.schemas import SALE_LINE
    from ledgerline.sources.files import read_csv

    inferred = read_csv(spark, path)
    header = inferred.columns
    types = [f.dataType.simpleString() for f in inferred.schema.fields]
    file_row = spark.createDataFrame(
        [(file_id, path.rstrip("/").rsplit("/", 1)[-1], delivered_at, header, types)],
        "file_id long, file_name string, delivered_at timestamp, header array<string>, types array<string>")
    raw = read_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in header]))
    cols = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) if f.name in header
            else F.lit(None).cast(f.dataType).alias(f.name) for f in SALE_LINE.fields]
    return file_row, raw.select(F.lit(file_id).cast("long").alias("file_id"), *cols)


def delivery_schema_report(sale_files: DataFrame, contract_header: list[str] | Column,
                           contract_types: list[str] | Column) -> DataFrame:
    """Every delivered file with ``conforms`` and its missing, extra and retyped columns."""
    files = sale_files.select("file_id", "file_name", "header", "types")
    return compare_with_contract(files, contract_header, contract_types).select(
        "file_id", "file_name", "conforms", "missing_columns", "extra_columns", "retyped_columns")


def file_verdicts(sale_files: DataFrame, contract_header: list[str] | Column,
                  contract_types: list[str] | Column) -> DataFrame:
    """``file_id``, ``file_name``, ``delivered_day`` (UTC) and ``conforms`` per delivered file."""
    files = sale_files.select("file_id", "file_name", "delivered_at", "header", "types")
    return compare_with_contract(files, contract_header, contract_types).select(
        "file_id", "file_name", utc_date(F.col("delivered_at")).alias("delivered_day"), "conforms")


def sales_bronze(sale_rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines of accepted files, unchanged and as often as they occur."""
    accepted = verdicts.where(F.col("conforms")).select("file_id")
    return sale_rows.select("file_id", *SALE_LINE_COLUMNS).join(accepted, "file_id", "left_semi")


@dataclass(frozen=True)
class SalesRuns:
    """Every sales line with its file's verdict and its run's watermark.

    ``lines`` has the seven sale_rows columns plus ``run_day``, ``conforms``,
    ``watermark`` (in force for the run) and ``status`` (loaded, late or
    rejected).  ``runs`` has one row per run day.
    """

    lines: DataFrame
    runs: DataFrame
    verdicts: DataFrame


def plan_sales_runs(sale_rows: DataFrame, verdicts: DataFrame, start_watermark: dt.date | Column | None,
                    run_days: DataFrame | None = None, runs: DataFrame | None = None) -> SalesRuns:
    """Assign every delivered line to its run and decide whether it loads.

    ``start_watermark`` is the mark in force before the first run (the
    config's ``last_load_date``, or the fact's own latest date when that is
    later).  ``run_days`` optionally restricts the runs to some delivery days.
    ``runs`` passes an already computed watermark table (``run_day``,
    ``watermark``, ``watermark_after``) so that several writes of the same
    load do not each recompute it.
    """
    files = verdicts.select("file_id", "conforms", F.col("delivered_day").alias("run_day"))
    rows = sale_rows.select("file_id", *SALE_LINE_COLUMNS)
    if run_days is not None:
        files = files.join(run_days.select("run_day"), "run_day", "left_semi")
        rows = rows.join(files.select("file_id"), "file_id", "left_semi")
    if runs is None:
        accepted = rows.join(files.where(F.col("conforms")).select("file_id", "run_day"), "file_id")
        per_run = accepted.groupBy("run_day").agg(F.max("order_date").alias("latest_order_date"))
        runs = run_watermarks(per_run, start_watermark)
    # One row per delivery day: bounded by the calendar, so it is broadcast rather than
    # shuffling every line by its (few, hot) run days.
    lines = (rows.join(files, "file_id", "left")
             .join(F.broadcast(runs.select("run_day", "watermark")), "run_day", "left"))
    conforms = F.coalesce(F.col("conforms"), F.lit(False))
    status = (F.when(~conforms, F.lit(REJECTED))
              .when(newer_than(F.col("order_date"), F.col("watermark")), F.lit(LOADED))
              .otherwise(F.lit(LATE)))
    return SalesRuns(lines=lines.withColumn("status", status), runs=runs, verdicts=verdicts)


def fact_rows(lines: DataFrame, load_instant: Column | None = None) -> DataFrame:
    """Shape loaded lines as fact rows: audit stamps and monthly partition columns."""
    return (lines.select(*SALE_LINE_COLUMNS)
            .withColumns(audit_columns(load_instant))
            .withColumns(partition_columns(F.col("order_date")))
            .select(*FACT_COLUMNS))


def sales_fact(plan: SalesRuns, load_instant: Column | None = None) -> DataFrame:
    """The fact after all runs: one row per loaded line, repeats kept."""
    return fact_rows(plan.lines.where(F.col("status") == LOADED), load_instant)


def late_sales_rows(plan: SalesRuns) -> DataFrame:
    """Accepted lines that their run does not load, with the watermark and the reason."""
    return (plan.lines.where(F.col("status") == LATE)
            .select("file_id", *SALE_LINE_COLUMNS, "watermark",
                    F.when(F.col("order_date").isNull(), F.lit("no_date")).otherwise(F.lit("late"))
                    .alias("reason")))


def sales_silver(sale_rows: DataFrame, verdicts: DataFrame, run_day: dt.date | Column,
                 watermark: dt.date | Column | None, load_instant: Column | None = None) -> DataFrame:
    """One delivery day's increment: accepted lines of that day dated after ``watermark``."""
    day_files = verdicts.where(F.col("conforms") & (F.col("delivered_day") == as_column(run_day, "date")))
    lines = sale_rows.join(day_files.select("file_id"), "file_id", "left_semi")
    return fact_rows(lines.where(newer_than(F.col("order_date"), as_column(watermark, "date"))), load_instant)


def latest_delivery_day(sale_files: DataFrame) -> Column:
    """UTC day of the latest delivery, as a scalar subquery."""
    return sale_files.select(F.max(utc_date(F.col("delivered_at")))).scalar()


def sales_load_reconciliation(plan: SalesRuns) -> DataFrame:
    """Per delivered file: lines delivered, loaded, late and rejected.

    Lines whose file is unknown are reported under their ``file_id`` with a
    NULL name, day and verdict.  delivered = loaded + late + rejected.
    """
    counts = plan.lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_delivered"),
        F.count(F.when(F.col("status") == LOADED, 1)).alias("rows_loaded"),
        F.count(F.when(F.col("status") == LATE, 1)).alias("rows_late"),
        F.count(F.when(F.col("status") == REJECTED, 1)).alias("rows_rejected"))
    files = plan.verdicts.select("file_id", "file_name", "delivered_day", "conforms")
    joined = files.join(counts, "file_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "file_id", "file_name", "delivered_day", "conforms",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("rows_delivered", "rows_loaded", "rows_late", "rows_rejected")])


def late_line_age(plan: SalesRuns, accuracy: int = 10000) -> DataFrame:
    """Per delivered file: how many days before the watermark its dated late lines fall.

    ``min_days``, ``median_days`` (approximate, bounded memory per file) and
    ``max_days`` over late lines with an order date; ``undated`` counts late
    lines without one.  Shows whether the strict watermark rule drops real sales.
    """
    late = plan.lines.where(F.col("status") == LATE)
    days = F.datediff(F.col("watermark"), F.col("order_date"))
    return late.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("undated"),
        F.min(days).alias("min_days"),
        F.percentile_approx(days, 0.5, accuracy).alias("median_days"),
        F.max(days).alias("max_days"))


def watermark_history(plan: SalesRuns) -> DataFrame:
    """Per run (UTC delivery day): the watermark before and after it, and its lines by outcome.

    On a day whose files were all rejected the watermark stays as the run before left it.
    """
    counts = plan.lines.where(F.col("run_day").isNotNull()).groupBy("run_day").agg(
        F.count(F.when(F.col("status") == LOADED, 1)).alias("rows_loaded"),
        F.count(F.when(F.col("status") == LATE, 1)).alias("rows_late"),
        F.count(F.when(F.col("status") == REJECTED, 1)).alias("rows_rejected"))
    by_day = Window.orderBy("run_day")  # one row per run day
    left = F.last("watermark_after", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    found = F.first("watermark", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return (counts.join(plan.runs, "run_day", "left")
            .withColumn("in_force", F.coalesce("watermark", left, found))
            .select("run_day", F.col("in_force").alias("watermark_before"),
                    F.coalesce("watermark_after", "in_force").alias("watermark_after"),
                    "rows_loaded", "rows_late", "rows_rejected"))


def sales_watermark(config: DataFrame, fact: DataFrame) -> DataFrame:
    """Each feed's watermark after the load: the active sales row moves to the fact's latest date."""
    latest = fact.agg(F.max("order_date").alias("latest")).scalar()
    is_sales = (F.col("source") == "sales") & F.coalesce(F.col("is_active"), F.lit(False))
    return config.select(
        "config_key", "source",
        F.when(is_sales, F.coalesce(latest, F.col("last_load_date")))
        .otherwise(F.col("last_load_date")).alias("last_load_date"))


def duplicate_sale_lines(sale_rows: DataFrame) -> DataFrame:
    """Lines that occur more than once in the same file, with their number of copies.

    Few lines repeat, so grouping them where they are read would only fill memory.  They are
    dealt by their values first, to as many tasks as keep each one's share small.
    """
    keys = ["file_id"] + SALE_LINE_COLUMNS
    n_tasks = max(sale_rows.count() // LINES_PER_TASK + 1, sale_rows.sparkSession.sparkContext.defaultParallelism)
    return (sale_rows.select(*keys).repartition(n_tasks, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def line_hash(salt: int) -> Column:
    """A 64-bit hash of the six data columns that tells NULL apart from any value."""
    parts = [F.lit(salt)]
    for c in SALE_LINE_COLUMNS:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts).cast("decimal(38,0)")


def resent_files(sale_files: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Files whose lines repeat, as a multiset, an earlier delivered file.

    A file's content is fingerprinted by its line count and two independent
    sums of 64-bit line hashes, so whole files are compared without moving
    their lines.  The earliest file (delivered_at, then file_id) with the same
    fingerprint is the candidate original; each candidate pair is then checked
    line by line (only the lines of candidate files are read again), so a
    hash collision cannot report a file that differs.
    """
    prints = (sale_rows.groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.sum(line_hash(1)).alias("h1"),
                   F.sum(line_hash(2)).alias("h2")))
    files = sale_files.select("file_id", "file_name", "delivered_at").join(prints, "file_id")
    first = (files.groupBy("n_rows", "h1", "h2")
             .agg(F.min(F.struct("delivered_at", "file_id")).alias("_first")))
    candidates = (files.join(first, ["n_rows", "h1", "h2"])
                  .where(F.col("_first.file_id") != F.col("file_id"))
                  .select("file_id", "file_name", F.col("_first.file_id").alias("original_file_id"),
                          F.col("n_rows").cast("bigint").alias("n_rows")))
    involved = candidates.select("file_id").union(candidates.select("original_file_id"))
    counted = (sale_rows.join(involved, "file_id", "left_semi")
               .groupBy("file_id", *SALE_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    mine = counted.join(candidates.select("file_id", "original_file_id"), "file_id").alias("m")
    theirs = counted.alias("t")
    same_line = (F.col("m.original_file_id") == F.col("t.file_id")) & (F.col("m.copies") == F.col("t.copies"))
    for c in SALE_LINE_COLUMNS:
        same_line = same_line & F.col(f"m.{c}").eqNullSafe(F.col(f"t.{c}"))
    differing = mine.join(theirs, same_line, "left_anti").select("file_id").distinct()
    return candidates.join(differing, "file_id", "left_anti")


def normalize_column_names(sale_files: DataFrame) -> DataFrame:
    """Every delivered header name, normalized, with a flag for names that collide in a file."""
    names = sale_files.select("file_id", F.posexplode("header").alias("pos", "raw_name"))
    names = names.select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                         normalize_name(F.col("raw_name")).alias("normalized_name"))
    same = Window.partitionBy("file_id", "normalized_name")
    return names.withColumn("clash", F.count(F.lit(1)).over(same) > 1)

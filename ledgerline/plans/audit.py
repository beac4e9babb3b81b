"""Reports over the audit log of stage runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions.columns import scrub_message, seconds_between

LOG_COLUMNS = ["project_name", "file_name", "notebook_name", "notebook_path", "notebook_status", "zone",
               "start_time", "end_time", "log_message"]


def status_is(status: Column, word: str) -> Column:
    """A status counts as ``word`` after trimming and lower-casing."""
    return F.coalesce(F.lower(F.trim(status)) == word, F.lit(False))


def scrub_log_messages(log: DataFrame) -> DataFrame:
    """Every log row with ``clean_message``: only ASCII letters, digits, space, newline and '.'."""
    return log.select(*LOG_COLUMNS, scrub_message(F.col("log_message")).alias("clean_message"))


def stage_run_summary(log: DataFrame) -> DataFrame:
    """Per stage job and zone: runs, successes, failures, last success and longest run."""
    runs = log.select(*LOG_COLUMNS).distinct()
    ok = status_is(F.col("notebook_status"), "success")
    failed = status_is(F.col("notebook_status"), "fail")
    return runs.groupBy("notebook_name", "zone").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(ok, 1)).alias("successes"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.max(F.when(ok, F.col("end_time"))).alias("last_success_end"),
        F.max(F.when(failed, F.col("start_time"))).alias("last_failure_start"),
        F.max(seconds_between(F.col("start_time"), F.col("end_time"))).alias("max_seconds"))


def interrupted_loads(log: DataFrame, bronze_stage: str = "sales_bronze",
                      gold_stage: str = "sales_gold") -> DataFrame:
    """Sales files whose load started but never reached a successful gold stage.

    A file whose latest row is a failed bronze stage was rejected and is not
    listed.  Ties on ``start_time`` take the greatest stage name.
    """
    rows = log.where(F.col("file_name").isNotNull())
    per_file = rows.groupBy("file_name").agg(
        F.max(F.struct("start_time", "notebook_name", "notebook_status")).alias("last"),
        F.max((F.col("notebook_name") == gold_stage) & status_is(F.col("notebook_status"), "success"))
        .alias("finished"))
    rejected = (F.col("last.notebook_name") == bronze_stage) & status_is(F.col("last.notebook_status"), "fail")
    return (per_file.where(~F.coalesce(F.col("finished"), F.lit(False)) & ~F.coalesce(rejected, F.lit(False)))
            .select("file_name", F.col("last.notebook_name").alias("last_stage"),
                    F.col("last.notebook_status").alias("last_status"),
                    F.col("last.start_time").alias("last_start")))


def file_load_latency(sale_files: DataFrame, log: DataFrame, gold_stage: str = "sales_gold",
                      bronze_stage: str = "sales_bronze") -> DataFrame:
    """Per delivered sales file: when it reached a successful gold stage, and how long that took.

    ``status`` is ``loaded`` (a gold success exists), ``rejected`` (a bronze
    failure and no gold success) or ``pending``.  ``hours_to_gold`` is the time
    from delivery to the end of the first gold success, in hours.
    """
    named = log.where(F.col("file_name").isNotNull())
    per_file = named.groupBy("file_name").agg(
        F.min(F.when((F.col("notebook_name") == gold_stage) & status_is(F.col("notebook_status"), "success"),
                     F.col("end_time"))).alias("loaded_at"),
        F.max((F.col("notebook_name") == bronze_stage) & status_is(F.col("notebook_status"), "fail"))
        .alias("bronze_failed"))
    joined = sale_files.select("file_id", "file_name", "delivered_at").join(per_file, "file_name", "left")
    hours = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("delivered_at"))) / F.lit(3_600_000_000)
    return joined.select(
        "file_id", "file_name", "delivered_at", "loaded_at",
        F.round(hours, 3).alias("hours_to_gold"),
        F.when(F.col("loaded_at").isNotNull(), F.lit("loaded"))
        .when(F.coalesce(F.col("bronze_failed"), F.lit(False)), F.lit("rejected"))
        .otherwise(F.lit("pending")).alias("status"))

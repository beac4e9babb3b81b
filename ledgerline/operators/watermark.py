"""Incremental loads guarded by a high-water mark.

A run keeps the lines dated strictly after the watermark in force, and the
watermark then moves to the greatest date in the fact.  Because every kept
line is newer than the old mark, the mark after run i is simply the greatest
of the starting mark and every day's latest date up to i.  So the mark in
force for each run is a running maximum over the (few) run days, and a whole
backlog of runs is computed in one pass that equals loading the runs one by
one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F


def newer_than(order_date: Column, watermark: Column) -> Column:
    """Strictly after the watermark; a NULL watermark (first load) keeps everything."""
    return watermark.isNull() | F.coalesce(order_date > watermark, F.lit(False))


def run_watermarks(run_latest: DataFrame, start: dt.date | Column | None, run: str = "run_day",
                   latest: str = "latest_order_date") -> DataFrame:
    """Watermark in force before each run.

    ``run_latest`` has one row per run with the greatest order date among that
    run's candidate lines.  Returns ``run``, ``watermark`` (in force before the
    run) and ``watermark_after``.
    """
    before = Window.orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy(run).rowsBetween(Window.unboundedPreceding, 0)
    start_col = start if isinstance(start, Column) else F.lit(start).cast("date")
    return run_latest.select(
        run,
        F.greatest(start_col, F.max(latest).over(before)).alias("watermark"),
        F.greatest(start_col, F.max(latest).over(upto)).alias("watermark_after"))

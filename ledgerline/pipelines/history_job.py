"""Every version of each customer, with the time for which it was valid.

The history only grows: a load appends the versions that it opens, in a folder of its own
that counts once it is on the list of loads.  When a version ended follows from the next
one's beginning, so no stored row is ever changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.functions.schemas import CUSTOMER_COLUMNS, CUSTOMER_VERSIONS
from ledgerline.pipelines.store import StageRun, Store
from ledgerline.plans.customers import checked_customers, new_versions

VALUES = CUSTOMER_COLUMNS[1:]
LOADS = "load string"


def read_loads(spark: SparkSession, store: Store, part: str, schema: str) -> DataFrame:
    """One part (``versions`` or ``responses``) of all finished loads."""
    base = store.path("gold", "customer_history")
    try:
        loads = [r.load for r in spark.read.schema(LOADS).parquet(f"{base}/_loads").distinct().collect()]
    except AnalysisException:
        loads = []
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{base}/{load}/{part}" for load in loads))


def add_to_history(spark: SparkSession, store: Store, responses: DataFrame) -> None:
    """Open a version for every change in ``responses``; responses that were loaded before are skipped.

    Refreshes are loaded in the order in which they were fetched: a record older than its
    customer's latest version changes nothing.
    """
    with StageRun(spark, store, "customer_history", "gold") as run:
        load = f"load-{run.start.strftime('%Y%m%dT%H%M%S%f')}"
        base = store.path("gold", "customer_history")
        fresh = responses.join(read_loads(spark, store, "responses", "response_id long"), "response_id", "left_anti")
        fresh.select("response_id").write.parquet(f"{base}/{load}/responses")
        versions = new_versions(checked_customers(fresh), read_loads(spark, store, "versions", CUSTOMER_VERSIONS))
        versions.write.parquet(f"{base}/{load}/versions")
        spark.createDataFrame([(load,)], LOADS).coalesce(1).write.mode("append").parquet(f"{base}/_loads")
        run.message = "Added the changed customers to the history."


def customer_versions(spark: SparkSession, store: Store) -> DataFrame:
    """All versions; ``valid_to`` is NULL for the current ones."""
    following = Window.partitionBy("id").orderBy("version")
    return read_loads(spark, store, "versions", CUSTOMER_VERSIONS).select(
        "id", "version", *VALUES, "valid_from", F.lead("valid_from").over(following).alias("valid_to"))

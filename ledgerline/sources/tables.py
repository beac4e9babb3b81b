"""Input tables: the raw deliveries of the three feeds, the config and the audit log.

Each raw table is one Parquet dataset named after the table inside an input
folder (``<folder>/<name>.parquet``).  Readers only declare what they need;
column pruning and filter push-down then happen at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("feed_config", "delivery_contract", "sale_files", "sale_rows",
              "customer_responses", "weather_responses", "load_log")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """Lazy handles on the raw inputs of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def feed_config(self) -> DataFrame:
        return self.table("feed_config")

    @property
    def delivery_contract(self) -> DataFrame:
        return self.table("delivery_contract")

    @property
    def sale_files(self) -> DataFrame:
        return self.table("sale_files")

    @property
    def sale_rows(self) -> DataFrame:
        return self.table("sale_rows")

    @property
    def customer_responses(self) -> DataFrame:
        return self.table("customer_responses")

    @property
    def weather_responses(self) -> DataFrame:
        return self.table("weather_responses")

    @property
    def load_log(self) -> DataFrame:
        return self.table("load_log")

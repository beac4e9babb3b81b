"""File readers and writers of the zones.

Delivered files are CSV with a header; landings are JSON lines; silver and
gold are Parquet.  Readers take a declared schema where one exists (inference
reads the data twice and types whole-number prices as integers); inference
stays available for checking what a delivery actually contains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One delivered CSV file (or folder) with a header; types inferred unless a schema is given."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Every ``*.csv`` file of a folder as one table, with each line's source file as ``source_file``."""
    reader = spark.read.option("header", "true").option("pathGlobFilter", "*.csv")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(folder)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; the nested schema is inferred unless one is given."""
    return spark.read.schema(schema).json(path) if schema is not None else spark.read.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by (qualified) name."""
    return spark.table(name)


def write_overwrite(df: DataFrame, fmt: str, path: str) -> None:
    """Replace a dataset; CSV gets a header line."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def write_partitioned(df: DataFrame, fmt: str, path: str, columns: Sequence[str]) -> None:
    """Replace the whole dataset, laid out by ``columns``; rows are rebalanced to even file sizes."""
    df.hint("rebalance", *columns).write.mode("overwrite").partitionBy(*columns).format(fmt).save(path)


def append_partitioned(df: DataFrame, fmt: str, path: str, columns: Sequence[str]) -> None:
    """Append to a dataset laid out by ``columns`` (no de-duplication)."""
    df.hint("rebalance", *columns).write.mode("append").partitionBy(*columns).format(fmt).save(path)

"""Delivered CSV files, checked before any of their lines is used.

A folder of deliveries is read in two distributed passes, however many files it holds.
The first takes every file's header line and looks for values that don't read as the
contract's types; it gives one row per file.  The second reads the lines of the files
that were accepted.  A file may be split over several tasks: only the task that reads
its beginning sees the header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.functions.schemas import SALE_LINE

DELIVERY = ("file_id long, file_name string, delivered_at timestamp, header array<string>, types array<string>, "
            "path string, header_line string")
CSV_FIELD = r'("(?:[^"]|"")*"|[^,]*)(?:,|$)'


@dataclass(frozen=True)
class Deliveries:
    """``files``: one row per delivered file with its header and the types its columns read as;
    ``lines``: the data lines of the files whose header is the contract's."""

    files: DataFrame
    lines: DataFrame


def file_number(path: Column) -> Column:
    """A lasting id for a delivered file; a name that is used again in another folder is another file."""
    return F.xxhash64(path).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame | None:
    """Every file below ``folder`` whose name fits ``pattern``, with its time of delivery; None without any."""
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", pattern).load(folder))
    except AnalysisException:
        return None
    path = F.col("_metadata.file_path")
    return files.select(file_number(path).alias("file_id"), F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("delivered_at"), path.alias("path"))


def split_header(line: Column) -> Column:
    """The column names of a header line, quotes removed."""
    # The pattern also matches the empty end of the line, which is no field.
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD), F.lit(1))
    fields = F.slice(fields, F.lit(1), F.size(fields) - 1)
    return F.transform(fields, lambda name: F.when(
        name.startswith('"'), F.replace(F.regexp_replace(name, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(name))


def parsed(line: Column, header: list[str]) -> Column:
    """A data line as text fields under the contract's names; ``_malformed`` where it has more or fewer fields."""
    schema = ", ".join(f"`{name}` string" for name in header) + ", _malformed string"
    return F.from_csv(line, schema, {"columnNameOfCorruptRecord": "_malformed", "mode": "PERMISSIVE"})


def read_deliveries(files: DataFrame, header: list[str], types: list[str]) -> Deliveries:
    """Check the listed ``files`` against the contract and read their lines.

    A column with a non-empty value that doesn't read as its contract type is typed
    ``string``; so is one that the contract doesn't name.  A file without any byte has not
    arrived yet and is left for a later load.  Empty fields are NULL.
    """
    spark = files.sparkSession
    paths = [row.path for row in files.select("path").collect()]  # new deliveries of one load, not their contents
    text = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    first = text.where("block = 0").groupBy("path").agg(F.min_by("value", "place").alias("header_line"))
    headed = files.join(first, "path", "left").withColumn("header", split_header(F.col("header_line")))

    agreed = headed.where(F.col("header") == F.lit(header)).select("path", "file_id", "header_line")
    # One row per new file: broadcast, or all text would be shuffled by its path.
    lines = (text.join(F.broadcast(agreed), "path")
             .withColumn("fields", parsed(F.col("value"), header)))
    is_header = F.col("value") == F.col("header_line")
    unreadable = [F.bool_or(~is_header & (F.col("fields._malformed").isNotNull() | (
        F.col(f"fields.`{name}`").isNotNull() & F.col(f"fields.`{name}`").try_cast(kind).isNull()))).alias(f"bad{i}")
        for i, (name, kind) in enumerate(zip(header, types))]
    repeated = (F.count_if(is_header) > 1).alias("repeated")  # a header line within the data
    checks = lines.groupBy("path").agg(repeated, *unreadable)
    bad = F.filter(F.array(*(F.when(F.col("repeated") | F.col(f"bad{i}"), F.lit(name))
                             for i, name in enumerate(header))), lambda name: name.isNotNull())
    checks = checks.select("path", bad.alias("bad"))

    known = F.create_map(*(F.lit(part) for pair in zip(header, types) for part in pair))
    found = F.transform("header", lambda name: F.when(
        F.coalesce(F.array_contains("bad", name), F.lit(False)), F.lit("string"))
        .otherwise(F.coalesce(F.try_element_at(known, name), F.lit("string"))))
    checked = headed.join(checks, "path", "left").select(
        "file_id", "file_name", "delivered_at", "header", found.alias("types"), "path", "header_line")
    values = [F.col(f"fields.`{field.name}`").try_cast(field.dataType).alias(field.name) for field in SALE_LINE.fields]
    return Deliveries(checked, lines.where(~is_header).select("file_id", *values))

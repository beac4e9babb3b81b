"""A dimension stored in hash parts, so that a merge rewrites only the parts that it touches.

Each merge writes the parts it changes into a folder of its own and then appends one
file to the table's list of parts.  Readers take the newest list, so they see the table
before or after a merge, and a stopped merge leaves no trace but an unlisted folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ledgerline.operators.merge import assert_unique_keys, upsert
from ledgerline.session import checkpoint_root

PART_LIST = "merge int, part int, folder string, n_rows long"


@dataclass(frozen=True)
class MergeCounts:
    """What a merge did; ``rows_updated`` counts matched rows, changed or not."""

    rows_before: int = 0
    rows_updated: int = 0
    rows_inserted: int = 0
    rows_after: int = 0
    parts_replaced: int = 0


@dataclass
class PartedTable:
    """A table with one row per non-NULL ``key``, kept in ``parts`` parts under ``folder``.

    More parts make small merges cheaper and whole reads slower; the number can't change
    once there are rows.  One writer at a time.
    """

    spark: SparkSession
    folder: str
    schema: T.StructType
    key: str
    parts: int = 64
    _written: set[str] = field(default_factory=set)
    _replaced: set[str] = field(default_factory=set)

    def part_of(self) -> Column:
        """A key's part.  Rows without a key never match, so they are spread by their values."""
        values = [f.name for f in self.schema.fields if not f.name.startswith("lh_")]
        spread = F.when(F.col(self.key).isNull(), F.xxhash64(*values)).otherwise(F.xxhash64(self.key))
        return F.pmod(spread, F.lit(self.parts)).cast("int")

    def current_parts(self) -> list:
        """The newest list of parts: one row per part with rows; ``merge`` is its number."""
        try:
            lists = self.spark.read.schema(PART_LIST).parquet(f"{self.folder}/_parts")
            return lists.where(F.col("merge") == lists.agg(F.max("merge")).scalar()).collect()
        except AnalysisException:
            return []

    def read(self) -> DataFrame:
        """All rows as of the last finished merge."""
        return self._read(self.current_parts())

    def _read(self, parts: list) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{p.folder}/part={p.part}" for p in parts))

    def merge(self, batch: DataFrame, now: Column) -> MergeCounts:
        """Upsert ``batch`` (see ``operators.merge``); parts without a row of it stay as they are stored."""
        checkpoint_root(self.spark)
        columns = [f.name for f in self.schema.fields]
        batch = batch.select(*columns).checkpoint()
        assert_unique_keys(batch, self.key)
        sizes = {r.part: r.n for r in batch.groupBy(self.part_of().alias("part")).agg(F.count("*").alias("n")).collect()}
        before = self.current_parts()
        rows_before = sum(p.n_rows for p in before)
        if not sizes:
            return MergeCounts(rows_before=rows_before, rows_after=rows_before)

        touched, kept = [p for p in before if p.part in sizes], [p for p in before if p.part not in sizes]
        merged = upsert(self._read(touched), batch, self.key, [c for c in columns if not c.startswith("lh_")], now)
        target = f"{self.folder}/merge-{uuid.uuid4().hex}"
        (merged.withColumn("part", self.part_of()).hint("rebalance", "part")
         .write.mode("errorifexists").partitionBy("part").parquet(target))
        self._written.update(f"{target}/part={part}" for part in sizes)
        fresh = (self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("part", T.IntegerType())]))
                 .parquet(target).groupBy("part").agg(F.count("*").alias("n")).collect())

        number = max((p.merge for p in before), default=0) + 1
        listed = [(number, p.part, p.folder, p.n_rows) for p in kept] + [(number, r.part, target, r.n) for r in fresh]
        self._publish(listed)
        self._replaced.update(f"{p.folder}/part={p.part}" for p in touched)
        rows_after = sum(n_rows for *_, n_rows in listed)
        inserted = rows_after - rows_before
        return MergeCounts(rows_before, sum(sizes.values()) - inserted, inserted, rows_after, len(sizes))

    def _publish(self, listed: list[tuple]) -> None:
        """Append the new list of parts as a single file, so that it appears whole or not at all."""
        self.spark.createDataFrame(listed, PART_LIST).coalesce(1).write.mode("append").parquet(f"{self.folder}/_parts")

    def remove_replaced(self) -> list[str]:
        """Remove replaced parts that this object wrote itself; call it when no reader uses them any more.

        Returns the replaced parts that earlier runs wrote: they stay, for the storage's owner to clear.
        """
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for part in sorted(self._replaced & self._written):
            path = jvm.org.apache.hadoop.fs.Path(part)
            path.getFileSystem(conf).delete(path, True)
            self._written.discard(part)
            self._replaced.discard(part)
        return sorted(self._replaced)

"""Exact duplicates: documents whose texts are equal up to white space.

Copies are combined in three steps, so that one text may make up most of the
table: every task merges its own copies, groups of tasks (the salts) merge
theirs, and the few winners of each text meet at last.  Each step groups by the
digest *and* the whole text, so equal digests never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.text import keep


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    ``keep_id`` is the smallest id among the equal texts.  Null and empty texts
    are equal.  Rows that share both id and text count as copies and are all
    ``kept`` when theirs is the smallest id (``drop_copies`` leaves one of them).
    A null id stays only where all equal texts have null ids.
    """
    rows = (docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content"))
            .withColumn("digest", digest(F.col("content"))))
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "content", "salt")
              .agg(F.min("id").alias("keep_id"), F.count("*").alias("n")))
    # Dealt by digest alone, texts that share a digest meet without another shuffle.
    winners = (salted.repartition("digest").groupBy("digest", "content")
               .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    merged = keep(winners.groupBy("digest").agg(F.first("keep_id").alias("keep_id"), F.first("group_size").alias("group_size"),
                                                F.count("*").alias("texts")), "copies")
    found = rows.select("id", "digest").join(merged.filter("texts = 1").drop("texts"), "digest")
    clashing = merged.filter("texts > 1").select("digest")
    if not clashing.isEmpty():
        found = found.unionByName(rows.join(clashing, "digest", "left_semi").join(winners, ["digest", "content"])
                                  .drop("content"))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one for each distinct text, with all their columns."""
    kept = (find_copies(docs, id_col, text_col).filter("kept")
            .select(F.col(id_col).alias("_kept_id"), F.col("digest").alias("_kept_digest")).distinct())
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    marked = docs.select(whole, F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         sha256(normalised(F.col(text_col))).alias("digest"))
    staying = marked.join(kept, marked["digest"].eqNullSafe(kept["_kept_digest"])
                          & marked["id"].eqNullSafe(kept["_kept_id"]))
    same = Window.partitionBy("_kept_id", "_kept_digest").orderBy("text")
    return staying.withColumn("copy", F.row_number().over(same)).filter("copy = 1").select("doc.*")

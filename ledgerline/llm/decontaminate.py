"""Benchmark decontamination: find passages of test items in training documents.

Both sides are cut into normalised words.  The items' windows of ``width`` words
(a shorter item is one window) form a hash set that every task gets; documents
are scanned once and each candidate window is looked up word by word.  When the
windows exceed ``most_windows`` the documents are scanned once per block of
windows, so no broadcast grows with the benchmark.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.text import keep, letter_words

FOUND = "id {id}, digest long, n_words long, places array<int>, lengths array<int>, items array<string>"


def item_windows(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Every distinct window of each item."""
    for batch in batches:
        rows = []
        for item, text in zip(batch["item"], batch["text"]):
            words = letter_words(text)
            size = min(width, len(words))
            if size:
                rows += {(b" ".join(words[i:i + size]), size, item) for i in range(len(words) - size + 1)}
        yield pd.DataFrame(rows, columns=["gram", "size", "item"])


class WindowSet:
    """The windows of some items, by their length in words."""

    def __init__(self, rows: list) -> None:
        self.items: dict[int, dict[bytes, list]] = {}
        for gram, size, items in rows:
            self.items.setdefault(size, {})[bytes(gram)] = items
        self.words = {size: {w for gram in grams for w in gram.split(b" ")} for size, grams in self.items.items()}

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, list]]:
        """Start, length and items of each window that occurs in ``words``."""
        for size, grams in self.items.items():
            if len(words) < size:
                continue
            known = np.fromiter(map(self.words[size].__contains__, words), np.int32, len(words)).cumsum()
            full = known[size - 1:] - np.concatenate(([0], known[:-size])) == size
            for start in np.flatnonzero(full).tolist():
                items = grams.get(b" ".join(words[start:start + size]))
                if items is not None:
                    yield start, size, items


def scan(batches: Iterator[pd.DataFrame], grams) -> Iterator[pd.DataFrame]:
    """Hit windows of each document, with the items they come from."""
    windows = WindowSet(grams.value)
    for batch in batches:
        rows = []
        for doc, digest, text in zip(batch["id"], batch["digest"], batch["text"]):
            words = letter_words(text)
            hits = list(windows.find(words))
            rows.append((doc, digest, len(words), [h[0] for h in hits], [h[1] for h in hits],
                         sorted({item for h in hits for item in h[2]})))
        yield pd.DataFrame(rows, columns=["id", "digest", "n_words", "places", "lengths", "items"])


def covered(places: np.ndarray, lengths: np.ndarray, n_words: int) -> np.ndarray:
    """For each word, whether a hit window covers it."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, places, 1)
    np.add.at(edges, places + lengths, -1)
    return edges[:-1].cumsum() > 0


def find_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              item_col: str = "item_id", item_text_col: str = "text", width: int = 10,
              most_windows: int = 500_000) -> DataFrame:
    """One row per document row: ``id``, ``n_words`` and the ``places``, ``lengths`` and ``items`` of hit windows."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    grams = keep(items.mapInPandas(lambda it: item_windows(it, width), "gram binary, size int, item string")
                 .groupBy("gram", "size").agg(F.collect_set("item").alias("items")), "benchmark-windows")
    blocks = max(1, math.ceil(grams.count() / most_windows))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    schema = FOUND.format(id=texts.schema["id"].dataType.simpleString())
    found = None
    for block in range(blocks):
        rows = grams.filter(F.pmod(F.xxhash64("gram"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([tuple(r) for r in rows])
        part = texts.mapInPandas(lambda it, shared=shared: scan(it, shared), schema)
        found = part if found is None else found.unionByName(part)
    if blocks == 1:
        return found
    # Every block gives one row for each document row; equal rows are counted, and given back as often.
    merged = found.groupBy("id", "digest", "n_words").agg(
        F.flatten(F.collect_set("items")).alias("items"), F.count("*").alias("n"),
        F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("places", "lengths")))).alias("hits"))
    return merged.select("id", "digest", "n_words", F.col("hits.places").alias("places"), F.col("hits.lengths").alias("lengths"),
                         "items", F.explode(F.sequence(F.lit(1), (F.col("n") / blocks).cast("int"))).alias("copy")).drop("copy")


def count_hit_words(found: DataFrame) -> DataFrame:
    """The rows of ``find_hits`` with ``n_hit``, the number of words in hit windows."""

    @F.pandas_udf("long")
    def hit(n_words: pd.Series, places: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([int(covered(p, size, n).sum()) if len(p) else 0
                          for n, p, size in zip(n_words, places, lengths)], dtype="int64")

    return found.withColumn("n_hit", hit("n_words", "places", "lengths"))


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``.

    A word is hit if it lies in any occurrence of an item's window.  Null and
    empty texts have no words; items without words have no windows.  Items
    without an id count for hits, not for ``n_items``.
    """
    id_col = options.get("id_col", "doc_id")
    names = F.array_sort(F.array_distinct("items"))
    return (count_hit_words(find_hits(docs, benchmark, **options))
            .select(F.col("id").alias(id_col), "n_words", "n_hit", F.size(names).cast("long").alias("n_items"),
                    F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      telling: int = 5, **options) -> DataFrame:
    """The documents without passages of benchmark items.

    Items of fewer than ``telling`` words, such as "yes", also occur by chance: a
    document with no other hits goes only if they make up more than half of it.
    """
    found = count_hit_words(find_hits(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark,
                                      id_col="id", text_col="text", **options))
    passage = F.exists("lengths", lambda length: length >= min(telling, options.get("width", telling)))
    bad = keep(found.filter(passage | (F.col("n_hit") * 2 > F.col("n_words")))
               .select(F.col("id").alias("_hit_id")).distinct(), "contaminated")
    return docs.join(bad, docs[id_col].eqNullSafe(bad["_hit_id"]), "left_anti")

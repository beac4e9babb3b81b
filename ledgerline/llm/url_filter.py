"""URL filters: host and path rules, and an exact block list of hosts.

The block list is a cascade of Bloom filters.  The first level encodes the
listed keys, the second those unlisted keys of the corpus that the first takes
for listed, the third the listed keys that the second takes for unlisted, and so
on until a level makes no mistake.  As the levels were built against every key
of the corpus, the answer is exact for all of them, and no join is needed.

Keys are dealt by hash into blocks whose filters stay under ``most_bytes``; the
URLs of each block are judged with that block's cascade.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.text import keep

HASHES = 7
BITS_PER_KEY = 10  # about one false positive in a hundred


def host_of(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.

    A rule ``(verdict, "host/path")`` fits its host and all subdomains where the
    URL's path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, rest = pattern.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def positions(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The ``HASHES`` bits of each key at a level, from two hashes of the key."""
    turned = (first.astype(np.uint64) + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xFF51AFD7ED558CCD)
    step = second.astype(np.uint64) | np.uint64(1)
    steps = np.arange(HASHES, dtype=np.uint64)
    mixed = (turned ^ (turned >> np.uint64(33)))[:, None] + steps * step[:, None]
    return (mixed % np.uint64(bits)).astype(np.int64)


def answers(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number of the first level that lacks each key, or of levels if all have it; listed keys get odd numbers."""
    found = np.full(len(first), len(levels), np.int64)
    open_ = np.arange(len(first))
    for level, words in enumerate(levels):
        at = positions(first[open_], second[open_], level, len(words) * 64)
        held = ((words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).all(axis=1)
        found[open_[~held]] = level
        open_ = open_[held]
    return found


def filter_words(keys: DataFrame, level: int, bits: int) -> np.ndarray:
    """The Bloom filter of ``keys``: tasks set bits, Spark merges them word by word."""

    def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(positions(batch["first"].to_numpy(), batch["second"].to_numpy(), level, bits))
            yield pd.DataFrame({"word": at >> 6, "bit": at & 63})

    rows = (keys.select("first", "second").mapInPandas(set_bits, "word long, bit int")
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    words = np.zeros(bits // 64, np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return words.view(np.uint64)


def undecided(keys: DataFrame, levels: list[np.ndarray]) -> DataFrame:
    """The keys that every level so far holds."""
    shared = keys.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def held(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(answers(shared.value, first.to_numpy(), second.to_numpy()) == len(shared.value))

    return keys.filter(held("first", "second"))


def build_cascade(keys: DataFrame, name: str) -> list[np.ndarray]:
    """The levels for ``keys``: rows of two hashes ``first``, ``second`` and ``listed``.

    Every level is built from the keys it must encode and ends the search when
    none of the other side is left.
    """
    levels: list[np.ndarray] = []
    left = keys
    while True:
        encoded = left.filter(F.col("listed") if len(levels) % 2 == 0 else ~F.col("listed"))
        count = encoded.count()
        if not count:
            return levels or [np.zeros(1, np.uint64)]
        bits = 64 * math.ceil(count * BITS_PER_KEY / 64 + 1)
        levels.append(filter_words(encoded, len(levels), bits))
        left = keep(undecided(left, levels), f"{name}-{len(levels)}")


def hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("first"), F.xxhash64(key, F.lit(1)).alias("second")]


def in_list(rows: DataFrame, key: str, universe: DataFrame, most_bytes: int = 32 << 20) -> DataFrame:
    """Add ``in_list``: whether the row's ``key`` is listed.

    ``universe`` has one row per distinct ``key`` of the corpus, with ``listed``.
    Null keys are never listed.
    """
    spark = rows.sparkSession
    keys = keep(universe.filter(F.col(key).isNotNull()).select(*hashes(F.col(key)), "listed"), "url-keys")
    blocks = max(1, math.ceil(keys.filter("listed").count() * BITS_PER_KEY / 8 / most_bytes))
    judged = None
    for block in range(blocks):
        own = F.pmod("first", F.lit(blocks)) == block
        shared = spark.sparkContext.broadcast(build_cascade(keys.filter(own), f"url-cascade-{block}"))
        here = rows if blocks == 1 else rows.filter(F.pmod(F.xxhash64(key), F.lit(blocks)) == block)
        part = here.withColumn("in_list", _lookup(shared)(*hashes(F.col(key))) & F.col(key).isNotNull())
        judged = part if judged is None else judged.unionByName(part)
    return judged


def _lookup(shared: Broadcast):
    @F.pandas_udf("boolean")
    def listed(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(answers(shared.value, first.to_numpy(), second.to_numpy()) % 2 == 1)

    return listed


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], listed_hosts: Column, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per page: id, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    Without a rule, hosts on the block list are blocked and all others allowed.
    ``listed_hosts`` is an aggregate over a host's ``url`` values that tells
    whether the host is on the list.  Null urls and urls without ``://`` have an
    empty host, which is never listed.
    """
    url = F.col("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    universe = (rows.withColumn("host", host_of(url)).filter("host != ''")
                .groupBy("host").agg(F.coalesce(listed_hosts, F.lit(False)).alias("listed")))
    named = rows.select("id", host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    unlisted = F.when(F.col("in_list") & (F.col("host") != ""), "block").otherwise("allow")
    return in_list(named, "host", universe).select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, unlisted).alias("verdict"))

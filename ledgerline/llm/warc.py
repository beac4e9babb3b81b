"""Web archives (WARC 1.1): write pages as records and read archives of any size back.

Archives are read in splits, cut wherever the bytes ``WARC/1.1`` begin a line.
A page may contain those bytes itself, so every piece is only a candidate: tasks
note where it starts and where, by its own length field, its successor would.
From the start of the file these links are followed by pointer jumping; pieces
that the chain does not reach are parts of a payload.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm.text import keep
from ledgerline.session import scratch_folder

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MOST_BROADCAST = 1_000_000  # rows; larger tables are joined by a shuffle
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(hex_digest: Column) -> Column:
    """Upper-case base32 of a 40-digit hexadecimal SHA-1: 8 letters for every 10 digits."""
    letters = []
    for start in range(1, 41, 10):
        value = F.conv(F.substring(hex_digest, start, 10), 16, 10).cast("long")
        letters += [F.substring(F.lit(BASE32), (F.shiftright(value, shift).bitwiseAND(F.lit(31)) + 1).cast("int"), F.lit(1))
                    for shift in range(35, -1, -5)]
    return F.concat(*letters)


def payload_digest(payload: Column) -> Column:
    return base32(F.sha1(payload))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record per page to a new ``folder``.

    Of pages with equal payloads that with the largest id is a ``response``, the
    others ``revisit`` it and hold no payload.  Null pages have an empty payload.
    Pages that share an id are told apart by their payloads.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html")).withColumn("digest", payload_digest(F.col("html")))
    digests = keep(rows.select("id", "digest"), "payload-digests")
    last = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = keep(digests.join(last, "digest").filter("id < refers_to").select("id", "digest", "refers_to").distinct(),
                    "revisits")
    if revisits.count() <= MOST_BROADCAST:
        revisits = F.broadcast(revisits)
    revisit = F.col("refers_to").isNotNull()
    text = F.when(revisit, "").otherwise(F.col("html"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "%20")
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": name(F.col("id")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                   "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisit, name(F.col("refers_to"))),
        "WARC-Profile": F.when(revisit, PROFILE),
        "X-Payload-Length": F.octet_length("html").cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.octet_length(text) + len(HTTP_HEAD + BLANK)).cast("string"),
    }
    head = F.concat_ws("\r\n", *(F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()))
    record = F.concat(F.lit(MAGIC), head, F.lit(BLANK + HTTP_HEAD + BLANK), text)
    rows.join(revisits, ["id", "digest"], "left").select(record).write.option("lineSep", BLANK).text(folder)


def read_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every magic: ``file``, ``piece`` (in file order within a split) and ``value``."""
    return (spark.read.option("lineSep", MAGIC).text(folder)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
            .withColumn("piece", F.monotonically_increasing_id()))


def follow_chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """The records of one file: those that the chain of successors reaches from its start."""
    pieces = pieces.sort_values(["split", "piece"], ignore_index=True)
    ends = (pieces["size"] + len(MAGIC)).cumsum().to_numpy()
    starts = np.concatenate(([0], ends[:-1])) - len(MAGIC)  # of each piece's magic
    length = pieces["length"].fillna(-1).to_numpy(np.int64)
    successor = starts + len(MAGIC) + pieces["head_size"].to_numpy(np.int64) + 2 * len(BLANK) + length
    count = len(pieces)
    at = np.searchsorted(starts, successor)
    known = (length >= 0) & (at < count) & (starts[np.minimum(at, count - 1)] == successor)
    jump = np.append(np.where(known, at, count), count)  # the last place stands for the end of the chain
    reached = np.zeros(count + 1, bool)
    reached[np.flatnonzero(starts == 0)] = True
    while True:
        more = reached.copy()
        more[jump[np.flatnonzero(reached)]] = True
        if (more == reached).all() and (jump == jump[jump]).all():
            break
        reached, jump = more, jump[jump]
    first = np.flatnonzero(reached[:count] & (length >= 0))
    until = np.where(known[first], at[first], np.searchsorted(starts, successor[first]))
    parts = [pieces["piece"].iloc[a:b].tolist() for a, b in zip(first, until)]
    return pd.DataFrame({"file": pieces["file"].iloc[first], "start": starts[first], "head": pieces["head"].iloc[first],
                         "pieces": parts, "digest": pieces["digest"].iloc[first]})


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``file``, ``start``, its ``head``, its ``pieces`` and the ``digest`` of its payload.

    ``digest`` is computed from the payload, and null for revisits and for
    payloads of several pieces (``read_payloads`` puts those together).  A file's
    candidates, not their payloads, meet in one task.
    """
    value = F.col("value")
    head = F.substring_index(value, BLANK, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:\s*(\d{1,18})\s*$", 1)
    candidates = (read_pieces(spark, folder)
                  .select("file", "split", "piece", F.octet_length(value).cast("long").alias("size"), head.alias("head"),
                          F.octet_length(head).cast("long").alias("head_size"),
                          F.when(length != "", length).cast("long").alias("length"), value))
    whole = F.col("size") == F.col("head_size") + F.col("length") + 2 * len(BLANK)
    found = candidates.withColumn("digest", F.when(whole & F.col("head").contains("WARC-Type: response"),
                                                   payload_digest(payload_of(value, F.col("head_size"), F.col("length")))))
    small = found.withColumn("head", F.when(F.col("length").isNotNull(), F.col("head"))).drop("value")
    return small.groupBy("file").applyInPandas(
        follow_chain, "file string, start long, head string, pieces array<long>, digest string")


def payload_of(record: Column, head_size: Column, length: Column) -> Column:
    """The payload behind the HTTP head of a record, as bytes."""
    skipped = F.octet_length(F.substring_index(record, BLANK, 2)) + len(BLANK)
    return F.substring(record.cast("binary"), (skipped + 1).cast("int"),
                       (head_size + len(BLANK) + length - skipped).cast("int"))


def field(head: Column, name: str) -> Column:
    """A header field, null where it is missing."""
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_payloads(spark: SparkSession, folder: str, records: DataFrame) -> DataFrame:
    """The ``records`` with their ``payload``, put together from all their pieces."""
    parts = records.select("file", "start", "head", F.posexplode("pieces").alias("place", "piece"))
    joined = (parts.join(read_pieces(spark, folder).select("piece", "value"), "piece")
              .groupBy("file", "start", "head").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("parts"))
              .withColumn("record", F.array_join("parts.value", MAGIC)))
    length = field(F.col("head"), "Content-Length").cast("long")
    return joined.select("file", "start", "head",
                         payload_of(F.col("record"), F.octet_length("head").cast("long"), length).alias("payload"))


def archive_round_trip(pages: DataFrame, id_col: str = "page_id", **columns: str) -> DataFrame:
    """Write the pages to archives, read them back and describe every record.

    Per page: id, ``payload_bytes`` and ``payload_digest`` of its full payload,
    ``record_type``, ``refers_to`` for revisits, and whether the payload read back
    is ``intact`` (null for revisits).  An empty table gives an empty result.
    """
    spark = pages.sparkSession
    folder = scratch_folder(spark, "archives")
    write_archives(pages, folder, id_col, **columns)
    records = keep(read_records(spark, folder), "records")
    split = records.filter("size(pieces) > 1")
    checked = records.filter("size(pieces) = 1").select("head", "digest")
    if not split.isEmpty():
        checked = checked.union(read_payloads(spark, folder, split).select(
            "head", F.when(field(F.col("head"), "WARC-Refers-To").isNull(), payload_digest(F.col("payload")))))
    head = F.col("head")
    page = lambda name: F.regexp_extract(field(head, name), r"^<urn:page:(.+)>$", 1)
    kind = pages.schema[id_col].dataType
    number = lambda name: F.when(page(name) != "", page(name)).cast(kind)
    stated = F.substring(field(head, "WARC-Payload-Digest"), 6, 32)
    return checked.select(number("WARC-Record-ID").alias(id_col), field(head, "X-Payload-Length").cast("long").alias("payload_bytes"),
                          stated.alias("payload_digest"), field(head, "WARC-Type").alias("record_type"),
                          number("WARC-Refers-To").alias("refers_to"), (F.col("digest") == stated).alias("intact"))

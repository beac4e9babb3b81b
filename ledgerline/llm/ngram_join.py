"""Similarity join of documents on word n-grams (Jaccard), exact and without all pairs.

Documents and n-grams form a sparse incidence matrix.  Its columns are cut into
blocks by the n-grams' hashes.  The sizes of two similar documents bound in how
many n-grams they can differ; with more blocks than that, at least one block of
their rows must be equal.  So only documents with an equal block are candidates,
and only for those the product of the two rows, their overlap, is computed.

Each candidate is first compared with one other of its block.  Where links then
connect all documents of a block, its other pairs need no comparison.  What is
left is compared pair by pair in small blocks.  In large ones, sketches of the rows
first tell which documents may be similar at all; a tiled matrix product of those
adds up the overlaps and returns only links that connect groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.components import connected_components
from ledgerline.llm.text import keep, releasing, spaced_words

CLASS_RATIO = 1.5  # sizes of one class differ by no more
NO_ID = -(1 << 63)  # stands for a null id
FEW = 32  # documents with one equal block that are compared pair by pair
CHUNK = 400  # documents of a side of a tile of the product
SKETCHES = 4000  # documents of a side of a tile of sketches
SKETCH_BYTES = 1 << 25  # and their bytes
TILE_COLUMNS = 8192
SLICE = 500  # documents whose n-grams or blocks a task holds at once
MOST_BROADCAST = 1_000_000  # ids; more are joined by a shuffle
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; a shorter text is one shingle."""
    words = spaced_words(text)
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += hashed[i:i + count] * _FACTORS[i]
    return np.unique(mixed(total))


def size_class(size: int) -> int:
    return int(math.log(size) / math.log(CLASS_RATIO) + 1e-9)


def column_blocks(size_class_: int, percent: int) -> tuple[np.ndarray, int]:
    """Upper bounds of a class's column blocks, and how many blocks may be empty.

    Similar documents of the class differ in at most ``differ`` n-grams.  Empty
    blocks are equal for unrelated documents too, so they don't count, and there
    is a spare block for each that a document is likely to have.
    """
    most = math.ceil(CLASS_RATIO ** (size_class_ + 1))
    least = max(1.0, CLASS_RATIO ** size_class_ * percent / 100)
    differ = 2 * most * (100 - percent) // (100 + percent)
    spare = 0
    for _ in range(8 if differ else 0):
        empty = (differ + 1 + spare) * math.exp(-least / (differ + 1 + spare))
        spare = math.ceil(empty + 4 * math.sqrt(empty))
    count = differ + 1 + spare
    return np.array([(i + 1) * (1 << 64) // count - 1 for i in range(count)], np.uint64), spare


def block_hashes(grams: np.ndarray, percent: int, blocks_of: Callable) -> np.ndarray:
    """A hash for each column block of a document, for every size class it has partners in."""
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(grams + np.uint64(1)))))
    found = []
    for class_ in range(size_class(len(grams)), size_class(len(grams) * 100 // percent) + 1):
        ends, spare = blocks_of(class_, percent)
        at = np.concatenate(([0], np.searchsorted(grams, ends, side="right")))
        place = np.arange(len(ends), dtype=np.uint64) + np.uint64(class_ << 40)
        block = mixed(totals[at[1:]] - totals[at[:-1]] + mixed(place))
        full = at[1:] > at[:-1]
        found.append(block if len(ends) - full.sum() > spare else block[full])
    return np.concatenate(found)


ROWS = "key long, part long, id long, hub long, size long, whole boolean, shared boolean"


def block_rows(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """A row for each document (``whole``) and for each of its column blocks.

    ``hub`` is the first document of the batch with the same key, ``shared`` tells
    whether there are others.  Only hubs meet those of other batches: the rest get
    a ``part`` of their own, so no group of copies lands in one task.
    """
    blocks_of = lru_cache(None)(column_blocks)
    for batch in batches:
        ids = batch.column("id").to_numpy()
        grams = [shingles(text, width) for text in batch.column("text").to_pylist()]
        sizes = np.array([len(g) for g in grams], np.int64)
        first = {}
        wholes = np.array([(xxh3_64_intdigest(g.tobytes()), xxh3_64_intdigest(g.tobytes(), 1)) for g in grams],
                          np.uint64).reshape(-1, 2)
        hubs = np.array([first.setdefault((a, b), i) for i, (a, b) in enumerate(wholes.tolist())], np.int64)
        rank = np.arange(len(ids), dtype=np.uint64)
        own = hubs == np.arange(len(ids))
        part = np.where(own, wholes[:, 1], mixed(wholes[:, 1] ^ (rank + np.uint64(1))))
        yield rows_of(wholes[:, 0], part, ids, ids[hubs], sizes, True, ~own)
        chosen = np.flatnonzero(own & (sizes > 0))
        for start in range(0, len(chosen), SLICE):
            some = chosen[start:start + SLICE]
            keys = [block_hashes(grams[i], percent, blocks_of) for i in some]
            owner = np.repeat(some, [len(k) for k in keys])
            key = np.concatenate(keys)
            _, at, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            hub = owner[at[group]]
            part = np.where(hub == owner, np.uint64(0), mixed(rank[owner] + np.uint64(1)))
            yield rows_of(key, part, ids[owner], ids[hub], sizes[owner], False, count[group] > 1)


def rows_of(key, part, ids, hubs, sizes, whole: bool, shared: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(c).view(np.int64)) for c in (key, part, ids, hubs, sizes)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(ids), whole)), pa.array(shared)],
                                      ["key", "part", "id", "hub", "size", "whole", "shared"])


SETS = "id long, grams array<long>"


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def set_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The shingle set of each document."""
    for batch in sliced(batches):
        sets = [shingles(text, width).view(np.int64) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "grams"])


def sketch(grams: np.ndarray) -> bytes:
    """A byte for each fine column block, of which there are half as many as n-grams or more."""
    bits = max(1, len(grams).bit_length() - 1)
    block = np.arange((1 << bits) + 1, dtype=np.float64) * 2.0 ** (64 - bits)
    at = np.append(np.searchsorted(grams, block[:-1].astype(np.uint64)), len(grams))
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(grams + np.uint64(1)))))
    return (totals[at[1:]] - totals[at[:-1]]).astype(np.uint8).tobytes()


def narrowed(sketch_: bytes, blocks: int) -> np.ndarray:
    """A sketch with fewer, wider blocks: neighbouring ones add up."""
    values = np.frombuffer(sketch_, np.uint8)
    return values if len(values) == blocks else values.reshape(blocks, -1).sum(axis=1, dtype=np.uint8)


def may_be_similar(size_a: int, a: bytes, size_b: int, b: bytes, percent: int) -> bool:
    """False only if two documents differ in too many n-grams: at least one for each block that differs."""
    most = (size_a + size_b) * (100 - percent) // (100 + percent)
    if abs(size_a - size_b) > most:
        return False
    blocks = min(len(a), len(b))
    return np.count_nonzero(narrowed(a, blocks) != narrowed(b, blocks)) <= most


def sketch_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The size and sketch of each document's shingle set."""
    for batch in sliced(batches):
        sets = [shingles(text, width) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(g) for g in sets], pa.int64()),
                                          pa.array([sketch(g) for g in sets], pa.binary())], ["id", "size", "sketch"])


def likely_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches don't rule them out."""
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("size_a", "sketch_a", "size_b", "sketch_b"))
        likely = [may_be_similar(*pair, percent) for pair in zip(*columns)]
        yield batch.select(["a", "b"]).filter(pa.array(likely, pa.bool_()))


def texts_of(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents that occur in ``pairs``."""
    wanted = keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted-ids")
    return texts.join(F.broadcast(wanted) if wanted.count() <= MOST_BROADCAST else wanted, "id", "left_semi")


def similar_pairs(texts: DataFrame, sketches: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose overlap reaches ``percent`` of their union.

    Sketches, about a tenth as large as the texts, rule out most of the others before
    whole shingle sets are shuffled.
    """
    likely = keep(pairs.join(sketches.toDF("a", "size_a", "sketch_a"), "a").join(sketches.toDF("b", "size_b", "sketch_b"), "b")
                  .mapInArrow(lambda it: releasing(likely_pairs(it, percent)), "a long, b long"), "likely-pairs")
    sets = keep(texts_of(texts, likely).mapInArrow(lambda it: releasing(set_rows(it, width)), SETS), "shingles")
    left, right = sets.toDF("a", "grams_a"), sets.toDF("b", "grams_b")
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return (likely.join(left, "a").join(right, "b")
            .filter(100 * overlap >= percent * (F.size("grams_a") + F.size("grams_b") - overlap)).select("a", "b"))


def split_blocks(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with equal blocks that links don't connect yet: ``key``, ``id``, ``group`` and the key's ``n``."""
    rows = (blocks.join(labels, "id", "left")
            .select("key", "id", F.coalesce("component_id", "id").alias("group")))
    split = (rows.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
             .filter("low != high"))
    return rows.join(split.select("key", "n"), "key")


def pairs_within(rows: DataFrame) -> DataFrame:
    """The unconnected pairs of each key of ``split_blocks``; only for keys of few documents."""
    other = rows.select("key", F.col("id").alias("other"), F.col("group").alias("other_group"))
    return (rows.join(other, "key").filter("id < other and group != other_group")
            .select(F.col("id").alias("a"), F.col("other").alias("b")).distinct())


def sketch_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect all documents of a tile whose sketches may be similar, if their groups differ.

    As in the product, one tile holds the documents of two chunks, or the pairs inside one.
    """
    table = table.sort_by("size")
    ids, groups, chunks, sizes = (table.column(c).to_numpy() for c in ("id", "group", "chunk", "size"))
    sketches = table.column("sketch").to_pylist()
    lengths = np.array([len(x) for x in sketches])
    between = chunks[0] != chunks if len(set(chunks.tolist())) > 1 else None
    label = np.arange(len(ids))
    links = []
    for length in np.unique(lengths):
        first, last = np.searchsorted(lengths, (length, length + 1))
        stops = np.searchsorted(sizes, sizes[first:last] * 100 // percent, side="right")
        rows = np.stack([narrowed(x, length) for x in sketches[first:stops[-1]]])
        for i, stop in zip(range(first, last), stops):
            rest = slice(i + 1, stop)
            other = (groups[rest] != groups[i]) & (label[rest] != label[i])
            if between is not None:
                other &= between[rest] != between[i]
            other = np.flatnonzero(other) + i + 1
            most = (sizes[i] + sizes[other]) * (100 - percent) // (100 + percent)
            near = other[np.count_nonzero(rows[other - first] != rows[i - first], axis=1) <= most]
            for found, at in zip(*np.unique(label[near], return_index=True)):
                links.append((ids[i], ids[near[at]]))
                label[label == found] = label[i]
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def likely_links(sketches: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links that connect all documents of a large key of ``split_blocks`` whose sketches may be similar.

    The documents of a key are dealt to chunks, and every two chunks are one tile, so no task holds a key.
    """
    rows = rows.join(sketches, "id")
    parts = rows.groupBy("key").agg(F.ceil(F.greatest(F.count("*") / SKETCHES, F.sum(F.length("sketch")) / SKETCH_BYTES))
                                    .cast("int").alias("parts"))
    dealt = (rows.join(parts, "key").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return (dealt.select("key", "id", "group", "size", "sketch", "chunk", "other")
            .groupBy("key", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))
            .applyInArrow(lambda table: sketch_links(table, percent), "a long, b long").distinct())


def product_links(table: pa.Table, percent: int) -> pa.Table:
    """Multiply a tile of the incidence matrix with its transpose and return links that connect what is similar.

    The overlap counts add up over blocks of columns.  One tile holds the documents
    of two chunks; pairs inside a chunk have a tile of their own.
    """
    ids, groups, chunks = (table.column(c).to_numpy() for c in ("id", "group", "chunk"))
    grams = table.column("grams").combine_chunks()
    sizes = np.diff(grams.offsets.to_numpy())
    _, column, count = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), sizes)[count[column] > 1]
    column = (np.cumsum(count > 1) - 1)[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int((count > 1).sum()), TILE_COLUMNS):
        a, b = np.searchsorted(column, (start, start + TILE_COLUMNS))
        tile = np.zeros((len(ids), TILE_COLUMNS), np.float32)
        tile[row[a:b], column[a:b] - start] = 1
        overlap += tile @ tile.T
    near = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    near &= groups[:, None] != groups
    if len(set(chunks.tolist())) > 1:
        near &= chunks[:, None] != chunks
    root = list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i, j in zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1)))):
        if top(i) != top(j):
            root[top(j)] = top(i)
            links.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def links_by_product(texts: DataFrame, likely: DataFrame, labels: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among all documents that ``likely`` links connect.

    The documents of such a cluster are dealt to chunks, and every two chunks are
    one tile of the product, so no task holds a cluster.
    """
    clusters = connected_components(likely).withColumnRenamed("component_id", "cluster")
    members = keep(clusters.join(labels, "id", "left")
                   .select("id", "cluster", F.coalesce("component_id", "id").alias("group")), "cluster-members")
    parts = members.groupBy("cluster").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("parts"))
    sets = texts_of(texts, members.select(F.col("id").alias("a"), F.col("id").alias("b")))
    sets = keep(sets.mapInArrow(lambda it: releasing(set_rows(it, width)), SETS), "shingles")
    dealt = (members.join(sets, "id").join(parts, "cluster")
             .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return (dealt.groupBy("cluster", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))
            .applyInArrow(lambda table: product_links(table, percent), "a long, b long"))


def similarity_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """Per document: id, ``n_shingles`` and ``component_id``, the smallest id reachable over similar pairs.

    Two documents are similar when their distinct ``width``-word shingles overlap
    in at least ``percent`` percent of their union.  A text of fewer words is one
    shingle.  Texts without words (null, empty) have none and resemble nothing.
    Rows that repeat an id are one document with several texts; rows with a null
    id count as one document too.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    met = Window.partitionBy("key", "part").orderBy("id")
    rows = (texts.mapInArrow(lambda it: releasing(block_rows(it, width, percent)), ROWS)
            .withColumn("shared", F.col("shared") | F.lag("id").over(met).isNotNull() | F.lead("id").over(met).isNotNull())
            .withColumn("hub", F.when(F.col("hub") == F.col("id"), F.first("id").over(met)).otherwise(F.col("hub")))
            .filter("whole or shared").select("key", "id", "hub", "size", "whole"))
    rows = keep(rows, "shingle-blocks")
    wholes, blocks = rows.filter("whole"), rows.filter("not whole").select("key", "id", "hub")

    pairs = (blocks.filter("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
             .distinct())
    links = wholes.filter("size > 0 and id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    pairs = keep(pairs, "pairs")
    # Every document that shares a block is in one of these pairs, so the sketches serve all steps.
    sketches = keep(texts_of(texts, pairs).mapInArrow(lambda it: releasing(sketch_rows(it, width)),
                                                      "id long, size long, sketch binary"), "sketches")
    links = keep(links.union(similar_pairs(texts, sketches, pairs, width, percent)), "similar")
    labels = connected_components(links)
    rows = keep(split_blocks(blocks, labels), "split-blocks")
    links = labels.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
    open_pairs = keep(pairs_within(rows.filter(F.col("n") <= FEW)).join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = links.union(keep(similar_pairs(texts, sketches, open_pairs, width, percent), "similar"))
    likely = keep(likely_links(sketches, rows.filter(F.col("n") > FEW), percent), "likely-links")
    if not likely.isEmpty():
        links = links.union(keep(links_by_product(texts, likely, labels, width, percent), "similar"))
    labels = connected_components(links)
    found = wholes.select("id", F.col("size").alias("n_shingles")).join(labels, "id", "left")
    real = F.when(F.col("id") != NO_ID, F.col("id"))
    smallest = F.coalesce("component_id", "id")
    return found.select(real.alias(id_col), "n_shingles", F.when(smallest != NO_ID, smallest).alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                 percent: int = 80) -> DataFrame:
    """The documents without those that resemble, directly or over others, one with a smaller id.

    Documents without an id count as the smallest and stay.
    """
    groups = similarity_groups(docs, id_col, text_col, width, percent)
    extra = keep(groups.filter(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_extra")).distinct(),
                 "similar-extra")
    return docs.join(extra, docs[id_col] == extra["_extra"], "left_anti")

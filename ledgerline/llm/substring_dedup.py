"""Repeated passages: remove bytes that an earlier document already has.

A byte goes when it lies in a window of ``WINDOW`` bytes that also starts in a
document with a smaller id.  Sorting all suffixes of a corpus would move many
times its size, so the suffixes are sampled first: of the short strings inside a
window the one with the smallest hash stands for it.  Equal windows have equal
samples, so only windows whose sample occurs in several documents can repeat.
Neighbouring windows with one sample form a span; spans are compared as a whole,
and window by window only where different spans have the same sample.

Whole copies of an earlier document are found by digest and need no windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.text import keep

WINDOW = 50
SAMPLE = 24  # bytes
NO_ID = -(1 << 63)  # stands for a null id
MOST_BROADCAST = 12_000_000  # array elements; larger tables are joined by a shuffle
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Rolling:
    """Hashes of all substrings of a text, by length."""

    def __init__(self) -> None:
        self.size = 0

    def grow(self, size: int) -> None:
        self.size = max(size, 2 * self.size)
        self.powers = np.cumprod(np.full(self.size, _BASE, np.uint64))
        self.inverse = np.cumprod(np.full(self.size, pow(_BASE, -1, 1 << 64), np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) > self.size:
            self.grow(len(data))
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * self.powers[:len(data)])))

    def hashes(self, sums: np.ndarray, length: int) -> np.ndarray:
        return mixed((sums[length:] - sums[:-length]) * self.inverse[:len(sums) - length])


def samples(rolling: Rolling, sums: np.ndarray) -> np.ndarray:
    """For every window of the text, the smallest hash of its short strings.

    48 bits are enough, as equal samples only make candidates.
    """
    least = rolling.hashes(sums, SAMPLE) >> np.uint64(16)
    width = 1
    while width < WINDOW - SAMPLE + 1:
        step = min(width, WINDOW - SAMPLE + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct samples; ``part`` 0 meets other batches, once for each sample and batch."""
    rolling = Rolling()
    for batch in batches:
        ids = batch.column("id").to_numpy()
        found = []
        for text in batch.column("text"):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            found.append(np.unique(samples(rolling, rolling.sums(data))) if len(data) >= WINDOW else np.empty(0, np.uint64))
        owner = np.repeat(np.arange(len(ids)), [len(f) for f in found])
        key = np.concatenate([*found, np.empty(0, np.uint64)])
        _, at, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        first = at[group] == np.arange(len(key))
        part = np.where(first, np.uint64(0), owner.astype(np.uint64) + np.uint64(1))
        yield pa.RecordBatch.from_arrays([signed(key), signed(part), pa.array(ids[owner]), pa.array(count[group] > 1)],
                                         ["key", "part", "id", "shared"])


def span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans: runs of windows with the same, shared sample ``key``; equal texts have equal hashes ``span``.

    ``owner`` is the smallest id of the batch that has the span.  Only owners have to
    meet those of other batches; the rest get a ``part`` of their own.
    """
    rolling = Rolling()
    for batch in batches:
        ids = batch.column("id").to_numpy()
        found = [[np.empty(0, np.uint64)] * 2 + [np.empty(0, np.int64)] * 3]
        for row, (text, shared) in enumerate(zip(batch.column("text"), batch.column("keys"))):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            if len(data) < WINDOW:
                continue
            sums = rolling.sums(data)
            key = samples(rolling, sums)
            start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            stop = np.append(start[1:], len(key)) - 1
            known = np.isin(key[start], shared.values.to_numpy().view(np.uint64))
            start, stop = start[known], stop[known]
            content = mixed((sums[stop + WINDOW] - sums[start]) * rolling.inverse[start])
            found.append([key[start], content + (stop - start).astype(np.uint64), start, stop, np.full(len(start), row)])
        key, span, start, stop, row = map(np.concatenate, zip(*found))
        order = np.lexsort((ids[row], span))
        key, span, start, stop, doc = key[order], span[order], start[order], stop[order], ids[row[order]]
        least = least_of_equal(span, doc)
        part = np.where(doc > least, row[order].astype(np.uint64) + np.uint64(1), np.uint64(0))
        yield pa.RecordBatch.from_arrays(
            [signed(key), signed(span), signed(part), pa.array(doc), pa.array(least), pa.array(start.astype(np.int32)),
             pa.array(stop.astype(np.int32))], ["key", "span", "part", "id", "owner", "start", "stop"])


def least_of_equal(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The smallest document of each key; rows are sorted by key and document."""
    start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[:len(key)])
    return np.repeat(doc[start], np.diff(np.append(start, len(key))))


def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the given runs; ``part`` 0 meets other batches, the rest are repeats within this one.

    Those repeats are settled, so neighbouring ones go on as one row with ``more`` windows.
    """
    rolling = Rolling()
    for batch in batches:
        ids = batch.column("id").to_numpy()
        keys, places, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for row, (text, starts, stops) in enumerate(zip(*(batch.column(c) for c in ("text", "starts", "stops")))):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            at = np.flatnonzero(covered(starts, stops, max(0, len(data) - WINDOW + 1), 1))
            if len(at):
                keys.append(rolling.hashes(rolling.sums(data), WINDOW)[at])
                places.append(at)
                owners.append(np.full(len(at), row))
        key, place, owner = map(np.concatenate, (keys, places, owners))
        order = np.lexsort((ids[owner], key))
        key, place, owner = key[order], place[order], owner[order]
        gone = ids[owner] > least_of_equal(key, ids[owner])
        repeats = np.flatnonzero(gone)
        repeats = repeats[np.lexsort((place[repeats], owner[repeats]))]
        new = np.diff(owner[repeats], prepend=-1).astype(bool) | (np.diff(place[repeats], prepend=-1) != 1)
        new[:1] = True
        first = np.flatnonzero(new)
        rows = np.concatenate((np.flatnonzero(~gone), repeats[first]))
        more = np.concatenate((np.zeros(len(rows) - len(first), np.int64), np.diff(np.append(first, len(repeats))) - 1))
        part = np.where(gone[rows], owner[rows].astype(np.uint64) + np.uint64(1), np.uint64(0))
        yield pa.RecordBatch.from_arrays([signed(key[rows]), signed(part), pa.array(ids[owner[rows]]),
                                          pa.array(place[rows].astype(np.int32)), pa.array(more.astype(np.int32))],
                                         ["key", "part", "id", "start", "more"])


def covered(starts: pa.Scalar, stops: pa.Scalar, size: int, length: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the runs, whose last element is ``length`` long."""
    edges = np.zeros(size + 1, np.int64)
    if starts.is_valid:
        np.add.at(edges, np.minimum(starts.values.to_numpy(), size), 1)
        np.add.at(edges, np.minimum(stops.values.to_numpy().astype(np.int64) + length, size), -1)
    return edges[:-1].cumsum() > 0


def cut_rows(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    """Removes the runs of windows from each text."""
    for batch in batches:
        rows = []
        for text, starts, stops in zip(batch.column("text"), batch.column("starts"), batch.column("stops")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            gone = covered(starts, stops, len(data), WINDOW)
            left = data[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest(), left if with_text else None))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.string(), pa.binary())))],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def sized(table: DataFrame, column: str | None = None) -> DataFrame:
    """``table`` with a broadcast hint if it is small."""
    elements = table.agg(F.sum(F.size(column) + 4) if column else F.count("*")).first()[0] or 0
    return F.broadcast(table) if elements <= MOST_BROADCAST else table


def merged_rows(batches: Iterator[pa.RecordBatch], gap: int) -> Iterator[pa.RecordBatch]:
    """Join each document's runs, given as start and length in one number, where the next starts at most ``gap`` after a stop."""
    for batch in batches:
        starts, stops = [], []
        for runs in batch.column("runs"):
            runs = np.sort(runs.values.to_numpy())
            start = runs >> 32
            stop = np.maximum.accumulate(start + (runs & 0xFFFFFFFF))
            new = start[1:] > stop[:-1] + gap
            starts.append(start[np.append(True, new)])
            stops.append(stop[np.append(new, True)])
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(starts, kind), pa.array(stops, kind)],
                                         ["id", "starts", "stops"])


def by_document(runs: DataFrame, gap: int = 1) -> DataFrame:
    """``id`` with its runs of windows as arrays ``starts`` and ``stops``; runs at most ``gap`` apart are one."""
    run = F.shiftleft(F.col("start").cast("long"), 32) + (F.col("stop") - F.col("start"))
    return (runs.groupBy("id").agg(F.collect_list(run).alias("runs"))
            .mapInArrow(lambda it: merged_rows(it, gap), "id long, starts array<int>, stops array<int>"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Per document: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and, if asked, the bytes ``kept``.

    Texts are UTF-8 bytes, null is empty, and no window crosses documents.
    Windows are judged on the input, not on what is left of it.  Ids are unique
    but for wholly repeated rows, which have the same result; a null id counts as
    the smallest.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    digests = keep(texts.filter(F.octet_length("text") >= WINDOW).select("id", F.sha2("text", 256).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"))
    copies = keep(digests.join(firsts, "digest").filter("id > first").select("id").distinct(), "whole-copies")
    originals = texts.join(sized(copies), "id", "left_anti")

    met = Window.partitionBy("key", "part").orderBy("id")
    shared = (originals.mapInArrow(sample_rows, "key long, part long, id long, shared boolean")
              .withColumn("shared", F.col("shared") | F.lag("id").over(met).isNotNull() | F.lead("id").over(met).isNotNull())
              .filter("shared").groupBy("id").agg(F.collect_set("key").alias("keys")))
    shared = keep(shared, "shared-samples")
    same = Window.partitionBy("span", "part").orderBy("id")
    spans = keep(originals.join(sized(shared, "keys"), "id")
                 .mapInArrow(span_rows, "key long, span long, part long, id long, owner long, start int, stop int")
                 .withColumn("owner", F.least("owner", F.first("id").over(same))).drop("part"), "spans")
    # A sample with one span alone is settled; different spans may still share some of their windows.
    owned = spans.filter("id = owner")
    unsettled = (owned.groupBy("key").agg(F.min("span").alias("low"), F.max("span").alias("high"))
                 .filter("low != high").select("key"))
    mixed_spans = keep(by_document(owned.join(unsettled, "key", "left_semi")), "unsettled")
    windows = (originals.join(sized(mixed_spans, "starts"), "id")
               .mapInArrow(window_rows, "key long, part long, id long, start int, more int")
               .withColumn("least", F.first("id").over(met)).filter("part != 0 or least < id"))
    runs = spans.filter("id > owner").select("id", "start", "stop").union(
        windows.select("id", "start", (F.col("start") + F.col("more")).alias("stop")))
    whole = copies.select("id", F.lit(0).alias("start"), F.lit((1 << 31) - 1 - WINDOW).alias("stop"))
    cuts = keep(by_document(runs.union(whole), WINDOW), "cuts")  # what touches is cut as one
    found = (texts.join(sized(cuts, "starts"), "id", "left")
             .mapInArrow(lambda it: cut_rows(it, with_text),
                         "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
    real = F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col)
    return found.select(real, "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if with_text else []))

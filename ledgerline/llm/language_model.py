"""Log-probabilities of texts under a smoothed n-gram model of the corpus.

The model is a weighted backoff automaton.  Its states are the n-grams of the training
texts; a state has an arc for every word seen after it and one failure arc to the next
shorter n-gram, taken when a word was never seen there.  A text is scored in one pass
from left to right that carries the state and adds up the weights of the arcs.

Probabilities are smoothed towards the shorter n-gram (a Dirichlet prior of ``PRIOR``
words); single words get one count each, and so do all unknown words together:
``p(w) = (c(w) + 1) / (N + V + 1)``, ``p(w|h) = (c(hw) + PRIOR * p(w|h')) / (c(h) + PRIOR)``.
Every text ends with one end token, which is also what its first word follows.

The model grows with the corpus, so no task holds it.  Texts are taken in blocks; a block
hands in its distinct n-grams, as sorted 64-bit hashes in a few slices, and gets back
their counts in the whole corpus, in the same order.  From them it builds the part of the
automaton that its own texts can reach.  An n-gram occurs once per block at most in what
is shuffled, however frequent it is.

Null and empty texts consist of the end token.  Repeated rows count and are scored each.
A text longer than a block is a block of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from ledgerline.llm.text import keep, spaced_words

PRIOR = 50.0
BLOCK_BYTES = 12_000_000  # text that one block takes
SLICE_BYTES = 8_000_000  # text of the corpus for each slice of the n-grams
MEMORY = 100_000  # words whose hashes a task remembers
END = np.uint64(0x9E3779B97F4A7C15)

BLOCKS = ("block long, level int, slice int, keys binary, counts binary, words binary, sequence binary, "
          "doc_ids binary, known_ids binary, lengths binary, held_out binary")
TOTALS = "block long, level int, slice int, counts binary, tokens long, types long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


class WordHashes(dict):
    """64-bit hashes of words; forgets all when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMORY:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_keys(stream: np.ndarray, order: int) -> list[np.ndarray]:
    """For every length up to ``order``, the keys of the n-grams that end at each token.

    ``stream`` is the end token followed by the texts, each with its end token.  An
    n-gram reaches back to the end token before its text, not beyond; those that would
    are 0.
    """
    keys = [stream]
    inside = np.ones(len(stream), bool)
    for _ in range(1, order):
        longer = np.zeros_like(stream)
        mixed = (keys[-1][:-1] ^ (keys[-1][:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + stream[1:]
        longer[1:] = np.where(inside[:-1] & (keys[-1][:-1] != 0), mixed ^ (mixed >> np.uint64(32)), np.uint64(0))
        keys.append(longer)
        inside = stream != END
    return keys


def read_blocks(order: int, slices: int):
    """Turn batches of texts into blocks: one row with the texts, one for each slice of n-grams."""
    edges = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)

    def block_rows(number: int, docs: list[tuple], parts: list[np.ndarray]) -> pa.RecordBatch:
        stream = np.concatenate([np.array([END], np.uint64), *parts])
        lengths = np.array([len(p) for p in parts], np.int64)
        parts.clear()
        held_out = np.array([d[1] for d in docs], bool)
        weight = np.concatenate([[False], np.repeat(~held_out, lengths)])
        words, sequence, counts = np.unique(stream, return_inverse=True, return_counts=True)
        frequent_first = np.argsort(-counts, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[frequent_first] = np.arange(len(words), dtype=np.uint32)
        rows = [{"block": number, "words": pack(words[frequent_first]), "sequence": pack(place[sequence]),
                 "doc_ids": pack(np.array([d[0] or 0 for d in docs], np.int64)),
                 "known_ids": pack(np.array([d[0] is not None for d in docs])),
                 "lengths": pack(lengths), "held_out": pack(held_out)}]
        del words, sequence, counts, frequent_first, place
        levels = ngram_keys(stream, order)
        for level in range(order):
            distinct, which = np.unique(levels[level], return_inverse=True)
            levels[level] = None
            trained = np.bincount(which[weight], minlength=len(distinct)).astype(np.uint32)
            cuts = [0, *np.searchsorted(distinct, edges), len(distinct)]
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    rows.append({"block": number, "level": level, "slice": part,
                                 "keys": pack_sorted(distinct[a:b]), "counts": pack(trained[a:b])})
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("block", pa.int64()), ("level", pa.int32()), ("slice", pa.int32())]
            + [(name, pa.binary()) for name in ("keys", "counts", "words", "sequence", "doc_ids", "known_ids",
                                                "lengths", "held_out")]))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
        docs, parts, size = [], [], 0
        for batch in batches:
            for doc_id, text, held_out in zip(*(batch[c] for c in ("doc_id", "text", "held_out"))):
                text = text.as_py() or ""
                words = spaced_words(text)
                tokens = np.empty(len(words) + 1, np.uint64)
                tokens[:-1] = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                tokens[-1] = END
                docs.append((doc_id.as_py(), held_out.as_py()))
                parts.append(tokens)
                size += len(text) + 1
                if size >= BLOCK_BYTES:
                    yield block_rows(number, docs, parts)
                    docs, parts, size, number = [], [], 0, number + 1
        if docs:
            yield block_rows(number, docs, parts)

    return blocks


def add_up(key: tuple, rows: pa.Table) -> pa.Table:
    """Corpus-wide counts of one slice of n-grams, handed back to every block in its own order."""
    parts = [unpack_sorted(k) for k in rows["keys"].to_pylist()]
    counts = np.concatenate([unpack(c, np.uint32) for c in rows["counts"].to_pylist()])
    distinct, which = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(which, weights=counts, minlength=len(distinct)).astype(np.uint64)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    rest = [0] * (len(parts) - 1)
    return pa.table({
        "block": rows["block"], "level": pa.array([key[0].as_py()] * len(parts), pa.int32()),
        "slice": pa.array([key[1].as_py()] * len(parts), pa.int32()),
        "counts": pa.array([pack(part) for part in np.split(totals[which], cuts)], pa.binary()),
        "tokens": pa.array([int(totals.sum()), *rest], pa.int64()),
        "types": pa.array([int((totals > 0).sum()), *rest], pa.int64())})


class Automaton:
    """The states and arcs that one block of texts can reach.

    N-grams are numbered by length; ``arcs[n]`` has the weight of the arc that completes
    one, NaN if it was never seen, and ``failures[n]`` that of leaving it for the shorter one.
    """

    def __init__(self, stream: np.ndarray, totals: list[np.ndarray], tokens: int, types: int):
        self.ids, self.arcs, self.failures = [], [], []
        shorter = None
        for level, keys in enumerate(ngram_keys(stream, len(totals))):
            distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
            counts = totals[level].astype(float)
            if level == 0:
                chance = (counts + 1) / (tokens + types + 1)
                arcs = np.log10(chance)
            else:
                before = np.maximum(first - 1, 0)
                context = np.where(distinct == 0, 0, totals[level - 1][self.ids[-1][before]])
                chance = (counts + PRIOR * shorter[self.ids[-1][first]]) / (context + PRIOR)
                arcs = np.where((counts > 0) & (distinct != 0), np.log10(chance), np.nan)
            self.ids.append(which)
            self.arcs.append(arcs)
            self.failures.append(np.where(distinct == 0, 0.0, np.log10(PRIOR / (counts + PRIOR))))
            shorter = chance

    def score(self, start: int, end: int) -> float:
        """Walk over the tokens from ``start`` to ``end``, the state before them being an end token."""
        order = len(self.ids)
        arcs = [weights[ids[start:end]].tolist() for weights, ids in zip(self.arcs, self.ids)]
        failures = [weights[ids[start - 1:end - 1]].tolist() for weights, ids in zip(self.failures, self.ids)]
        total, depth = 0.0, min(1, order - 1)  # depth: words of the state
        for at in range(end - start):
            while depth and (weight := arcs[depth][at]) != weight:  # no such arc
                depth -= 1
                total += failures[depth][at]
            total += arcs[depth][at]
            depth = min(depth + 1, order - 1)
        return total


def score_blocks(order: int, tokens: int, types: int):
    """Score the texts of a block with the counts that it got back."""
    def score(key: tuple, rows: pa.Table) -> pa.Table:
        rows = sorted(rows.to_pylist(), key=lambda r: (r["level"] is not None, r["level"], r["slice"]))
        texts = rows[0]
        totals = [np.concatenate([unpack(r["counts"], np.uint64) for r in rows[1:] if r["level"] == level])
                  for level in range(order)]
        stream = unpack(texts["words"], np.uint64)[unpack(texts["sequence"], np.uint32)]
        lengths = unpack(texts["lengths"], np.int64)
        starts = np.cumsum(lengths) - lengths + 1
        automaton = Automaton(stream, totals, tokens, types)
        known = totals[0][automaton.ids[0]]
        base = np.log10((known + 1.0) / (tokens + types + 1))
        return pa.table({
            "doc_id": pa.array(unpack(texts["doc_ids"], np.int64), mask=~unpack(texts["known_ids"], bool)),
            "held_out": unpack(texts["held_out"], bool), "n_tokens": lengths,
            "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(lengths), tokens), "base_score": np.add.reduceat(base, starts),
            "score": [automaton.score(s, s + n) for s, n in zip(starts.tolist(), lengths.tolist())]})

    return score


def score_texts(docs: DataFrame, held_out: Column, order: int = 2) -> DataFrame:
    """Learn a model from all documents but the held-out ones, and score every document with it.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (end token included), ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (words on their own)
    and ``score`` (the automaton), both log10 probabilities.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = keep(docs.mapInArrow(read_blocks(order, size // SLICE_BYTES + 1), BLOCKS), "model_blocks")
    totals = keep(blocks.where("level IS NOT NULL").select("block", "level", "slice", "keys", "counts")
                  .groupBy("level", "slice").applyInArrow(add_up, TOTALS), "model_counts")
    tokens, types = totals.where("level = 0").agg(F.sum("tokens"), F.sum("types")).first()
    texts = blocks.where("level IS NULL").drop("keys")
    return (texts.unionByName(totals.drop("tokens", "types"), allowMissingColumns=True)
            .groupBy("block").applyInArrow(score_blocks(order, tokens or 0, types or 0), SCORES))

"""How two tokenizers cut the same texts, and which of their tokens belong together.

Every text is encoded by a byte-level BPE (A) and a piece BPE (B).  Where a token of A and
one of B end at the same byte, a group ends.  Within a group every token of A is linked
with every token of B.  A link's count is the number of documents of the whole corpus that
have this pair of ids linked; a link is best if no other token of B has a higher count
with its token of A.

Counting is external.  Documents are taken in runs.  A run writes a record for every pair
and document, in the order of A's ids, to one compressed piece for each of ``PARTS`` parts
of A's vocabulary.  The pieces of a part are merged with a heap, ``FAN_IN`` at a time,
until one list holds the counts of all its pairs; in that order, the highest count of a
token of A is next to its pairs.  The counts then go back to the runs, which add up what
each document's links contribute.  The merged lists are bounded by the vocabularies, not
by the corpus, and no step sees more than ``FAN_IN`` runs, however frequent a pair is.

Neither tokenizer joins anything over a single space.  So a task takes some texts at a time,
encodes and aligns each of their distinct words once, all in the same arrays, and then adds
up what the words of each text contribute.

Null and empty texts have no tokens, nor have texts that a tokenizer can't give back
exactly; all their columns are 0 or empty.  Repeated rows count and are returned each.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from ledgerline.llm.text import keep

PARTS = 16  # parts of A's vocabulary
FAN_IN = 64  # runs that one merge takes
RUN_BYTES = 16_000_000  # text of a run
MEMORY = 4_000_000  # characters of the texts that are aligned together
SPACES = re.compile(r"\s | $")  # spaces that belong to the word before or after them
WHITE = re.compile(r"\s")
WORD_STARTS = re.compile(r"(?<=\S) (?=[\s\S])")
# How byte-level BPEs cut a text before they join bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

DOC = ("struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>")
RUNS = f"run long, part int, pairs binary, holders binary, places binary, links binary, docs array<{DOC}>"
COUNTS = "part int, bucket long, pairs binary, holders binary"
GIVEN = "run long, part int, best binary, sums binary"
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def byte_alphabet() -> dict[str, int]:
    """The characters by which a byte-level vocabulary writes bytes: printable ones stand for
    themselves, all others, in order, for the characters from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers, with the bytes and the names of their tokens."""

    def __init__(self, byte_bpe: str, piece_bpe: bytes):
        alphabet = byte_alphabet()
        vocabulary = tokenizers.Tokenizer.from_str(byte_bpe).get_vocab(with_added_tokens=False)
        special = {token["content"] for token in json.loads(byte_bpe)["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.a = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the piece vocabulary joins words over spaces")
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        self.names = [b"%d%c" % (i, mark) for i in range(max(len(pieces), len(self.a_sizes))) for mark in b",|;"]

    def encode_a(self, words: list[str]) -> list[int]:
        """A's tokens of all words, each with a space before it; words with white space must come last."""
        plain = next((n for n, word in enumerate(words) if WHITE.search(word)), len(words))
        ids = self.a.encode_ordinary("".join([" " + word for word in words[:plain]]))
        for word in words[plain:]:
            ids += self.a.encode_ordinary(" " + word)
        return ids


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several stretches of an array, one stretch after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Words:
    """Distinct words, each with the space before it, as both tokenizers cut them.

    Arrays by word: numbers of tokens, groups and links (``sizes``), where its links start in
    ``pairs``, and its groups as text.  Words that the piece BPE can't give back are left out.
    """

    def __init__(self, known: Tokenizers, words: list[str]):
        words = [word for word in words if not WHITE.search(word)] + [word for word in words if WHITE.search(word)]
        pieces = known.b.encode(words, num_threads=1)
        exact = [(word, ids) for word, ids in zip(words, pieces)
                 if b"".join([known.b_bytes[i] for i in ids]) == b" " + word.encode()]
        self.number = {word: n for n, (word, _) in enumerate(exact)}
        a = np.array(known.encode_a(list(self.number)), np.int64)
        b = np.fromiter(chain.from_iterable(ids for _, ids in exact), np.int64)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in self.number], dtype=np.int64)
        a_ends, b_ends = np.cumsum(known.a_sizes[a]), np.cumsum(known.b_sizes[b])

        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)  # every word ends in one
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        a_to, b_to = np.cumsum(n_a), np.cumsum(n_b)
        first = np.searchsorted(cuts, word_ends - 1, side="right")  # the group in which a word ends
        self.sizes = np.diff(np.stack([a_to, b_to, np.arange(1, len(cuts) + 1), np.cumsum(n_a * n_b)], axis=1)[first],
                             axis=0, prepend=0)
        self.starts = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]
        partners = n_b[a_group]
        self.pairs = np.repeat(a, partners) << 32 | b[stretches((b_to - n_b)[a_group], partners)]

        # In a group's text, A's tokens come before B's; each id brings the mark that follows it.
        a_place, b_place = np.arange(len(a)), np.arange(len(b))
        shown = np.empty(len(a) + len(b), np.int64)
        shown[a_place + (b_to - n_b)[a_group]] = a * 3 + (a_place == a_to[a_group] - 1)
        shown[b_place + a_to[b_group]] = b * 3 + 2 * (b_place == b_to[b_group] - 1)
        shown = [known.names[i] for i in shown.tolist()]
        ends = np.cumsum(self.sizes[:, 0] + self.sizes[:, 1]).tolist()
        self.groups = [b"".join(shown[start:end]) for start, end in pairwise([0, *ends])]


def align_runs(byte_bpe: str, piece_bpe: bytes):
    """Turn batches of texts into runs: one row with the documents, one for each part's records."""

    def run_rows(number: int, docs: list[dict], seen: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        rows = [{"run": number, "docs": docs}]
        pairs, places, links = map(np.concatenate, zip(*seen))
        if len(pairs):
            order = np.argsort(pairs, kind="stable")
            pairs, places, links = pairs[order], places[order], links[order]
            part_of = (pairs >> np.uint64(32)) % np.uint64(PARTS)
            for part in range(PARTS):
                mine = part_of == part
                if mine.any():
                    distinct, holders = np.unique(pairs[mine], return_counts=True)
                    rows.append({"run": number, "part": part, "pairs": pack_sorted(distinct),
                                 "holders": pack(holders.astype(np.uint32)), "places": pack(places[mine]),
                                 "links": pack(links[mine])})
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("run", pa.int64()), ("part", pa.int32()), *((c, pa.binary()) for c in (
                "pairs", "holders", "places", "links")),
            ("docs", pa.list_(pa.struct([*((c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                                         ("groups_sha256", pa.string())])))]))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = Tokenizers(byte_bpe, piece_bpe), TaskContext.get().partitionId() << 32
        docs, seen, size = [], [], 0
        for ids, texts in blocks(batches):
            found, (pairs, places, links) = align_texts(known, texts)
            seen.append((pairs, places + np.uint32(len(docs)), links))
            docs += [{"doc_id": doc_id, **doc} for doc_id, doc in zip(ids, found)]
            size += sum(map(len, texts))
            if size >= RUN_BYTES:
                yield run_rows(number, docs, seen)
                docs, seen, size, number = [], [], 0, number + 1
        if docs:
            yield run_rows(number, docs, seen)

    return runs


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """The ids and texts of a task's documents, some at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= min(MEMORY, RUN_BYTES):
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def cut_words(text: str) -> list[str]:
    """The words of a text without the single space before each, the first one's being the added one."""
    if not text:
        return []
    return WORD_STARTS.split(text) if text[0].isspace() or SPACES.search(text) else text.split(" ")


def align_texts(known: Tokenizers, texts: list[str]) -> tuple[list[dict], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The counts and groups of each text; and, in order, every pair with the texts it is in and its links there."""
    cut = [cut_words(text) for text in texts]
    words = Words(known, list(dict.fromkeys(chain.from_iterable(cut))))
    numbers = [[words.number.get(word, -1) for word in found] for found in cut]
    numbers = [[] if -1 in found else found for found in numbers]
    place = np.repeat(np.arange(len(texts)), [len(found) for found in numbers])
    number = np.fromiter(chain.from_iterable(numbers), np.int64)
    docs = []
    for found in numbers:
        n_a, n_b, n_groups, n_links = words.sizes[found].sum(axis=0).tolist() if found else (0, 0, 0, 0)
        groups = b"".join([words.groups[n] for n in found])[:-1]
        docs.append({"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                     "groups_sha256": hashlib.sha256(groups).hexdigest() if found else ""})

    held, times = np.unique(number * len(texts) + place, return_counts=True)
    number, place = np.divmod(held, len(texts))
    links = words.sizes[number, 3]
    pairs, pair = np.unique(words.pairs, return_inverse=True)
    held, which = np.unique(pair[stretches(words.starts[number], links)] * len(texts) + np.repeat(place, links),
                            return_inverse=True)
    pair, place = np.divmod(held, len(texts))
    links = np.bincount(which, weights=np.repeat(times, links), minlength=len(held))
    return docs, (pairs[pair].astype(np.uint64), place.astype(np.uint32), links.astype(np.uint32))


def merge_counts(key: tuple, rows: pa.Table) -> pa.Table:
    """Merge the sorted pairs of some runs and add up in how many documents each is."""
    runs = [zip(unpack_sorted(p).tolist(), unpack(h, np.uint32).tolist())
            for p, h in zip(rows["pairs"].to_pylist(), rows["holders"].to_pylist())]
    pairs, holders = [], []
    for pair, same in groupby(heapq.merge(*runs), key=itemgetter(0)):
        pairs.append(pair)
        holders.append(sum(n for _, n in same))
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "bucket": pa.array([key[1].as_py()], pa.int64()),
                     "pairs": [pack_sorted(np.array(pairs, np.uint64))],
                     "holders": [pack(np.array(holders, np.uint32))]})


def count_pairs(runs: DataFrame, n_runs: int) -> DataFrame:
    """For each part of A's vocabulary, one sorted list of its pairs with their numbers of documents."""
    lists = runs.select("part", "pairs", "holders", F.col("run").alias("member"))
    while True:
        n_runs = -(-n_runs // FAN_IN)
        bucket = F.pmod(F.xxhash64("member"), F.lit(n_runs)).alias("bucket")
        merged = keep(lists.groupBy("part", bucket).applyInArrow(merge_counts, COUNTS), "pair_counts")
        if n_runs == 1:
            return merged
        lists = merged.withColumnRenamed("bucket", "member")


def contribute(key: tuple, rows: pa.Table) -> pa.Table:
    """What the links of a part add to each document of some runs: best ones, and the sum of counts."""
    rows = rows.to_pylist()
    corpus = next(r for r in rows if r["run"] is None)
    pairs, counts = unpack_sorted(corpus["pairs"]), unpack(corpus["holders"], np.uint32).astype(np.int64)
    token = pairs >> np.uint64(32)
    first = np.flatnonzero(np.diff(token, prepend=token[0] + np.uint64(1)))
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))
    out = []
    for row in rows:
        if row["run"] is not None:
            at = np.repeat(np.searchsorted(pairs, unpack_sorted(row["pairs"])), unpack(row["holders"], np.uint32))
            places, links = unpack(row["places"], np.uint32), unpack(row["links"], np.uint32).astype(np.int64)
            best, sums = np.zeros((2, places.max() + 1), np.int64)
            np.add.at(best, places, links * (counts[at] == highest[at]))
            np.add.at(sums, places, links * counts[at])
            out.append({"run": row["run"], "part": row["part"], "best": pack(best), "sums": pack(sums)})
    return pa.Table.from_pylist(out, schema=pa.schema([("run", pa.int64()), ("part", pa.int32()),
                                                       ("best", pa.binary()), ("sums", pa.binary())]))


def finish_run(rows: pa.Table) -> pa.Table:
    """Add the parts' contributions to the documents of a run."""
    rows = rows.to_pylist()
    docs = next(r["docs"] for r in rows if r["docs"] is not None)
    best, sums = np.zeros((2, len(docs)), np.int64)
    for row in rows:
        if row["best"] is not None:
            for total, part in ((best, row["best"]), (sums, row["sums"])):
                part = unpack(part, np.int64)
                total[:len(part)] += part
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    return pa.table({**{name: pa.array([d[name] for d in docs], pa.int64()) for name in names},
                     "n_best": best, "count_sum": sums, "groups_sha256": [d["groups_sha256"] for d in docs]})


def align_tokenizers(docs: DataFrame, byte_bpe: str | None = None, piece_bpe: str | None = None) -> DataFrame:
    """Link the tokens of both tokenizers in every document and compare the links with the corpus.

    ``byte_bpe`` and ``piece_bpe`` are the tokenizers' files (``tokenizers`` JSON and a
    ``sentencepiece`` model); by default those in the folder that ``TOKENIZER_DIR`` names.
    Returns ``doc_id``, the numbers of tokens, groups and links, ``n_best``, ``count_sum``
    (over all links) and ``groups_sha256`` (of the groups' ids as ``a1,a2|b1;a3|b2``).
    """
    with open(byte_bpe or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        a = file.read()
    with open(piece_bpe or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        b = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = keep(texts.mapInArrow(align_runs(a, b), RUNS), "alignment_runs")
    records = runs.where("part IS NOT NULL").drop("docs")
    n_runs = max(runs.where("part IS NULL").count(), 1)
    counts = count_pairs(records, n_runs).drop("bucket")
    buckets = -(-n_runs // FAN_IN)
    to_all = counts.withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1))))
    by_bucket = records.withColumn("bucket", F.pmod(F.xxhash64("run"), F.lit(buckets)))
    given = by_bucket.unionByName(to_all, allowMissingColumns=True).groupBy("part", "bucket").applyInArrow(
        contribute, GIVEN)
    return (runs.where("part IS NULL").select("run", "docs").unionByName(given.drop("part"), allowMissingColumns=True)
            .groupBy("run").applyInArrow(finish_run, ALIGNED))

"""Document operators against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, exact_dedup, licenses, mixing, ngram_join, quality, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"


def table(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    base = [" ".join(pick.choices([f"w{i}" for i in range(400)], k=120)) for _ in range(4)]
    near = []
    for text in base * 12:
        words = text.split()
        for _ in range(pick.randrange(5)):
            words[pick.randrange(len(words))] = f"new{pick.randrange(50)}"
        near.append(" ".join(words))
    return [None, "", " \t\n", "one", "One  two", "one two", *near, base[0].replace(" ", "\n"), "é" * 60, "long " * 30_000]


def test_exact_copies(spark, texts):
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (ids[0], len(ids), i == ids[0]) for ids in same.values() for i in ids}
    docs = table(spark, texts)
    assert {r[0]: tuple(r[1:4]) for r in exact_dedup.find_copies(docs).collect()} == expected
    # A digest that is the same for many texts must not merge them.
    weak = exact_dedup.find_copies(docs, digest=lambda text: F.length(text).cast("string"))
    assert {r[0]: tuple(r[1:4]) for r in weak.collect()} == expected
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in same.values())


def groups_by_all_pairs(texts, width, percent):
    """For each text its number, number of shingles and smallest similar text, directly or over others."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        size = min(width, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {(i, len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(spark, texts, width, percent):
    found = ngram_join.similarity_groups(table(spark, texts), width=width, percent=percent).collect()
    assert {tuple(r) for r in found} == groups_by_all_pairs(texts, width, percent)


def test_similar_groups_in_large_blocks(spark, monkeypatch):
    """Chains of texts that resemble only their neighbours, and others that share a long passage with all of them."""
    for name, size in (("FEW", 3), ("SKETCHES", 20), ("CHUNK", 10)):
        monkeypatch.setattr(ngram_join, name, size)
    draw = random.Random(5)
    passage = " ".join(f"shared{i}" for i in range(60))
    chain = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    texts = [f"{passage} " + " ".join(chain[i * 9:i * 9 + 60 + i % 3]) for i in range(35)]
    texts += [f"{passage} " + " ".join(f"v{draw.randrange(10**6)}" for _ in range(draw.randrange(12, 40))) for _ in range(40)]
    draw.shuffle(texts)
    expected = groups_by_all_pairs(texts, 3, 80)
    assert 1 < len({group for _, _, group in expected}) < len(texts)
    assert {tuple(r) for r in ngram_join.similarity_groups(table(spark, texts), width=3, percent=80).collect()} == expected


def test_sketches_keep_similar_sets():
    draw = np.random.default_rng(3)
    refused = 0
    for size in range(1, 400):
        grams = draw.integers(0, 1 << 64, size, dtype=np.uint64)
        a, b = np.unique(grams), np.unique(np.append(grams[size // 9:], draw.integers(0, 1 << 64, size // 5, dtype=np.uint64)))
        overlap = len(np.intersect1d(a, b))
        for percent in (60, 80, 90):
            likely = ngram_join.may_be_similar(len(a), ngram_join.sketch(a), len(b), ngram_join.sketch(b), percent)
            assert likely or 100 * overlap < percent * (len(a) + len(b) - overlap)
            refused += not likely
    assert refused > 300


def test_repeated_passages(spark, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = b"\1" * 50
        left = bytes(c for c, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest())
    found = substring_dedup.remove_repeats(table(spark, texts)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


@pytest.mark.parametrize("most_windows", [500_000, 10])
def test_contamination(spark, texts, most_windows):
    items = spark.createDataFrame([(1, " ".join(texts[6].split()[20:45])), (2, "ONE, two!"), (3, None), (3, "...")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contamination(table(spark, texts), items, most_windows=most_windows).collect()}
    assert (found[6].n_hit >= 25, found[4].n_hit, found[5].n_items, found[3].contaminated, found[0].n_words) == (True, 2, 1, False, 0)
    assert found[5].items_sha256 == hashlib.sha256(b"2").hexdigest()
    clean = {r.doc_id for r in decontaminate.drop_contaminated(table(spark, texts), items).collect()}
    assert clean == {i for i, r in found.items() if not r.contaminated}


@pytest.mark.parametrize("most_windows", [500_000, 5])
def test_contamination_of_repeated_rows(spark, most_windows):
    docs = table(spark, ["w1 w2 w3", "clean"])
    items = spark.createDataFrame([(i, f"w{i}") for i in range(12)], "item_id long, text string")
    found = decontaminate.contamination(docs.union(docs).union(docs), items, most_windows=most_windows)
    assert sorted((r.doc_id, r.n_hit, r.n_items) for r in found.collect()) == [(0, 3, 3)] * 3 + [(1, 0, 0)] * 3


def test_repeats_within_a_batch_are_passed_on_as_runs():
    rng = random.Random(5)
    first, second = (bytes(rng.choices(range(97, 123), k=300)) for _ in range(2))
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "text": [first, second[:100] + first[50:250], second],
                                        "starts": [[0], [0], [0]], "stops": [[250], [250], [250]]})
    found, = substring_dedup.window_rows(iter([batch]))
    settled = [(r["id"], r["start"], r["start"] + r["more"]) for r in found.to_pylist() if r["part"]]
    assert sorted(settled) == [(2, 100, 250), (3, 0, 50)]
    assert found.num_rows == 251 + 100 + 200 + 2


def test_cut_runs_that_touch_are_joined(spark):
    runs = spark.createDataFrame([(1, 7, 7), (1, 5, 5), (1, 6, 6), (1, 57, 60), (1, 111, 111), (2, 0, 9), (2, 3, 4)],
                                 "id long, start int, stop int")
    found = {r.id: (r.starts, r.stops) for r in substring_dedup.by_document(runs, 50).collect()}
    assert found == {1: ([5, 111], [60, 111]), 2: ([0], [9])}


def test_short_items_alone_do_not_drop_documents(spark):
    docs = table(spark, ["yes this is a clean text", "Yes!", "it says one two three four five here and then goes on and on"])
    items = spark.createDataFrame([(1, "yes"), (2, "one two three four five")], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [0]


def test_mix(spark, texts):
    rows = mixing.mix_sizes(table(spark, texts)).collect()
    assert rows == mixing.mix_sizes(table(spark, texts)).collect() or sorted(map(str, rows)) == sorted(
        map(str, mixing.mix_sizes(table(spark, texts)).collect()))
    assert len(rows) == len(texts) and all(r.taken <= 3 * r.size for r in rows)
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(target <= 3 * size + 1e-6 for size, target in targets.values())
    mixed = mixing.mix_documents(table(spark, texts)).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {r.doc_id: r.copies for r in rows if r.copies}


def test_license_expressions():
    assert licenses.to_postfix("MIT OR Apache-2.0 AND (GPL-2.0 WITH Classpath) see file") == [
        "MIT", "Apache-2.0", "GPL-2.0", "Classpath", "with", "and", "or"]
    assert licenses.evaluate(licenses.to_postfix("GPL-3.0 OR MIT")) == (1.0, {"gpl", "mit"})
    assert licenses.evaluate(licenses.to_postfix("GPL-3.0 and")) == (0.4, {"gpl"})
    assert licenses.evaluate([]) is None
    found = licenses.scan_text(licenses.build_automaton(), "CC-BY cc by. SPDX-License-Identifier: MIT\nAll rights reserved")
    assert found == (11, 3, 0, 8, "cc-by,reserved", "cc-by,mit,reserved", 0.0)


def test_quality_on_held_out_labels(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    labels = spark.read.parquet(f"{small_folder}/labels.parquet")
    scored = quality.score_documents(docs, labels.filter("doc_id % 2 = 0")).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    right = scored.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert quality.score_documents(docs, labels.limit(0)).filter("not kept").isEmpty()


def test_quality_learns_from_all_unlabelled_documents(spark):
    # Made-up texts of one layout; one source has no labels, and its documents come last in the order of the hashed ids.
    ids = [r.id for r in spark.range(12_000).orderBy(F.xxhash64("id")).collect()]
    bad = {i: place >= 11_000 or i // 2 % 10 < (9 if i % 2 else 1) for place, i in enumerate(ids)}
    rows = [(i, "spam junk here" if bad[i] else "calm text here", "late" if place >= 11_000 else f"s{i % 2}", "en")
            for place, i in enumerate(ids)]
    scored = quality.score_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"),
                                     spark.createDataFrame([(i, int(not bad[i])) for i in ids[:400]], "doc_id long, quality int"))
    assert scored.join(spark.createDataFrame([(i,) for i in ids[11_000:]], "doc_id long"), "doc_id").agg(
        F.max("page_score")).first()[0] < 0.2


def test_quality_fits_without_a_second_copy_of_the_features():
    features = np.random.default_rng(1).random((20_000, quality.SIZES[0]), np.float32)
    labels = (features[:, 0] > 0.5).astype(float)
    tracemalloc.start()
    try:
        model = quality.fit(features, labels)
        assert tracemalloc.get_traced_memory()[1] < features.nbytes
    finally:
        tracemalloc.stop()
    assert ((quality.margins(model, features[:1000]) > 0) == labels[:1000]).mean() > 0.95


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (exact_dedup.find_copies(none), ngram_join.similarity_groups(none), substring_dedup.remove_repeats(none),
                  decontaminate.contamination(none, items), mixing.mix_sizes(none), licenses.scan_licenses(none)):
        assert found.collect() == []

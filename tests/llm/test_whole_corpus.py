"""Operators that compare each document with the whole corpus, against brute force on small made-up texts."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ledgerline.llm import html_text, language_model, manifest, quality, token_alignment

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, run int"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    words = "the a sale Sale customer's été 价格 x1 <s> end\n  two     12,50 naïve".split(" ")
    texts = [" ".join(pick.choices(words, k=pick.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "\n", "▁", "one", "one", "a" * 5000, "so " * 8000, "tab\tend ", "😀 ok"]
    made = [(i if i % 9 else None, t, "en" if i % 4 else None, f"s{i % 5}" if i % 6 else None, i, "x", 1)
            for i, t in enumerate(texts)]
    return made + made[-3:]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def join_all(nodes):
    """The root over ``nodes``, and for each of them its place and siblings, level by level."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    steps[leaf].append((node - run[0], [nodes[other] for other in run if other != node]))
        nodes, below = ([digest(*(nodes[i] for i in run)) for run in runs],
                        [sum((below[i] for i in run), []) for run in runs])
    return nodes[0], steps


@pytest.mark.parametrize("levels", [1, 5])
def test_manifest(docs, rows, levels, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", levels)

    def leaf(row, text):
        values = (row[0], row[3], row[2], row[4], text)
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = {}
    for row in rows:
        sources.setdefault(row[3] or "", []).append((row[0] or -1, leaf(row, row[1]), leaf(row, (row[1] or "").replace(
            "\n", "") if row[1] is not None else None)))
    trees = [(sorted(found), *join_all([leaf for _, leaf, _ in sorted(found)])) for _, found in sorted(sources.items())]
    root, upper = join_all([subroot for _, subroot, _ in trees])
    expected = Counter()
    for (found, subroot, steps), above in zip(trees, upper):
        for (doc_id, own, copy), path in zip(found, steps):
            folded = copy
            for place, others in path + above:
                folded = digest(*others[:place], folded, *others[place:])
            proof = digest(*(other for _, others in path + above for other in others))
            expected[(None if doc_id == -1 else doc_id, own, subroot, root, proof, folded, folded == root)] += 1
    got = manifest.verify_documents(docs, {"text": F.replace("text", F.lit("\n"), F.lit(""))})
    assert Counter(map(tuple, got.collect())) == expected
    assert {r.verified for r in manifest.verify_documents(docs).collect()} == {True}
    assert manifest.verify_documents(docs.limit(0)).collect() == []


def text_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model(docs, rows, order, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 9000)
    counts = Counter()

    def grams(text):
        stream = ["", *text_words(text), ""]
        return [[tuple(stream[max(i - n, 0):i + 1]) for n in range(min(order, i + 1))] for i in range(1, len(stream))]

    held = lambda row: row[0] is not None and row[0] % 5 == 1
    for row in rows:
        if not held(row):
            for ending in grams(row[1]):
                counts.update(ending)
    total, types = (sum(f(c) for g, c in counts.items() if len(g) == 1) for f in (int, bool))

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + types + 1)
        prior = language_model.PRIOR
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    expected = sorted(((row[0] or -1, held(row), len(found), sum(counts[g[0]] > 0 for g in found), total,
                        sum(math.log10(chance(g[0])) for g in found), sum(math.log10(chance(g[-1])) for g in found))
                       for row in rows for found in [grams(row[1])]))
    got = sorted((r[0] or -1, *r[1:]) for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 1, order).collect())
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert [x for g in got for x in g[5:]] == pytest.approx([x for e in expected for x in e[5:]])
    assert language_model.score_texts(docs.limit(0), F.lit(False)).collect() == []


def cut_text(a, b, text):
    """Ids of both tokenizers group by group, by comparing all ends; None if they can't give the text back."""
    if not text:
        return None
    alphabet = token_alignment.byte_alphabet()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = ([bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
             [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
              for i in ids[1]])
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return None
    ends = [[sum(map(len, p[:i + 1])) for i in range(len(p))] for p in parts]
    cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
    return [[[i for i, end in zip(ids[side], ends[side]) if low < end <= high] for side in (0, 1)]
            for low, high in zip(cuts, cuts[1:])]


def test_token_alignment(docs, rows, monkeypatch):
    monkeypatch.setattr(token_alignment, "RUN_BYTES", 400)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    monkeypatch.setattr(token_alignment, "MEMORY", 40)
    rows = [row for row in rows if len(row[1] or "") < 6000]
    a = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    cut = [cut_text(a, b, row[1]) for row in rows]
    links = [[(i, j) for left, right in groups or [] for i in left for j in right] for groups in cut]
    holders = Counter(pair for found in links for pair in set(found))
    highest = Counter()
    for (i, _), n in holders.items():
        highest[i] = max(highest[i], n)
    expected = Counter()
    for row, groups, found in zip(rows, cut, links):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups or [])
        expected[(row[0], sum(len(g[0]) for g in groups or []), sum(len(g[1]) for g in groups or []), len(groups or []),
                  len(found), sum(holders[p] == highest[p[0]] for p in found), sum(holders[p] for p in found),
                  digest(text) if groups else "")] += 1
    got = token_alignment.align_tokenizers(docs.filter("text is null or length(text) < 6000"))
    assert Counter(map(tuple, got.collect())) == expected
    assert token_alignment.align_tokenizers(docs.limit(0)).collect() == []


def test_quality_reads_long_texts_in_pieces(monkeypatch):
    text = "alpha beta beta\nGamma! " * 50 + "é" * 300 + " beta"
    whole = quality.text_features(text).tolist()
    monkeypatch.setattr(quality, "PIECE", 7)
    assert len(list(quality.pieces(text))) > 100
    assert quality.text_features(text).tolist() == pytest.approx(whole)
    assert len(quality.text_features("")) == quality.SIZES[0]


def test_deeply_nested_page(spark):
    body = "<div><p>" * 100_000 + "Text of the article, which is long enough to stay." + "</div>" * 100_000
    pages = spark.createDataFrame([(1, "u", f"<body>{body}</body>")], "page_id long, url string, html string")
    start = time.perf_counter()
    assert html_text.extract_text(pages).first().text.startswith("Text of the article")
    assert time.perf_counter() - start < 30


def test_words_of_many_texts_are_encoded_and_aligned_together():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        known = token_alignment.Tokenizers(a.read(), b.read())
    # Made-up texts: shared words, white space in odd places, and one that can't be given back.
    texts = [f"word{n} token{n % 7}ization of shared  words\n\nand lines{n}" for n in range(50)] + ["", " ", "a ", "ﬁ ﬁne"]
    calls, encoder = [], known.a
    known.a = type("Counted", (), {"encode_ordinary": lambda _, text: calls.append(text) or encoder.encode_ordinary(text)})()
    docs, (pairs, places, links) = token_alignment.align_texts(known, texts)
    assert sum("\n" not in text for text in calls) <= 5  # not one call for each of the words
    found = dict(zip(zip(pairs.tolist(), places.tolist()), links.tolist()))
    alone = {}
    for place, text in enumerate(texts):
        [doc], (pairs, _, links) = token_alignment.align_texts(known, [text])
        assert doc == docs[place]
        alone |= dict(zip(((pair, place) for pair in pairs.tolist()), links.tolist()))
    assert found == alone

"""Licence notices in texts: identifier tags and notice phrases.

One Aho-Corasick automaton finds every phrase in a single pass over the words.
Where it meets an identifier tag, the licence expression behind the tag is
turned into postfix order (shunting-yard) and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.text import letter_words

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further phrases that only add labels.
MORE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "public domain": "public-domain",
    "creative commons": "creative-commons",
    "cc0": "cc0",
    "no part of this": "reserved",
}
TAG = "spdx license identifier"

# How freely a text under a label may be reused, from 0 (not at all) to 1; labels not listed count as UNKNOWN.
FREEDOM = {
    "apache": 1.0, "bsd": 1.0, "cc-by": 0.9, "cc0": 1.0, "creative-commons": 0.6, "gpl": 0.4, "lgpl": 0.6,
    "mit": 1.0, "mpl": 0.7, "public-domain": 1.0, "reserved": 0.0,
}
UNKNOWN = 0.5

_EXPRESSION = re.compile(r"spdx[^a-z0-9]+license[^a-z0-9]+identifier[^a-z0-9(\n]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}


def to_postfix(expression: str) -> list[str]:
    """Postfix order of the licence expression that ``expression`` begins with.

    The expression ends at the first token that cannot continue it; unclosed and
    surplus brackets are ignored.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        operator = token.lower() in _BINDING
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next:
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if waiting:
                waiting.pop()
        elif operator and not operand_next:
            token = token.lower()
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif operand_next and not operator and token not in "()":
            output.append(token)
            operand_next = False
        else:
            break
    if operand_next and waiting and waiting[-1] != "(":  # an operator without its second licence
        waiting.pop()
    return output + [t for t in reversed(waiting) if t != "("]


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its family if known, else itself in lower case."""
    name = identifier.lower()
    return next((family for family in FREEDOM if re.match(rf"{family}(?![a-z])", name)), name.rstrip("."))


def evaluate(postfix: list[str]) -> tuple[float, set[str]] | None:
    """Freedom and labels: the freer side of ``or``, the stricter of ``and``; an exception frees halfway."""
    stack: list[tuple[float, set[str]]] = []
    for token in postfix:
        if token in _BINDING and len(stack) > 1:
            (b, right), (a, left) = stack.pop(), stack.pop()
            if token == "with":
                stack.append(((a + 1) / 2, left))
            else:
                stack.append((max(a, b) if token == "or" else min(a, b), left | right))
        else:
            label = label_of(token)
            stack.append((FREEDOM.get(label, UNKNOWN), {label}))
    return stack[-1] if stack else None


def build_automaton() -> ahocorasick.Automaton:
    """Finds phrases as whole words in text of the form `` word word ``."""
    automaton = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *MORE_PHRASES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(automaton: ahocorasick.Automaton, text: str | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = letter_words(text)
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, freedom, tagged = [], set(), set(), [], False
    counted, word = 0, 0
    hits = sorted((end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(line))
    for start, phrase in hits:
        word += line.count(" ", counted, start)
        counted = start
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            places.append(word)
            base.add(BASE_PHRASES[phrase])
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        freedom.append(FREEDOM[label])
    for match in _EXPRESSION.finditer(text) if tagged else ():
        value = evaluate(to_postfix(match[1]))
        if value:
            freedom.append(value[0])
            labels |= value[1]
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=UNKNOWN))


def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    automaton = build_automaton()
    for batch in batches:
        rows = [(doc, *scan_text(automaton, text)) for doc, text in zip(batch["id"], batch["text"])]
        found = pd.DataFrame(rows, columns=["id", "n_words", "n_base", "first_word", "last_word",
                                            "base_labels", "labels", "score"])
        yield found.astype({"first_word": "Int64", "last_word": "Int64"})


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, places of base phrases, labels, and how freely it may be reused.

    ``n_base`` counts all places of the base phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start (null without any).
    ``score`` is the freedom under all notices together: 0 is reserved, 1 free,
    0.5 unknown or without notice.  Null and empty texts have no words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(scan, f"id {kind}, n_words long, n_base long, first_word long, last_word long, "
                                   "base_labels string, labels string, score double").withColumnRenamed("id", id_col)

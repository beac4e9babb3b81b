"""Quality classifier by co-training.

Two logistic models see different sides of a document: its text (characters and
words) and its metadata (source, language, length and layout).  Starting from
labelled documents, each labels the unlabelled ones it is sure of for the other,
over a few rounds.  Their calibrated probabilities together score all documents.

Of the labelled documents at most ``most_labelled`` are used, chosen by a hash of
the id.  All unlabelled ones take part in every round: each task sums gradient and
curvature over its documents, and only these sums reach the driver.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.text import keep, releasing

PAIR_BUCKETS = 256
FIELD_BUCKETS = 32
SIZES = (PAIR_BUCKETS + 5, FIELD_BUCKETS + 7)  # features of the text and of the page view
STEPS = 64  # of a rank for each unit of margin
SLICE = 1000  # documents that a task works on at a time
PIECE = 1 << 20
WORD_END = re.compile(r"\s")
UPPER = np.arange(65, 91)
SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[]^_{|}~!", np.uint8)


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of about a million characters that end with a word."""
    start = 0
    while len(text) - start > PIECE:
        space = WORD_END.search(text, start + PIECE)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def text_features(text: str) -> np.ndarray:
    """Hashed character pairs of the whole text, and how varied and repetitive its words are."""
    pairs, letters = np.zeros(PAIR_BUCKETS, np.int64), np.zeros(256, np.int64)
    counts, n, again, last = Counter(), 0, 0, b""
    before = None
    for piece in pieces(text):
        data = piece.encode()
        codes = np.frombuffer(last + data, np.uint8).astype(np.int32)
        pairs += np.bincount((codes[:-1] * 131 + codes[1:] * 7) % PAIR_BUCKETS, minlength=PAIR_BUCKETS)
        letters += np.bincount(codes[len(last):], minlength=256)
        words = piece.split()
        again += sum(map(str.__eq__, words, words[1:])) + bool(words and words[0] == before)
        counts.update(words)
        n, last, before = n + len(words), data[-1:], words[-1] if words else before
    size, n = int(letters.sum()), max(n, 1)
    shape = [len(counts) / n, max(counts.values(), default=0) / n, again / n,
             letters[UPPER].sum() / max(size, 1), letters[SYMBOLS].sum() / max(size, 1)]
    return np.concatenate((np.sqrt(pairs / max(size - 1, 1)), shape))


def page_features(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Hashed source and language, length, and the layout: lines, sentences, word lengths."""
    fields = np.zeros(FIELD_BUCKETS)
    fields[zlib.crc32(f"source {source}".encode()) % FIELD_BUCKETS] += 1
    fields[zlib.crc32(f"lang {lang}".encode()) % FIELD_BUCKETS] += 1
    size, spaces = max(len(text), 1), text.count(" ")
    words = spaces + 1
    return np.concatenate((fields, [np.log1p(size) / 10, np.log1p(text.count("\n")) / 5, text.count(".") / words,
                                    text.count(",") / words, text.count(" | ") / words, text.count("! ") / words,
                                    size / words / 20]))


@dataclass
class Model:
    """A logistic model on standardised features, with its calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


def margins(model: Model, features: np.ndarray) -> np.ndarray:
    z = (features - model.mean) / model.scale
    return z @ model.weights[1:] + model.weights[0]


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def standardised(model: Model, features: np.ndarray) -> np.ndarray:
    return np.column_stack((np.ones(len(features)), (features - model.mean) / model.scale))


def sums(design: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What a Newton step needs of some documents: loss, gradient, sums of squares and curvature, one after another."""
    margin = design @ weights
    p = chance(margin)
    loss = np.logaddexp(0, margin).sum() - labels @ margin
    curve = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design
    return np.concatenate(([loss], design.T @ (p - labels), design.sum(axis=0), (design ** 2).sum(axis=0), curve.ravel()))


def slices(size: int) -> Iterator[slice]:
    return (slice(start, start + SLICE) for start in range(0, size, SLICE))


def known_sums(design: Callable[[slice], np.ndarray], labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``sums`` over the labelled documents, of which ``design`` makes a slice at a time: a whole one takes the driver's memory."""
    return sum(sums(design(rows), labels[rows], weights) for rows in slices(len(labels)))


def newton(design: Callable[[slice], np.ndarray], labels: np.ndarray, size: int, ridge: float, steps: int = 12) -> np.ndarray:
    """``size`` weights of a ridge-penalised logistic regression (the first column is not penalised)."""
    weights = np.zeros(size)
    penalty = np.full(size, ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        total = known_sums(design, labels, weights)
        curve = total[1 + 3 * size:].reshape(size, size) + np.diag(penalty)
        weights -= np.linalg.solve(curve, total[1:1 + size] + penalty * weights)
    return weights


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 5.0) -> Model:
    mean = features.mean(axis=0, dtype=float)
    spread = sum(((features[rows] - mean) ** 2).sum(axis=0) for rows in slices(len(features))) / len(features)
    model = Model(mean, np.sqrt(spread) + 1e-3, np.zeros(len(mean) + 1))
    weights = newton(lambda rows: standardised(model, features[rows]), labels, len(model.weights), ridge)
    return replace(model, weights=weights)


def calibrate(model: Model, features: np.ndarray, labels: np.ndarray) -> None:
    """Fit slope and shift of the margin on documents that the model was not fitted on."""
    margin = np.concatenate([margins(model, features[rows]) for rows in slices(len(features))])
    design = np.column_stack((np.ones(len(margin)), margin))
    model.shift, model.slope = newton(lambda rows: design[rows], labels, 2, 0.1)


def newton_step(total: np.ndarray, model: Model, weights: np.ndarray, ridge: float = 5.0) -> tuple[float, np.ndarray, float]:
    """Penalised loss at ``weights``, the step to take from there, and how much it promises to gain."""
    size = len(weights)
    slope, first, second = total[1:1 + 3 * size].reshape(3, size)
    curve = total[1 + 3 * size:].reshape(size, size)
    spread = np.sqrt(np.maximum(second / first[0] - (first / first[0]) ** 2, 0))[1:] + 1e-3 / model.scale
    penalty = np.concatenate(([1e-6], ridge * spread ** 2))  # as if standardised on all these documents
    slope = slope + penalty * weights
    step = np.linalg.solve(curve + np.diag(penalty), slope)
    return total[0] + penalty @ weights ** 2 / 2, step, slope @ step / 2


def sum_over(others: DataFrame, of_batch: Callable[[tuple[np.ndarray, np.ndarray], np.ndarray], np.ndarray],
             size: int) -> np.ndarray:
    """The sum of ``of_batch`` (both views, draws) over all batches, added up in a fixed order."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch[start:start + SLICE]
                text, page = from_bytes(part["views"])
                total += of_batch((text, page), part["draw"].to_numpy())
        yield pd.DataFrame({"total": [total.tobytes()]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        totals = parts.sort_values("part")["total"]
        return pd.DataFrame({"part": parts["part"].min(), "total": [sum(map(np.frombuffer, totals)).tobytes()]}, index=[0])

    found = others.mapInPandas(lambda it: releasing(add(it)), "total binary").withColumn("part", F.spark_partition_id())
    parts = others.rdd.getNumPartitions()
    if parts > 64:  # the driver gets a few sums, however many tasks there are
        found = found.groupBy((F.col("part") % math.isqrt(parts)).alias("group")).applyInPandas(merge, "part int, total binary")
    return sum((np.frombuffer(r.total) for r in sorted(found.collect(), key=lambda r: r.part)), np.zeros(size))


def ranks(model: Model, view: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Margins in fine steps; the draws, from 0 to 1, order documents within a step."""
    return np.floor((np.clip(margins(model, view), -30, 30) + 30) * STEPS) + draws


def quantile(counts: np.ndarray, share: float) -> float:
    """The rank below which ``share`` of the documents lie."""
    until = counts.cumsum()
    wanted = share * until[-1]
    step = int(np.searchsorted(until, wanted))
    return step + 1 - (until[step] - wanted) / max(counts[step], 1)


def exchange(models: list[Model], known: tuple[np.ndarray, np.ndarray], labels: np.ndarray, others: DataFrame,
             sure: float, share: float, most_steps: int = 20) -> list[Model]:
    """Fit both views anew on the labelled documents and on what the other view is sure of."""
    top = 60 * STEPS + 1

    def count(views: tuple[np.ndarray, np.ndarray], draws: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(ranks(m, v, draws).astype(int), minlength=top) for m, v in zip(models, views)])

    counts = sum_over(others, count, 2 * top).reshape(2, top)
    if not counts.any():
        return models
    bounds = [(quantile(c, share), quantile(c, 1 - share)) for c in counts]
    weights = [m.weights for m in models]
    lengths = [1 + 3 * len(w) + len(w) ** 2 for w in weights]

    def told(views: tuple[np.ndarray, np.ndarray], draws: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
        found = []
        for i in (0, 1):
            teacher, (low, high) = models[1 - i], bounds[1 - i]
            rank, p = ranks(teacher, views[1 - i], draws), chance(margins(teacher, views[1 - i]))
            good = (p > sure) & (rank >= high)
            chosen = good | ((p < 1 - sure) & (rank < low))
            found.append(sums(standardised(models[i], views[i][chosen]), good[chosen].astype(float), weights[i]))
        return np.concatenate(found)

    designs = [lambda rows, m=m, v=v: standardised(m, v[rows]) for m, v in zip(models, known)]
    best, least, done = list(weights), [math.inf, math.inf], [False, False]
    for _ in range(most_steps):
        total = sum_over(others, lambda views, draws, at=tuple(weights): told(views, draws, at), sum(lengths))
        for i, part in enumerate(np.split(total, [lengths[0]])):
            if done[i]:
                continue
            loss, step, gain = newton_step(part + known_sums(designs[i], labels, weights[i]), models[i], weights[i])
            if loss > least[i] + 1e-6 * abs(least[i]):  # too far: go half the way
                weights[i] = (weights[i] + best[i]) / 2
            else:
                best[i], least[i], done[i] = weights[i], loss, gain < 1e-3
                weights[i] = weights[i] - step
        if all(done):
            break
    return [replace(m, weights=w if ready else b) for m, w, b, ready in zip(models, weights, best, done)]


def co_train(labelled: tuple[np.ndarray, np.ndarray], labels: np.ndarray, others: DataFrame,
             rounds: int = 3, sure: float = 0.98, share: float = 0.25) -> tuple[Model, Model]:
    """Fit both views; every fifth labelled document is held out for calibration.

    In each round a view hands the other its surest pseudo-labels, of either class
    at most ``share`` of the unlabelled documents.
    """
    held = np.arange(len(labels)) % 5 == 0
    known = (labelled[0][~held], labelled[1][~held])
    models = [fit(view, labels[~held]) for view in known]
    for _ in range(rounds):
        models = exchange(models, known, labels[~held], others, sure, share)
    for model, view in zip(models, labelled):
        calibrate(model, view[held], labels[held])
    return models[0], models[1]


def both_views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = [(text or "", source, lang) for text, source, lang in zip(batch["text"], batch["source"], batch["lang"])]
    return (np.array([text_features(text) for text, _, _ in rows]).reshape(len(rows), SIZES[0]),
            np.array([page_features(*row) for row in rows]).reshape(len(rows), SIZES[1]))


def to_bytes(batch: pd.DataFrame) -> list[bytes]:
    """Both views of each document as 32-bit numbers in one binary value."""
    return [row.tobytes() for start in range(0, len(batch), SLICE)
            for row in np.column_stack(both_views(batch[start:start + SLICE])).astype(np.float32)]


def from_bytes(rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    views = np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), sum(SIZES)).astype(float)
    return views[:, :SIZES[0]], views[:, SIZES[0]:]


def sample_views(docs: DataFrame, ids: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Both views, as 32-bit numbers, and the ``label`` of the documents in ``ids``, a table of bounded size."""

    def views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "views": to_bytes(batch)})

    rows = (docs.join(F.broadcast(ids), "id")
            .mapInPandas(lambda it: releasing(views(it)), "id long, label double, views binary").toArrow())
    order = rows.select(["id", "label"]).to_pandas().sort_values(["id", "label"]).index
    place = np.argsort(order)
    found = np.empty((len(place), SIZES[0]), np.float32), np.empty((len(place), SIZES[1]), np.float32)
    for at, row in zip(place, rows["views"]):
        found[0][at], found[1][at] = np.split(np.frombuffer(row.as_buffer(), np.float32), [SIZES[0]])
    return found, rows["label"].to_numpy()[order]


def unlabelled_views(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Both ``views`` of all documents without a label, as 32-bit numbers, and a ``draw`` from 0 to 1 for each."""

    def views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "draw": batch["draw"], "views": to_bytes(batch)})

    kind = docs.schema["id"].dataType.simpleString()
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) / (1 << 20)
    found = docs.withColumn("draw", draw).mapInPandas(lambda it: releasing(views(it)), f"id {kind}, draw double, views binary")
    return keep(found.join(known.select("id"), "id", "left_anti").select("draw", "views"), "unlabelled-views")


def train(rows: DataFrame, labels: DataFrame, most_labelled: int) -> tuple[Model, Model] | None:
    """Both models, or None without labelled documents of either class."""
    known = labels.filter("id is not null and label is not null")
    order = F.xxhash64("id")
    chosen = known.select("id", F.col("label").cast("double").alias("label")).orderBy(order).limit(most_labelled)
    views, truth = sample_views(rows, chosen)
    if len(set(truth[::5])) < 2 or len(set(np.delete(truth, np.s_[::5]))) < 2:
        return None
    return co_train(views, truth, unlabelled_views(rows, known))


def scorer(docs: DataFrame, labels: DataFrame, most_labelled: int, id_col: str, text_col: str, source_col: str,
           lang_col: str, label_col: str) -> Column:
    """Learn from the labels; a column with the ``text`` and the ``page`` score of a document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"),
                       F.col(lang_col).alias("lang"))
    models = train(rows, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), most_labelled)

    def scores(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        batch = pd.DataFrame({"text": text, "source": source, "lang": lang})
        found = [np.ones((len(batch), 2))] if models is None else []
        for start in range(0, len(batch) if models else 0, SLICE):
            views = both_views(batch[start:start + SLICE])
            found.append(np.column_stack([chance(m.shift + m.slope * margins(m, v)) for m, v in zip(models, views)]))
        return pd.DataFrame(np.concatenate(found or [np.ones((0, 2))]), columns=["text", "page"])

    return F.pandas_udf(scores, "text double, page double")(text_col, source_col, lang_col)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", lang_col: str = "lang", label_col: str = "quality",
                    most_labelled: int = 20_000, least: float = 0.5) -> DataFrame:
    """Per document: id, ``text_score``, ``page_score``, their mean ``score``, and whether it is ``kept``.

    Scores are chances of good quality; documents below ``least`` are rejected.
    Null texts count as empty, long texts are read whole, piece by piece, and
    repeated rows are scored each.  Without labelled documents of both classes
    nothing can be learnt: every score is 1 and every document is kept.
    """
    scores = scorer(docs, labels, most_labelled, id_col, text_col, source_col, lang_col, label_col)
    return (docs.select(F.col(id_col), scores.alias("scores"))
            .select(id_col, F.col("scores.text").alias("text_score"), F.col("scores.page").alias("page_score"))
            .withColumn("score", (F.col("text_score") + F.col("page_score")) / 2)
            .withColumn("kept", F.col("score") >= least))


def drop_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", lang_col: str = "lang", label_col: str = "quality",
                  most_labelled: int = 20_000, least: float = 0.5) -> DataFrame:
    """The documents that the classifier keeps, each row judged by its own text and metadata."""
    scores = scorer(docs, labels, most_labelled, id_col, text_col, source_col, lang_col, label_col)
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    return (docs.select(whole, scores.alias("scores"))
            .filter((F.col("scores.text") + F.col("scores.page")) / 2 >= least).select("doc.*"))

"""A quality classifier for documents by co-training on two views.

One view sees only the content of the text: the shapes of its words and how often they repeat. The
other sees only what is known about the page: language, source, length and layout. A logistic
classifier per view starts from the labelled documents. In each round it scores all unlabelled
documents and labels those that it is surest of, and the other view learns from them. At the end both
views are calibrated on labelled documents that neither has learnt from, and combined.

What the views see of a document is worked out once, from its whole text, and stored as a few hundred
numbers. Models are fitted on the driver to at most SAMPLE_DOCS labelled documents and to HANDED_OVER
unlabelled ones per view and round; scoring runs on the executors.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.llm import words
from kennel.llm.storage import broadcast_if_small, stored
from kennel.llm.workers import map_batches

SAMPLE_DOCS = 3000
ROUNDS = 5
# Unlabelled documents that a view labels for the other in a round, split by the labels' proportions.
HANDED_OVER = 300
TEXT_BUCKETS = 256
PAGE_BUCKETS = 64
CACHE_WORDS = 1_000_000
_VIEWS = (slice(0, TEXT_BUCKETS + 3), slice(TEXT_BUCKETS + 3, None))
_WIDTH = TEXT_BUCKETS + 3 + PAGE_BUCKETS + 5

_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")
_shapes: dict[str, int] = {}


def _shape(word: str) -> int:
    loud = "XX" if len(word) > 1 and word.isupper() else ""
    word = loud + _DIGITS.sub("9", _LETTERS.sub("x", word))
    return zlib.crc32(word[:8].encode("utf-8", "surrogatepass")) % TEXT_BUCKETS


def content_view(texts: list[str]) -> np.ndarray:
    """Square roots of the shares of word shapes, and the share of words that repeat in the text."""
    out = np.zeros((len(texts), TEXT_BUCKETS + 3))
    if len(_shapes) > CACHE_WORDS:
        _shapes.clear()
    for row, text in zip(out, texts):
        own = text.split()
        distinct = set(own)
        for w in distinct.difference(_shapes):
            _shapes[w] = _shape(w)
        n = max(1, len(own))
        row[:TEXT_BUCKETS] = np.sqrt(np.bincount([_shapes[w] for w in own], minlength=TEXT_BUCKETS) / n) if own else 0
        # Long texts repeat words by nature, so repeats in direct succession count apart.
        row[-3:] = 1, 1 - len(distinct) / n, sum(map(str.__eq__, own, own[1:])) / n
    return out


def page_view(texts: list[str], langs: list[str | None], sources: list[str | None]) -> np.ndarray:
    """Language and source by hash, and length and layout of the page; never its words."""
    out = np.zeros((len(texts), PAGE_BUCKETS + 5))
    for row, text, lang, source in zip(out, texts, langs, sources):
        for name in (f"lang {lang}", f"source {source}"):
            row[zlib.crc32(name.encode("utf-8", "surrogatepass")) % PAGE_BUCKETS] = 1
        n, lines = len(text), text.count("\n") + 1
        row[-5:] = 1, np.log1p(n) / 5, np.log1p(lines) / 3, np.log1p(n / lines) / 5, 10 * text.count(" ") / max(1, n)
    return out


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - penalty * w)
    return w


@dataclass
class QualityModel:
    content: np.ndarray
    page: np.ndarray
    joint: np.ndarray  # calibration: constant, weight of each view's log-odds

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        views = np.column_stack([np.ones(len(content)), content @ self.content, page @ self.page])
        return 1 / (1 + np.exp(-np.clip(views @ self.joint, -30, 30)))


def co_train(x: np.ndarray, y: np.ndarray, surest: Callable) -> QualityModel:
    """Fit both views to labels y (0 or 1) of documents x and to each other's surest guesses.

    surest(models, n_good, n_bad) gives, for each view, the unlabelled documents that its model is surest of
    and their supposed labels. Without examples of both labels nothing tells documents apart: all score
    near 0 if there are bad ones only, else near 1.
    """
    if len(np.unique(y)) < 2:
        return QualityModel(np.zeros(x[:, _VIEWS[0]].shape[1]), np.zeros(x[:, _VIEWS[1]].shape[1]),
                            np.array([-10.0 if len(y) and not y[0] else 10.0, 0, 0]))
    held = np.arange(len(y)) % 4 == 0
    given = [(x[~held], y[~held])] * 2
    n_good = round(HANDED_OVER * float(y.mean()))
    fitted = lambda: [logistic(known[:, view], labels) for view, (known, labels) in zip(_VIEWS, given)]
    for _ in range(ROUNDS):
        told = surest(fitted(), n_good, HANDED_OVER - n_good)
        given = [(np.vstack([known, more]), np.concatenate([labels, guessed]))
                 for (known, labels), (more, guessed) in zip(given, reversed(told))]
    content, page = fitted()
    both = np.column_stack([np.ones(held.sum()), *(x[held][:, view] @ w for view, w in zip(_VIEWS, (content, page)))])
    return QualityModel(content, page, logistic(both, y[held], 0.1))


def _numbers(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Both views of stored documents, side by side."""
    return np.frombuffer(b"".join(rows.to_pylist()), np.float16).astype(np.float64).reshape(len(rows), _WIDTH)


def stored_views(docs: DataFrame) -> DataFrame:
    """text_key (a hash of the text) and both views of every document, as 16-bit numbers."""
    def viewed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                texts = part.column("text").to_pylist()
                x = np.hstack([content_view(texts), page_view(texts, part.column("lang").to_pylist(), part.column("source").to_pylist())])
                yield pa.RecordBatch.from_arrays([part.column("text_key"), pa.array([r.tobytes() for r in x.astype(np.float16)], pa.binary())],
                                                 ["text_key", "views"])

    text = F.coalesce("text", F.lit(""))
    return stored(map_batches(docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"), "lang", "source"), viewed,
                              "text_key bigint, views binary"), "quality-views")


class Unlabelled:
    """Finds the documents that models are surest of, among all of a table of stored views."""

    def __init__(self, pool: DataFrame):
        self.pool, self.told = pool, np.zeros(0, np.int64)

    def surest(self, models: list[np.ndarray], n_good: int, n_bad: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each view, its surest good and bad documents and their labels; copies count once, and none comes again."""
        told, kinds = self.told, [(k, sign, n) for k in (0, 1) for sign, n in ((1, n_good), (-1, n_bad))]

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.Table | None] = [None] * len(kinds)
            for batch in batches:
                keys = batch.column("text_key").to_numpy()
                x = _numbers(batch.column("views"))
                for at, (k, sign, n) in enumerate(kinds):
                    guess = sign * (x[:, _VIEWS[k]] @ models[k])
                    sure = np.flatnonzero((guess > 0) & ~np.isin(keys, told))
                    rows = pa.table({"text_key": keys[sure], "guess": guess[sure], "views": batch.column("views").take(pa.array(sure))})
                    rows = pa.concat_tables([rows, *([held[at]] if held[at] else [])])
                    # The first of each key in order of certainty, up to n keys.
                    order = np.lexsort((rows.column("text_key").to_numpy(), -rows.column("guess").to_numpy()))
                    _, first = np.unique(rows.column("text_key").to_numpy()[order], return_index=True)
                    held[at] = rows.take(pa.array(order[np.sort(first)[:n]]))
            for at, rows in enumerate(held):
                if rows:
                    yield from rows.append_column("kind", pa.array(np.full(len(rows), at, np.int32))).combine_chunks().to_batches()

        found = map_batches(self.pool, best, "text_key bigint, guess double, views binary, kind int")
        found = found.groupBy("kind", "text_key").agg(F.max_by("views", "guess").alias("views"), F.max("guess").alias("guess"))
        by_guess = Window.partitionBy("kind").orderBy(F.desc("guess"), "text_key")
        most = F.when(F.col("kind") % 2 == 0, n_good).otherwise(n_bad)
        top = found.withColumn("rank", F.row_number().over(by_guess)).filter(F.col("rank") <= max(n_good, n_bad)).filter(
            F.col("rank") <= most).orderBy("kind", "rank").toArrow()
        self.told = np.union1d(told, top.column("text_key").to_numpy())
        kind, x = top.column("kind").to_numpy(), _numbers(top.column("views"))
        return [(x[kind // 2 == k], 1.0 - kind[kind // 2 == k] % 2) for k in (0, 1)]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to documents (doc_id, text, lang, source) and labels (doc_id, quality 0 or 1).

    Labels are learnt from the SAMPLE_DOCS labelled texts with the lowest hashes, whatever their length. Copies
    of a text count once, with the label that most of them have. Other labels than 0 and 1 are ignored.
    """
    labels = labels.filter("quality in (0, 1)").select("doc_id", "quality").distinct()
    views = stored_views(docs)
    known = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")).join(labels, "doc_id").groupBy(
        "text_key").agg(F.round(F.avg("quality")).alias("quality"))
    known = stored(known, "quality-labels")
    sample = views.join(F.broadcast(known.orderBy("text_key").limit(SAMPLE_DOCS)), "text_key").groupBy("text_key", "quality").agg(
        F.min("views").alias("views")).orderBy("text_key").toArrow()
    pool = stored(views.join(broadcast_if_small(known.select("text_key")), "text_key", "left_anti"), "quality-unlabelled")
    return co_train(_numbers(sample.column("views")), sample.column("quality").to_numpy().astype(float), Unlabelled(pool).surest)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every row of docs.

    Null texts count as empty, null languages and sources as values of their own. Other columns are
    ignored; repeated rows stay.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                texts = part.column("text").fill_null("").to_pylist()
                p = model.score(content_view(texts), page_view(texts, part.column("lang").to_pylist(), part.column("source").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                                 ["doc_id", "score", "predicted"])

    return map_batches(docs, scored, f"doc_id {kind}, score double, predicted int")

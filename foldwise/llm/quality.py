"""Document quality from a linear-chain conditional random field over lines.

Every line is described by what it is made of (symbols, capitals, repeated words, ...), each figure cut into a
few steps.  The field labels lines good or bad from their own steps, those of the lines before and after, and
the label of the neighbouring line.  A document's quality is the average probability of its lines being good,
weighted by length, mapped to the share of such documents that are labelled good.

The field learns from document labels: in training each line takes the label of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.labels import held_out, learnable_labels
from foldwise.llm.words import buffer_of, mix, text_chunks, word_hashes, word_spans
from foldwise.sources.tables import table_path

#: Labelled documents from which the field is learned at most, chosen by a hash of their id.
LABELLED_DOCS = 4000
TRAINING_STEPS = 120

#: Upper ends of the steps of each figure of a line.
STEPS = {
    "bytes": [8, 25, 60, 150, 400],
    "words": [1, 3, 8, 20, 60],
    "bytes per word": [3, 4.5, 6, 8, 12],
    "share of symbols": [0.0, 0.01, 0.05, 0.1, 0.2],
    "share of bars": [0.0, 0.02, 0.1],
    "share of capitals": [0.0, 0.03, 0.1, 0.3, 0.6],
    "share of digits": [0.0, 0.02, 0.1, 0.3],
    "repeated words": [0.0, 0.1, 0.25, 0.45, 0.7],
    "words equal to the one before": [0.0, 0.05, 0.3],
    "ends a sentence": [0.5],
    "earlier line again": [0.5],
}
_WIDTH = 6
_FIGURES = len(STEPS)


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


_SYMBOLS = _bytes("#$%&*@^~<>=+_{}[]\\/!|")
_BARS, _CAPITALS, _DIGITS, _ENDS = _bytes("|"), _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes(".!?:\"")


def line_steps(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every line with a word: its step in each figure, its bytes, and per text where its lines begin."""
    starts, ends, _ = word_spans(data, offsets)
    breaks = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    line = np.searchsorted(breaks, starts, "right") - 1
    used, line, words = np.unique(line, return_inverse=True, return_counts=True)
    n = len(used)
    if not n:
        return np.zeros((0, _FIGURES), np.uint8), np.zeros(0), np.zeros(len(offsets), np.int64)
    first_word = np.cumsum(words) - words
    begin, end = starts[first_word], ends[first_word + words - 1]
    size = (end - begin).astype(float)

    def share(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return (total[end] - total[begin]) / size

    hashes = word_hashes(data, starts, ends)
    _, seen = np.unique(hashes ^ mix(line.astype(np.uint64)), return_index=True)
    distinct = np.bincount(line[seen], minlength=n)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    text = np.searchsorted(offsets, begin, "right") - 1
    whole = np.add.reduceat(hashes * (np.arange(len(hashes), dtype=np.uint64) - first_word[line].astype(np.uint64) + np.uint64(1)), first_word)
    _, new = np.unique(mix(whole) ^ mix(text.astype(np.uint64)), return_index=True)
    again = np.ones(n)
    again[new] = 0
    figures = [
        size, words, np.bincount(line, ends - starts, n) / words, share(_SYMBOLS), share(_BARS), share(_CAPITALS), share(_DIGITS),
        1 - distinct / words, np.bincount(line, same, n) / words, _ENDS[data[end - 1]], again,
    ]
    steps = np.stack([np.searchsorted(limits, f, "left") for limits, f in zip(STEPS.values(), figures)], axis=1)
    return steps.astype(np.uint8), size, np.searchsorted(text, np.arange(len(offsets)))


def _neighbours(steps: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Column of the weight table for each line's own steps and its neighbours'; 0 stands for no neighbour."""
    own = 1 + np.arange(_FIGURES) * _WIDTH + steps
    block = 1 + _FIGURES * _WIDTH
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[starts] = 0
    after[np.append(starts[1:], len(own))[: len(starts)] - 1] = 0
    return np.concatenate([own, block + before, 2 * block + after], axis=1)


def _rows_by_place(bounds: np.ndarray) -> list[np.ndarray]:
    """Lines that are the first of their text, then those that are the second, and so on, longest texts first."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], -sizes[order]
    return [starts[: np.searchsorted(sizes, -place, "left")] + place for place in range(-int(sizes[0]) if len(sizes) else 0)]


@dataclass
class LineField:
    """Weights of the field, and the map from a document's good share to its score."""

    weights: np.ndarray
    change: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def marginals(self, columns: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line being good, and the expected number of each pair of neighbouring labels."""
        good = self.weights[columns].sum(axis=1)
        own = np.stack([np.zeros_like(good), good], axis=1)
        ahead, behind = own.copy(), np.zeros_like(own)
        places = _rows_by_place(bounds)
        for before, here in zip(places, places[1:]):
            before = before[: len(here)]
            ahead[here] += np.logaddexp(ahead[before, :1] + self.change[0], ahead[before, 1:] + self.change[1])
        for before, here in zip(places[-2::-1], places[:0:-1]):
            before, later = before[: len(here)], own[here] + behind[here]
            behind[before] = np.logaddexp(self.change[:, 0] + later[:, :1], self.change[:, 1] + later[:, 1:])
        total = ahead + behind
        p = 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500)))
        pairs = np.zeros((2, 2))
        if len(places) > 1:
            here = np.concatenate(places[1:])
            joint = ahead[here - 1][:, :, None] + self.change + (own[here] + behind[here])[:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            pairs = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return p, pairs

    def good_share(self, steps: np.ndarray, sizes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text: the length-weighted average of its lines' probabilities; 0 for a text without words."""
        if not len(steps):
            return np.zeros(len(bounds) - 1)
        p, _ = self.marginals(_neighbours(steps, bounds), bounds)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        return np.bincount(owner, p * sizes, len(bounds) - 1) / np.maximum(np.bincount(owner, sizes, len(bounds) - 1), 1)

    def score(self, share: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-(a * _logit(share) + b)))


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 0.001, 0.999)
    return np.log(share / (1 - share))


def fit_line_field(steps: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit the field by gradient steps on the likelihood of the line labels, then its map to document scores."""
    field = LineField(np.zeros(3 * (1 + _FIGURES * _WIDTH)), np.zeros((2, 2)))
    columns = _neighbours(steps, bounds)
    truth = np.repeat(labels, np.diff(bounds)).astype(float)
    runs = np.maximum(np.diff(bounds) - 1, 0)
    seen = np.diag([(runs * (labels == c)).sum() for c in (0, 1)]).astype(float)
    moments = [np.zeros(len(field.weights) + 4), np.zeros(len(field.weights) + 4)]
    for step in range(1, TRAINING_STEPS + 1):
        p, pairs = field.marginals(columns, bounds)
        slope = np.bincount(columns.reshape(-1), np.repeat(truth - p, columns.shape[1]), len(field.weights)) - field.weights
        slope = np.concatenate([slope, (seen - pairs - field.change).reshape(-1)]) / len(truth)
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        field.weights = field.weights + move[:-4]
        field.change = field.change + move[-4:].reshape(2, 2)
    x = np.stack([_logit(field.good_share(steps, sizes, bounds)), np.ones(len(labels))], axis=1)
    scale = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ scale))
        scale = scale + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (labels - p) - (scale - [1.0, 0.0]))
    field.scale = tuple(scale)
    return field


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps and sizes of the lines of each labelled text, packed as bytes."""
    for batch in batches:
        steps, sizes = [], []
        for chunk in text_chunks(batch):
            s, n, bounds = line_steps(*buffer_of(chunk.column("text")))
            steps += [s[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            sizes += [n[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(steps, pa.binary()), pa.array(sizes, pa.binary())], ["doc_id", "label", "steps", "sizes"])


def _scores(field: LineField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [field.good_share(*line_steps(*buffer_of(chunk.column("text")))) for chunk in text_chunks(batch)]
            if shares:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(field.score(np.concatenate(shares)))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, labelled_docs: int = LABELLED_DOCS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability that the text is good, ``predicted`` is 1 where it reaches ``threshold``.
    ``labels(doc_id, quality)`` are learned from only where their id is not held out.  Null, empty and blank
    texts have no good line and get the lowest score.  Repeated rows are scored each; extra columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = learnable_labels(labels, "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_docs)
    # The sample is bounded, so sending its ids to every task and its figures to the driver is too.
    rows = source.join(F.broadcast(sample), "doc_id").mapInArrow(_describe, "doc_id long, label int, steps binary, sizes binary").orderBy("doc_id").collect()
    sizes = [np.frombuffer(r.sizes) for r in rows]
    rows, sizes = [r for r, n in zip(rows, sizes) if len(n)], [n for n in sizes if len(n)]
    if rows:
        steps = np.frombuffer(b"".join(r.steps for r in rows), np.uint8).reshape(-1, _FIGURES)
        bounds = np.concatenate([[0], np.cumsum([len(n) for n in sizes])])
        field = fit_line_field(steps, np.concatenate(sizes), bounds, np.array([r.label for r in rows]))
    else:
        field = LineField(np.zeros(3 * (1 + _FIGURES * _WIDTH)), np.zeros((2, 2)))
    scored = source.mapInArrow(_scores(field), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document is as training text."""
    return quality_scores(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels")))

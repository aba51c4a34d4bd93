"""Benchmark passages inside documents, found by greedy string tiling.

Tiles are word runs that a document and a benchmark item share.  The longest is marked first, then the longest
among what is left, until no run of five words remains; no word is marked twice.  Marked words may lie anywhere
in the document, so reordered or interrupted passages are caught as well.  Candidate runs come from rolling
hashes of five words: a document's hashes meet those of all items in one sorted index.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import SPACE, buffer_of, shingle_hashes, text_chunks, word_hashes, word_spans
from foldwise.sources.tables import table_path

TILE_WORDS = 5
COVERAGE = 0.8
#: Text of the benchmark that is indexed and sent to the tasks at a time; a larger one takes several passes.
BLOCK_BYTES = 16 << 20
#: Bytes between words: everything in ASCII but letters and digits, so punctuation cannot hide a passage.
_GAP = SPACE.copy()
_GAP[[c for c in range(128) if not chr(c).isalnum()]] = True

Tile = tuple[int, int, int]


def greedy_tiles(item_at: np.ndarray, doc_at: np.ndarray, size: int) -> list[Tile]:
    """``(item start, document start, words)`` of the tiles, from all places where a run of ``size`` words matches.

    Equal lengths go to the earlier place in the item, then in the document.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    item_at, doc_at = item_at[order], doc_at[order]
    cut = np.flatnonzero((np.diff(item_at) != 1) | (np.diff(doc_at) != 1)) + 1
    starts, ends = np.concatenate([[0], cut]), np.append(cut, len(item_at))
    runs = [(-int(e - s + size - 1), int(item_at[s]), int(doc_at[s])) for s, e in zip(starts, ends)]
    heapq.heapify(runs)
    item_marked, doc_marked = set(), set()
    tiles = []
    while runs:
        length, i, j = heapq.heappop(runs)
        free, best = 0, []
        for k in range(-length + 1):
            if k < -length and i + k not in item_marked and j + k not in doc_marked:
                free += 1
            else:
                if free >= size:
                    best.append((-free, i + k - free, j + k - free))
                free = 0
        if best == [(length, i, j)]:
            tiles.append((i, j, -length))
            item_marked.update(range(i, i - length))
            doc_marked.update(range(j, j - length))
        else:
            for run in best:
                heapq.heappush(runs, run)
    return tiles


class BenchmarkIndex:
    """Rolling hashes of a block of benchmark items, sorted for look-up."""

    def __init__(self, items: list[tuple[int | None, str]]):
        data, offsets = buffer_of(pa.array([t for _, t in items], pa.string()))
        starts, ends, first = word_spans(data, offsets, _GAP)
        words = word_hashes(data, starts, ends)
        self.ids = [i for i, _ in items]
        self.words = np.diff(first)
        runs = [shingle_hashes(words[a:b], TILE_WORDS) for a, b in zip(first[:-1], first[1:])]
        counts = [len(r) for r in runs]
        hashes = np.concatenate(runs)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), counts)[order]
        self.place = np.concatenate([np.arange(n) for n in counts])[order]
        self.short = sorted({int(n) for n in self.words if 0 < n < TILE_WORDS})

    def matches(self, words: np.ndarray, coverage: float) -> Iterator[tuple[int, int, list[Tile]]]:
        """Item, marked words and tiles of every item that the document covers far enough."""
        for size in [*self.short, TILE_WORDS]:
            if len(words) < size:
                continue
            hashes = shingle_hashes(words, size)
            low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
            hit = np.flatnonzero(high > low)
            if not len(hit):
                continue
            times = (high - low)[hit]
            entry = np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
            doc_at, item = np.repeat(hit, times), self.item[entry]
            order = np.argsort(item, kind="stable")
            cuts = np.flatnonzero(np.diff(item[order])) + 1
            for group in np.split(order, cuts):
                i = int(item[group[0]])
                places = self.place[entry[group]]
                distinct = np.unique(places)
                reach = size + np.minimum(np.diff(distinct), size).sum()
                if min(int(self.words[i]), TILE_WORDS) != size or reach < coverage * self.words[i]:
                    continue
                tiles = greedy_tiles(places, doc_at[group], size)
                marked = sum(t[2] for t in tiles)
                if marked >= coverage * self.words[i]:
                    yield i, marked, tiles


def _doc_words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for chunk in text_chunks(batch):
        data, offsets = buffer_of(chunk.column("text"))
        starts, ends, first = word_spans(data, offsets, _GAP)
        words = word_hashes(data, starts, ends)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield words[a:b]


def _indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """The benchmark's items in blocks of bounded size, in the order of their ids."""
    block, size = [], 0
    for r in benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().orderBy("item_id", "text").toLocalIterator():
        block.append((r.item_id, r.text))
        size += len(r.text)
        if size >= BLOCK_BYTES:
            yield BenchmarkIndex(block)
            block, size = [], 0
    if block:
        yield BenchmarkIndex(block)


MATCHES = "doc_id long, item_id long, item_words long, marked_words long, coverage double, tiles array<struct<item_start: int, doc_start: int, words: int>>"


def _find(index: BenchmarkIndex, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("item_id", pa.int64()), ("item_words", pa.int64()), ("marked_words", pa.int64()), ("coverage", pa.float64())]
            + [("tiles", pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())])))]
        )
        for batch in batches:
            found = []
            for row, words in enumerate(_doc_words(batch)):
                for i, marked, tiles in index.matches(words, coverage):
                    total = int(index.words[i])
                    spans = [{"item_start": a, "doc_start": b, "words": n} for a, b, n in tiles]
                    found.append({"doc_id": batch.column("doc_id")[row].as_py(), "item_id": index.ids[i], "item_words": total, "marked_words": marked, "coverage": marked / total, "tiles": spans})
            yield pa.RecordBatch.from_pylist(found, schema)

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row for each document and benchmark item whose words the document covers by ``coverage`` or more.

    Case and punctuation do not count.  Items of fewer than five words must appear whole.  Items and documents
    without words match nothing; missing ids stay null; rows that repeat a document are reported each, repeated
    items once.  Extra columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for index in _indexes(benchmark):
        found = found.unionByName(source.mapInArrow(_find(index, coverage), MATCHES))
    return found


def _keep_clean(index: BenchmarkIndex, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([next(index.matches(words, coverage), None) is None for words in _doc_words(batch)], pa.bool_()))

    return run


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns kept, that cover no benchmark item as far as ``coverage``."""
    for index in _indexes(benchmark):
        docs = docs.mapInArrow(_keep_clean(index, coverage), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_matches(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark")))

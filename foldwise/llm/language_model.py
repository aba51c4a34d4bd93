"""Scores of documents under an n-gram language model smoothed by deleted interpolation.

The probability of a word mixes its relative frequencies after the two words before it, after one, and a
smoothed frequency without context.  How much each counts depends on how often the contexts were seen; the
weights are learned by expectation-maximisation on one part of the training documents, with that part's
own counts deleted.

Counts grow with the corpus, so no task holds them all.  Documents are dealt into blocks.  A block lists its
distinct n-grams once, each range of n-grams is counted over all blocks by one task, and the counts go back
to the blocks that asked for them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.memory import give_back
from foldwise.llm.words import documents_words, mix
from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path

ORDER = 3
#: Documents by the remainder of their id's checksum: 0 is never learned from, 1 sets the weights.
FOLDS = 10
HELD_OUT = 0
DELETED = 1
#: Bytes of text in a block, and n-grams that one counting task takes on average.
BLOCK_BYTES = 8 << 20
RANGE_GRAMS = 1 << 20
_START, _END = np.uint64(0x5B0B1E55), np.uint64(0xE4D0F7E7)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Context counts in one bucket share a power of two; the last bucket is open.
BUCKETS = 20
#: Ratios of probabilities are told apart by quarters of a power of two when weights are learned.
_STEPS, _LEVELS = 4, 1024
#: Bits that tell longer n-grams apart beyond those that number them all: one in four million shares its counts.
_SPARE_BITS = 22


class BlockGrams:
    """The words of a block of texts, each text between a start and an end, and the n-grams that end at each.

    ``widths`` has the bits of an n-gram's number for each order from one on.
    """

    def __init__(self, table: pa.Table, widths: list[int]):
        self.widths = widths
        words = [w for batch in table.to_batches() for w in documents_words(batch)]
        self.lengths = np.array([len(w) + 2 for w in words], np.int64)
        ends = np.cumsum(self.lengths)
        self.symbols = np.empty(ends[-1] if len(ends) else 0, np.uint64)
        for w, end in zip(words, ends.tolist()):
            self.symbols[end - len(w) - 1 : end - 1] = w
        self.symbols[ends - self.lengths], self.symbols[ends - 1] = _START, _END
        self.place = np.arange(len(self.symbols)) - np.repeat(ends - self.lengths, self.lengths)

    def orders(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per order: where an n-gram ends that lies within its text, and the numbers of those n-grams."""
        grams = self.symbols
        for n, width in enumerate(self.widths, 1):
            if n > 1:
                grams = np.append(np.uint64(0), mix(grams[:-1] * _BASE + self.symbols[1:]))[: len(self.symbols)]
            at = np.flatnonzero(self.place >= n - 1)
            yield n, at, grams[at] >> np.uint64(64 - width)


def _packed(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, which compresses well when most are small."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    data = data.as_buffer()
    planes = pa.decompress(data.slice(8), int.from_bytes(data.slice(0, 8), "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _list_grams(widths: list[int], bits: int):
    """Per block, order and range of n-grams: the distinct ones in ascending order, and how often each occurs."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = []
        for n, _, numbers in BlockGrams(table, widths).orders():
            grams, counts = np.unique(numbers, return_counts=True)
            counts = counts.astype(np.uint32)
            spans = (grams >> np.uint64(widths[n - 1] - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
            starts = np.flatnonzero(np.append(True, np.diff(spans))[: len(spans)])
            for a, b in zip(starts, np.append(starts[1:], len(grams))):
                steps = np.diff(grams[a:b], prepend=np.uint64(0))
                rows.append((n, int(spans[a]), key[0].as_py(), _packed(steps), _packed(counts[a:b])))
        give_back()
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ASKED.types)], schema=_ASKED)

    return run


_ASKED = pa.schema([("n", pa.int32()), ("span", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
_COUNTED = pa.schema(
    [("n", pa.int32()), ("span", pa.int64()), ("block", pa.int64()), ("seen", pa.binary()), ("deleted", pa.binary()), ("distinct", pa.int64()), ("occurrences", pa.int64()), ("kept", pa.int64())]
)


def _count_grams(key: tuple, table: pa.Table) -> pa.Table:
    """The training counts of one range of n-grams, dealt back to the blocks that listed them.

    ``deleted`` is what the block set aside for the weights holds of each count.  The range's distinct
    n-grams and their occurrences, all and without the deleted part, stand in its first row.
    """
    listed = [np.cumsum(_unpacked(g, np.uint64), dtype=np.uint64) for g in table.column("grams")]
    counts = np.concatenate([_unpacked(c, np.uint32) for c in table.column("counts")]).astype(np.int64)
    blocks, sizes = table.column("block").to_numpy(), np.array([len(g) for g in listed])
    distinct, at = np.unique(np.concatenate(listed), return_inverse=True)
    fold = np.repeat(blocks % FOLDS, sizes)
    seen, deleted = (np.bincount(at[chosen], counts[chosen], len(distinct)).astype(np.int64) for chosen in (fold != HELD_OUT, fold == DELETED))
    words = (seen > 0) & (distinct != _START)
    bounds = np.append(0, np.cumsum(sizes))
    rows = [
        (_packed(seen[at[a:b]]), _packed(deleted[at[a:b]]) if block % FOLDS == DELETED else None) for block, a, b in zip(blocks, bounds, bounds[1:])
    ]
    first = [int(words.sum()), int(seen[words].sum()), int((seen - deleted)[words].sum())]
    give_back()
    sums = [pa.array([v] + [0] * (len(blocks) - 1), pa.int64()) for v in first]
    back = [pa.array(c, pa.binary()) for c in zip(*rows)]
    return pa.Table.from_arrays([*[table.column(c) for c in ("n", "span", "block")], *back, *sums], schema=_COUNTED)


class Words:
    """Per predicted word of a block: its own count, and per order above one its frequency after its context."""

    def __init__(self, docs: pa.Table, counted: pa.Table, widths: list[int], deleted: bool = False):
        self.block = BlockGrams(docs, widths)
        counted = counted.sort_by([("n", "ascending"), ("span", "ascending")])
        answers: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in widths]
        for n, seen, part in zip(*(counted.column(c) for c in ("n", "seen", "deleted"))):
            answers[n.as_py() - 1].append(_unpacked(seen, np.int64) - (_unpacked(part, np.int64) if deleted else 0))
        word = np.flatnonzero(self.block.place > 0)
        self.frequency, self.bucket = [], np.zeros(len(word), np.int64)
        before = np.zeros(0, np.int64)
        for n, at, numbers in self.block.orders():
            counts = np.zeros(len(self.block.place), np.int64)
            counts[at] = np.concatenate(answers[n - 1])[np.unique(numbers, return_inverse=True)[1]]
            if n == 1:
                self.count = counts[word]
            else:
                context = before[word - 1]
                self.frequency.append(counts[word] / np.maximum(context, 1))
                self.bucket = self.bucket * BUCKETS + np.minimum(np.frexp(context.astype(np.float64))[1], BUCKETS - 1)
            before = counts


def smoothed(count: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """A word's frequency with a tenth added to every count, that of one unknown word included."""
    return (count + 0.1) / (tokens + 0.1 * (distinct + 1))


def _ratios(widths: list[int], tokens: int, distinct: int):
    """How many deleted words have the same context bucket and the same frequencies relative to the smoothed one.

    A ``situation`` holds the bucket, then a level for each frequency; level 0 stands for none.
    """

    def run(key: tuple, docs: pa.Table, counted: pa.Table) -> pa.Table:
        words = Words(docs, counted, widths, deleted=True)
        base = smoothed(words.count, tokens, distinct)
        situation = words.bucket
        for f in words.frequency:
            level = np.round(_STEPS * np.log2(np.where(f > 0, f, 1) / base)).astype(np.int64) + _LEVELS // 2
            situation = situation * _LEVELS + np.where(f > 0, np.clip(level, 1, _LEVELS - 1), 0)
        situations, events = np.unique(situation, return_counts=True)
        del words
        give_back()
        return pa.table({"situation": situations, "events": events})

    return run


def learned_weights(situation: np.ndarray, events: np.ndarray, order: int) -> np.ndarray:
    """The mixture weights that suit the counted situations best."""
    ratios = np.zeros((len(situation), order - 1))
    for n in range(order - 2, -1, -1):
        situation, level = np.divmod(situation, _LEVELS)
        ratios[:, n] = np.where(level > 0, 2.0 ** ((level - _LEVELS // 2) / _STEPS), 0)
    return mixture_weights(situation, ratios, events, order)


def mixture_weights(bucket: np.ndarray, ratios: np.ndarray, events: np.ndarray, order: int, rounds: int = 200) -> np.ndarray:
    """Weights per context bucket that make the events likeliest, by expectation-maximisation.

    ``ratios`` has the frequency after each context, shortest first, over the one without context.  A context
    never seen gets no weight; every other share starts from one event, so none is ruled out.
    """
    size = BUCKETS ** (order - 1)
    possible = np.ones((size, order))
    for n in range(2, order + 1):
        possible[:, n - 1] = np.arange(size) // BUCKETS ** (order - n) % BUCKETS > 0
    weights = possible / possible.sum(axis=1, keepdims=True)
    parts = np.column_stack([np.ones(len(ratios)), ratios])
    for _ in range(rounds):
        share = weights[bucket] * parts
        share *= (events / share.sum(axis=1))[:, None]
        new = possible + np.stack([np.bincount(bucket, s, size) for s in share.T], axis=1)
        new /= new.sum(axis=1, keepdims=True)
        if np.abs(new - weights).max() < 1e-7:
            return new
        weights = new
    return weights


def _score(widths: list[int], tokens: int, distinct: int, weights: np.ndarray):
    def run(key: tuple, docs: pa.Table, counted: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _SCORED.empty_table()
        words = Words(docs, counted, widths)
        base = smoothed(words.count, tokens, distinct)
        weight = weights[words.bucket]
        mixed = weight[:, 0] * base
        for n, f in enumerate(words.frequency, 1):
            mixed += weight[:, n] * f
        give_back()
        sizes = words.block.lengths - 1
        starts = np.cumsum(sizes) - sizes
        known, plain, score = (np.add.reduceat(v, starts) for v in ((words.count > 0).astype(np.int64), np.log10(base), np.log10(mixed)))
        return pa.Table.from_arrays(
            [docs.column("doc_id"), pa.array(np.full(len(sizes), key[0].as_py() % FOLDS == HELD_OUT)), *map(pa.array, (sizes, known, np.full(len(sizes), tokens), plain, score))],
            schema=_SCORED,
        )

    return run


_SCORED = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)


def language_scores(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """How likely the text of every row of ``documents(doc_id, text)`` is under a model of the others.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  ``score`` is the log10
    probability of the text's words and its end; ``base_score`` is that without context.  Held-out documents
    are scored but never learned from.

    A missing or empty text is an end alone.  Rows without an id count as training documents; repeated rows
    count and are scored each.  Without training words every word has the same probability.  Extra columns
    are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "language_scores")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES / FOLDS)
    bits = max(0, math.ceil(math.log2(max(1, size / 8 / RANGE_GRAMS))))
    widths = [64] + [min(64, max(1, int(size / 4)).bit_length() + _SPARE_BITS)] * (order - 1)
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(FOLDS - 1))
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, blocks))) * FOLDS + fold).cast("long").alias("block"),
    )
    asked = docs.groupBy("block").applyInArrow(_list_grams(widths, bits), _ddl(_ASKED))
    counted = write_table(asked.groupBy("n", "span").applyInArrow(_count_grams, _ddl(_COUNTED)), f"{folder}/counts")
    totals = counted.where("n = 1").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("distinct", "occurrences", "kept")]).first()
    distinct, tokens, kept = totals

    answers = counted.select("n", "span", "block", "seen", "deleted")
    parts = [t.where(F.col("block") % FOLDS == DELETED).groupBy("block") for t in (docs, answers)]
    found = parts[0].cogroup(parts[1]).applyInArrow(_ratios(widths, kept, distinct), "situation long, events long")
    events = found.groupBy("situation").agg(F.sum("events").alias("events")).toArrow()
    weights = learned_weights(events.column("situation").to_numpy(), events.column("events").to_numpy(), order)
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(widths, tokens, distinct, weights), _ddl(_SCORED))


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean", pa.float64(): "double"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is, given the other documents."""
    return language_scores(spark.read.parquet(table_path(tables_dir, "documents")))

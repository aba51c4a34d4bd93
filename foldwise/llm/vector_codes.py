"""Compression of embeddings to short codes, one byte for each part of a vector.

A codebook per part is fitted by rounds of nearest-entry assignment and averaging, all in integers.  Parts
lie in flat blocks along a Hilbert curve, so a block's values are close together.  A block keeps the box
around them and their sums.  Distances between box and entries leave a short list of entries that can be
nearest to any value inside; where a single one is left, the sums stand for the whole block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.vectors import is_finite, longest, matrix, scaled_integers
from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Values of one flat block.
BLOCK_ROWS = 32
_KEY_BITS = 63
_KERNEL_CELLS = 1 << 20


def hilbert_order(x: np.ndarray) -> np.ndarray:
    """Row numbers of integer points in the order in which a Hilbert curve through their box meets them."""
    rows, dims = x.shape
    depth = max(1, min(8, _KEY_BITS // dims))
    low = x.min(axis=0)
    axes = [(v.astype(np.int64) << depth) // s for v, s in zip((x - low).T[:_KEY_BITS], x.max(axis=0) - low + 1)]
    first = axes[0]
    for level in range(depth - 1, 0, -1):
        under = (1 << level) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (first ^ axis) & under)
            first ^= np.where(upper, under, swapped)
            if k:
                axis ^= swapped
    for a, b in zip(axes, axes[1:]):
        b ^= a
    turn = np.zeros(rows, np.int64)
    for level in range(depth - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    key = np.zeros(rows, np.int64)
    for level in range(depth - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> level) & 1)
    return np.argsort(key, kind="stable")


class FlatBlocks:
    """One part of many vectors, ordered along a Hilbert curve and cut into blocks with boxes and sums."""

    def __init__(self, order: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.order, self.points, self.low, self.high, self.sums = order, points, low, high, sums
        self.starts = np.arange(0, len(order), BLOCK_ROWS)
        self.sizes = np.diff(np.append(self.starts, len(order)))

    @classmethod
    def build(cls, x: np.ndarray) -> FlatBlocks:
        order = hilbert_order(x)
        points = x[order]
        starts = np.arange(0, len(x), BLOCK_ROWS)
        return cls(order, points, *(f.reduceat(points, starts, axis=0) for f in (np.minimum, np.maximum, np.add)))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block, which entries may be nearest to some value in its box, ties included."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1)[:, None]

    def assign(self, entries: np.ndarray, blocks: np.ndarray, listed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(places, entry, squared distance)`` for the values of the given blocks; the lower index wins ties."""
        listed = listed[blocks]
        depth = 1 << np.ceil(np.log2(listed.sum(axis=1))).astype(int)
        for wanted in np.unique(depth):
            chosen = np.flatnonzero(depth == wanted)
            step = max(1, _KERNEL_CELLS // (BLOCK_ROWS * int(wanted)))
            for at in range(0, len(chosen), step):
                some = chosen[at : at + step]
                candidates = np.argsort(~listed[some], axis=1, kind="stable")[:, :wanted]
                places = self.starts[blocks[some]][:, None] + np.arange(BLOCK_ROWS)
                inside = places < len(self.points)
                x, c = self.points[np.minimum(places, len(self.points) - 1)], entries[candidates]
                distance = np.zeros((len(some), BLOCK_ROWS, candidates.shape[1]), np.int64)
                for k in range(x.shape[2]):
                    distance += (x[:, :, None, k] - c[:, None, :, k]) ** 2
                best = distance.argmin(axis=2)
                yield places[inside], np.take_along_axis(candidates, best, 1)[inside], np.take_along_axis(distance, best[:, :, None], 2)[:, :, 0][inside]


def _laid_out(dims: int, limit: int):
    width = dims // PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = scaled_integers(matrix(batch.column("embedding"), dims), SCALE, limit)
            parts = [FlatBlocks.build(x[:, p * width : (p + 1) * width]) for p in range(PARTS)]
            columns = {f: [np.stack([getattr(b, f) for b in parts]).astype(kind).tobytes()] for f, kind in _STORED.items()}
            rows = pa.StructArray.from_arrays([batch.column("vec_id"), batch.column("label")], ["vec_id", "label"])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), *[pa.array(v, pa.binary()) for v in columns.values()]], ["rows", *columns]
            )

    return run


_STORED = {"order": np.int32, "points": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}


def _stored_blocks(batch: pa.RecordBatch, row: int, width: int) -> list[FlatBlocks]:
    held = []
    for name, kind in _STORED.items():
        values = np.frombuffer(batch.column(name)[row].as_buffer(), kind).astype(np.int64)
        held.append(values.reshape(PARTS, -1) if name == "order" else values.reshape(PARTS, -1, width))
    return [FlatBlocks(*part) for part in zip(*held)]


def _averages(codebooks: np.ndarray):
    """Per task: how many values each entry of each part is nearest to, and their sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for p, blocks in enumerate(_stored_blocks(batch, row, width)):
                    listed = blocks.shortlists(codebooks[p])
                    alone = listed.sum(axis=1) == 1
                    whole = listed[alone].argmax(axis=1)
                    np.add.at(counts[p], whole, blocks.sizes[alone])
                    np.add.at(sums[p], whole, blocks.sums[alone])
                    for places, entry, _ in blocks.assign(codebooks[p], np.flatnonzero(~alone), listed):
                        counts[p] += np.bincount(entry, minlength=entries)
                        np.add.at(sums[p], entry, blocks.points[places])
        p, e = np.nonzero(counts)
        if len(p):
            at = np.tile(np.arange(width), len(p))
            p, e = np.repeat(p, width), np.repeat(e, width)
            yield pa.RecordBatch.from_pydict(
                {"part": p.astype(np.int32), "entry": e.astype(np.int32), "at": at.astype(np.int32), "n": counts[p, e], "total": sums[p, e, at]}
            )

    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows = batch.column("rows")[row].values
                codes, errors = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
                for p, blocks in enumerate(_stored_blocks(batch, row, codebooks.shape[2])):
                    for places, entry, distance in blocks.assign(codebooks[p], np.arange(len(blocks.starts)), blocks.shortlists(codebooks[p])):
                        codes[blocks.order[places], p] = entry
                        errors[blocks.order[places]] += distance
                text = codes.tobytes().hex()
                digits = [text[i : i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays([rows.field("vec_id"), rows.field("label"), pa.array(digits, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return run


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors of ``vectors(vec_id, embedding, label)`` and how well they stand for them.

    Returns ``vec_id, code, error, label_error, codebooks_sha256``: the nearest entry of each part in two hex
    digits, the squared distance to them, its sum over the rows of the same label, and a digest of the
    codebooks.

    Vectors that are null or hold null or non-finite components are left out.  Shorter vectors count as
    ending in zeros, and so does a length that does not divide into the parts.  Codebooks start from the
    rows that come first by ``vec_id`` (missing ids last, repeated ids by their vectors); with fewer rows
    they are smaller.  Rows without a label form one label.  Components so large that a squared distance
    would not fit a long are cut to the largest that fits.  Extra columns are ignored; an empty table gives
    an empty result.
    """
    spark = vectors.sparkSession
    folder = new_output_dir(spark, "compressed_vectors")
    rows = vectors.where(is_finite()).select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    dims = max(1, -(-longest(rows) // PARTS)) * PARTS
    limit = min((1 << 30) - 1, math.isqrt((1 << 63) // dims) // 2 - 1)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").toArrow().column(0).combine_chunks()
    start = scaled_integers(matrix(first, dims), SCALE, limit)
    codebooks = np.ascontiguousarray(start.reshape(len(start), PARTS, dims // PARTS).transpose(1, 0, 2))

    label = rows.schema["label"].dataType.simpleString()
    blocks = f"rows array<struct<vec_id: bigint, label: {label}>>, " + ", ".join(f"{c} binary" for c in _STORED)
    laid_out = write_table(rows.mapInArrow(_laid_out(dims, limit), blocks), f"{folder}/blocks")
    for _ in range(ROUNDS):
        means = laid_out.drop("rows").mapInArrow(_averages(codebooks), "part int, entry int, at int, n long, total long")
        codebooks = codebooks.copy()
        for m in means.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            codebooks[m.part, m.entry, m.at] = m.total // m.n

    coded = write_table(laid_out.mapInArrow(_codes(codebooks), f"vec_id long, label {label}, code string, error long"), f"{folder}/codes")
    per_label = write_table(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), f"{folder}/labels")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, with its error."""
    return compressed_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))

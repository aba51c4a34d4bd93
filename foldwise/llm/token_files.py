"""Token ids of a corpus as binary files with Elias-Fano document boundaries.

A file is a run of segments, each followed by a newline.  A segment holds, little-endian:

* ``TOKSEG01``, then eight unsigned 64-bit numbers: rank of the segment's sorted range, rank of the segment
  in it, documents, documents without a doc_id (they come first), smallest doc_id, ids, bytes per id, and
  bytes of the boundary sequence;
* the Elias-Fano sequence of the positions at which documents end;
* the Elias-Fano sequence of ``doc_id - smallest``;
* the ids of all documents in a row.

Where documents follow an order of their own, and may be cut into pieces, the segment starts with ``TOKSEG02``.  Its
doc_ids are sorted all the same, and before the ids comes one unsigned 32-bit number for each piece: the rank of its
doc_id among them.

An Elias-Fano sequence of n rising numbers below u takes about ``2 + log2(u / n)`` bits a number: low bits
are stored as they are, high bits as ones in a bit vector whose sampled ranks make any number a short look-up.
Spark's own writer puts the files in place, so a lost executor's half-written files never count.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.encoding import encoder
from foldwise.llm.memory import give_back
from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path

MAGIC, MAGIC_ORDERED = b"TOKSEG01", b"TOKSEG02"
HEADER = struct.Struct("<8s8Q")
SEGMENT_IDS = 1 << 21
SEGMENTS_PER_FILE = 16
_SAMPLE_BYTES = 64
_BITS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class EliasFano:
    """A sequence of rising non-negative integers in near-minimal space, with look-up by position."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.ranks = count, low_bits, low, high, ranks

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(1, n)).bit_length() - 1)
        bits = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        ones = np.zeros((top >> width) + n + 1, np.uint8)
        ones[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        high = np.packbits(ones, bitorder="little")
        return cls(n, width, np.packbits(bits.reshape(-1), bitorder="little"), high, cls._sampled(high))

    @staticmethod
    def _sampled(high: np.ndarray) -> np.ndarray:
        """Ones before every 64th byte."""
        return np.concatenate([[0], np.cumsum(np.add.reduceat(_BITS[high].astype(np.int64), np.arange(0, len(high), _SAMPLE_BYTES)))[:-1]])

    def select(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        at = np.asarray(at, np.int64)
        block = np.searchsorted(self.ranks, at, "right") - 1
        out = np.empty(len(at), np.int64)
        for b in np.unique(block):
            here = block == b
            start = int(b) * _SAMPLE_BYTES
            ones = np.flatnonzero(np.unpackbits(self.high[start : start + _SAMPLE_BYTES], bitorder="little"))
            out[here] = 8 * start + ones[at[here] - self.ranks[b]] - at[here]
        low = np.zeros(len(at), np.int64)
        for k in range(self.low_bits):
            bit = at * self.low_bits + k
            low |= ((self.low[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(np.int64) << k
        return (out << self.low_bits) | low

    def to_bytes(self) -> bytes:
        return struct.pack("<4Q", self.count, self.low_bits, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The sequence at the start of ``data`` and the bytes it takes."""
        count, width, low, high = struct.unpack_from("<4Q", data)
        body = np.frombuffer(data, np.uint8, low + high, 32)
        return cls(count, width, body[:low], body[low:], cls._sampled(body[low:])), 32 + low + high


def pack_segment(rank: tuple[int, int], doc_ids: list[int | None], ids: np.ndarray, sizes: np.ndarray, ordered: bool = False) -> bytes:
    """One segment; ``doc_ids`` rise, the missing ones first, unless ``ordered`` says that they have an order of their own."""
    ranks = b""
    if ordered:
        order = sorted(range(len(doc_ids)), key=lambda i: (doc_ids[i] is not None, doc_ids[i] or 0))
        ranks, doc_ids = np.argsort(order).astype("<u4").tobytes(), [doc_ids[i] for i in order]
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    base = int(known[0]) if len(known) else 0
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    ends = EliasFano.of(np.cumsum(sizes)).to_bytes()
    names = EliasFano.of((known - base).view(np.uint64)).to_bytes()
    magic = MAGIC_ORDERED if ordered else MAGIC
    head = HEADER.pack(magic, *rank, len(doc_ids), len(doc_ids) - len(known), base & (1 << 64) - 1, len(ids), width, len(ends))
    return head + ends + names + ranks + ids.astype(f"<u{width}").tobytes()


def read_segments(content: memoryview) -> Iterator[tuple[tuple[int, int], list[int | None], np.ndarray, np.ndarray]]:
    """Rank, doc_ids, document ends and ids of every segment of a file."""
    at = 0
    while at < len(content):
        magic, *rank, docs, unnamed, base, total, width, _ = HEADER.unpack_from(content, at)
        if magic not in (MAGIC, MAGIC_ORDERED):
            raise ValueError(f"no segment at byte {at}")
        at += HEADER.size
        ends, taken = EliasFano.from_bytes(content[at:])
        at += taken
        names, taken = EliasFano.from_bytes(content[at:])
        at += taken
        found = (names.select(np.arange(docs - unnamed)).astype(np.uint64) + np.uint64(base)).view(np.int64)
        doc_ids = [None] * unnamed + found.tolist()
        if magic == MAGIC_ORDERED:
            doc_ids = [doc_ids[i] for i in np.frombuffer(content, "<u4", docs, at)]
            at += 4 * docs
        yield tuple(rank), doc_ids, ends.select(np.arange(docs)), np.frombuffer(content, f"<u{width}", total, at)
        at += total * width + 1


def _segments(tokenizer_json: str, end_id: int, ordered: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        names, ids, sizes = [], [], []

        def segment() -> pa.RecordBatch:
            packed = pack_segment((part, number), names, np.concatenate(ids), np.concatenate(sizes), ordered)
            return pa.RecordBatch.from_pydict({"segment": pa.array([packed], pa.binary())})

        for batch in batches:
            done = 0
            for found, counts in coder.encode(batch):
                ends = batch.column("ends")[done : done + len(counts)].to_numpy(zero_copy_only=False) if ordered else np.ones(len(counts), bool)
                ids.append(np.insert(found, np.cumsum(counts)[ends], end_id))
                sizes.append(counts + ends)
                names += batch.column("doc_id")[done : done + len(counts)].to_pylist()
                done += len(counts)
                if sum(map(len, ids)) >= SEGMENT_IDS:
                    yield segment()
                    names, ids, sizes, number = [], [], [], number + 1
                    give_back()
        if names:
            yield segment()
        del coder, names, ids, sizes
        give_back()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, order: tuple[str, ...] = ()) -> str:
    """Encode ``docs(doc_id, text)`` and write its files under ``folder``, in ascending doc_id order.

    With ``order``, rows are pieces of documents and follow those columns instead; only pieces whose ``ends`` is true
    are closed with ``end_id``.

    Each document ends with ``end_id``; a null or empty text has only that.  Rows without a doc_id come
    first, rows that repeat one follow each other ordered by text.  Extra columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *order, *(["ends"] if order else []))
    if order:
        ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text", "ends")
    else:
        ordered = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    packed = ordered.mapInArrow(_segments(tokenizer_json, end_id, bool(order)), "segment binary")
    packed.select(F.col("segment").cast("string").alias("value")).write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(folder)
    return folder


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            for (part, number), doc_ids, ends, ids in read_segments(memoryview(content.as_buffer())):
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [np.full(len(ends), part, np.int64), np.full(len(ends), number, np.int64), starts, ends - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *map(pa.array, columns)], ["doc_id", "part", "number", "offset", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, or piece of one, of the files: ``doc_id``, ``start`` (ids of all before it), ``n_tokens``, ``ids_crc32``."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    docs = write_table(
        files.mapInArrow(_documents, "doc_id long, part long, number long, offset long, n_tokens long, ids_crc32 long"), new_output_dir(spark, "token_index")
    )
    sizes = docs.groupBy("part", "number").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "number", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return docs.join(starts, ["part", "number"]).select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def encoded_documents(docs: DataFrame, tokenizer_file: str | None = None, order: tuple[str, ...] = ()) -> DataFrame:
    """Write the token files of ``docs``, in doc_id order or as pieces in ``order``, and index them from what the files hold.

    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(spark, write_token_files(docs, new_output_dir(spark, "token_files"), tokenizer_file, order=order))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents: where each document starts, how long it is, and a checksum of its ids."""
    return encoded_documents(spark.read.parquet(table_path(tables_dir, "documents")))

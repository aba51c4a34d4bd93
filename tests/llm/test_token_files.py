import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from foldwise.llm import token_files
from foldwise.llm.encoding import UnitEncoder
from foldwise.llm.token_files import EliasFano, encoded_documents, pack_segment, read_segments

DOCS = "doc_id long, text string"
#: Odd white space, punctuation and scripts, made up for the test.
TEXTS = ["", None, " ", "a", "a ", "  two  blanks", "\n\nx\n \ny  ", "don't  stop, now...", "<|endoftext|> z", "ñ ó　x", "tab\tend\n", "\xa0\n b", "7 8  9", "汉字 и текст", "word " * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected(data, tokenizer):
    out, start = [], 0
    for doc_id, text in data:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_round_trip_equals_the_tokenizer(rows, tokenizer, monkeypatch):
    data = [(7 * i - 20, t) for i, t in enumerate(TEXTS * 3)]
    got = encoded_documents(rows(data[::-1], DOCS).repartition(5)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected(data, tokenizer)


def test_added_tokens_keep_their_own_id(tokenizer):
    import pyarrow as pa

    texts = ["<|endoftext|> z", "no token", "a<|endoftext|>b <|endoftext|>", "<|endof text|>"]
    (ids, counts), = UnitEncoder(tokenizer.to_str()).encode(pa.RecordBatch.from_pydict({"text": texts}))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids[:2].tolist() == [50256, 1976]


def test_missing_and_repeated_ids_and_clashing_columns(rows, tokenizer):
    data = [(5, "b", 1), (5, "b", 1), (None, "no id", 2), (9, "c", 3)]
    got = sorted(tuple(r) for r in encoded_documents(rows(data, DOCS + ", part int")).na.fill(-1).collect())
    assert got == expected([(-1, "no id"), (5, "b"), (5, "b"), (9, "c")], tokenizer)
    assert encoded_documents(rows([], DOCS)).collect() == []


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 9, 2**40], list(range(0, 90000, 7)), [2**62]])
def test_elias_fano_returns_every_value(values):
    packed = EliasFano.of(np.array(values, np.uint64)).to_bytes()
    read, taken = EliasFano.from_bytes(memoryview(packed + b"rest"))
    assert taken == len(packed) and read.select(np.arange(len(values))).tolist() == values
    assert read.select(np.arange(len(values))[::-3]).tolist() == values[::-3]


def test_boundaries_take_a_few_bits_each():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 1000, 20000))
    assert len(EliasFano.of(ends).to_bytes()) * 8 / len(ends) < 2.2 + np.log2(ends[-1] / len(ends))


def test_files_of_several_segments(tokenizer):
    parts = [pack_segment((0, k), [None, -3, 4 + k], np.array([1, 2, 2, 70000 * k, 2]), np.array([2, 1, 2])) for k in range(3)]
    got = list(read_segments(memoryview(b"\n".join(parts) + b"\n")))
    assert [g[0] for g in got] == [(0, 0), (0, 1), (0, 2)]
    assert [(g[1], g[2].tolist(), g[3].tolist()) for g in got] == [([None, -3, 4 + k], [2, 3, 5], [1, 2, 2, 70000 * k, 2]) for k in range(3)]


def test_long_ranges_are_cut_into_segments(tokenizer, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "SEGMENT_IDS", 10)
    monkeypatch.setattr(token_files.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 4})())
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": ["some words here"] * 40})
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        segments = [s["segment"][0].as_py() for s in token_files._segments(f.read(), 2)(iter([batch, batch]))]
    assert len(segments) == 2 and [next(read_segments(memoryview(s + b"\n")))[0] for s in segments] == [(4, 0), (4, 1)]


def test_a_mix_is_written_in_its_order_and_closes_only_whole_documents(spark, rows, tokenizer):
    import corpus_pipeline

    texts = {i: f" start{i}" + "".join(f"  w{k}" for k in range(n)) + "\n" for i, n in enumerate([1300, 20, 700, 5])}
    docs = rows([(i, t, "ab"[i % 2]) for i, t in texts.items()], DOCS + ", source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").persist()
    pieces = sorted(mixed.collect(), key=lambda r: (r.shard, r.slot, r.low))
    assert len(pieces) > len(texts) and {r.ends for r in pieces} == {True, False}
    assert all(r.ends == texts[r.doc_id].endswith(r.text) for r in pieces)
    want, start = [], 0
    for r in pieces:
        ids = tokenizer.encode(r.text, add_special_tokens=False).ids + [2] * r.ends
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = corpus_pipeline.encode(spark, mixed.repartition(3), "").orderBy("start").collect()
    assert [tuple(r) for r in got] == want


def test_pieces_of_a_segment_keep_their_order():
    doc_ids, ids, sizes = [7, None, -3, 7, 0], np.arange(9), np.array([2, 1, 3, 1, 2])
    (_, names, ends, found), = read_segments(memoryview(pack_segment((0, 0), doc_ids, ids, sizes, ordered=True) + b"\n"))
    assert names == doc_ids and ends.tolist() == np.cumsum(sizes).tolist() and found.tolist() == ids.tolist()

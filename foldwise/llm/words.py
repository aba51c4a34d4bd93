"""Words of whole texts as arrays of 64-bit hashes, computed over Arrow buffers.

A word is a run of characters other than blank and ``\\t\\n\\v\\f\\r``.  No UTF-8 sequence of a
longer character holds those bytes, so words are found on the bytes.  A word's hash is a polynomial
over its bytes, taken from one running sum over the buffer, then mixed; equal words have equal hashes
in every batch and process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 21
CHUNK_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits (splitmix64)."""
    x = x + np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CODE = mix(np.arange(256, dtype=np.uint64))
_LOWER_CODE = _CODE[_LOWER]
_tables: dict[str, np.ndarray] = {"up": _powers(_BASE, 1), "down": _powers(1, 1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        size = max(n, WINDOW_BYTES + 1)
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def text_chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts take about ``limit`` bytes at most; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    yield batch.slice(start)


def buffer_of(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more entry: the end)."""
    text = pc.fill_null(text, "").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    return np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per text the index of its first word (one more: the count).

    ``between`` marks the bytes that part words.
    """
    n = len(data)
    gap = np.ones(n + 1, bool)
    gap[1:] = between[data]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    inside = ~gap[1:]
    starts = np.flatnonzero(inside & (gap[:-1] | first[:-1]))
    after = np.ones(n, bool)
    after[:-1] = gap[2:]
    ends = np.flatnonzero(inside & (after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """The hash of each word; ``lower`` makes A-Z equal a-z.  Works in windows, so memory stays bounded."""
    code = _LOWER_CODE if lower else _CODE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + WINDOW_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(code[data[low:high]] * up[: high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, in order; of the whole sequence if it is shorter; none without words."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + words[k : k + len(runs)]
    return mix(runs + np.uint64(size))


def documents_words(batch: pa.RecordBatch, column: str = "text", lower: bool = True) -> Iterator[np.ndarray]:
    """The word hashes of each row's text, in row order."""
    for chunk in text_chunks(batch, column):
        data, offsets = buffer_of(chunk.column(column))
        starts, ends, first = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends, lower)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield hashes[a:b]

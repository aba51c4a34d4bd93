"""Token ids of whole texts, encoding every distinct word once per worker.

A byte-level tokenizer never joins a word to the blank before the next one, so a text's ids are those of
its units (white space and the letters after it, or punctuation) in a row.  Most units repeat; they are told apart by 64-bit
hashes over the Arrow buffer, and only new ones go through the tokenizer.  Texts with white space outside
ASCII, whose units may depend on their neighbours, are encoded whole, and so are texts that hold one of the
tokens added to the vocabulary, which may span several units.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.words import SPACE, buffer_of, text_chunks, word_hashes

KNOWN_UNITS = 1_500_000
BATCH_TEXTS = 8192
_WIDE_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_KIND = np.zeros(256, np.uint8)
_KIND[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c != ord("'")]] = 1
_KIND[[c for c in range(0x21, 0x7F) if chr(c).isalpha()]] = 2


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin: at a text, at white space after a word, and at ASCII punctuation after an ASCII letter."""
    cut = np.zeros(len(data) + 1, bool)
    space, kind = SPACE[data], _KIND[data]
    cut[1:-1] = (space[1:] & ~space[:-1]) | ((kind[1:] == 1) & (kind[:-1] == 2))
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class UnitEncoder:
    """Encodes Arrow text columns with a byte-level tokenizer; keeps the ids of units it has met."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_WIDE_SPACE, *added])
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # What the tokenizer returns holds far more than the ids, so only a few thousand texts go in at a time.
        ids, sizes = [np.zeros(0, np.uint32)], []
        for at in range(0, len(texts), BATCH_TEXTS):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + BATCH_TEXTS], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.array(sizes, np.int64)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.hashes) + len(hashes) > KNOWN_UNITS:
            self._forget()
        raw = data.tobytes()
        ids, sizes = self._encode([raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        begins = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate([self.pool, ids])
        merged = np.concatenate([self.hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.starts = np.concatenate([self.starts, begins])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def _positions(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        return at, known

    def encode(self, batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per slice of the batch: all ids in a row, and how many each text has.  A null text has none."""
        for chunk in text_chunks(batch, column):
            text = pc.fill_null(chunk.column(column), "")
            whole = pc.match_substring_regex(text, self.whole).to_numpy(zero_copy_only=False)
            if whole.any():
                parts = [self._encode([t.as_py()]) if w else self._encode_units(text.slice(i, 1)) for i, (t, w) in enumerate(zip(text, whole))]
                yield np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            else:
                yield self._encode_units(text)

    def _encode_units(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = buffer_of(text)
        begins = _unit_starts(data, offsets)
        if not len(begins):
            return np.zeros(0, np.uint32), np.zeros(len(text), np.int64)
        ends = np.append(begins[1:], len(data))
        hashes, example, unit = np.unique(word_hashes(data, begins, ends, lower=False), return_index=True, return_inverse=True)
        at, known = self._positions(hashes)
        if not known.all():
            new = ~known if len(self.hashes) + np.count_nonzero(~known) <= KNOWN_UNITS else np.ones(len(hashes), bool)
            self._learn(hashes[new], data, begins[example[new]], ends[example[new]])
            at, _ = self._positions(hashes)
        sizes = self.sizes[at][unit]
        total = np.cumsum(sizes)
        take = np.arange(total[-1]) + np.repeat(self.starts[at][unit] - (total - sizes), sizes)
        per_text = np.concatenate([[0], total])[np.searchsorted(begins, offsets)]
        return self.pool[take], np.diff(per_text)


_encoders: dict[int, UnitEncoder] = {}


def encoder(tokenizer_json: str) -> UnitEncoder:
    """The encoder of this process for a tokenizer, with all units it has met in earlier tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = UnitEncoder(tokenizer_json)
    return _encoders[key]

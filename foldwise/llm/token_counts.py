"""Greedy longest-match piece counts of texts, without building the pieces.

The vocabulary is a trie whose nodes carry a failure link: when no longer piece matches, the pieces that the
text read so far splits into are known in advance, and so is the node that the rest of it leads to.  Each node
stores how many pieces fall off on that way, so a word's length in pieces is a sum of numbers along a single
pass over its characters.

Vocabularies over bytes are matched byte by byte, with the last byte of a word a symbol of its own: a piece that
ends words fits nowhere else, and no other piece fits there.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.tables import table_path

KNOWN_WORDS = 500_000
_NONE = -1


class PieceCounter:
    """Counts the pieces of words: ``first`` pieces may start a word, ``later`` ones may continue it.

    A word that greedy matching cannot split counts as one unknown piece.  ``spell`` turns the words of a text into
    the symbols that the pieces are made of.
    """

    def __init__(self, first: set[str], later: set[str], spell: Callable[[str], str] = str):
        self.spell = spell
        self.children: list[dict[str, int]] = [{}, {}]
        self.ends: list[bool] = [False, False]
        for root, pieces in enumerate((first, later)):
            for piece in pieces:
                self._add(root, piece)
        self.link, self.popped = [_NONE] * len(self.ends), [0] * len(self.ends)
        self._link_nodes()
        self.known: dict[str, int] = {}

    def _add(self, node: int, piece: str) -> None:
        for char in piece:
            if char not in self.children[node]:
                self.children[node][char] = len(self.children)
                self.children.append({})
                self.ends.append(False)
            node = self.children[node][char]
        self.ends[node] = self.ends[node] or bool(piece)

    def _link_nodes(self) -> None:
        """Breadth first: a whole piece pops itself; any other node goes on from where its parent's link leads."""
        queue = deque((root, char, child) for root in (0, 1) for char, child in self.children[root].items())
        while queue:
            parent, char, node = queue.popleft()
            if self.ends[node]:
                self.link[node], self.popped[node] = 1, 1
            else:
                at, count = self.link[parent], self.popped[parent]
                while at != _NONE and char not in self.children[at]:
                    at, count = self.link[at], count + self.popped[at]
                if at != _NONE:
                    self.link[node], self.popped[node] = self.children[at][char], count
            queue.extend((node, c, child) for c, child in self.children[node].items())

    def count(self, word: str) -> int:
        """Pieces of one word; 0 of an empty one."""
        node, total = 0, 0
        for char in word:
            while char not in self.children[node]:
                if self.link[node] == _NONE:
                    return 1
                total += self.popped[node]
                node = self.link[node]
            node = self.children[node][char]
        while node > 1:
            if self.link[node] == _NONE:
                return 1
            total += self.popped[node]
            node = self.link[node]
        return total

    def count_text(self, text: str) -> tuple[int, int]:
        """Words between white space, and their pieces."""
        words = text.split()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known, total = self.known, 0
        for word in words:
            n = known.get(word)
            if n is None:
                n = known[word] = self.count(self.spell(word))
            total += n
        return len(words), total


def byte_symbols(word: str) -> str:
    """One character for each UTF-8 byte of a word: its value, and 256 more for the last one."""
    symbols = word.encode().decode("latin-1")
    return symbols[:-1] + chr(256 + ord(symbols[-1])) if symbols else ""


def _byte_characters() -> dict[str, str]:
    """Which byte each character of a byte-level vocabulary stands for: printable ones for themselves, the others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + k): chr(b) for k, b in enumerate(others)}


def read_pieces(tokenizer_file: str) -> list[str]:
    """The pieces, in ``byte_symbols``, of a byte-level vocabulary whose pieces at a word's end carry ``</w>``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = json.load(f)
    added, byte = {t["content"] for t in tokenizer["added_tokens"]}, _byte_characters()
    pieces = set()
    for piece in tokenizer["model"]["vocab"].keys() - added:
        symbols = "".join(byte[c] for c in piece.removesuffix("</w>"))
        pieces.add(symbols[:-1] + chr(256 + ord(symbols[-1])) if piece.endswith("</w>") else symbols)
    return sorted(pieces)


_counters: dict[int, PieceCounter] = {}


def _count(first: list[str], later: list[str], lower: bool, spell: Callable[[str], str]):
    name = hash((tuple(first), tuple(later), spell.__name__))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _counters:
            _counters.clear()
            _counters[name] = PieceCounter(set(first), set(later), spell)
        counter = _counters[name]
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            counts = [counter.count_text(t.lower() if lower else t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([w for w, _ in counts], pa.int64()), pa.array([p for _, p in counts], pa.int64())], ["doc_id", "n_words", "n_pieces"]
            )

    return run


def piece_counts(docs: DataFrame, first: list[str], later: list[str], lower: bool = True, spell: Callable[[str], str] = str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_words, n_pieces``.

    Null, empty and blank texts have 0 of both.  Repeated rows are counted each; extra columns are ignored.
    ``spell`` gives the symbols of a word that the pieces are made of, its characters by default.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(_count(first, later, lower, spell), "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every document in pieces of the lower-case word vocabulary in the folder TOKENIZER_DIR names."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return piece_counts(spark.read.parquet(table_path(tables_dir, "documents")), pieces, pieces, spell=byte_symbols)

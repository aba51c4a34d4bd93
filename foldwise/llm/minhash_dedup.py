"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

Rows with equal shingle sets form one class first, so a passage copied a million times costs one
signature.  A class's signature comes from SuperMinHash: step ``k`` gives every shingle one value in
``[k, k + 1)`` and one place of a random permutation of the signature's slots, so the slots of a document
are filled evenly and the steps stop once no later value can lower any slot.  Classes that share a band
are first compared with the band's smallest member; where that leaves a band in several components, all its
members are compared within bounded tasks that report only who belongs together.  Every link is confirmed on
the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.memory import give_back
from foldwise.llm.words import documents_words, mix, shingle_hashes
from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path

SHINGLE_WORDS = 5
#: Values in a signature at most.
SLOTS = 256
#: Largest probability that two sets exactly as similar as asked for share no band.
MISSED = 4e-5
#: Members of a band that one comparison task takes from each of two parts.
PART_MEMBERS = 256
_SHINGLE_COLUMNS = 4096
_STEP_ELEMENTS = 50_000
_STEP_KEYS = mix(np.arange(SLOTS, dtype=np.uint64))


def banding(percent: int) -> tuple[int, int]:
    """Bands, and rows in each, for a similarity limit: the longest bands of which enough fit into a signature.

    Two sets of similarity s share one of b bands of r rows with probability ``1 - (1 - s^r)^b``.
    """
    similarity = min(max(percent, 1), 99) / 100
    rows = max((r for r in range(1, SLOTS + 1) if (1 - similarity**r) ** (SLOTS // r) <= MISSED), default=1)
    return min(SLOTS // rows, math.ceil(math.log(MISSED) / math.log1p(-(similarity**rows)))), rows


def super_minhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` values (at most the default) per set of 64-bit elements; an empty set has only infinite values."""
    out = np.full((len(sets), slots), np.inf)
    start, total = 0, 0
    for i, s in enumerate(sets):
        total += len(s)
        if total >= _STEP_ELEMENTS or i == len(sets) - 1:
            _fill_slots(sets[start : i + 1], out[start : i + 1])
            start, total = i + 1, 0
    return out


def _fill_slots(sets: list[np.ndarray], values: np.ndarray) -> None:
    slots = values.shape[1]
    flat = values.reshape(-1)
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = None
    for k in range(slots):
        if not len(elements):
            return
        drawn = mix(elements ^ _STEP_KEYS[k])
        value = k + (drawn >> np.uint64(11)).astype(np.float64) * 2.0**-53
        pick = k + (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - k)) >> np.uint64(32)).astype(np.int64)
        if places is None:
            slot = pick
        else:
            row = np.arange(len(elements))
            slot = places[row, pick].astype(np.int64)
            places[row, pick] = places[:, k]
        np.minimum.at(flat, owner * slots + slot, value)
        open_sets = values.max(axis=1) > k + 1
        stay = open_sets[owner]
        if places is None:
            elements, owner, pick = elements[stay], owner[stay], pick[stay]
            places = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
            places[np.arange(len(elements)), pick] = 0
        elif np.count_nonzero(stay) < 0.8 * len(stay):
            elements, owner, places = elements[stay], owner[stay], places[stay]


def _sketch(percent: int):
    n_bands, n_rows = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row: the size of its shingle set, two order-free sums that name the set, and its band keys."""
        for batch in batches:
            sets = [np.unique(shingle_hashes(w, SHINGLE_WORDS)) for w in documents_words(batch)]
            sizes = np.array([len(s) for s in sets], np.int64)
            names = np.array([[mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            rows = super_minhash(sets, n_bands * n_rows).view(np.uint64).reshape(-1, n_rows)
            keys = np.zeros(len(rows), np.uint64)
            for k in range(n_rows):
                keys = mix(keys ^ rows[:, k])
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * n_bands
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64)))
            del sets, rows
            give_back()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(names[:, 0]), pa.array(names[:, 1]), bands], ["doc_id", "n_shingles", "name_1", "name_2", "bands"])

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(shingle_hashes(w, SHINGLE_WORDS)).tobytes() for w in documents_words(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])
        del sets
        give_back()


def _linked(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))
            give_back()

    return keep


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full shingle sets are similar enough."""
    sides = [sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"{s}_shingles")) for s in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_shingles", "b_shingles").mapInArrow(_linked(percent), "a long, b long")


def _split_bands(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """Members of the bands that still hold several components, with the component of each as ``part``."""
    placed = shared.join(joined, shared.class_id == joined.node, "left").select("band", "key", "class_id", F.coalesce("component_id", "class_id").alias("part"))
    # Two members were compared with each other when one was the band's first.
    split = placed.groupBy("band", "key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n")).where("low != high and n > 2")
    return placed.join(split.select("band", "key"), ["band", "key"])


def _local_links(percent: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Links among the members of one part of a band, or across two parts, as each member's smallest reachable one."""
        ids, place = table.column("class_id").to_numpy(), table.column("place").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingle, kind="stable")
        shingle, owner = shingle[order], owner[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(shingle[-1]) + 1, _SHINGLE_COLUMNS):
            a, b = np.searchsorted(shingle, [low, low + _SHINGLE_COLUMNS])
            held = np.zeros((len(sets), _SHINGLE_COLUMNS), np.float32)
            held[owner[a:b], shingle[a:b] - low] = 1
            both += held @ held.T
        both = both.astype(np.int64)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        left, right = (k.as_py() for k in key[-2:])
        if left != right:
            linked &= place[:, None] != place[None, :]
        i, j = np.nonzero(linked)
        roots = ids.copy()
        while True:
            before = roots.copy()
            np.minimum.at(roots, i, before[j])
            if (roots == before).all():
                break
        hit = roots != ids
        del both, linked, held, i, j
        give_back()
        return pa.table({"a": roots[hit], "b": ids[hit]})

    return run


def _compare_bands(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among all members of each band.  Large bands are cut into parts, and tasks compare two parts each."""
    sizes = apart.groupBy("band", "key").agg(F.ceil(F.count("*") / PART_MEMBERS).cast("int").alias("parts"))
    placed = apart.join(sizes, ["band", "key"]).withColumn("place", F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int"))
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tasks = tasks.select("band", "key", F.least("place", "other").alias("left"), F.greatest("place", "other").alias("right"), "class_id", "place")
    members = tasks.join(sets.select(F.col("doc_id").alias("class_id"), "shingles"), "class_id")
    return members.groupBy("band", "key", "left", "right").applyInArrow(_local_links(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of five-word shingles (the whole sequence if shorter;
    A-Z lower-cased) satisfy ``100 * intersection >= percent * union``.  ``component_id`` is the smallest
    ``doc_id`` reachable over links and ``kept`` marks the row that has it.

    Null, empty and blank texts have an empty set, link with nothing and are kept.  Rows that repeat a
    ``doc_id`` count as one document with several texts.  A null ``doc_id`` can stand for no group:
    such a row is kept unless its text repeats that of a row with an id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "near_duplicates")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = write_table(source.mapInArrow(_sketch(percent), "doc_id long, n_shingles long, name_1 long, name_2 long, bands array<long>"), f"{folder}/sketch")
    names = ["n_shingles", "name_1", "name_2"]
    classes = write_table(
        sketch.where("n_shingles > 0").groupBy(*names).agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")), f"{folder}/classes"
    )

    members = classes.where("class_id is not null").select("class_id", F.posexplode("bands").alias("band", "key"))
    crowded = members.groupBy("band", "key").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last")).where("first != last")
    shared = write_table(members.join(crowded, ["band", "key"]).select("band", "key", "class_id", "first"), f"{folder}/shared")
    tried = write_table(shared.where("class_id != first").select(F.col("first").alias("a"), F.col("class_id").alias("b")).distinct(), f"{folder}/tried")
    wanted = tried.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = write_table(source.join(wanted, "doc_id").mapInArrow(_shingle_sets, "doc_id long, shingles binary"), f"{folder}/sets")
    links = write_table(_confirm(tried, sets, percent), f"{folder}/links")
    joined = connected_components(links)
    apart = write_table(_split_bands(shared, joined), f"{folder}/apart")
    if not apart.isEmpty():
        more = write_table(_compare_bands(apart, sets, percent), f"{folder}/more")
        joined = connected_components(links.unionByName(more))

    found = classes.select(*names, "class_id").join(joined, F.col("class_id") == F.col("node"), "left").select(*names, F.coalesce("component_id", "class_id").alias("found"))
    component = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id")).alias("component_id")
    return (
        sketch.select("doc_id", *names)
        .join(found, names, "left")
        .select("doc_id", "n_shingles", component)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest ``doc_id``.

    Rows that repeat both id and text leave one.  Rows without an id are all kept, as none can stand for another.
    """
    kept = near_duplicates(docs, percent).where("kept and doc_id is not null").groupBy("doc_id").agg((F.count("*") > 1).alias("repeated"))
    repeated = not kept.where("repeated").isEmpty()
    chosen = docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    if repeated:
        first = Window.partitionBy("doc.doc_id", F.xxhash64("doc.text")).orderBy("doc.text")
        chosen = chosen.select(F.struct(*docs.columns).alias("doc")).withColumn("row", F.row_number().over(first)).where("row = 1").select("doc.*")
    return chosen.unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of which, and the one of each group to keep."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))

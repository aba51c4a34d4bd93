"""Near-duplicate embeddings by spherical-cap filters.

A filter direction is a pair of random unit codes, one for each half of a vector, so a few hundred codes
span many directions and the ones a vector exceeds are decoded from two short lists of scores.  A vector
joins the filters it points to most closely; two vectors are compared where they share one.  A pair of
cosine 0.98 shares none of its 16 filters in fewer than 1 of 20,000 cases.  Each pair counts only in the
first filter it shares, so the links of large groups are counted without writing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path

FILTERS = 16
#: Vectors that one comparison task takes from each of two parts of a filter; larger filters are split.
PART_ROWS = 1024
#: Vectors a filter should hold on average; sets the number of codes.
FILTER_ROWS = 64
MAX_CODES = 4096
_PAIR_ROWS = 20_000


def _codes(dims: int, codes: int) -> list[np.ndarray]:
    rng = np.random.default_rng([dims, codes])
    blocks = [rng.standard_normal((codes, n)) for n in (dims // 2, dims - dims // 2)]
    return [b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12) for b in blocks]


def closest_filters(vectors: np.ndarray, codes: int, wanted: int = FILTERS) -> np.ndarray:
    """The ``wanted`` filters whose directions each row exceeds by most, sorted by number."""
    half = vectors.shape[1] // 2
    scores = [part @ c.T for part, c in zip((vectors[:, :half], vectors[:, half:]), _codes(vectors.shape[1], codes))]
    depth = min(wanted, codes)
    best = [np.argpartition(-s, depth - 1, axis=1)[:, :depth] for s in scores]
    first, second = (np.take_along_axis(s, b, 1) for s, b in zip(scores, best))
    total = (first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1)
    number = (best[0][:, :, None] * codes + best[1][:, None, :]).reshape(len(vectors), -1)
    top = np.argpartition(-total, wanted - 1, axis=1)[:, :wanted]
    return np.sort(np.take_along_axis(number, top, 1), axis=1)


def _decode(codes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for dims in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == dims)))
                x = np.array(rows.column("vector").flatten(), np.float64).reshape(-1, dims)
                found = pa.array(closest_filters(x / np.linalg.norm(x, axis=1, keepdims=True), codes).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, found], [*rows.schema.names, "filters"])

    return run


def _compare(cosine: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Links and local root of each vector of one filter, or of two parts of it."""
        number, left, right = (k.as_py() for k in key[-3:])
        ids, part, copies = (table.column(c).to_numpy() for c in ("class_id", "part", "copies"))
        x = np.array(table.column("vector").combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        filters = np.array(table.column("filters").combine_chunks().flatten()).reshape(len(ids), -1)
        rows, others = np.flatnonzero(part == left), np.flatnonzero(part == right)
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        pairs = []
        for a in range(0, len(rows), 256):
            i, j = np.nonzero(x[rows[a : a + 256]] @ x[others].T >= cosine)
            i, j = rows[a + i], others[j]
            ok = (ids[i] != ids[j]) & ((i < j) if left == right else True)
            pairs.append(np.stack([i[ok], j[ok]]))
        i, j = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
        for a in range(0, len(i), _PAIR_ROWS):
            p, q = i[a : a + _PAIR_ROWS], j[a : a + _PAIR_ROWS]
            earlier = ((filters[p][:, :, None] == filters[q][:, None, :]) & (filters[p] < number)[:, :, None]).any(axis=(1, 2))
            p, q = p[~earlier], q[~earlier]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
        while len(i):
            before = roots.copy()
            np.minimum.at(roots, i, before[j])
            np.minimum.at(roots, j, before[i])
            if (roots == before).all():
                break
        hit = (links > 0) | (roots != ids)
        return pa.table({"class_id": ids[hit], "name_1": table.column("name_1").to_numpy()[hit], "links": links[hit], "root": roots[hit]})

    return run


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Per row of ``vectors(vec_id, embedding, label)``: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their labels are equal and not null, their lengths are equal and their cosine
    in double precision is at least ``cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` marks the row that has it.

    Vectors that are null, empty, zero or hold null or non-finite components, and rows without an id, link
    with nothing and are kept.  Rows repeated with the same id count as one vector.  Extra columns are ignored.
    """
    spark = vectors.sparkSession
    folder = new_output_dir(spark, "linked_vectors")
    v = F.col("embedding").cast("array<double>")
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (F.size(v) > 0)
        & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(math.inf)))
        & F.exists(v, lambda e: e != 0)
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        v.alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64("label", "embedding").alias("name_1"),
        F.xxhash64("embedding", "label").alias("name_2"),
    )
    names = ["name_1", "name_2"]
    classes = (
        rows.where("usable")
        .groupBy(*names, "vec_id")
        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"))
        .groupBy(*names)
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    )
    classes = write_table(classes, f"{folder}/classes")
    counts = classes.agg(F.count("*"), F.approx_count_distinct("label")).first()
    per_label = counts[0] / max(1, counts[1])
    codes = min(MAX_CODES, max(FILTERS, math.ceil(math.sqrt(per_label * FILTERS / FILTER_ROWS))))

    schema = "name_1 long, name_2 long, class_id long, copies long, label string, vector array<double>, filters array<int>"
    decoded = write_table(classes.mapInArrow(_decode(codes), schema), f"{folder}/filters")
    members = decoded.select("class_id", "name_1", "copies", "label", "vector", "filters", F.size("vector").alias("dims"), F.explode("filters").alias("filter"))
    group = ["label", "dims", "filter"]
    crowded = members.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1").withColumn("parts", F.ceil(F.col("n") / PART_ROWS).cast("int"))
    placed = members.join(crowded, group).withColumn("part", F.pmod(F.hash("class_id", "name_1"), F.col("parts")))
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "*", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right")
    )
    found = write_table(
        tasks.select("class_id", "name_1", "copies", "vector", "filters", "part", *group, "left", "right")
        .groupBy("label", "dims", "filter", "left", "right")
        .applyInArrow(_compare(cosine), "class_id long, name_1 long, links long, root long"),
        f"{folder}/found",
    )
    parts = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class_id", "name_1").agg(F.sum("links").alias("links"))
    summary = (
        classes.select(*names, "class_id", "copies")
        .join(links, ["class_id", "name_1"], "left")
        .join(parts, F.col("class_id") == F.col("node"), "left")
        .select(*names, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "class_id").alias("component"))
    )
    return (
        rows.select("vec_id", "usable", *names)
        .join(summary, names, "left")
        .select(
            "vec_id",
            F.when(F.col("usable"), F.col("links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings of the same label nearly coincide, and the one of each group to keep."""
    return linked_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))

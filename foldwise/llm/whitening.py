"""Whitening of embeddings by a covariance that is summed exactly.

Components become integers.  A block of rows is cut into bit planes: one bit of one dimension for 64 rows
fills a word, so the cross-products of two dimensions are the ones that their planes share, counted and
weighted by the planes' places.  The sums of all blocks are centred as integers; only the eigenvectors are
computed in floating point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.vectors import is_finite, longest, matrix, scaled_integers
from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
#: Integers stay within this distance of SHIFT.
LIMIT = 1 << 50
#: Rows of one block of bit planes.
BLOCK_ROWS = 16_384
#: Directions with less than this share of the variance count as constant.
_NO_VARIANCE = 1e-13


def cross_products(x: np.ndarray) -> np.ndarray:
    """The sum over rows of ``x[:, i] * x[:, j]`` for non-negative integers and ``j >= i``, as exact integers."""
    rows, dims = x.shape
    bits = max(1, int(x.max(initial=0)).bit_length())
    exact = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    planes = np.zeros((dims, bits, -(-rows // 64) * 8), np.uint8)
    for k in range(bits):
        packed = np.packbits(((x >> k) & 1).astype(np.uint8).T, axis=1)
        planes[:, k, : packed.shape[1]] = packed
    words = planes.view(np.uint64)
    total = np.zeros((dims, dims), exact)
    for i in range(dims):
        for j in range(bits):
            shared = np.bitwise_count(words[i, j] & words[i:]).sum(axis=2, dtype=np.int64).astype(exact)
            for k in range(bits):
                total[i, i:] += shared[:, k] * (1 << (j + k))
    return total


def _scatter(dims: int):
    """Per task: the sums and cross-products of its vectors' integers, without the shift that all share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                x = scaled_integers(matrix(batch.column("embedding").slice(at, BLOCK_ROWS), dims), SCALE, LIMIT)
                low = x.min(axis=0)
                above = (x - low).sum(axis=0, dtype=object)
                low = low.astype(object)
                rows += len(x)
                sums += above + len(x) * low
                products += cross_products(x - low.astype(np.int64)) + np.outer(low, above) + np.outer(above, low) + len(x) * np.outer(low, low)
        if rows:
            i, j = np.triu_indices(dims)
            numbers = [rows, *sums, *products[i, j]]
            yield pa.RecordBatch.from_pydict(
                {
                    "i": pa.array([-1, *[-1] * dims, *i.tolist()], pa.int32()),
                    "j": pa.array([-1, *range(dims), *j.tolist()], pa.int32()),
                    "total": pa.array([str(int(v)) for v in numbers]),
                }
            )

    return run


class Whitening:
    """Mean and leading eigenvectors of the integers' covariance."""

    def __init__(self, rows: int, sums: list[int], products: dict[tuple[int, int], int], components: int = COMPONENTS):
        dims = len(sums)
        centred = np.zeros((dims, dims))
        for (i, j), p in products.items():
            centred[i, j] = centred[j, i] = (rows * p - sums[i] * sums[j]) / (rows * rows)
        values, directions = np.linalg.eigh(centred)
        keep = np.argsort(-values, kind="stable")[:components]
        self.rows, self.sums = rows, sums
        self.values, self.directions = np.maximum(values[keep], 0), directions[:, keep]
        total = float(np.trace(centred))
        self.explained = self.values / total if total > 0 else np.zeros(len(keep))
        self.varies = self.explained > _NO_VARIANCE

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sum over dimensions of (rows * x - sums)^2, whitened components)`` of integer rows without the shift.

        Components along which nothing varies are NaN.
        """
        reach = max(self.rows * int(np.abs(x).max(initial=0)), max(map(abs, self.sums), default=0)) * 2
        exact = np.int64 if reach * reach * max(1, x.shape[1]) < 1 << 63 else object
        off = x.astype(exact) * self.rows - np.array(self.sums, exact)
        with np.errstate(divide="ignore", invalid="ignore"):
            out = (off.astype(np.float64) / self.rows) @ self.directions / np.sqrt(self.values)
        out[:, ~self.varies] = math.nan
        return (off * off).sum(axis=1), out


def _whiten(model: Whitening, dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviation, white = model.apply(scaled_integers(matrix(batch.column("embedding"), dims), SCALE, LIMIT))
            fits = [int(d) if d < 1 << 63 else None for d in deviation]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(fits, pa.int64()), pa.array(white.tolist(), pa.list_(pa.float64()))], ["vec_id", "deviation", "white"]
            )

    return run


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """Up to eight whitened components of every vector of ``vectors(vec_id, embedding)``.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``: the component's number
    by falling variance, the vectors fitted on, the vector's squared distance from the mean in integers
    (times ``n`` squared; null beyond a long), its coordinate along the component over the standard
    deviation, the component's share of all variance, and how far the whitened vectors' covariance is from
    the identity.

    Vectors that are null or hold null or non-finite components are left out.  Shorter vectors count as
    ending in zeros.  Every row counts, repeats and rows without an id too.  A component along which nothing
    varies has a null ``whitened``.  Extra columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_finite()).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    dims = longest(rows)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not dims:
        return spark.createDataFrame([], schema)
    parts = rows.select("embedding").mapInArrow(_scatter(dims), "i int, j int, total string")
    sums = {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    model = Whitening(sums[-1, -1], [sums[-1, j] for j in range(dims)], {k: v for k, v in sums.items() if k[0] >= 0})

    white = write_table(rows.mapInArrow(_whiten(model, dims), "vec_id long, deviation long, white array<double>"), new_output_dir(spark, "whitened_vectors"))
    used = np.flatnonzero(model.varies).tolist()
    pairs = [(i, j) for i in used for j in used if i <= j]
    covariance = white.agg(*[F.covar_pop(F.get("white", F.lit(i)), F.get("white", F.lit(j))) for i, j in pairs]).first() if pairs else []
    error = max((abs(c - (i == j)) for (i, j), c in zip(pairs, covariance)), default=0.0)
    return white.select("vec_id", "deviation", F.posexplode("white").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        F.nanvl("value", F.lit(None).cast("double")).alias("whitened"),
        F.get(F.array(*[F.lit(float(e)) for e in model.explained]), F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened leading components of every embedding."""
    return whitened_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))

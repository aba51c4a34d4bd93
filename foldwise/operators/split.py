"""Repeatable splits: k-fold blocks, outer and nested fold plans, stratified and leave-one-out splits.

Shuffling is a seeded MD5 of the row id (``hash_order``), so a split depends only on the
ids, never on partitioning or on the order rows arrive in.  Global ranks are computed
without a global window: rows are bucketed on the leading bits of their hash (the
buckets are even because the hash is uniform), each bucket is ranked locally, and the
bucket offsets come from a small, broadcast table of bucket counts.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import hash_order

HASH_BITS = 60
#: Rows that are ranked together.  Ranked tables stay divided by bucket, so later steps need many of them to use all cores.
BUCKET_ROWS = 1 << 14


def _bucket_bits(n: int, rows_per_bucket: int) -> int:
    if n <= rows_per_bucket:
        return 0
    return min(HASH_BITS, math.ceil(math.log2(n / rows_per_bucket)))


def hash_rank(
    df: DataFrame,
    id_col: str,
    seed: int = 42,
    group_cols: Sequence[str] = (),
    rows_per_bucket: int = BUCKET_ROWS,
    out: str = "_rank",
) -> DataFrame:
    """0-based rank of each row in the order (hash of id, id), within ``group_cols`` if given.

    Adds ``out`` and ``_h`` (the hash).  Work per task is bounded by ``rows_per_bucket``
    however large a group is.
    """
    groups = list(group_cols)
    h = df.withColumn("_h", hash_order(id_col, seed))
    n = h.count()
    bits = _bucket_bits(n, rows_per_bucket)
    h = h.withColumn("_bucket", F.shiftright(F.col("_h"), HASH_BITS - bits) if bits else F.lit(0).cast("bigint"))
    counts = h.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    local = Window.partitionBy(*groups, "_bucket").orderBy("_h", id_col)
    ranked = h.join(F.broadcast(offsets), [*groups, "_bucket"]).withColumn(
        out, (F.row_number().over(local) - 1 + F.col("_offset")).cast("bigint")
    )
    return ranked.drop("_bucket", "_offset")


def block_of_rank(rank, n: int, k: int):
    """``ntile(k)`` on a 0-based rank: the first ``n mod k`` blocks hold one extra row."""
    q, rem = divmod(n, k)
    big = rem * (q + 1)
    return (
        F.when(rank < F.lit(big), F.floor(rank / F.lit(q + 1)))
        .otherwise(F.lit(rem) + F.floor((rank - F.lit(big)) / F.lit(max(q, 1))))
        .cast("int")
    )


def kfold_blocks(df: DataFrame, id_col: str, k: int = 6, seed: int = 42) -> DataFrame:
    """Adds ``block`` (0 to k-1): k disjoint, unstratified blocks whose sizes differ by at most one."""
    ranked = hash_rank(df, id_col, seed)
    n = ranked.count()
    return ranked.withColumn("block", block_of_rank(F.col("_rank"), n, k)).drop("_rank", "_h")


def group_size(count: int, test_share: float) -> int:
    """Items that are tested together: the whole number of items within ``test_share`` of all."""
    size = math.floor(count * test_share)
    if size < 1:
        raise ValueError(f"test share {test_share} leaves no item of {count} for testing")
    return size


def fold_groups(items: Sequence[int], test_share: float) -> list[tuple[list[int], list[int]]]:
    """(train, test) groups; an item's distance from the end, in group sizes, is the fold that tests it.

    Six blocks with share 1/3 give tests [4, 5], [2, 3], [0, 1]; the final group may be
    shorter when the count does not divide evenly.
    """
    size = group_size(len(items), test_share)
    folds: list[tuple[list[int], list[int]]] = [([], []) for _ in range(math.ceil(len(items) / size))]
    for distance, item in enumerate(reversed(items)):
        for fold, (train, test) in enumerate(folds):
            (test if fold == distance // size else train).insert(0, item)
    return folds


def outer_plan(k: int = 6, test_share: float = 1 / 3) -> list[tuple[list[int], list[int]]]:
    return fold_groups(range(k), test_share)


def nested_plan(k: int = 6, outer_share: float = 1 / 3, inner_share: float = 1 / 4) -> list[dict]:
    """Rows (outer, inner, block, role) of the nested plan, inner folds over each outer training set."""
    rows = []
    for o, (train, _test) in enumerate(outer_plan(k, outer_share)):
        for i, (itrain, ival) in enumerate(fold_groups(sorted(train), inner_share)):
            rows += [{"outer_fold": o, "inner_fold": i, "block": b, "role": "train"} for b in itrain]
            rows += [{"outer_fold": o, "inner_fold": i, "block": b, "role": "validation"} for b in ival]
    return rows


def tag_outer(blocked: DataFrame, k: int = 6, test_share: float = 1 / 3) -> DataFrame:
    """One row per (outer_fold, row); the fold that tests a block follows from the block's number."""
    size = group_size(k, test_share)
    folds = F.sequence(F.lit(0), F.lit(math.ceil(k / size) - 1))
    tested = F.floor((F.lit(k - 1) - F.col("block")) / size)
    tagged = blocked.withColumn("outer_fold", F.explode(folds))
    return tagged.withColumn("role", F.when(F.col("outer_fold") == tested, "test").otherwise("train"))


def tag_nested(blocked: DataFrame, k: int = 6, outer_share: float = 1 / 3, inner_share: float = 1 / 4) -> DataFrame:
    """One row per (outer_fold, inner_fold, outer-training row) with role train or validation."""
    spark = blocked.sparkSession
    rows = [(r["outer_fold"], r["inner_fold"], r["block"], r["role"]) for r in nested_plan(k, outer_share, inner_share)]
    plan = spark.createDataFrame(rows, "outer_fold int, inner_fold int, block int, role string")
    return blocked.join(F.broadcast(plan), "block")


def union_blocks(blocked: DataFrame, blocks: Sequence[int]) -> DataFrame:
    """Rows of the chosen blocks, once each."""
    return blocked.where(F.col("block").isin([int(b) for b in blocks]))


def stratified_split(df: DataFrame, id_col: str, label: str, test_share: float = 0.15, seed: int = 42) -> DataFrame:
    """Adds ``role``: ``ceil(share * n)`` test rows shared among classes by largest remainder.

    Each class first gets ``floor(share * n * class_share)`` rows; the leftover test rows
    go one each to the classes with the largest fractional remainders (ties: larger
    class, then lower label).  Within a class the test rows come first in hash order.
    The per-class quota table has one row per class.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = Fraction(str(test_share))
    n = sum(counts.values())
    n_test = math.ceil(share * n)
    exact = {c: share * counts[c] for c in counts}
    quota = {c: math.floor(exact[c]) for c in counts}
    left = n_test - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), -counts[c], c))
    for c in order[:left]:
        quota[c] += 1
    spark = df.sparkSession
    qdf = spark.createDataFrame([(c, quota[c]) for c in counts], f"{label} {df.schema[label].dataType.simpleString()}, _quota long")
    ranked = hash_rank(df, id_col, seed, group_cols=[label])
    out = ranked.join(F.broadcast(qdf), label).withColumn(
        "role", F.when(F.col("_rank") < F.col("_quota"), F.lit("test")).otherwise(F.lit("train"))
    )
    return out.drop("_rank", "_h", "_quota")


def leave_one_out_folds(df: DataFrame, id_col: str, label: str) -> DataFrame:
    """One fold per row: fold_id is the held-out row's id; its training set is every other row."""
    n = df.count()
    return df.select(F.col(id_col).alias("fold_id"), F.col(label).alias("label"), F.lit(n - 1).cast("bigint").alias("n_train"))

"""Quantiles of many columns at once.

``exact_quantiles`` returns linearly interpolated quantiles at position ``p * (n - 1)``
of the sorted non-null values (the pandas / ``quantile_cont`` rule).  Spark's exact
``percentile`` keeps every distinct value of a column in one aggregation buffer, which
does not survive a column of billions of distinct values.  Instead:

1. one pass computes the non-null count and a coarse sketch (``percentile_approx``)
   bracketing each target rank; on large tables further passes sketch the inside of the
   brackets, so the rows left in one stay bounded.  Fine sketches are slow to merge;
2. one pass keeps only the values inside each bracket, collapses everything below it
   into one counted marker, and ranks the bracket's distinct values with a running sum
   partitioned by (column, quantile).  The ranks are exact, so the answer is exact;
3. if a sketch ever misses its target rank, that quantile is recomputed with an
   unbounded bracket, which is still exact.

Only the final few values reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Steps into which a sketch cuts the ranks of its values.
DEFAULT_ACCURACY = 100
#: Steps that a bracket reaches beyond its target ranks on either side; a sketch is off by one at most.
MARGIN = 2
#: Rows that a bracket may hold when its distinct values are ranked.
BRACKET_ROWS = 2_000_000


def _stack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, x) rows for every non-null cell of ``columns``."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot([], list(columns), "feature", "x").where(F.col("x").isNotNull())


def _bracket_values(df: DataFrame, columns, brackets: list[dict]) -> dict[tuple[str, int], tuple]:
    spark = df.sparkSession
    schema = T.StructType(
        [
            T.StructField("feature", T.StringType()),
            T.StructField("bj", T.IntegerType()),
            T.StructField("lo", T.DoubleType()),
            T.StructField("hi", T.DoubleType()),
            T.StructField("r0", T.LongType()),
            T.StructField("r1", T.LongType()),
        ]
    )
    br = spark.createDataFrame([(b["feature"], b["bj"], b["lo"], b["hi"], b["r0"], b["r1"]) for b in brackets], schema)
    lo, hi = F.col("lo"), F.col("hi")
    kept = (
        _stack(df, columns)
        .join(F.broadcast(br), "feature")
        .where(hi.isNull() | (F.col("x") <= hi))
        .select(
            "feature",
            "bj",
            F.when(lo.isNotNull() & (F.col("x") < lo), F.lit(None)).otherwise(F.col("x")).alias("v"),
        )
    )
    counts = kept.groupBy("feature", "bj", "v").count()
    w = Window.partitionBy("feature", "bj").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.withColumn("end", F.sum("count").over(w)).withColumn("start", F.col("end") - F.col("count"))
    hits = (
        ranked.join(F.broadcast(br.select("feature", "bj", "r0", "r1")), ["feature", "bj"])
        .where(
            ((F.col("start") <= F.col("r0")) & (F.col("r0") < F.col("end")))
            | ((F.col("start") <= F.col("r1")) & (F.col("r1") < F.col("end")))
        )
        .select("feature", "bj", "v", "start", "end", "r0", "r1")
        .collect()
    )
    found: dict[tuple[str, int], dict] = {}
    for h in hits:
        slot = found.setdefault((h["feature"], h["bj"]), {})
        if h["start"] <= h["r0"] < h["end"]:
            slot["v0"] = h["v"]
        if h["start"] <= h["r1"] < h["end"]:
            slot["v1"] = h["v"]
    out = {}
    for b in brackets:
        slot = found.get((b["feature"], b["bj"]), {})
        v0, v1 = slot.get("v0"), slot.get("v1")
        out[(b["feature"], b["bj"])] = (v0, v1) if (v0 is not None and v1 is not None) else None
    return out


def _sketch(x: Column, name: str, accuracy: int) -> list[Column]:
    """Aggregates n<name>, the number of values, and s<name>, the values at every step of their ranks."""
    steps = [i / accuracy for i in range(accuracy + 1)]
    return [F.count(x).alias(f"n{name}"), F.percentile_approx(x, steps, accuracy).alias(f"s{name}")]


def _around(bracket: dict, below: int, n: int, sketch: Sequence[float] | None, accuracy: int) -> dict:
    """The bracket cut to the steps around its ranks, given a sketch of its ``n`` values and the number below them."""
    if not n:
        return bracket
    first = math.floor((bracket["r0"] - below) * accuracy / n) - MARGIN
    last = math.ceil((bracket["r1"] - below) * accuracy / n) + MARGIN
    lo = sketch[first] if 0 < first <= accuracy else bracket["lo"]
    hi = sketch[last] if 0 <= last < accuracy else bracket["hi"]
    return dict(bracket, lo=lo, hi=hi)


def _narrowed(df: DataFrame, brackets: list[dict], accuracy: int) -> list[dict]:
    """One more pass: each bracket cut by a sketch of the values inside it."""
    aggs = []
    for i, b in enumerate(brackets):
        x = F.col(b["feature"]).cast("double")
        below = F.lit(False) if b["lo"] is None else x < F.lit(b["lo"])
        above = F.lit(False) if b["hi"] is None else x > F.lit(b["hi"])
        aggs += [F.count_if(below).alias(f"b{i}"), *_sketch(F.when(~below & ~above, x), str(i), accuracy)]
    row = df.agg(*aggs).first()
    return [_around(b, row[f"b{i}"], row[f"n{i}"], row[f"s{i}"], accuracy) for i, b in enumerate(brackets)]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles ``{column: [q(p) for p in probs]}``; None for an all-NULL column."""
    columns = list(columns)
    probs = [float(p) for p in probs]
    row = df.agg(*[a for i, c in enumerate(columns) for a in _sketch(F.col(c).cast("double"), str(i), accuracy)]).first()

    brackets, positions = [], {}
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        for j, p in enumerate(probs):
            if not n:
                continue
            pos = p * (n - 1)
            r0 = int(math.floor(pos))
            r1 = min(r0 + 1, n - 1)
            positions[(c, j)] = (pos, r0)
            whole = {"feature": c, "bj": j, "lo": None, "hi": None, "r0": r0, "r1": r1}
            brackets.append(_around(whole, 0, n, row[f"s{i}"], accuracy))

    share = (2 * MARGIN + 1) / accuracy
    held = share * max((row[f"n{i}"] for i in range(len(columns))), default=0)
    while share < 1 and held > BRACKET_ROWS:
        brackets = _narrowed(df, brackets, accuracy)
        held *= share

    values = _bracket_values(df, columns, brackets) if brackets else {}
    missed = [dict(b, lo=None, hi=None) for b in brackets if values.get((b["feature"], b["bj"])) is None]
    if missed:
        values.update(_bracket_values(df, columns, missed))

    result: dict[str, list[float | None]] = {}
    for c in columns:
        qs = []
        for j in range(len(probs)):
            if (c, j) not in positions:
                qs.append(None)
                continue
            pos, r0 = positions[(c, j)]
            v0, v1 = values[(c, j)]
            qs.append(float(v0 + (pos - r0) * (v1 - v0)))
        result[c] = qs
    return result


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Sketch quantiles: each is a value of the column whose rank is within ``n / accuracy`` of the target."""
    columns = list(columns)
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"s{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        sk = row[f"s{i}"]
        out[c] = [None] * len(probs) if sk is None else [float(v) if v is not None else None for v in sk]
    return out

"""Category encodings and target binning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import norm_lower


def code_map(code_maps: DataFrame, table_name: str, normalize: Callable[[Column], Column] = norm_lower) -> dict[str, dict[str, int]]:
    """{column: {normalised category: code}} for one table of a code-map table.

    A code map has a fixed, small number of rows (one per category), so it is read once
    and applied as literal map expressions inside the scan's code-generated stage.
    """
    rows = (
        code_maps.where(F.col("table_name") == table_name)
        .select("column_name", normalize(F.col("category")).alias("category"), "code")
        .distinct()
        .collect()
    )
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["category"]] = int(r["code"])
    return out


def encode_categories(
    df: DataFrame, maps: dict[str, dict[str, int]], columns: Sequence[str] | None = None, normalize: Callable[[Column], Column] = norm_lower
) -> DataFrame:
    """Replace each category with its code; an unmapped value or NULL gives a NULL code."""
    cols = list(columns) if columns is not None else list(maps)
    exprs = {}
    for c in cols:
        mapping = maps[c]
        lit_map = F.create_map(*[x for k, v in sorted(mapping.items(), key=lambda kv: kv[1]) for x in (F.lit(k), F.lit(v))])
        exprs[c] = F.try_element_at(lit_map, normalize(F.col(c))).cast("int")
    return df.withColumns(exprs)


def rank_codes(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, int]]:
    """{column: {value: 0-based rank among the column's distinct values in code-point order}}.

    Distinct values are found with one aggregation; only the (small) value lists of
    categorical columns reach the driver.
    """
    cols = list(columns)
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column", "value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    ranked = distinct.withColumn("code", F.dense_rank().over(Window.partitionBy("column").orderBy("value")) - 1)
    out: dict[str, dict[str, int]] = {c: {} for c in cols}
    for r in ranked.collect():
        out[r["column"]][r["value"]] = int(r["code"])
    return out


def bin_right_closed(column: str, edges: Sequence[float], codes: Sequence[int] | None = None) -> Column:
    """Bin index for right-closed bins (e[i], e[i+1]]; NULL outside (unlike ``Bucketizer``, which is left-closed)."""
    codes = list(codes) if codes is not None else list(range(len(edges) - 1))
    x = F.col(column)
    expr = None
    for i in range(len(edges) - 1):
        cond = (x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(codes[i])) if expr is None else expr.when(cond, F.lit(codes[i]))
    return expr.cast("int")


def bin_target(df: DataFrame, column: str, edges: Sequence[float], names: Sequence[str], code_col="class_code", name_col="class_name") -> DataFrame:
    """Right-closed bins with labels; rows outside every bin (or NULL) are dropped."""
    code = bin_right_closed(column, edges)
    name_map = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))])
    out = df.withColumn(code_col, code).where(F.col(code_col).isNotNull())
    return out.withColumn(name_col, F.element_at(name_map, F.col(code_col)))

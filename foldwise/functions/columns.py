"""Reusable column expressions.

All of these compile to Catalyst expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(name: str) -> Column:
    """A double column with NaN turned into NULL (Spark orders NaN above every number)."""
    return F.nanvl(F.col(name), F.lit(None).cast("double")).alias(name)


def norm_upper(c: Column) -> Column:
    """Trim surrounding white space and upper-case a text code."""
    return F.upper(F.trim(c))


def norm_lower(c: Column) -> Column:
    """Trim surrounding white space and lower-case a category value."""
    return F.lower(F.trim(c))


def null_count(names: Iterable[str]) -> Column:
    """Number of NULL cells among ``names`` in a row."""
    terms = [F.col(n).isNull().cast("int") for n in names]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def hash_order(id_col: str, seed: int = 42) -> Column:
    """Repeatable shuffle key: the first 15 hex digits of MD5('<seed>:<id>') as a BIGINT.

    Unlike ``rand()``, the value depends only on the id, never on partitioning.  The key
    is 60 bits wide, so it is always non-negative.
    """
    text = F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")

"""Document labels, split by document: a quarter of all ids is held out and never learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True where the checksum of the id's text leaves 2 when divided by 4; false for a missing id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learnable_labels(labels: DataFrame, column: str) -> DataFrame:
    """``(doc_id, label)`` of the rows that may be learned from; ids labelled both 0 and 1 are left out."""
    kept = labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1) & ~held_out())
    return (
        kept.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(column).cast("int").alias("label"), F.max(column).cast("int").alias("most"))
        .where("label = most")
        .drop("most")
    )

"""Mushroom job: a depth-limited entropy tree separating edible from poisonous specimens."""

from __future__ import annotations

from pyspark.sql import functions as F

from foldwise.operators import tree as TR
from foldwise.operators.encode import encode_categories, rank_codes
from foldwise.sources.tables import table_path

ATTRIBUTES = [
    "cap_shape",
    "cap_surface",
    "cap_color",
    "bruises",
    "odor",
    "gill_attachment",
    "gill_spacing",
    "gill_size",
    "gill_color",
    "stalk_shape",
    "stalk_root",
    "stalk_surface_above_ring",
    "stalk_surface_below_ring",
    "stalk_color_above_ring",
    "stalk_color_below_ring",
    "veil_type",
    "veil_color",
    "ring_number",
    "ring_type",
    "spore_print_color",
    "population",
    "habitat",
]
PARAMS = TR.TreeParams(criterion="entropy", candidates="observed", max_depth=4, min_leaf=1)


def mushroom_tree_fit(spark, tables_dir):
    df = spark.read.parquet(table_path(tables_dir, "mushroom_specimens")).select("specimen_id", "edibility", *ATTRIBUTES)
    codes = rank_codes(df, ATTRIBUTES)
    coded = encode_categories(df, codes, ATTRIBUTES, normalize=lambda c: c)
    coded = coded.withColumn("label", F.when(F.col("edibility") == "e", F.lit(0)).when(F.col("edibility") == "p", F.lit(1)))
    coded = coded.where(F.col("label").isNotNull())
    nodes = TR.grow(TR.profiles(coded, F.lit("mushroom"), ATTRIBUTES, "label", "specimen_id"), PARAMS, [0, 1])
    return nodes.select(
        "path", F.col("depth").cast("int"), "is_leaf", "feature", "threshold", F.col("n_rows").cast("bigint"), F.col("impurity").alias("entropy"), "label"
    )

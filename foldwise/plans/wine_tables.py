"""Schemas, limits and readers for the wine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.operators.clean import Spec
from foldwise.sources.tables import read_declared, table_path

# The eleven lab measurements, in stored column order.
WINE_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# Physical lower limits: a value strictly below is impossible.  pH below 2 is a
# decimal slip; density has no limit; every other measurement cannot be negative.
WINE_LIMITS = {c: 0.0 for c in WINE_FEATURES if c not in ("density", "ph")}
WINE_LIMITS["ph"] = 2.0
WINE_LIMITS = {c: WINE_LIMITS[c] for c in WINE_FEATURES if c in WINE_LIMITS}

# Quality scores at or above this are "good" wines.
GOOD_WINE = 7

_MEASURES = [T.StructField(c, T.DoubleType()) for c in WINE_FEATURES]

WINE_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("lab_code", T.StringType()),
        T.StructField("measured_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("method", T.StringType()),
        *_MEASURES,
        T.StructField("quality", T.IntegerType()),
        T.StructField("analyst_note", T.StringType()),
    ]
)

WINE_HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("holdout_id", T.LongType()),
        T.StructField("lab_code", T.StringType()),
        T.StructField("measured_at", T.TimestampNTZType()),
        *_MEASURES,
        T.StructField("quality", T.IntegerType()),
    ]
)

SAMPLES = Spec("sample_id", WINE_FEATURES, "quality")
HOLDOUT = Spec("holdout_id", WINE_FEATURES, "quality")


def read_samples(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """wine_samples under its declared schema, NaN read as NULL; optionally pruned to ``columns``."""
    df = read_declared(spark, table_path(tables_dir, "wine_samples"), WINE_SAMPLES_SCHEMA)
    return df.select(*(columns or SAMPLES.columns))


def read_holdout(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    df = read_declared(spark, table_path(tables_dir, "wine_holdout"), WINE_HOLDOUT_SCHEMA)
    return df.select(*(columns or HOLDOUT.columns))


def lab_column(name: str = "lab_code"):
    return F.upper(F.trim(F.col(name)))

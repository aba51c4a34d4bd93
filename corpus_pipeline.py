"""From raw documents to token files: drop toxic texts, near copies and benchmark passages, mix sources, encode.

Every stage takes what the one before it kept, as a table read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm.decontamination import without_benchmark
from foldwise.llm.minhash_dedup import without_near_duplicates
from foldwise.llm.mixing import PLACE, mix_pieces
from foldwise.llm.token_files import encoded_documents
from foldwise.llm.toxicity import without_toxic
from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_pieces(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encoded_documents(docs, order=PLACE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the index of the token files."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, sf_dir), new_output_dir(spark, name.replace(" ", "_")))
    return STAGES[-1][1](spark, docs, sf_dir)

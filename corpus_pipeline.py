"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as written to Parquet, and returns
documents of the same columns; the last returns packed pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.llm import decontamination, host_quality, near_duplicates, packing, pseudonyms
from wharf.tables import read_table
from wharf.workspace import fresh_workspace


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, by themselves or with their host."""
    return host_quality.keep_good(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontamination.decontaminate(docs, read_table(spark, source_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal values."""
    return pseudonyms.pseudonymize(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_per_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's output is kept as Parquet."""
    docs = read_table(spark, source_dir, "documents")
    folder = fresh_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before left, and the
folder of the other tables. Its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabriclens.llm import decontaminate, host_rules, packing, repeated_passages, similar_sets
from fabriclens.llm.staging import staged


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail their own rules or come from a host that mostly does."""
    return host_rules.keep_passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_sets.keep_one_of_each_group(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return repeated_passages.cut_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("benchmark leaks", benchmark_leaks),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)

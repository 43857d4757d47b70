"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those that stay, with the
same columns; the last one returns where every piece of a document goes. Every stage is written
before the next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecurate.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from lakecurate.llm.text import documents, read_tokenizer
from lakecurate.session import materialize


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = quality.learn_quality(docs, _table(spark, tables, "labels"))
    return quality.keep_accepted(docs, weights)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents with equal text, keep one."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents with nearly equal fingerprints, keep one."""
    return near_dedup.drop_near_copies(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, _table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    return packing.pack_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", keep_clean_of_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

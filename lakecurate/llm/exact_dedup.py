"""Exact dedup: of documents with equal text, the one with the largest id stays.

Texts are equal when they are identical after lower-casing A-Z. A first pass builds a filter of
text hashes that may repeat. In the second pass every other row goes straight through, and only
possibly repeated rows are shuffled and compared by their SHA-256 digests.

A NULL text counts as empty, so NULL and empty texts are copies of each other. A NULL id counts as
the smallest. An empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.repeats import mark_possible_repeats, repeat_filter
from lakecurate.llm.text import documents
from lakecurate.session import materialize

EQUAL_TEXTS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def text_digest(text: str) -> Column:
    """SHA-256 of the lower-cased text, as lowercase hex."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase,
                              string.ascii_lowercase), 256)


def find_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, keep_id, group_size, kept and text_sha256.

    Rows that repeat an id as well as a text are one document and share its decision.
    """
    digests = materialize(docs.select(F.col(id).alias("doc_id"),
                                      F.unhex(text_digest(text)).alias("digest")), "digests")
    digests = digests.withColumn("key", F.xxhash64("digest"))
    marked = mark_possible_repeats(digests, "key", repeat_filter(digests, "key"), "again")
    again = marked.where("again")
    groups = materialize(again.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    once = marked.where("not again").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "digest")
    compared = again.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return once.unionByName(compared).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, one per distinct text, with the columns of ``docs``."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"),
                       text_digest(text).alias("digest"))
    rows = rows.withColumn("key", F.xxhash64("digest"))
    marked = mark_possible_repeats(rows, "key", repeat_filter(rows, "key"), "again")
    stays = marked.where("again").groupBy("digest").agg(
        F.max_by("row", F.struct("id")).alias("row"))
    return marked.where("not again").select("row.*").unionByName(stays.select("row.*"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored document with the copy of its text that stays."""
    return find_copies(documents(spark, tables))

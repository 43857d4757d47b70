"""Token counts per document, from flat token files that hold no index.

A token file is one long run of 16-bit ids in which an end id closes each document. It is handled
in blocks cut at any place. Each block is searched for end ids at once, as an array; a document
that began in an earlier block gets its first part from a running total over the blocks before.

``write_token_blocks`` makes such streams from texts, ``read_token_files`` reads them from plain
binary files. Counts include the end id. A NULL text counts as empty. Ids after the last end id of
a stream belong to no document and are not counted. No input rows give no counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.text import (TextEncoder, documents, id_and_text, read_tokenizer, text_blocks)
from lakecurate.llm.token_store import close_documents
from lakecurate.session import materialize

# Ids in a block.
BLOCK_IDS = 1 << 20
ID_TYPE = np.dtype("<u2")
# The end-of-text id of the 50,257-entry byte vocabulary; no text encodes to it.
END_OF_TEXT = 50256


def write_token_blocks(docs: DataFrame, tokenizer: str, end_id: int, id: str = "doc_id",
                       text: str = "text", block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode ``docs`` into one flat stream per task: (stream, block, ids, closed).

    ``ids`` are the raw bytes of a block. ``closed`` names the documents that end in the block, in
    order, without saying where.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, number = str(TaskContext.get().partitionId()), 0
        names, held = [], np.zeros(0, ID_TYPE)
        # The end id must stay unique, so its string in a text is ordinary text.
        encoder = TextEncoder(tokenizer, special_as_text=True)

        def cut(size: int) -> pa.RecordBatch:
            nonlocal names, held, number
            block, held = held[:size], held[size:]
            ended = int(np.count_nonzero(block == end_id))
            row = [[stream], [number], [block.tobytes()], [names[:ended]]]
            names, number = names[ended:], number + 1
            types = [pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)],
                                              ["stream", "block", "ids", "closed"])

        for batch in batches:
            for block in text_blocks(batch.column(1)):
                closed, _ = close_documents(*encoder.encode(block), end_id)
                names += batch.column(0)[block.rows].to_pylist()
                held = np.concatenate([held, closed.astype(ID_TYPE)])
                while len(held) >= block_ids:
                    yield cut(block_ids)
        if len(held):
            yield cut(block_ids)

    rows = id_and_text(docs, id, text)
    return materialize(rows.mapInArrow(
        write, "stream string, block long, ids binary, closed array<long>"), "token-blocks")


def read_token_files(spark: SparkSession, path: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """The blocks of plain binary files of 16-bit ids, with no document names.

    Spark hands a file to one task, so a file must fit its memory (2 GB at most).
    """
    size = block_ids * ID_TYPE.itemsize
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    blocks = files.withColumn("block", F.explode(F.expr(f"sequence(0, (length - 1) div {size})")))
    return blocks.select(
        F.col("path").alias("stream"), "block",
        F.expr(f"substring(content, cast(block * {size} + 1 AS int), {size})").alias("ids"),
        F.lit(None).cast("array<long>").alias("closed"))


def count_tokens(blocks: DataFrame, end_id: int) -> DataFrame:
    """(stream, start, n_tokens, doc_id) per document; doc_id is NULL where blocks name none."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(ids.as_buffer(), ID_TYPE) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("stream"), batch.column("block"),
                 pa.array([len(ids) for ids in found], pa.int64()),
                 pa.array([np.flatnonzero(ids == end_id) + 1 for ids in found],
                          pa.list_(pa.int64())), batch.column("closed")],
                ["stream", "block", "n_ids", "ends", "closed"])

    ends = blocks.mapInArrow(
        search, "stream string, block long, n_ids long, ends array<long>, closed array<long>")
    before = Window.partitionBy("stream").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = ends.withColumn("offset", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    placed = placed.withColumn("last_end", F.expr("offset + get(ends, size(ends) - 1)"))
    placed = placed.withColumn("open_since", F.coalesce(
        F.last("last_end", ignorenulls=True).over(before), F.lit(0)))
    return placed.select("stream", F.inline(F.expr("""
        transform(ends, (e, i) -> struct(
            if(i = 0, open_since, offset + ends[i - 1]) AS start,
            offset + e - if(i = 0, open_since, offset + ends[i - 1]) AS n_tokens,
            get(closed, i) AS doc_id))""")))


def document_token_counts(spark: SparkSession, tables: str, tokenizer_folder: str | None = None
                          ) -> DataFrame:
    """Token count of every stored document, from flat streams written for all of them."""
    definition = read_tokenizer("byte_bpe_50k.json", tokenizer_folder)
    blocks = write_token_blocks(documents(spark, tables), definition, END_OF_TEXT)
    return count_tokens(blocks, END_OF_TEXT).select("doc_id", "n_tokens", "stream", "start")

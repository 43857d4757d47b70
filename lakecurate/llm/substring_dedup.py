"""Substring dedup: passages of 20 or more words that occurred before are removed.

Think of a suffix tree over the words of all documents: a node 20 words deep with two or more
leaves is a repeated passage, and its first leaf (smallest document id, then smallest start) is
the occurrence that stays. The tree is never built in one piece. Its suffixes are split by their
prefix: the words up to the first one that is not among the most frequent words. So common
openings are divided further, and a group of suffixes fits a task's memory. Within a group, a node
at the wanted depth is known by the hash of the words on its path.

Documents travel in blocks. A block first drops its own later occurrences, so a passage that very
many documents share reaches its group once per block. Groups answer with the occurrences to
remove, and each block cuts them out of its documents.

Words are runs of bytes other than space and tab to carriage return. Passages are judged on the
input, not on what is left. NULL and wordless texts have no words and keep an empty text. A NULL
id counts as the smallest. Rows that share an id are not told apart, but at least
one copy of a passage stays. An empty table gives
an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.text import (NOT_SPACE, documents, find_words, id_and_text, pack, ranges,
                                 rows_of, run_hashes, span_hashes, text_blocks, unpack, word_hashes)
from lakecurate.session import materialize

PASSAGE_WORDS = 20
BLOCK_BYTES = 8 << 20
# Words in one group of suffixes, on average.
GROUP_WORDS = 2_000_000
# A word is frequent when it makes up at least this share of all words: 1,000 words at most.
FREQUENT_SHARE = 1e-3
SMALLEST_ID = -(1 << 63)


def common_words(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """The number of words and the hashes of the most frequent ones, ascending."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                hashes = word_hashes(block.data, find_words(block.data, block.offsets, NOT_SPACE))
                words, times = np.unique(hashes, return_counts=True)
                often = times >= FREQUENT_SHARE / 4 * len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(words[often].view(np.int64), 0)),
                     pa.array(np.append(times[often], len(hashes)))], ["word", "times"])

    # Hash 0 stands for all words together.
    counts = docs.select(text).mapInArrow(count, "word long, times long").groupBy("word").agg(
        F.sum("times").alias("times"))
    counts = materialize(counts, "common-words")
    total = counts.where("word = 0").select("times").first()
    total = total[0] if total else 0
    often = counts.where((F.col("word") != 0) & (F.col("times") >= FREQUENT_SHARE * total))
    return total, np.sort(np.array([r[0] for r in often.select("word").collect()],
                                   np.int64).view(np.uint64))


def suffix_groups(hashes: np.ndarray, starts: np.ndarray, frequent: np.ndarray, groups: int,
                  depth: int) -> np.ndarray:
    """The group of each suffix: a hash of its words up to the first one that is not frequent."""
    rare = np.ones(len(hashes), bool)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        rare = frequent[place] != hashes
    places = np.where(rare, np.arange(len(hashes)), len(hashes))
    ends = np.minimum(np.minimum.accumulate(places[::-1])[::-1][starts], starts + depth - 1)
    return (span_hashes(hashes, starts, ends + 1) % np.uint64(groups)).astype(np.int64)


def text_rows(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Blocks of documents in the order of their ids: (block, doc_ids, ends, texts), compressed."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=6)
        for batch in batches:
            ids = batch.column(0).fill_null(SMALLEST_ID).to_numpy()
            order = np.argsort(ids, kind="stable")
            for block in text_blocks(batch.column(1).take(pa.array(order)), BLOCK_BYTES):
                row = [uuid.uuid4().hex, pack(ids[order][block.rows]), pack(block.offsets),
                       codec.compress(np.ascontiguousarray(block.data), asbytes=True)]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row],
                                                 ["block", "doc_ids", "ends", "texts"])

    rows = id_and_text(docs, id, text)
    return materialize(rows.mapInArrow(
        gather, "block string, doc_ids binary, ends binary, texts binary"), "text-blocks")


def read_texts(ends: bytes, texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a block's texts."""
    offsets = unpack(ends, np.int64)
    data = pa.decompress(texts, int(offsets[-1]), codec="zstd", asbytes=True)
    return np.frombuffer(data, np.uint8), offsets


def split_suffixes(blocks: DataFrame, groups: int, frequent: np.ndarray, passage_words: int
                   ) -> DataFrame:
    """(block, group, doc_ids, starts, paths): a block's suffixes of one group.

    Only the first suffix of each path in a block takes part. The others are listed without
    paths: the block has an earlier occurrence of them itself.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(frequent)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in rows_of(batch)):
            doc_ids = unpack(row["doc_ids"], np.int64)
            data, offsets = read_texts(row["ends"], row["texts"])
            words = find_words(data, offsets, NOT_SPACE)
            hashes = word_hashes(data, words)
            sizes = np.maximum(np.diff(words.first) - passage_words + 1, 0)
            starts = ranges(words.first[:-1], sizes)
            paths = run_hashes(hashes, passage_words)[starts]
            order = np.argsort(paths, kind="stable")
            later = np.zeros(len(paths), bool)
            later[1:] = paths[order][1:] == paths[order][:-1]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            own, first = np.sort(order[later]), order[~later]
            group = suffix_groups(hashes, starts[first], shared.value, groups, passage_words)
            by_group = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[by_group], np.arange(groups + 1))
            parts = [(g, first[by_group[cuts[g]:cuts[g + 1]]])
                     for g in np.flatnonzero(np.diff(cuts)).tolist()]
            for g, part in [*parts, (-1, own)] if len(own) else parts:
                values = [row["block"], g if g >= 0 else hash_group(row["block"], groups),
                          pack(doc_ids[owner[part]]),
                          pack((starts[part] - words.first[owner[part]]).astype(np.uint32)),
                          pack(np.diff(paths[part], prepend=np.uint64(0))) if g >= 0 else None]
                types = [pa.string(), pa.int64(), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(values, types)],
                    ["block", "group", "doc_ids", "starts", "paths"])

    return blocks.mapInArrow(split, "block string, group long, doc_ids binary, starts binary, "
                                    "paths binary")


def hash_group(block: str, groups: int) -> int:
    return int(block, 16) % groups


def later_leaves(paths: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of all leaves of repeated nodes except each node's first."""
    order = np.argsort(paths, kind="stable")
    same = paths[order][1:] == paths[order][:-1]
    repeated = np.zeros(len(paths), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    leaves = order[repeated]
    leaves = leaves[np.lexsort((starts[leaves], doc_ids[leaves], paths[leaves]))]
    return leaves[1:][paths[leaves][1:] == paths[leaves][:-1]]


def find_repeats(suffixes: DataFrame) -> DataFrame:
    """(block, doc_ids, starts): the occurrences that a block has to remove."""

    def answer(block: str, ids: bytes, starts: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (block, ids, starts)],
                                          ["block", "doc_ids", "starts"])

    def compare(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        ids, starts, paths = (np.concatenate([part[i] for part in held]) for i in (1, 2, 3))
        later = np.sort(later_leaves(paths, ids, starts))
        bounds = np.searchsorted(later, np.cumsum([0, *(len(part[1]) for part in held)]))
        for part, a, b in zip(held, bounds, bounds[1:]):
            if a < b:
                yield answer(part[0], pack(ids[later[a:b]]), pack(starts[later[a:b]]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for row in (row for batch in batches for row in rows_of(batch)):
            if row["paths"] is None:
                yield answer(row["block"], row["doc_ids"], row["starts"])
                continue
            if row["group"] != group:
                yield from compare(held)
                group, held = row["group"], []
            held.append((row["block"], unpack(row["doc_ids"], np.int64),
                         unpack(row["starts"], np.uint32),
                         np.cumsum(unpack(row["paths"], np.uint64))))
        yield from compare(held)

    return suffixes.repartition("group").sortWithinPartitions("group").mapInArrow(
        search, "block string, doc_ids binary, starts binary")


def cut_texts(head: dict, answers: list[tuple[bytes, bytes]], passage_words: int
              ) -> pa.RecordBatch:
    """A block's documents without the words that its later occurrences cover."""
    doc_ids = unpack(head["doc_ids"], np.int64)
    data, offsets = read_texts(head["ends"], head["texts"])
    words = find_words(data, offsets, NOT_SPACE)
    covered = np.zeros(len(words.starts) + 1, np.int64)
    for ids, starts in answers:
        starts = words.first[np.searchsorted(doc_ids, unpack(ids, np.int64))] + unpack(
            starts, np.uint32)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + passage_words, -1)
    kept = np.cumsum(covered[:-1]) == 0
    starts, sizes = words.starts[kept], words.ends[kept] - words.starts[kept]
    # Each kept word takes the byte after it too, which becomes the space between words.
    line = np.append(data, np.uint8(0x20))[ranges(starts, sizes + 1)]
    ends = np.cumsum(sizes + 1)
    line[ends - 1] = 0x20
    bounds = np.concatenate([[0], ends])
    counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
    line = line.tobytes()
    texts = [line[bounds[a]:max(bounds[b] - 1, bounds[a])] for a, b in zip(counts, counts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, mask=doc_ids == SMALLEST_ID), pa.array(np.diff(words.first)),
         pa.array(np.diff(words.first) - np.diff(counts)),
         pa.array(texts, pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text",
                           passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) per row; ``text`` has the kept words, one space apart."""
    total, frequent = common_words(docs, text)
    blocks = text_rows(docs, id, text)
    suffixes = split_suffixes(blocks, total // GROUP_WORDS + 1, frequent, passage_words)
    together = blocks.withColumn("part", F.lit(0)).unionByName(
        find_repeats(suffixes).withColumn("part", F.lit(1)), allowMissingColumns=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, answers = None, []
        for row in (row for batch in batches for row in rows_of(batch)):
            if row["part"]:
                answers.append((row["doc_ids"], row["starts"]))
                continue
            if head:
                yield cut_texts(head, answers, passage_words)
            head, answers = row, []
        if head:
            yield cut_texts(head, answers, passage_words)

    return together.repartition("block").sortWithinPartitions("block", "part").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every stored document: doc_id, n_words, n_removed, kept_sha256."""
    return drop_repeated_passages(documents(spark, tables)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

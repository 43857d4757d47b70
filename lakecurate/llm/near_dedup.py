"""SimHash near-dedup: documents whose fingerprints differ in very few bits form one group.

A fingerprint has 64 bits, cut into segments that form a ring. If two fingerprints differ in at
most ``max_bits`` bits, then from some segment on, every chain of consecutive segments stays
within its proportional share of these differences: ``l`` segments differ in at most
``floor(l * max_bits / segments)`` bits. Short chains have a share of zero and are equal, so they
serve as keys: only fingerprints that share a chain meet. Longer chains prune those that do, and
the rest take the full Hamming check.

Distinct fingerprints are compared, not documents, so exact copies cost nothing here. A key that
very many fingerprints share is cut into blocks, and each pair of blocks is one task's work. A
block pair reports links that connect what belongs together, not every pair.

Words are runs of bytes other than space and tab to carriage return, after lower-casing A-Z. A
document of fewer words than a shingle has one shingle of all its words. NULL and wordless texts
have fingerprint zero and are linked like any other. A NULL id counts as the largest. Rows that
share an id are linked with each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.text import (LOWER, NOT_SPACE, Block, documents, find_words, id_and_text,
                                 text_blocks)
from lakecurate.operators.components import connected_components
from lakecurate.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = 8
# Fingerprints of one key that are compared at once.
BLOCK_ROWS = 1024


def simhash(block: Block, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: per bit, whether over half of the shingle hashes set it."""
    from xxhash import xxh64_intdigest

    data = LOWER[block.data]
    words = find_words(data, block.offsets, NOT_SPACE)
    # Keep the word bytes and one space after each word: every shingle is then one slice.
    kept = NOT_SPACE[data]
    kept[words.ends[words.ends < len(data)]] = True
    place = np.cumsum(kept)
    line = np.where(NOT_SPACE[data], data, np.uint8(0x20))[kept].tobytes()
    starts, ends = place[words.starts] - 1, place[words.ends - 1]
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.repeat(words.first[:-1] - np.cumsum(shingles) + shingles, shingles)
    first += np.arange(len(first))
    last = np.minimum(first + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    hashes = np.fromiter((xxh64_intdigest(line[a:b], HASH_SEED) for a, b in
                          zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(first))
    prints, at = np.zeros(len(counts), np.uint64), 0
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for i, n in enumerate(shingles.tolist()):
        if n:
            bits = np.unpackbits(hashes[at:at + n].view(np.uint8).reshape(n, 8), axis=1,
                                 bitorder="little")
            prints[i] = weights[2 * bits.sum(axis=0, dtype=np.int64) > n].sum()
            at += n
    return prints


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows],
                     pa.array(simhash(block, shingle_words).view(np.int64))],
                    ["doc_id", "fingerprint"])

    rows = id_and_text(docs, id, text)
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def chain_masks(segments: int, max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Per first segment: the mask of its key chain, and (mask, budget) of every longer chain."""
    bounds = [64 * i // segments for i in range(segments + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    result = []
    for first in range(segments):
        masks = [sum(parts[(first + i) % segments] for i in range(n))
                 for n in range(1, segments + 1)]
        budgets = [n * max_bits // segments for n in range(1, segments + 1)]
        free = budgets.count(0)
        result.append((masks[free - 1], list(zip(masks, budgets))[free:]))
    return result


def link_near(prints: np.ndarray, chains: list[tuple[int, int]]) -> tuple[list, list]:
    """Link fingerprints of one key: positions of members and of the one each is reached from.

    Grows one group at a time; a fingerprint leaves the comparison when it has joined a group.
    """
    rest, members, roots = np.arange(len(prints)), [], []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            differing = prints[rest] ^ prints[queue.pop()]
            near = np.arange(len(rest))
            for mask, budget in chains:
                near = near[np.bitwise_count(differing[near] & np.uint64(mask)) <= budget]
            if len(near):
                found = rest[near].tolist()
                rest = np.delete(rest, near)
                members += found
                roots += [root] * len(found)
                queue += found
    return members, roots


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(a, b) links between the ``rep`` ids of distinct ``fingerprint`` values that are near."""
    masks = chain_masks(segments, max_bits)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask, _ in masks]
    keyed = prints.select("fingerprint", "rep", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])).alias("first", "key"))
    shared = materialize(keyed.groupBy("first", "key").agg(F.count(F.lit(1)).alias("prints"))
                         .where("prints > 1"), "shared-keys")
    blocks = keyed.join(shared, ["first", "key"]).withColumn(
        "blocks", F.ceil(F.col("prints") / block_rows)).withColumn(
        "own", F.expr("pmod(xxhash64(fingerprint), blocks)"))
    # Every pair of blocks meets once; a key with one block meets itself.
    meeting = blocks.select("first", "key", "fingerprint", "rep", F.explode(F.expr("""
        if(blocks = 1, array(struct(0L AS low, 0L AS high)), transform(
            filter(sequence(0L, blocks - 1), other -> other != own),
            other -> struct(least(own, other) AS low, greatest(own, other) AS high)))""")))
    meeting = meeting.select("first", "key", "col.low", "col.high", "fingerprint", "rep")


    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, 4):
            prints, reps = rows[:, 4].view(np.uint64), rows[:, 5]
            members, roots = link_near(prints, masks[rows[0, 0]][1])
            if members:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reps[members]), pa.array(reps[roots])], ["a", "b"])

    order = ["first", "key", "low", "high"]
    return meeting.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        compare, "a long, b long")


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[np.ndarray]:
    """Split sorted batches of whole numbers into runs with equal first ``keys`` columns."""
    held = None
    for batch in batches:
        rows = np.column_stack([column.to_numpy().astype(np.int64) for column in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows])
        cuts = np.flatnonzero((rows[1:, :keys] != rows[:-1, :keys]).any(axis=1)) + 1
        bounds = [0, *cuts.tolist()]
        for start, stop in zip(bounds, bounds[1:]):
            yield np.ascontiguousarray(rows[start:stop])
        held = rows[bounds[-1]:]
    if held is not None and len(held):
        yield np.ascontiguousarray(held)


def near_components(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id); the component is the smallest id reachable."""
    marked = materialize(fingerprints(docs, id, text, shingle_words), "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")),
                         "distinct-fingerprints")
    components = connected_components(near_links(prints.where("rep IS NOT NULL"), max_bits),
                                      "a", "b")
    labels = materialize(prints.join(components, F.col("rep") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id")), "print-labels")
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group, or NULL."""
    found = near_components(docs, id, text, shingle_words, max_bits)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("__dropped"))
    return docs.join(materialize(dropped, "near-copies"), F.col(id) == F.col("__dropped"),
                     "left_anti")


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint and group of every stored document."""
    return near_components(documents(spark, tables))

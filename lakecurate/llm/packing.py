"""Packing documents into training sequences of fixed length with little padding.

Documents are cut into pieces that fit a sequence. How many pieces there are of each length is a
cutting-stock problem: a linear program over patterns (which lengths share a sequence), solved by
column generation. Each step prices all patterns with a knapsack over the current dual values and
adds the best one. The program sees lengths in classes of ``CLASS_WIDTH`` tokens, so its size is
fixed and only a histogram reaches the driver. Pattern counts are rounded down, and the few pieces
left are packed largest first.

The patterns are then handed out: pieces are ranked within their class, and each rank has one
place in one sequence. Ranks are counted per class and hash bucket, so that a length which very
many documents share is spread over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.text import (TextEncoder, documents, id_and_text, read_tokenizer, text_blocks)
from lakecurate.llm.token_store import close_documents
from lakecurate.session import materialize

# Tokens per length class; a sequence loses half of this per piece on average.
CLASS_WIDTH = 8
# Hash buckets in which pieces of one class are ranked.
RANK_BUCKETS = 1024
# The linear program stops when it is this close to its lower bound.
GAP = 1e-3

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill ``capacity`` with the highest total value."""
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if fits[room]:
            totals = worth[room - sizes[:fits[room]]] + values[:fits[room]]
            best = int(totals.argmax())
            if totals[best] > worth[room]:
                worth[room], choice[room] = totals[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product in this thread; threaded routines can hang once Spark has forked its JVM."""
    return np.einsum("ij,j...->i...", a, b)


def invert(matrix: np.ndarray) -> np.ndarray:
    """Matrix inverse by elimination, in this thread for the same reason."""
    size = len(matrix)
    both = np.hstack([matrix, np.eye(size)])
    for i in range(size):
        pivot = i + int(np.abs(both[i:, i]).argmax())
        both[[i, pivot]] = both[[pivot, i]]
        both[i] /= both[i, i]
        factor = both[:, i].copy()
        factor[i] = 0
        both -= factor[:, None] * both[i]
    return both[:, size:]


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used, as fractions, to cut ``demand``.

    ``sizes`` are distinct and ascending. The basis starts with sequences of equal pieces.
    """
    # Slightly uneven demands rule out ties, on which the exchange of patterns could go in circles.
    demand = demand + np.linspace(1e-7, 1e-6, len(demand))
    patterns = np.diag(capacity // sizes).astype(float)
    inverse, uses = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    # No plan needs fewer sequences than the tokens fill.
    center, bound, step = inverse.sum(axis=0), sizes @ demand / capacity, 0
    while True:
        duals = inverse.sum(axis=0)
        # Prices near those of the best bound so far keep the search from swinging.
        for prices in (0.8 * center + 0.2 * duals, duals):
            pattern = best_pattern(prices, sizes, capacity)
            if (low := prices @ demand / max(1.0, prices @ pattern)) > bound:
                bound, center = low, prices
            if duals @ pattern > 1 + 1e-9:
                break
        else:
            return patterns, np.maximum(times(invert(patterns), demand), 0)
        if uses.sum() <= bound * (1 + GAP):
            return patterns, np.maximum(times(invert(patterns), demand), 0)
        change = times(inverse, pattern)
        ratio = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        step += 1
        if step % 50:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        else:
            # Start afresh now and then, before rounding errors gather.
            inverse = invert(patterns)
        uses = times(inverse, demand)


def plan_sequences(sizes: np.ndarray, demand: np.ndarray, capacity: int
                   ) -> list[tuple[int, dict[int, int]]]:
    """(copies, pieces of each size) per pattern; together they hold ``demand`` exactly."""
    if not len(sizes):
        return []
    patterns, uses = cutting_patterns(sizes, demand, capacity)
    whole = np.floor(uses + 1e-6).astype(int)
    left = demand - times(patterns, whole).round().astype(int)
    for column in np.flatnonzero(whole):
        while (left < 0).any() and whole[column] and (patterns[left < 0, column] > 0).any():
            whole[column] -= 1
            left += patterns[:, column].round().astype(int)
    plan = [(int(n), {int(sizes[i]): int(patterns[i, k]) for i in np.flatnonzero(patterns[:, k])})
            for k, n in enumerate(whole) if n]
    while (left > 0).any():
        room, pieces = capacity, {}
        for i in reversed(range(len(sizes))):
            if take := min(max(int(left[i]), 0), room // int(sizes[i])):
                pieces[int(sizes[i])] = take
                left[i] -= take
                room -= take * int(sizes[i])
        plan.append((1, pieces))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, class_width: int = CLASS_WIDTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces may repeat; ``doc_id`` and ``start`` only order them.
    """
    if capacity % class_width:
        raise ValueError("class_width must divide capacity")
    classed = pieces.withColumns({
        "size_class": F.ceil(F.col("length") / class_width).cast("int"),
        "bucket": F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS)).cast("int")})
    counts = materialize(classed.groupBy("size_class", "bucket").agg(
        F.count(F.lit(1)).alias("pieces")), "length-counts")
    histogram = sorted((r[0], r[1]) for r in counts.groupBy("size_class").agg(
        F.sum("pieces")).collect())
    plan = plan_sequences(np.array([s for s, _ in histogram]), np.array([n for _, n in histogram]),
                          capacity // class_width)
    used, places, sequence = {s: 0 for s, _ in histogram}, [], 0
    for copies, content in plan:
        for size, each in content.items():
            places.append((size, used[size], used[size] + copies * each, each, sequence))
            used[size] += copies * each
        sequence += copies
    # At most a few places per pattern, and no more patterns than length classes.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(
        places, "slot_class int, first long, last long, each long, sequence long"))
    earlier = Window.partitionBy("size_class").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("size_class", "bucket", F.coalesce(
        F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("size_class", "bucket").orderBy("doc_id", "start")
    ranked = classed.withColumn("place", F.row_number().over(order)).join(
        offsets, ["size_class", "bucket"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("place") - 1)
    placed = ranked.join(slots, F.expr(
        "size_class = slot_class AND rank >= first AND rank < last"))
    placed = placed.withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    inside = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(
        F.sum("length").over(inside), F.lit(0)).alias("offset"))


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                  id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents, close each with ``end_id``, and cut them into full sequences and a rest.

    A NULL text counts as empty and keeps its end id. An empty table gives no pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, sizes = close_documents(*encoder.encode(block), end_id)
                data = memoryview(ids.astype("<u4")).cast("B")
                pieces = -(-sizes // capacity)
                which = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                         ) * capacity
                length = np.minimum(sizes[which] - start, capacity)
                at = 4 * ((np.cumsum(sizes) - sizes)[which] + start)
                sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at + 4 * length)]
                names = batch.column(0)[block.rows].take(pa.array(which))
                yield pa.RecordBatch.from_arrays(
                    [names, *map(pa.array, (start, length, np.array(sums, np.int64),
                                            sizes[which]))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = id_and_text(docs, id, text)
    return materialize(rows.mapInArrow(cut, PIECE_SCHEMA), "pieces")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048
                   ) -> DataFrame:
    """Where each piece of each document goes: sequence_id and offset there."""
    return pack_pieces(cut_documents(docs, tokenizer, end_id, capacity), capacity)


def document_sequences(spark: SparkSession, tables: str, tokenizer_folder: str | None = None
                       ) -> DataFrame:
    """All stored documents packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, tables),
                          read_tokenizer("word_bpe_49k.json", tokenizer_folder))

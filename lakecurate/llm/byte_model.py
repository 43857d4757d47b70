"""Language-model scores by partial matching over bytes.

The model predicts each byte of a document from the bytes before it: from the last ``CONTEXT`` of
them first, then from fewer. Contexts run across words, so the order of the words matters. They
form a trie with counts of the bytes that followed. A byte that the longest context has not seen
costs an escape, whose chance grows with the number of different bytes seen there, and falls back
to the next shorter context; there, the bytes that the longer one had seen are excluded. Below the
empty context all remaining bytes are equally likely.

A byte and its longest context are one 64-bit string, which costs the same wherever it stands.
Documents are kept in blocks. Each block sends its distinct strings and their training counts to
groups that share the last ``SHARED`` bytes of the context. A group holds that part of the trie,
with every string counted, and answers every block with the costs. No task sees the whole trie;
only strings of ``SHARED`` bytes, whose number does not grow with the corpus beyond what so few
bytes can spell, are known to all groups. Words are counted the same way, for the base score.

Words are runs of bytes other than space and tab to carriage return, after lower-casing A-Z. One
end follows the last word. NULL and empty texts consist of the end alone. A NULL id counts as
trained on. Rows that share an id are scored one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.quality import held_out
from lakecurate.llm.text import (LOWER, NOT_SPACE, Block, documents, find_words, id_and_text, mix,
                                 pack, ranges, rows_of, text_blocks, unpack, word_hashes)
from lakecurate.session import materialize

# Bytes of the longest context; with the predicted byte they fill a 64-bit string.
CONTEXT = 7
# Bytes of the strings that all groups know.
SHARED = 3
BLOCK_BYTES = 8 << 20
# Strings that a group merges at once.
MERGED_STRINGS = 4 << 20
SMOOTHING = 0.1
# Costs travel as whole multiples of this; rounding changes the score of a text of 10,000 bytes by
# 0.02 at most.
COST_STEP = 2.0 ** -18
# Part of a count that each different byte of a context leaves for bytes not seen there.
ESCAPE = 0.35


@dataclass
class Level:
    """Strings of one length, ascending: a context, its nearest byte first, and the byte after it.

    ``totals`` and ``kinds`` tell how many bytes, and how many different ones, followed the
    string's context in training. ``costs`` are log10 probabilities of the last byte in that
    context, ``escaped`` those that remain after an escape from it.
    """

    strings: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    costs: np.ndarray
    escaped: np.ndarray


def shorten(strings: np.ndarray, n: int) -> np.ndarray:
    """The strings without the ``n`` farthest bytes of their contexts."""
    return strings >> np.uint64(8 * n + 8) << np.uint64(8) | strings & np.uint64(0xFF)


def sum_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sums of their counts."""
    known, which = np.unique(keys, return_inverse=True)
    return known, np.bincount(which, counts, len(known)).astype(np.int64)


def score_level(strings: np.ndarray, counts: np.ndarray, shorter: Level | None) -> Level:
    """Costs of strings, given those of the strings with contexts one byte shorter."""
    contexts = strings >> np.uint64(8)
    first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
    sizes = np.diff(np.append(first, len(strings)))

    def by_context(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(values, first), sizes)

    seen = counts > 0
    totals, kinds = by_context(counts), by_context(seen.astype(np.int64))
    # Places where a logarithm has no value are those that the conditions leave out.
    with np.errstate(divide="ignore", invalid="ignore"):
        if shorter is None:
            unseen, escaped = -np.log10(256), -np.log10(256 - kinds)
        else:
            parent = np.searchsorted(shorter.strings, shorten(strings, 1))
            count, unseen = shorter.counts[parent], shorter.costs[parent]
            left = shorter.totals[parent] - by_context(np.where(seen, count, 0))
            fresh = shorter.kinds[parent] - kinds
            escaped = np.where(count > 0, np.log10((count - ESCAPE) / left), shorter.escaped[parent]
                               + np.where(fresh > 0, np.log10(ESCAPE * fresh / left), 0))
        costs = np.where(seen, np.log10((counts - ESCAPE) / totals),
                         np.log10(ESCAPE * kinds / totals) + escaped)
    return Level(strings, counts, totals, kinds, np.where(totals > 0, costs, unseen), escaped)


def score_strings(strings: np.ndarray, counts: np.ndarray, size: int, shared: Level | None = None
                  ) -> Level:
    """Costs of strings of ``size`` bytes; ``shared`` has those of ``SHARED`` bytes, if known."""
    if size == SHARED and shared is not None:
        return shared
    shorter = score_strings(*sum_up(shorten(strings, 1), counts), size - 1,
                            shared) if size > 1 else None
    return score_level(strings, counts, shorter)


def spell(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the model reads, and where each text begins and the last one ends.

    A text is a run-up of ``CONTEXT`` bytes, its words with a space after each, and a line feed.
    """
    data = LOWER[block.data]
    words = find_words(data, block.offsets, NOT_SPACE)
    sizes, texts = words.ends - words.starts, np.arange(len(block.offsets))
    ends = np.append(0, np.cumsum(sizes + 1))
    begins = ends[words.first] + (CONTEXT + 1) * texts
    spelled = np.full(begins[-1], ord(" "), np.uint8)
    spelled[begins[:-1, None] + np.arange(CONTEXT - 1)] = spelled[begins[1:] - 1] = ord("\n")
    owner = np.repeat(texts[:-1], np.diff(words.first))
    spelled[ranges(ends[:-1] + (CONTEXT + 1) * owner + CONTEXT, sizes)] = data[NOT_SPACE[data]]
    return spelled, begins


def text_strings(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every predicted byte with its longest context, and the text it belongs to."""
    strings = data.astype(np.uint64)
    for width in (1, 2, 4):
        before = strings[:-width].copy()
        strings <<= np.uint64(8 * width)
        strings[width:] |= before
    strings[1:] = strings[:-1] & ~np.uint64(0xFF) | data[1:]
    predicted = np.ones(len(data), bool)
    predicted[begins[:-1, None] + np.arange(CONTEXT)] = False
    texts = np.arange(len(begins) - 1, dtype=np.int32)
    return strings[predicted], np.repeat(texts, np.diff(begins) - CONTEXT)


def text_words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, 0 for the end of a text, and the text it belongs to."""
    words, texts = find_words(data, begins, NOT_SPACE), np.arange(len(begins) - 1)
    return (np.append(word_hashes(data, words), np.zeros(len(texts), np.uint64)),
            np.append(np.repeat(texts, np.diff(words.first)), texts))


def string_groups(strings: np.ndarray, groups: int) -> np.ndarray:
    return mix(strings >> np.uint64(8 * (CONTEXT + 1 - SHARED))) % np.uint64(groups)


def word_groups(words: np.ndarray, groups: int) -> np.ndarray:
    return words % np.uint64(groups)


def by_group(groups: np.ndarray) -> np.ndarray:
    """The order that brings equal groups together."""
    return np.argsort(groups.astype(np.uint16) if len(groups) and groups.max() < 1 << 16 else groups,
                      kind="stable")


# What is counted: how to find it in texts, which group counts it, and how answers are sent.
KINDS = {"words": (text_words, word_groups, np.int64),
         "strings": (text_strings, string_groups, np.uint32)}


def tally(keys: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and how often each occurs in training."""
    seen, times = np.unique(keys[trained], return_counts=True)
    # Asking for counts makes this a sort, which is much faster than the hash table used without.
    others, _ = np.unique(keys[~trained], return_counts=True)
    place = np.searchsorted(seen, others)
    new = np.append(seen, ~others[-1:])[place] != others
    return np.insert(seen, place[new], others[new]), np.insert(times, place[new], 0)


def pack_keys(keys: np.ndarray) -> bytes:
    """Pack ascending keys by their distances."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def record(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in values.values()], list(values))


def spelled_blocks(docs: DataFrame, id: str, text: str, trained: str) -> DataFrame:
    """Blocks of documents as the model reads them, with the counts of their short strings."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                data, begins = spell(block)
                learn = batch.column(2)[block.rows].to_numpy(zero_copy_only=False).astype(bool)
                strings, owner = text_strings(data, begins)
                short, counts = tally(shorten(strings, CONTEXT + 1 - SHARED), learn[owner])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in (
                        (uuid.uuid4().hex, pa.string()),
                        (batch.column(0)[block.rows].to_pylist(), pa.list_(pa.int64())),
                        (pack(learn), pa.binary()), (pack(begins), pa.binary()),
                        (pack(data), pa.binary()), (short.view(np.int64), pa.list_(pa.int64())),
                        (counts, pa.list_(pa.int64())))],
                    ["block", "doc_ids", "learn", "begins", "data", "short", "counts"])

    return materialize(id_and_text(docs, id, text, trained).mapInArrow(gather, (
        "block string, doc_ids array<long>, learn binary, begins binary, data binary, "
        "short array<long>, counts array<long>")), "spelled-blocks")


def shared_level(blocks: DataFrame) -> Level:
    """Costs of all strings of ``SHARED`` bytes."""
    found = blocks.select(F.explode(F.arrays_zip("short", "counts")).alias("s")).groupBy(
        F.col("s.short").alias("string")).agg(F.sum("s.counts").alias("count")).sort(
        "string").toArrow()
    strings, counts = (found.column(c).to_numpy() for c in ("string", "count"))
    return score_strings(strings.astype(np.uint64), counts, SHARED) if len(strings) else None


def ask_groups(blocks: DataFrame, kind: str, groups: int,
               answer: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(block, kind, group, values, tokens, distinct): what groups answer to each block.

    A group counts its keys over all blocks; ``answer`` turns keys and counts into values. They
    come in the order of the block's keys. ``tokens`` and ``distinct`` describe the whole group.
    """
    find, group_of, value_type = KINDS[kind]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in rows_of(batch)):
            keys, owner = find(unpack(row["data"], np.uint8), unpack(row["begins"], np.int64))
            keys, counts = tally(keys, unpack(row["learn"], bool)[owner])
            group = group_of(keys, groups)
            order = by_group(group)
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            for g in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[g]:cuts[g + 1]]
                yield record(block=row["block"], group=g, keys=pack_keys(keys[own]),
                             counts=pack(counts[own]))

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in rows_of(batch))
        for group, part in groupby(rows, key=itemgetter("group")):
            # The lists stay packed, since all blocks together may send many.
            lists, waiting, size = [], [], 0
            for row in part:
                lists.append((row["block"], row["keys"]))
                waiting.append((unpack_keys(row["keys"]), unpack(row["counts"], np.int64)))
                size += len(waiting[-1][0])
                if size > MERGED_STRINGS + 2 * len(waiting[0][0]):
                    waiting = [sum_up(*map(np.concatenate, zip(*waiting)))]
                    size = len(waiting[0][0])
            keys, counts = sum_up(*map(np.concatenate, zip(*waiting)))
            values = answer(keys, counts).astype(value_type)
            for block, own in lists:
                yield record(block=block, kind=kind, group=group, tokens=int(counts.sum()),
                             values=pack(values[np.searchsorted(keys, unpack_keys(own))]),
                             distinct=int(np.count_nonzero(counts)))

    return blocks.select("block", "learn", "begins", "data").mapInArrow(
        send, "block string, group long, keys binary, counts binary").repartition(
        "group").sortWithinPartitions("group").mapInArrow(
        reply, "block string, kind string, group long, tokens long, values binary, distinct long")


def score_documents(docs: DataFrame, trained: str, id: str = "doc_id", text: str = "text"
                    ) -> DataFrame:
    """Train on the rows where ``trained`` is true and score all rows.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. The base is a word
    frequency model with additive smoothing; both scores are log10 probabilities.
    """
    # In proportion to the input splits, so that groups keep their size as the input grows.
    groups = 4 * max(1, docs.rdd.getNumPartitions())
    blocks = spelled_blocks(docs, id, text, trained)
    words = materialize(ask_groups(blocks, "words", groups, lambda _, counts: counts), "words")
    tokens, distinct = (n or 0 for n in words.groupBy("group").agg(
        F.max("tokens").alias("tokens"), F.max("distinct").alias("distinct")).agg(
        F.sum("tokens"), F.sum("distinct")).first())
    scale = float(np.log10(tokens + SMOOTHING * (distinct + 1)))
    shared = docs.sparkSession.sparkContext.broadcast(shared_level(blocks))
    strings = ask_groups(blocks, "strings", groups, lambda strings, counts: np.rint(score_strings(
        strings, counts, CONTEXT + 1, shared.value).costs / -COST_STEP))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in rows_of(batch))
        for _, part in groupby(rows, key=itemgetter("block")):
            head = next(part)
            data, begins = unpack(head["data"], np.uint8), unpack(head["begins"], np.int64)
            sums = {}
            for kind, answers in groupby(part, key=itemgetter("kind")):
                find, group_of, value_type = KINDS[kind]
                answers = np.concatenate([unpack(row["values"], value_type) for row in answers])
                keys, owner = find(data, begins)
                keys, which = np.unique(keys, return_inverse=True)
                values = np.empty_like(answers)
                values[by_group(group_of(keys, groups))] = answers
                columns = {"score": values * -COST_STEP} if kind == "strings" else {
                    "n_tokens": np.ones(len(values)), "n_known": values > 0,
                    "base_score": np.log10(values + SMOOTHING) - scale}
                for name, column in columns.items():
                    sums[name] = np.bincount(owner, column[which], len(begins) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(head["doc_ids"], pa.int64()),
                 *(pa.array(sums[name].astype(np.int64)) for name in ("n_tokens", "n_known")),
                 *(pa.array(sums[name]) for name in ("base_score", "score"))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    answers = words.unionByName(strings).select("block", "kind", "group", "values")
    heads = blocks.select("block", F.lit("").alias("kind"), "doc_ids", "begins", "data")
    sums = heads.unionByName(answers, allowMissingColumns=True).repartition(
        "block").sortWithinPartitions("block", "kind", "group").mapInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return sums.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all stored documents by a model of nine tenths of them."""
    docs = documents(spark, tables).withColumn("trained", ~held_out("doc_id", 10))
    return score_documents(docs, "trained").select(
        "doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")

"""Benchmark decontamination: find passages of test items in documents.

The test items form a generalised suffix automaton over their words: a state for every word
sequence that occurs in them, with a link to its longest ending that occurs elsewhere too. A
document's words run through it once, and at each word the automaton knows the longest ending that
some item contains. Where this reaches a window (13 consecutive words of an item, or a shorter
item as a whole), the document's words are hit. A document is contaminated when hits cover at
least a twentieth of its words.

Most stretches of a document cannot hold a window, because two neighbouring words never stand
together in any item. Array operations skip these; the automaton reads the rest.

Words are runs of ASCII letters and digits and of non-ASCII characters, after lower-casing A-Z.
NULL texts have no words, and items without words have no window. Rows that share a document id
(NULL too) count as one document, with the larger word count and all hits. Items that share an id
count as one item; a NULL item id is written as an empty text. Without documents or items the
result is empty or free of hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.text import (LETTER_OR_DIGIT, LOWER, Block, documents, find_words, id_and_text,
                                 run_hashes, text_blocks, word_hashes)
from lakecurate.session import materialize

WINDOW_WORDS = 13
# Item words in one automaton (about 100 MB); more items are split over several, one pass each.
PART_WORDS = 200_000
# A document is contaminated when this many times its hit words reach its words.
COVERAGE_PART = 20
# Words of the longest passage that a text which is not contaminated keeps.
LONGEST_PASSAGE = 50
# Slots of the table of neighbouring words.
NEIGHBOUR_SLOTS = 1 << 20


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the windows that end in each state."""

    def __init__(self, window_words: int):
        self.window_words = window_words
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        # Per state: items by the length of a window that ends in it.
        self.windows: dict[int, dict[int, set[str]]] = {}
        self.shortest = window_words
        self.neighbours = np.zeros(NEIGHBOUR_SLOTS, bool)
        self.items: list[tuple[str, list[int]]] = []

    def _state(self, size: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for exactly ``before`` plus ``word``, taken out of a longer one if needed."""
        whole = self.next[before][word]
        if self.size[whole] == self.size[before] + 1:
            return whole
        part = self._state(self.size[before] + 1, self.link[whole], dict(self.next[whole]))
        self.link[whole] = part
        while before >= 0 and self.next[before].get(word) == whole:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def add(self, item: str, words: list[bytes]) -> None:
        ids = [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words]
        last = 0
        for id in ids:
            last = self._append(last, id)
        self.items.append((item, ids))
        self.shortest = min(self.shortest, len(ids))

    def finish(self) -> None:
        """Attach each item's windows to their states; call once after the last item."""
        for item, ids in self.items:
            size, state = min(self.window_words, len(ids)), 0
            for place, id in enumerate(ids):
                state = self.next[state][id]
                if place + 1 >= size:
                    while self.size[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        self.items = []

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(last word, length, items) of every window that occurs in ``words``."""
        state = size = 0
        for place, word in enumerate(words):
            id = self.vocabulary.get(word, -1)
            while state and id not in self.next[state]:
                state = self.link[state]
                size = self.size[state]
            if id in self.next[state]:
                state, size = self.next[state][id], size + 1
            ending = state
            while ending > 0:
                for length, items in self.windows.get(ending, {}).items():
                    if length <= size:
                        yield place, length, items
                ending = self.link[ending]


def _item_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """An item's words and the hashes of its single words and neighbouring pairs."""
    data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    words = find_words(data, np.array([0, len(data)]), LETTER_OR_DIGIT)
    spans = zip(words.starts.tolist(), words.ends.tolist())
    return [data[a:b].tobytes() for a, b in spans], word_hashes(data, words)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - (NEIGHBOUR_SLOTS - 1).bit_length())).astype(np.int64)


def build_automata(items: DataFrame, id: str = "item_id", text: str = "text",
                   window_words: int = WINDOW_WORDS, part_words: int = PART_WORDS
                   ) -> list[Broadcast]:
    """Broadcast automata that together hold all items, each of about ``part_words`` words."""
    context, parts, held = items.sparkSession.sparkContext, [], 0
    automaton = ItemAutomaton(window_words)
    for row in items.select(F.col(id).cast("string"), F.col(text)).toLocalIterator():
        words, hashes = _item_words(row[1])
        if not words:
            continue
        if held and held + len(words) > part_words:
            automaton.finish()
            parts.append(context.broadcast(automaton))
            automaton, held = ItemAutomaton(window_words), 0
        automaton.add(row[0] or "", words)
        for n in (1, 2):
            automaton.neighbours[_slots(run_hashes(hashes, n))] = True
        held += len(words)
    automaton.finish()
    return [*parts, context.broadcast(automaton)]


def _stretches(automaton: ItemAutomaton, hashes: np.ndarray, first: np.ndarray
               ) -> Iterator[tuple[int, int]]:
    """Word ranges, each inside one text, in which a window can lie."""
    n = min(2, automaton.shortest)
    known = np.zeros(len(hashes) + 1, bool)
    runs = run_hashes(hashes, n)
    known[:len(runs)] = automaton.neighbours[_slots(runs)]
    if n == 2:
        known[first[1:][first[1:] > 0] - 1] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2] + n - 1
    if n == 1:  # Single words do not stop at a text's end.
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if a < b:
                yield a, b
        return
    long = ends - starts >= automaton.shortest
    yield from zip(starts[long].tolist(), ends[long].tolist())


def scan_block(block: Block, automaton: ItemAutomaton) -> tuple[np.ndarray, list, list]:
    """Per text: its number of words, its hit spans of words, and the items that hit it."""
    data = LOWER[block.data]
    words = find_words(data, block.offsets, LETTER_OR_DIGIT)
    texts = len(block.offsets) - 1
    spans, items = [[] for _ in range(texts)], [set() for _ in range(texts)]
    for start, stop in _stretches(automaton, word_hashes(data, words), words.first):
        text = int(np.searchsorted(words.first, start, "right")) - 1
        stretch = [data[a:b].tobytes() for a, b in zip(words.starts[start:stop],
                                                       words.ends[start:stop])]
        for last, length, found in automaton.hits(stretch):
            end = start - int(words.first[text]) + last + 1
            begin = end - length
            while spans[text] and spans[text][-1][1] >= begin:
                begin = min(begin, spans[text].pop()[0])
            spans[text].append((begin, end))
            items[text] |= found
    return np.diff(words.first), spans, items


def find_item_passages(docs: DataFrame, automata: list[Broadcast], id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """(doc_id, text_hash, n_words, spans, items): merged hit spans of words [start, stop)."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def scan_with(automaton: Broadcast):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch.column(1)):
                    counts, spans, items = scan_block(block, automaton.value)
                    rows = [[{"start": a, "stop": b} for a, b in found] for found in spans]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[block.rows], batch.column(2)[block.rows],
                         pa.array(counts, pa.int64()),
                         pa.array(rows, span), pa.array(map(list, items), pa.list_(pa.string()))],
                        ["doc_id", "text_hash", "n_words", "spans", "items"])
        return scan

    rows = id_and_text(docs.withColumn("__hash", F.xxhash64(text)), id, text, "__hash")
    found = reduce(DataFrame.unionByName, [rows.mapInArrow(
        scan_with(automaton), "doc_id long, text_hash long, n_words long, "
        "spans array<struct<start: long, stop: long>>, items array<string>")
        for automaton in automata])
    return found


def judge_documents(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                    window_words: int = WINDOW_WORDS, part_words: int = PART_WORDS) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, n_items, items, spans, contaminated) per document.

    Rows count as one document when both their id and their text are the same, so rows without an id
    are judged by their own texts.
    """
    automata = build_automata(items, window_words=window_words, part_words=part_words)
    found = find_item_passages(docs, automata, id, text).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = found.withColumn("n_hit", F.expr("""aggregate(
        spans, struct(0L AS reach, 0L AS hit), (a, s) -> struct(
            greatest(a.reach, s.stop) AS reach,
            a.hit + greatest(0L, s.stop - greatest(a.reach, s.start)) AS hit), a -> a.hit)"""))
    return covered.select(
        "doc_id", "text_hash", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        "items", "spans", F.expr(f"n_hit > 0 AND {COVERAGE_PART} * n_hit >= n_words").alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text"
                      ) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    dropped = materialize(judge_documents(docs, items, id, text).where("contaminated").select(
        F.col("doc_id").alias("__dropped"), "text_hash"), "contaminated")
    return docs.join(dropped, F.col(id).eqNullSafe(F.col("__dropped"))
                     & (F.xxhash64(text) == F.col("text_hash")), "left_anti")


def cut_passages(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                 longest: int = LONGEST_PASSAGE) -> DataFrame:
    """``docs`` without passages of test items.

    A passage goes when it has more than ``longest`` words, and every passage of a contaminated
    document goes. What stood around it stays, with its white space. Other texts are not changed.
    """
    judged = judge_documents(docs, items, id, text)
    wanted = judged.withColumn("spans", F.when(F.col("contaminated"), F.col("spans")).otherwise(
        F.filter("spans", lambda s: s["stop"] - s["start"] > longest))).where("size(spans) > 0")
    wanted = materialize(wanted.select(F.col("doc_id").alias("__id"), "text_hash",
                                       F.col("spans").alias("__spans")), "item-passages")
    joined = docs.join(wanted, F.col(id).eqNullSafe(F.col("__id"))
                       & (F.xxhash64(text) == F.col("text_hash")), "left")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans)])

    changed = joined.where("__spans IS NOT NULL").withColumn(text, cut(text, "__spans"))
    return joined.where("__spans IS NULL").unionByName(changed).select(*docs.columns)


def _without(text: str, spans: list[dict]) -> str:
    data = np.frombuffer(text.encode(), np.uint8)
    words = find_words(LOWER[data], np.array([0, len(data)]), LETTER_OR_DIGIT)
    kept = np.ones(len(data), bool)
    for span in spans:
        kept[words.starts[span["start"]]:words.ends[span["stop"] - 1]] = False
    return data[kept].tobytes().decode()


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How far every stored document repeats the stored benchmark."""
    items = spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet")
    return judge_documents(documents(spark, tables), items).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")

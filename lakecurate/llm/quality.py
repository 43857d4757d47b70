"""Quality classifier: logistic regression over hashed words and word pairs.

A text is read as runs of word characters and runs of other marks, with their case. Single runs
and neighbouring pairs are hashed to a fixed number of weights; all pairs of equal words share one. Training follows the regularised
leader: each weight is computed from the sums of its past gradients, so rare features learn fast
and useless ones stay exactly zero. The score of a text is the sparse dot product of its features
with the weights, squashed to 0..1.

Training reads a sample of labelled documents, at most about ``TRAINING_ROWS``, chosen by a hash
of their ids; scoring reads every text whole. NULL and empty texts have no features and get the
score of the bias alone. NULL labels and ids are not learned from, and labels that share an id are
learned once each. Without labelled rows every score is 0.5. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.text import (Block, bound_batches, documents, find_words, id_and_text,
                                 run_hashes, text_blocks, word_hashes)

# Labelled documents to learn from, about 40 MB of text; more adds little.
TRAINING_ROWS = 12_000
WEIGHT_BITS = 20
THRESHOLD = 0.3

# Byte kinds: 0 white space and control, 1 word characters, 2 other marks.
RUN_KINDS = np.full(256, 2, np.uint8)
RUN_KINDS[:0x21] = 0
RUN_KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

REPEATED_WORD = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Features:
    """Sparse features of several texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


def text_features(block: Block, bits: int = WEIGHT_BITS) -> Features:
    """Hashed counts of runs and pairs of runs, scaled so that long texts weigh like short ones."""
    runs = find_words(block.data, block.offsets, RUN_KINDS)
    single = word_hashes(block.data, runs)
    pair = run_hashes(single, 2)
    texts = np.repeat(np.arange(len(runs.first) - 1), np.diff(runs.first))
    inside = texts[1:] == texts[:-1]
    # A word that follows itself is one feature whatever the word, also with a mark in between.
    pair[single[1:] == single[:-1]] = REPEATED_WORD
    again = (texts[2:] == texts[:-2]) & (single[2:] == single[:-2])
    again &= RUN_KINDS[block.data[runs.starts[2:]]] == 1
    owner = np.concatenate([texts, texts[1:][inside], texts[2:][again]]).astype(np.uint64)
    hashes = np.concatenate([single, pair[inside], np.full(
        np.count_nonzero(again), REPEATED_WORD)]) >> np.uint64(64 - bits)
    keys, counts = np.unique(owner << np.uint64(bits) | hashes, return_counts=True)
    owner = (keys >> np.uint64(bits)).astype(np.int64)
    sizes = np.maximum(np.diff(runs.first), 1)
    return Features((keys & np.uint64((1 << bits) - 1)).astype(np.int64),
                    counts / np.sqrt(sizes[owner]),
                    np.searchsorted(owner, np.arange(len(runs.first))))


class OnlineLogistic:
    """Logistic regression whose weights follow the regularised leader."""

    def __init__(self, size: int, rate: float = 0.3, l1: float = 0.02, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        # The last place is the bias.
        self.pull, self.squares = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[index]
        strength = (1 + np.sqrt(self.squares[index])) / self.rate + self.l2
        return -np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0) / strength

    def learn(self, index: np.ndarray, value: np.ndarray, label: int) -> None:
        weights = self.weights(index)
        gradient = (squash(weights @ value) - label) * value
        before = self.squares[index]
        after = before + gradient * gradient
        self.pull[index] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[index] = after


def squash(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(labelled: DataFrame, bits: int = WEIGHT_BITS, passes: int = 3) -> np.ndarray:
    """Weights and bias from (text, label) rows, learned in one task.

    ``labelled`` must be a bounded sample; see :func:`training_sample`.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = text_features(block, bits)
                spans = list(zip(found.first, found.first[1:]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows], batch.column(2)[block.rows],
                     pa.array([found.index[a:b].astype(np.int32).tobytes() for a, b in spans]),
                     pa.array([found.value[a:b].astype(np.float32).tobytes() for a, b in spans])],
                    ["place", "label", "index", "value"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(label, np.frombuffer(index, np.int32), np.frombuffer(value, np.float32))
                for batch in batches for label, index, value in zip(
                    *(batch.column(name).to_pylist() for name in ("label", "index", "value")))]
        model = OnlineLogistic(1 << bits)
        for _ in range(passes):
            for label, index, value in rows:
                model.learn(np.append(index, 1 << bits), np.append(value, 1.0), label)
        weights = model.weights().astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    features = labelled.select("place", "text", F.col("label").cast("int")).mapInArrow(
        extract, "place long, label int, index binary, value binary")
    model = features.repartition(1).sortWithinPartitions("place").mapInArrow(fit, "weights binary")
    found = model.first()
    return np.frombuffer(found[0], np.float32) if found else np.zeros((1 << bits) + 1, np.float32)


def held_out(id: str, parts: int) -> Column:
    """Whether a row is kept from training: one part of ``parts``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % parts == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, id: str = "doc_id",
                    text: str = "text", rows: int = TRAINING_ROWS) -> DataFrame:
    """(place, text, label) of about ``rows`` labelled documents, in the order of a hash."""
    usable = labels.select(F.col(id).alias("labelled"), F.col(label).alias("label"),
                           F.xxhash64(id).alias("place")).where(
        "labelled IS NOT NULL AND label IS NOT NULL")
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod("place", F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("labelled")).select("place", "text", "label")


def _scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    bits, scores = (len(weights) - 1).bit_length() - 1, [np.zeros(0)]
    for block in text_blocks(column):
        found = text_features(block, bits)
        sums = np.concatenate([[0], np.cumsum(weights[found.index] * found.value)])
        scores.append(squash(np.diff(sums[found.first]) + weights[-1]))
    return np.concatenate(scores)


def score_texts(docs: DataFrame, weights: np.ndarray, id: str = "doc_id", text: str = "text"
                ) -> DataFrame:
    """(doc_id, score) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_scores(batch.column(1), shared.value))],
                ["doc_id", "score"])

    rows = id_and_text(docs, id, text)
    return rows.mapInArrow(score, "doc_id long, score double")


def keep_accepted(docs: DataFrame, weights: np.ndarray, text: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    place = docs.columns.index(text)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(batch.column(place), shared.value)
            yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(accept, docs.schema)


def learn_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from the labelled documents that are not held out."""
    return train(training_sample(docs, labels.where(~held_out("doc_id", 5)), "quality"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every stored document."""
    docs = documents(spark, tables)
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
    return score_texts(docs, learn_quality(docs, labels)).select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))

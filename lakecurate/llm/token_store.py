"""Token ids of a corpus in compressed files that can be searched without unpacking them.

Documents are ordered by id, encoded, and closed with an end id. Their ids form one long stream,
cut into shards at document ends. Each shard is a wavelet matrix: one bit-plane per bit of an id,
from the highest down, where each plane orders the ids by the bits before it. Running bit counts
beside each plane answer rank and select, so one shard gives the id at any place, the number of
times an id occurs, and where it occurs. A shard is one row of a Parquet table: its planes, counts
and document ends lie together, and Spark commits the files only when a task has succeeded.

A NULL text counts as empty and keeps its end id; a NULL document id comes first. Rows that share
an id keep an entry each, in no fixed order. An empty table gives an empty store.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.text import (TextEncoder, documents, id_and_text, read_tokenizer, rows_of,
                                 text_blocks)
from lakecurate.session import materialize

SHARD_SCHEMA = ("shard string, doc_ids array<long>, ends array<long>, n_ids long, "
                "planes array<binary>, zeros array<long>, counts array<binary>")
# Ids after which a shard is closed at the next document end.
SHARD_IDS = 1 << 21
# Bits between two running counts in a plane.
RANK_STEP = 512


class WaveletMatrix:
    """A sequence of ids below ``2 ** len(planes)``, stored as packed bit-planes."""

    def __init__(self, size: int, planes: list[bytes], zeros: list[int], counts: list[bytes]):
        self.size, self.zeros = size, np.array(zeros, np.int64)
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, "<u4") for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros, counts = [], [], []
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        for level in reversed(range(depth)):
            high = (ids & ids.dtype.type(1 << level)) != 0
            plane = np.packbits(high, bitorder="little")
            planes.append(plane.tobytes())
            ones = np.bitwise_count(np.pad(plane, (0, -len(plane) % (RANK_STEP // 8))))
            ones = ones.reshape(-1, RANK_STEP // 8).sum(axis=1, dtype=np.int64)
            counts.append(np.append(0, np.cumsum(ones)).astype("<u4").tobytes())
            low = np.compress(~high, ids)
            zeros.append(len(low))
            ids = np.concatenate([low, np.compress(high, ids)])
        return cls(len(ids), planes, zeros, counts)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)

    def _ones_before(self, level: int, place: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each place, from a running count and at most one step."""
        plane, step = self.planes[level], RANK_STEP // 8
        place = np.asarray(place, np.int64)
        block, byte = place // RANK_STEP, place // 8
        around = block[..., None] * step + np.arange(step)
        near = np.bitwise_count(plane[np.minimum(around, len(plane) - 1)]) if len(plane) else around
        whole = np.where(around < byte[..., None], near, 0).sum(axis=-1, dtype=np.int64)
        last = plane[np.minimum(byte, len(plane) - 1)] if len(plane) else byte
        part = np.bitwise_count(last & ((1 << (place % 8)) - 1).astype(np.uint8))
        return self.counts[level][block] + whole + part

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        place = np.asarray(places, np.int64)
        found = np.zeros(place.shape, np.int64)
        for level in range(len(self.planes)):
            bit = (self.planes[level][place // 8] >> (place % 8).astype(np.uint8)) & 1
            ones = self._ones_before(level, place)
            place = np.where(bit, self.zeros[level] + ones, place - ones)
            found = found << 1 | bit
        return found

    def _range(self, id: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``id`` before ``stop`` lie in the order below the last plane."""
        first, last = 0, stop
        if id >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._ones_before(level, np.array([first, last]))
            if id >> (len(self.planes) - 1 - level) & 1:
                first, last = (int(self.zeros[level] + n) for n in ones)
            else:
                first, last = (int(at - n) for at, n in zip((first, last), ones))
        return first, last

    def rank(self, id: int, stop: int | None = None) -> int:
        """How often ``id`` occurs before ``stop`` (everywhere by default)."""
        first, last = self._range(id, self.size if stop is None else stop)
        return last - first

    def select(self, id: int, nth: np.ndarray) -> np.ndarray:
        """The places of the given occurrences of ``id``, counted from 0."""
        first, last = self._range(id, self.size)
        place = first + np.asarray(nth, np.int64)
        if place.size and not first <= place.min() <= place.max() < last:
            raise IndexError(f"id {id} occurs {last - first} times")
        for level in reversed(range(len(self.planes))):
            bit = place >= self.zeros[level]
            rank = np.where(bit, place - self.zeros[level], place)
            low, high = np.zeros_like(place), np.full_like(place, self.size - 1)
            while (low < high).any():
                middle = (low + high) // 2
                ones = self._ones_before(level, middle + 1)
                reached = np.where(bit, ones, middle + 1 - ones) > rank
                low, high = np.where(reached, low, middle + 1), np.where(reached, middle, high)
            place = low
        return place

    def all_ids(self) -> np.ndarray:
        """The whole sequence, put back in order plane by plane from the last."""
        ids = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in reversed(range(len(self.planes))):
            high = self._bits(level)
            before = np.empty_like(ids)
            before[np.flatnonzero(~high)] = ids[:self.zeros[level]]
            before[np.flatnonzero(high)] = ids[self.zeros[level]:] | ids.dtype.type(
                1 << (len(self.planes) - 1 - level))
            ids = before
        return ids


def _shard(doc_ids: list, sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.concatenate(ids))
    columns = [pa.array([uuid.uuid4().hex]), pa.array([doc_ids], pa.list_(pa.int64())),
               pa.array([np.cumsum(np.concatenate(sizes))], pa.list_(pa.int64())),
               pa.array([matrix.size], pa.int64()),
               pa.array([[p.tobytes() for p in matrix.planes]], pa.list_(pa.binary())),
               pa.array([matrix.zeros], pa.list_(pa.int64())),
               pa.array([[c.tobytes() for c in matrix.counts]], pa.list_(pa.binary()))]
    return pa.RecordBatch.from_arrays(
        columns, ["shard", "doc_ids", "ends", "n_ids", "planes", "zeros", "counts"])


def close_documents(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add ``end_id`` after each document's ids; returns the ids and each document's size."""
    return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


def write_token_store(docs: DataFrame, tokenizer: str, end_id: int, id: str = "doc_id",
                      text: str = "text", shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode ``docs`` and write them as shards; returns the store's table.

    ``tokenizer`` is a definition as :func:`read_tokenizer` returns it.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        names, sizes, ids, held = [], [], [], 0
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                closed, lengths = close_documents(*encoder.encode(block), end_id)
                names += batch.column(0)[block.rows].to_pylist()
                sizes.append(lengths)
                ids.append(closed)
                held += len(closed)
                if held >= shard_ids:
                    yield _shard(names, sizes, ids)
                    names, sizes, ids, held = [], [], [], 0
        if names:
            yield _shard(names, sizes, ids)

    ordered = id_and_text(docs, id, text)
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    return materialize(ordered.mapInArrow(build, SHARD_SCHEMA), "token-store")


def read_token_store(store: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, from the ids that the shards hold.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the checksum of the
    document's ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(
                    row["n_ids"], row["planes"], row["zeros"], row["counts"]).all_ids()
                ends = np.array([0, *row["ends"]])
                data = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["before"] + ends[:-1], pa.int64()),
                     pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One narrow row per shard, so the running total over all shards fits one task.
    shards = store.withColumn("first_doc", F.expr("doc_ids[0]")).withColumn("last_doc", F.expr(
        "doc_ids[size(doc_ids) - 1]"))
    order = Window.orderBy("first_doc", "last_doc", "shard").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = shards.select("shard", "first_doc", "last_doc", "n_ids")
    totals = totals.withColumn("before", F.coalesce(F.sum("n_ids").over(order), F.lit(0)))
    # Written first, so that Spark knows how small it is and leaves the shards where they are.
    totals = materialize(totals.select("shard", "before"), "shard-starts")
    return store.join(totals, "shard").drop("shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_token(store: DataFrame, token: int) -> DataFrame:
    """(doc_id, place) of every occurrence of a token id; ``place`` counts within the document.

    Only the few bits that lead to the occurrences are looked at; no shard is unpacked.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in rows_of(batch)):
            matrix = WaveletMatrix(row["n_ids"], row["planes"], row["zeros"], row["counts"])
            places, ends = np.sort(matrix.select(token, np.arange(matrix.rank(token)))), row["ends"]
            doc = np.searchsorted(ends, places, "right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)),
                 pa.array(places - np.append(0, ends)[doc])], ["doc_id", "place"])

    return store.drop("shard").mapInArrow(search, "doc_id long, place long")


def document_tokens(spark: SparkSession, tables: str, tokenizer_folder: str | None = None
                    ) -> DataFrame:
    """Write all stored documents to a token store and list them as read back from it."""
    definition = read_tokenizer("byte_bpe_50k.json", tokenizer_folder)
    return read_token_store(write_token_store(documents(spark, tables), definition, end_id=0))

"""Counting keys over all blocks of a corpus and telling every block the result.

A block is a stretch of documents whose different keys fit in memory. It sends them, sorted and
packed, with their counts in the block. Keys are hashes or scrambled numbers, so equal ranges of
them hold about equally many. A group adds up the counts of one range over all blocks and answers
each block with one number per key, in the order in which the block sent them. A key that is very
common arrives once per block, whatever its count, so no group grows beyond its share.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakecurate.llm.text import pack, rows_of, unpack

REQUEST_SCHEMA = "block long, group long, keys binary, counts binary"
ANSWER_SCHEMA = "block long, group long, values binary, highest long"
# Keys in a group, on average.
GROUP_KEYS = 2_000_000


def new_block() -> int:
    """A number for a block that no other block has."""
    return secrets.randbits(63)


def request(block: int, keys: np.ndarray, counts: np.ndarray, groups: int, bits: int = 64
            ) -> pa.RecordBatch:
    """One row per group for a block's ascending ``keys``, which are below ``2 ** bits``."""
    first = np.array([(g << bits) // groups for g in range(groups)], np.uint64)
    cuts = np.append(np.searchsorted(keys, first), len(keys))
    used = np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[g], cuts[g + 1]) for g in used]
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(used), pa.int64()), pa.array(used, pa.int64()),
         pa.array([pack(np.diff(keys[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
         pa.array([pack(counts[s].astype(np.uint32)) for s in spans], pa.binary())],
        ["block", "group", "keys", "counts"])


def answer_requests(requests: DataFrame, answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
                    value_type: type = np.uint32) -> DataFrame:
    """(block, group, values, highest): ``answer`` of a group's keys and their counts over all blocks.

    ``highest`` is the largest of a group's values.
    """

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in rows_of(batch))
        for group, part in groupby(rows, key=itemgetter("group")):
            blocks, keys, counts = [], [], []
            for row in part:
                blocks.append(row["block"])
                keys.append(np.cumsum(unpack(row["keys"], np.uint64), dtype=np.uint64))
                counts.append(unpack(row["counts"], np.uint32))
            cuts = np.cumsum([0, *map(len, keys)])
            known, which = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(which, np.concatenate(counts), len(known)).astype(np.int64)
            values = answer(known, totals).astype(value_type)[which]
            for at in range(0, len(blocks), 256):
                own = range(at, min(at + 256, len(blocks)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([blocks[i] for i in own]), pa.array([group] * len(own), pa.int64()),
                     pa.array([pack(values[cuts[i]:cuts[i + 1]]) for i in own]),
                     pa.array([int(values.max())] * len(own), pa.int64())],
                    ["block", "group", "values", "highest"])

    return requests.repartition("group").sortWithinPartitions("group").mapInArrow(
        reply, ANSWER_SCHEMA)


def with_answers(blocks: DataFrame, answers: DataFrame,
                 use: Callable[[dict, np.ndarray], Iterator[pa.RecordBatch]], schema: str,
                 value_type: type = np.uint32) -> DataFrame:
    """Rows that ``use`` makes of each block and the answers to all its keys, in their order."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in rows_of(batch))
        for _, part in groupby(rows, key=itemgetter("block")):
            head = next(part)
            values = [unpack(row["values"], value_type) for row in part]
            yield from use(head, np.concatenate([np.zeros(0, value_type), *values]))

    # A block's own row has no group and so comes first.
    return blocks.unionByName(answers.drop("highest"), allowMissingColumns=True).repartition(
        "block").sortWithinPartitions("block", "group").mapInArrow(gather, schema)

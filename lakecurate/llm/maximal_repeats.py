"""Long byte strings that occur more than once in a corpus, and texts without them.

Every string of ``LENGTH`` bytes that also starts somewhere else is removed, wherever it stands.
Such strings are found with suffix arrays, but only suffixes at chosen places are sorted. In each
window of ``LENGTH`` bytes, the seed of ``SEED`` bytes with the smallest hash is chosen. Equal
windows choose the same seed, so two occurrences of a repeated string always meet at a common seed.

All places of one seed form a group. Spark sorts a group by the bytes that follow the seed, which
is the order of a suffix array. The common prefix lengths of neighbours span a tree of intervals:
all places in an interval share the same bytes to the right. Within an interval, the bytes to the
left decide: where they differ early, the places part, and where they agree long enough, they are
occurrences of one repeat. It reaches to both sides as far as two of its occurrences agree.

Only seeds that occur more than once are sorted, and equal surroundings of a seed count once per
block of documents. A seed with very many different surroundings is not gathered at all: blocks
then exchange the hashes of whole windows around it. Seeds and these windows are compared by 64-bit
hashes, everything else by its bytes.

NULL and empty texts have no bytes and keep an empty text. Rows that share an id, or have none, are
told apart. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.exchange import (GROUP_KEYS, REQUEST_SCHEMA, answer_requests, new_block,
                                     request, with_answers)
from lakecurate.llm.text import (documents, id_and_text, mix, pack, ranges, rows_of, run_hashes,
                                 span_hashes, text_blocks, unpack)
from lakecurate.session import materialize

LENGTH = 400
SEED = 256
# Different surroundings of a seed that are compared in one task, which takes about 60 MB. A smaller
# number spreads the work more evenly, but sends texts around once more for the seeds above it.
GROUP_PLACES = 100_000
# Bytes whose seeds are chosen at once.
STRETCH = 1 << 18
# Rows of surroundings that are compared at once, if groups allow.
ROWS = 20_000

BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values, done = pick(values[:-done], values[done:]), done * 2
    rest = width - done
    return pick(values[:len(values) - rest], values[rest:])


def choose_seeds(codes: np.ndarray, offsets: np.ndarray, length: int, seed: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the smallest seeds of all windows of ``length`` bytes in a text."""
    room = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
    room -= np.arange(len(codes), dtype=np.int32)
    seeds, places, hashes = length - seed + 1, [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(codes), STRETCH):
        first, last = max(start - seeds + 1, 0), start + STRETCH
        found = run_hashes(codes[first:last + length], seed)
        if len(found) < seeds:
            continue
        lowest = sliding(found, seeds, np.minimum)
        # Windows that reach into the next text choose nothing.
        lowest[room[first:first + len(lowest)] < length] = 0
        edge = np.zeros(seeds - 1, np.uint64)
        chosen = sliding(np.concatenate([edge, lowest, edge]), seeds, np.maximum)
        at = np.flatnonzero((found == chosen) & (chosen > 0))
        at = at[(at + first >= start) & (at + first < last)]
        places.append(at + first)
        hashes.append(mix(found[at] + np.uint64(1)))
    return np.concatenate(places), np.concatenate(hashes)


def read_block(row: dict) -> tuple[np.ndarray, np.ndarray]:
    offsets = unpack(row["ends"], np.int64)
    data = pa.decompress(row["texts"], int(offsets[-1]), codec="zstd", asbytes=True)
    return np.frombuffer(data, np.uint8), offsets


def surroundings(places: np.ndarray, offsets: np.ndarray, length: int, seed: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Where the bytes around each seed begin and end that a window with it can reach."""
    text = np.searchsorted(offsets, places, "right") - 1
    return (np.maximum(places - length + seed, offsets[text]),
            np.minimum(places + length, offsets[text + 1]))


def seed_blocks(docs: DataFrame, id: str, text: str, length: int, seed: int) -> DataFrame:
    """Blocks of texts with their seeds, numbered by the different surroundings they stand in."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=6)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                codes = BYTE_CODES[block.data]
                places, names = choose_seeds(codes, block.offsets, length, seed)
                begins, ends = surroundings(places, block.offsets, length, seed)
                around = span_hashes(codes, begins, ends) + mix((places - begins).astype(np.uint64))
                order = np.lexsort((around, names))
                new = np.ones(len(places), bool)
                new[1:] = (names[order][1:] != names[order][:-1]) | (
                    around[order][1:] != around[order][:-1])
                which = np.empty(len(places), np.uint32)
                which[order] = np.cumsum(new) - 1
                names, counts = np.unique(names[order][new], return_counts=True)
                columns = {
                    "block": pa.array([new_block()]), "n_names": pa.array([len(names)]),
                    "doc_ids": pa.array([batch.column(0)[block.rows].to_pylist()],
                                        pa.list_(pa.int64())),
                    "ends": pa.array([pack(block.offsets)]),
                    "texts": pa.array([codec.compress(
                        np.ascontiguousarray(block.data), asbytes=True)]),
                    "places": pa.array([pack(np.diff(places, prepend=0))]),
                    "which": pa.array([pack(which)]),
                    "names": pa.array([pack(np.diff(names, prepend=np.uint64(0)))]),
                    "counts": pa.array([pack(counts)])}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return materialize(id_and_text(docs, id, text).mapInArrow(read, (
        "block long, n_names long, doc_ids array<long>, ends binary, texts binary, "
        "places binary, which binary, names binary, counts binary")), "seed-blocks")


def bytes_at(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Spans of ``data`` as binary values."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(ends), pa.py_buffer(data[ranges(starts, sizes)])])


class Sides:
    """What stands on one side of each place, as rows of bytes of equal width."""

    def __init__(self, column: pa.Array, width: int):
        self.sizes = pc.binary_length(column).to_numpy()
        width = max(width, 1)
        self.rows = np.zeros((len(column), width), np.uint8)
        self.rows[np.arange(width) < self.sizes[:, None]] = np.frombuffer(
            b"".join(column.to_pylist()), np.uint8)

    def shared(self, places: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many first bytes the sides of two places have in common."""
        differ = self.rows[places] != self.rows[others]
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), differ.shape[1])
        return np.minimum(first, np.minimum(self.sizes[places], self.sizes[others]))


def prefix_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first, end, depth) of all intervals of a suffix array, inner ones first.

    ``shared[i]`` is how much suffix ``i`` has in common with the one before it, -1 between groups.
    """
    stack = [(-1, 0)]
    for i in range(1, len(shared) + 1):
        depth, first = (shared[i] if i < len(shared) else -1), i - 1
        while stack[-1][0] > depth:
            inner, first = stack.pop()
            yield first, i, inner
        if stack[-1][0] < depth:
            stack.append((depth, first))


def find_repeats(names: np.ndarray, left: pa.Array, right: pa.Array, gap: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats reach to both sides of each place, -1 where it is in none.

    Places are sorted by seed and ``right``. ``left`` begins next to the seed. A repeat needs
    ``gap`` bytes beside the seed, on both sides together.
    """
    to_left, to_right = np.full(len(names), -1), np.full(len(names), -1)
    rank = np.empty(len(names), np.int64)
    rank[pc.sort_indices(left).to_numpy()] = np.arange(len(names))
    left, right = Sides(left, gap), Sides(right, gap)
    shared = np.full(len(names), -1)
    same = np.flatnonzero(names[1:] == names[:-1]) + 1
    shared[same] = right.shared(same, same - 1)

    def reach(places: np.ndarray, others: np.ndarray, depth: np.ndarray | int) -> None:
        agree = left.shared(places, others)
        depth = np.broadcast_to(depth, agree.shape)
        good = agree + depth >= gap
        for own in (places[good], others[good]):
            np.maximum.at(to_left, own, agree[good])
            np.maximum.at(to_right, own, depth[good])

    pairs = []
    for first, end, depth in prefix_intervals(shared.tolist()):
        if end - first == 2:
            pairs.append((first, depth))
        else:
            # Neighbours in the order of their left sides agree longest; where they differ too
            # early, the interval holds several repeats or none.
            inside = first + np.argsort(rank[first:end])
            reach(inside[1:], inside[:-1], depth)
    if pairs:
        first, depth = np.array(pairs).T
        reach(first, first + 1, depth)
    return to_left, to_right


def compare_places(places: DataFrame, gap: int) -> DataFrame:
    """(block, reach): for each place in a repeat, its number and how far the repeat reaches."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        name, block, place, left, right = (column.combine_chunks() for column in table.columns)
        name = name.to_numpy()
        # Equal surroundings, which different blocks sent, are adjacent and count as one place.
        new = np.ones(len(name), bool)
        new[1:] = (name[1:] != name[:-1]) | ~pc.and_(
            pc.equal(left[1:], left[:-1]), pc.equal(right[1:], right[:-1])).to_numpy(
            zero_copy_only=False)
        one, which = np.flatnonzero(new), np.cumsum(new) - 1
        own = pa.array(one)
        to_left, to_right = (reach[which] for reach in find_repeats(
            name[one], left.take(own), right.take(own), gap))
        several = np.bincount(which)[which] > 1
        to_left[several] = pc.binary_length(left).to_numpy()[several]
        to_right[several] = pc.binary_length(right).to_numpy()[several]
        found = np.flatnonzero(to_left >= 0)
        reach = place.to_numpy()[found] << 32 | to_left[found] << 16 | to_right[found]
        return pa.RecordBatch.from_arrays([block.take(pa.array(found)), pa.array(reach)],
                                          ["block", "reach"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size < ROWS:
                continue
            table = pa.Table.from_batches(held)
            names = table["name"].to_numpy()
            # The last group may go on in the next batch.
            done = int(np.searchsorted(names, names[-1]))
            if done:
                yield compare(table[:done])
            held, size = table[done:].to_batches(), len(table) - done
        if size:
            yield compare(pa.Table.from_batches(held))

    return places.repartition("name").sortWithinPartitions("name", "right", "left").mapInArrow(
        search, "block long, reach long")


def block_names(row: dict) -> np.ndarray:
    return np.cumsum(unpack(row["names"], np.uint64), dtype=np.uint64)


def repeated_windows(blocks: DataFrame, totals: DataFrame, length: int, seed: int,
                     group_places: int) -> DataFrame:
    """(block, windows): starts of repeated windows around seeds with very many surroundings."""

    def list_windows(row: dict, totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        hot = np.repeat(totals > group_places, unpack(row["counts"], np.int64))
        places = np.cumsum(unpack(row["places"], np.int64))[hot[unpack(row["which"], np.uint32)]]
        if not len(places):
            return
        data, offsets = read_block(row)
        begins, ends = surroundings(places, offsets, length, seed)
        open = np.bincount(begins, minlength=len(data) + 1) - np.bincount(
            ends - length + 1, minlength=len(data) + 1)
        starts = np.flatnonzero(np.cumsum(open) > 0)
        windows = span_hashes(BYTE_CODES[data], starts, starts + length)
        known, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        values = [row["block"], len(known), pack(np.diff(starts, prepend=0)),
                  pack(which.astype(np.uint32)), pack(np.diff(known, prepend=np.uint64(0))),
                  pack(counts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v]) for v in values],
            ["block", "n_names", "starts", "which", "names", "counts"])

    def mark(row: dict, totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.cumsum(unpack(row["starts"], np.int64))
        again = starts[totals[unpack(row["which"], np.uint32)] > 1]
        yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([pack(again)])],
                                         ["block", "windows"])

    listed = materialize(with_answers(
        blocks.drop("doc_ids", "n_names"), totals, list_windows,
        "block long, n_names long, starts binary, which binary, names binary, counts binary"),
        "windows")
    return with_answers(listed.select("block", "starts", "which"), count_names(listed), mark,
                        "block long, windows binary")


def count_names(blocks: DataFrame, most: int = 2) -> DataFrame:
    """Tell each block how often its ``names`` are counted in all blocks, up to ``most``."""
    groups = (blocks.agg(F.sum("n_names")).first()[0] or 0) // GROUP_KEYS + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in rows_of(batch)):
            yield request(row["block"], block_names(row), unpack(row["counts"], np.int64), groups)

    return answer_requests(blocks.select("block", "names", "counts").mapInArrow(
        ask, REQUEST_SCHEMA), lambda _, counts: np.minimum(counts, most))


def repeat_reaches(blocks: DataFrame, totals: DataFrame, length: int, seed: int,
                   group_places: int) -> DataFrame:
    """(block, reaches) from the suffix arrays of all seeds that few enough surroundings share."""

    def send(row: dict, totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        counts = unpack(row["counts"], np.int64)
        wanted = np.flatnonzero(np.repeat((totals > 1) & (totals <= group_places), counts))
        if not len(wanted):
            return
        data, offsets = read_block(row)
        # One place for each of the block's different surroundings.
        first = np.unique(unpack(row["which"], np.uint32), return_index=True)[1]
        places = np.cumsum(unpack(row["places"], np.int64))[first][wanted]
        begins, ends = surroundings(places, offsets, length, seed)
        # Read backwards, the left side begins next to the seed.
        left = bytes_at(data[::-1], len(data) - places, places - begins)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(block_names(row).view(np.int64), counts)[wanted]),
             pa.array([row["block"]] * len(wanted)), pa.array(wanted), left,
             bytes_at(data, places + seed, ends - places - seed)],
            ["name", "block", "place", "left", "right"])

    places = with_answers(blocks.drop("doc_ids", "n_names"), totals, send,
                          "name long, block long, place long, left binary, right binary")
    return compare_places(places, length - seed).groupBy("block").agg(
        F.collect_list("reach").alias("reaches"))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   seed: int = SEED, group_places: int = GROUP_PLACES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row; ``kept`` has the bytes that are left."""
    blocks = seed_blocks(docs, id, text, length, seed)
    totals = materialize(count_names(blocks, group_places + 1), "seed-totals")
    found = blocks.select("block", "doc_ids", "ends", "texts", "places", "which").join(
        repeat_reaches(blocks, totals, length, seed, group_places), "block", "left")
    if (totals.agg(F.max("highest")).first()[0] or 0) > group_places:
        found = found.join(repeated_windows(blocks, totals, length, seed, group_places),
                           "block", "left")
    else:
        found = found.withColumn("windows", F.lit(None).cast("binary"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in rows_of(batch)):
            data, offsets = read_block(row)
            places, which = np.cumsum(unpack(row["places"], np.int64)), unpack(row["which"], np.uint32)
            begins, ends = surroundings(places, offsets, length, seed)
            # Surroundings that the block itself repeats are in a repeat as a whole.
            own = np.bincount(which)
            inside = own[which] > 1
            reaches, sides = np.array(row["reaches"] or [], np.int64), np.full((2, len(own)), -1)
            sides[:, reaches >> 32] = reaches >> 16 & 0xFFFF, reaches & 0xFFFF
            to_left, to_right = sides[:, which]
            found = ~inside & (to_left >= 0)
            begins[found] = (places - to_left)[found]
            ends[found] = (places + seed + to_right)[found]
            inside |= found
            windows = unpack(row["windows"], np.int64) if row["windows"] else np.zeros(0, np.int64)
            covered = np.bincount(np.append(begins[inside], windows), minlength=len(data) + 1)
            covered -= np.bincount(np.append(ends[inside], windows + length),
                                   minlength=len(data) + 1)
            yield cut_texts(row["doc_ids"], data, offsets, np.cumsum(covered)[:-1] > 0)

    return found.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_texts(doc_ids: list, data: np.ndarray, offsets: np.ndarray, removed: np.ndarray
              ) -> pa.RecordBatch:
    """The texts of a block without the bytes where ``removed`` is true."""
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = removed[edges]
    n_removed, n_spans = (np.diff(np.append(0, np.cumsum(v))[offsets]) for v in (removed, begins))
    sizes = np.diff(offsets)
    ends = np.append(0, np.cumsum(sizes - n_removed)).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(ends), pa.py_buffer(data[~removed])])
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), *map(pa.array, (sizes, n_removed, n_spans)), kept],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every stored document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return remove_repeats(documents(spark, tables)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

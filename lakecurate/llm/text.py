"""Words, hashes and token ids of whole text columns, computed with array operations.

Texts arrive as Arrow columns. Their UTF-8 bytes are handled as one array, so finding words and
hashing them costs a few passes over the bytes instead of a Python step per word. All separators
used here are ASCII bytes, which never occur inside a multi-byte character.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 4 << 20
# Bytes of text that Spark hands over at once.
BATCH_BYTES = 16 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Word bytes: everything but space and tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Word bytes: digits, lower-case letters and every byte of a non-ASCII character.
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    LETTER_OR_DIGIT[_first:_last + 1] = True


@dataclass
class Block:
    """Consecutive rows of a batch: their row range, bytes, and where each text starts and ends."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Byte spans of words; those of text ``i`` are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks of about ``block_bytes``; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield Block(slice(start, stop), data[offsets[start]:offsets[stop]],
                    offsets[start:stop + 1] - offsets[start])
        start = stop
    # Workers live on between tasks; give back what this batch needed.
    pa.default_memory_pool().release_unused()


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of bytes of one kind inside each text; bytes of kind 0 separate words."""
    kinds = word_bytes[data]
    begins = kinds != 0
    stops = begins.copy()
    changes = kinds[1:] != kinds[:-1]
    begins[1:] &= changes
    stops[:-1] &= changes
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = kinds[edges] != 0
    stops[edges - 1] = kinds[edges - 1] != 0
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _chain(base: int, n: int) -> np.ndarray:
    """``1, base, base ** 2, ...``, ``n`` of them, modulo 2 ** 64."""
    values = np.full(n, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def _powers(base: int, n: int, places: np.ndarray | None = None) -> np.ndarray:
    """Powers of ``base`` below ``n``, all or those at ``places``, from two short tables."""
    low, high = _chain(base, 4096), _chain(pow(base, 4096, 1 << 64), n // 4096 + 1)
    if places is None:
        return np.multiply.outer(high, low).ravel()[:n]
    return high[places >> 12] * low[places & 4095]


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    hashes, start = np.empty(len(words.starts), np.uint64), 0
    while start < len(hashes):
        # A stretch of words at a time, so that the tables of powers stay small.
        begin = words.starts[start]
        stop = max(start + 1, int(np.searchsorted(words.ends, begin + BLOCK_BYTES, "right")))
        part = slice(start, stop)
        codes = _BYTE_CODES[data[begin:words.ends[stop - 1]]]
        hashes[part] = span_hashes(codes, words.starts[part] - begin, words.ends[part] - begin)
        start = stop
    return hashes


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``values``, the same wherever the span stands."""
    n = len(values) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(values * _powers(BASE, n - 1), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), n, starts))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values; shorter than the input by ``n - 1``."""
    size = max(0, len(hashes) - n + 1)
    total, done, part, width = np.zeros(size, np.uint64), 0, hashes, 1
    while width <= n and size:
        if n & width:
            total = total * np.uint64(pow(BASE, width, 1 << 64)) + part[done:done + size]
            done += width
        if width * 2 <= n:
            part = part[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:]
        width *= 2
    return mix(total)


# White space other than ASCII, as UTF-8 bytes read as a number.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode(), "big") for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])

_ASCII_BREAK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0D])
_VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0x80, 0x100)])
_ASCII_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
_ASCII_MARK = np.isin(np.arange(256), [i for i in range(0x21, 0x7F) if not chr(i).isalnum()])


def _pieces(block: Block, special: list[tuple[int, int]]) -> np.ndarray:
    """Starts of pieces that a tokenizer splitting at white space treats independently.

    A piece begins at an ASCII space or line break that follows a visible character, and at an
    ASCII punctuation mark that follows an ASCII letter. ``special`` are the spans of special
    tokens.
    """
    data = block.data
    cut = np.zeros(len(data), bool)
    cut[1:] = _ASCII_MARK[data[1:]] & _ASCII_LETTER[data[:-1]]
    at = np.flatnonzero(_ASCII_BREAK[data[1:]] & _VISIBLE[data[:-1]]) + 1
    wide = data[at - 1] >= 0x80
    if wide.any():
        last = at[wide]
        two = data[last - 2].astype(np.int64) << 8 | data[last - 1]
        three = np.where(last > 2, data[np.maximum(last - 3, 0)], 0).astype(np.int64) << 16 | two
        keep = ~np.isin(two, _WIDE_SPACES) & ~np.isin(three, _WIDE_SPACES)
        at = np.concatenate([at[~wide], last[keep]])
    cut[at] = True
    for first, last in special:
        # The string of a special token is a piece of its own.
        cut[first:last] = False
        cut[[first, *([last] if last < len(data) else [])]] = True
    cut[block.offsets[:-1][block.offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


# Pieces whose ids a task remembers; the ones met first are mostly the frequent ones. With more
# than 699,050 entries, the dictionary would double its table.
REMEMBERED_PIECES = 690_000


class PieceEncoder:
    """Encodes pieces of text with ``encode`` and remembers the ids of the first ones.

    ``encode`` turns a list of pieces into their lists of ids. Make one encoder per task, so that
    what it remembers goes when the task ends.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode_new = encode
        self.index: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and each piece's start and size there."""
        known = len(self.index)
        place = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(place < 0)
        found = self.encode_new([pieces[i] for i in new])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        place[new] = known + np.arange(len(new))
        ids = np.concatenate([self.ids, np.fromiter(
            chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        kept = new[:REMEMBERED_PIECES - known]
        if len(kept):
            self.index.update(zip(map(pieces.__getitem__, kept.tolist()), count(known)))
            self.ends = ends[:known + len(kept) + 1]
            self.ids = ids[:self.ends[-1]]
        return ids, ends[place], ends[place + 1] - ends[place]

    def encode_block(self, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in ``data`` and where each text's ids start and end.

        ``starts`` are those of the pieces; equal pieces are encoded once.
        """
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        bounds = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
        coded = pieces.dictionary_encode()
        which = coded.indices.to_numpy()
        ids, begins, sizes = self.encode(
            coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        return ids[ranges(begins[which], sizes[which])], ends[np.searchsorted(starts, offsets)]


class TextEncoder:
    """Encodes blocks of texts with a tokenizer given by its JSON definition.

    The strings of special tokens in a text become those tokens, as the tokenizer does by default;
    with ``special_as_text`` they are ordinary text.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = special_as_text
        strings = [] if special_as_text else [
            re.escape(t.content.encode()) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(strings)) if strings else None
        self.pieces = PieceEncoder(lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(
            pieces, add_special_tokens=False)])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a block's texts and where each text's ids start and end."""
        special = []
        if self.special:
            edges = block.offsets
            special = [m.span() for m in self.special.finditer(np.ascontiguousarray(block.data))]
            # What only the end of one text and the start of the next spell is no token.
            special = [(a, b) for a, b in special if np.searchsorted(edges, a, "right")
                       == np.searchsorted(edges, b, "left")]
        return self.pieces.encode_block(block.data, _pieces(block, special), block.offsets)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``sizes[0]`` values, then the next range."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers: equal bytes of all values side by side, then zstd."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], size * width, codec="zstd", asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one by one, each copied only when its turn comes."""
    for i in range(len(batch)):
        yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded size, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def id_and_text(docs: DataFrame, id: str, text: str, *others: str) -> DataFrame:
    """The columns that a pass over texts needs: id, text and ``others``."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), *others)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The stored ``documents`` table."""
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")

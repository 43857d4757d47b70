"""Which tokens of two tokenizers stand for the same bytes of a text.

Tokenizer A (bytes) reads a space and the text, tokenizer B (pieces) the text, to which it adds the
space itself. Where a token of A and a token of B end at the same byte, the text can be cut; the
tokens between two cuts form a group, and every A token of a group is linked with every B token of
it. The ends of both token lists are merged along a merge path: binary searches on its diagonals
divide the work into pieces of equal size, whatever the two lists look like. Each piece finds its
own cuts, and a group that reaches over several pieces is put together from them.

A pair of ids is counted once for every document that links it. Blocks exchange these counts, so
each document knows how common its links are over the whole corpus.

A text that is NULL or empty, or that one of the tokenizers does not give back byte by byte, has no
tokens here. Strings of special tokens are ordinary text. Rows that share an id are told apart.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.exchange import (GROUP_KEYS, REQUEST_SCHEMA, answer_requests, new_block,
                                     request, with_answers)
from lakecurate.llm.text import (Block, PieceEncoder, TextEncoder, documents, id_and_text, pack,
                                 ranges, read_tokenizer, rows_of, text_blocks, unpack)
from lakecurate.session import materialize

# Ends that one piece of the merge path covers.
PIECE_ENDS = 1 << 16
# Links that are spelled out at once.
LINKS = 1 << 21
# Spreads A ids over all numbers of 32 bits; odd, so no two ids meet.
SPREAD = 0x9E3779B1

RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
          "count_sum long, groups_sha256 string")


def byte_tokens(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer.

    Such a tokenizer writes printable Latin-1 characters as they are and the other bytes, in
    order, as the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    table = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, id in vocabulary.items():
        if all(c in table for c in token):
            tokens[id] = bytes(table[c] for c in token)
    return tokens


def piece_tokens(model) -> list[bytes]:
    """The bytes of every id of a piece tokenizer with single bytes as a fallback."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(id) else
            piece.replace("▁", " ").encode()
            for id in range(model.vocab_size()) for piece in [model.id_to_piece(id)]]


class TokenBytes:
    """The bytes of all tokens of a vocabulary in one array."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.sizes[ids])]


def spaced(block: Block) -> Block:
    """The block with a space before each text that is not empty."""
    filled = np.flatnonzero(np.diff(block.offsets))
    shift = np.append(0, np.cumsum(np.diff(block.offsets) > 0))
    return Block(block.rows, np.insert(block.data, block.offsets[filled], 0x20),
                 block.offsets + shift)


def space_pieces(block: Block) -> np.ndarray:
    """Starts of texts, and of spaces after another byte; no piece of B reaches over those."""
    spaces = block.data == 0x20
    cut = spaces.copy()
    cut[1:] &= ~spaces[:-1]
    cut[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    return np.flatnonzero(cut)


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS
               ) -> tuple[np.ndarray, np.ndarray]:
    """Places in the ascending lists ``a`` and ``b`` that hold the same value.

    Step ``d`` of merging the lists has taken ``i`` values of ``a`` and ``d - i`` of ``b``; a
    binary search finds ``i`` for every ``piece``-th step at once. Equal values are taken from
    ``a`` first, so a piece may begin with a value of ``b`` whose partner ended the one before.
    """
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(steps), bool)
        taken[open] = a[middle[open]] <= b[steps[open] - middle[open] - 1]
        low, high = np.where(open & taken, middle + 1, low), np.where(open & ~taken, middle, high)
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, j, i_end, j_end in zip(low, steps - low, low[1:], steps[1:] - low[1:]):
        i = max(i - 1, 0)
        place = i + np.searchsorted(a[i:i_end], b[j:j_end])
        same = np.flatnonzero(place < i_end)
        same = same[a[place[same]] == b[j + same]]
        in_a.append(place[same])
        in_b.append(j + same)
    return np.concatenate(in_a), np.concatenate(in_b)


# The decimal digits of the numbers below 100,000, from the left, and how many there are.
DIGITS = np.arange(100_000)[:, None] // 10 ** np.arange(4, -1, -1) % 10 + ord("0")
WIDTHS = np.maximum(1, np.ceil(np.log10(np.arange(1, 100_001)))).astype(np.int64)


def write_groups(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2;`` for all groups as bytes, and where each group's text ends."""
    a_sizes, b_sizes = (np.diff(ends, prepend=0) for ends in (a_ends, b_ends))
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a
    ids[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b
    marks[a_ends + b_ends - b_sizes - 1], marks[a_ends + b_ends - 1] = ord("|"), ord(";")
    widths = WIDTHS[ids]
    text = np.empty((len(ids), 6), np.uint8)
    text[:, :5], text[:, 5] = DIGITS.astype(np.uint8)[ids], marks
    ends = np.append(0, np.cumsum(widths + 1))
    return text[np.arange(6) >= 5 - widths[:, None]], ends[a_ends + b_ends]


def count_in_groups(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different ids of each group with their number, in the order of the groups."""
    keys, counts = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def link_groups(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray,
                docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, pair of ids, number of links), one entry per document and pair.

    ``docs`` tells the document of each group, ascending. Ids that repeat within a group are
    counted first, so a group of very many equal tokens stays small.
    """
    number = np.arange(len(docs))
    a_groups, a_ids, a_counts = count_in_groups(a, np.repeat(number, np.diff(a_ends, prepend=0)))
    b_groups, b_ids, b_counts = count_in_groups(b, np.repeat(number, np.diff(b_ends, prepend=0)))
    first = np.searchsorted(b_groups, a_groups)
    partners = np.searchsorted(b_groups, a_groups, "right") - first
    ends, found, start = np.cumsum(partners), [], 0
    while start < len(partners):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + LINKS, "right")))
        own = slice(start, stop)
        other = ranges(first[own], partners[own])
        which = np.repeat(np.arange(start, stop), partners[own])
        found.append(sum_links(docs[a_groups[which]], pair_key(a_ids[which], b_ids[other]),
                               a_counts[which] * b_counts[other]))
        start = stop
    if len(found) == 1:
        return found[0]
    return sum_links(*map(np.concatenate, zip(*found)))


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A pair as one number: the scrambled A id, then the B id."""
    spread = a.astype(np.uint64) * np.uint64(SPREAD) & np.uint64(0xFFFFFFFF)
    return spread << np.uint64(32) | b.astype(np.uint64)


def sum_links(docs: np.ndarray, pairs: np.ndarray, links: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((pairs, docs))
    docs, pairs = docs[order], pairs[order]
    first = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (pairs[1:] != pairs[:-1])))
    return docs[first], pairs[first], np.add.reduceat(links[order], first)


class Aligner:
    """Encodes blocks of texts with both tokenizers and cuts them into groups."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        self.a, self.a_bytes = TextEncoder(definition, True), TokenBytes(byte_tokens(definition))
        # The tokenizer adds the space that every piece begins with, except to an empty text.
        alone = [pieces.piece_to_id("▁")]
        self.b = PieceEncoder(lambda texts: [ids or alone for ids in pieces.encode(
            [t[1:] for t in texts], num_threads=1)])
        self.b_bytes = TokenBytes(piece_tokens(pieces))

    def encode(self, block: Block) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Ids of A and of B and where each text's ids start, without texts they do not give back."""
        block = spaced(block)
        coded = [self.a.encode(block),
                 self.b.encode_block(block.data, space_pieces(block), block.offsets)]
        bad = np.zeros(len(block.offsets) - 1, bool)
        sizes = np.diff(block.offsets)
        for (ids, first), table in zip(coded, (self.a_bytes, self.b_bytes)):
            ends = np.append(0, np.cumsum(table.sizes[ids]))[first]
            bad |= np.diff(ends) != sizes
        for (ids, first), table in zip(coded, (self.a_bytes, self.b_bytes)):
            same = np.repeat(~bad, np.diff(first))
            good = np.repeat(~bad, sizes)
            wrong = np.flatnonzero(table.spell(ids[same]) != block.data[good])
            bad[np.repeat(np.arange(len(bad)), sizes)[good][wrong]] = True
        return tuple((ids[np.repeat(~bad, np.diff(first))],
                      np.append(0, np.cumsum(np.where(bad, 0, np.diff(first)))))
                     for ids, first in coded)

    def align(self, block: Block) -> dict:
        """Counts and digest per text, and its pairs of linked ids."""
        (a, a_first), (b, b_first) = self.encode(block)
        a_ends, b_ends = (np.cumsum(table.sizes[ids]) for ids, table in (
            (a, self.a_bytes), (b, self.b_bytes)))
        a_cuts, b_cuts = merge_cuts(a_ends, b_ends)
        a_ends, b_ends = a_cuts + 1, b_cuts + 1
        groups = np.searchsorted(a_ends, a_first, "right")
        text, ends = write_groups(a, b, a_ends, b_ends)
        ends = np.append(0, ends)[groups]
        text = memoryview(text)
        docs = np.repeat(np.arange(len(groups) - 1), np.diff(groups))
        owner, pairs, links = link_groups(a, b, a_ends, b_ends, docs)
        return {"n_a": np.diff(a_first), "n_b": np.diff(b_first), "n_groups": np.diff(groups),
                "digests": [hashlib.sha256(text[s:e - 1]).hexdigest() if s < e else ""
                            for s, e in zip(ends, ends[1:])],
                "owner": owner, "pairs": pairs, "links": links}


def align_blocks(docs: DataFrame, definition: str, model: bytes, id: str, text: str) -> DataFrame:
    """Blocks of aligned texts with the different pairs of ids they link."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = aligner.align(block)
                known, which, holders = np.unique(found["pairs"], return_inverse=True,
                                                  return_counts=True)
                texts = len(found["n_a"])
                columns = {
                    "block": pa.array([new_block()]), "n_pairs": pa.array([len(known)]),
                    "doc_ids": pa.array([batch.column(0)[block.rows].to_pylist()],
                                        pa.list_(pa.int64())),
                    "digests": pa.array([found["digests"]], pa.list_(pa.string())),
                    **{name: pa.array([pack(values)]) for name, values in (
                        ("n_a", found["n_a"]), ("n_b", found["n_b"]),
                        ("n_groups", found["n_groups"]),
                        ("n_different", np.bincount(found["owner"], minlength=texts)),
                        ("which", which.astype(np.uint32)), ("links", found["links"]),
                        ("pairs", np.diff(known, prepend=np.uint64(0))), ("holders", holders))}}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    packed = ("n_a", "n_b", "n_groups", "n_different", "which", "links", "pairs", "holders")
    return materialize(id_and_text(docs, id, text).mapInArrow(align, (
        "block long, n_pairs long, doc_ids array<long>, digests array<string>, "
        + ", ".join(f"{name} binary" for name in packed))), "aligned-blocks")


def mark_best(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Twice each pair's count, plus one where it is the highest count of the pair's A id."""
    ids = pairs >> np.uint64(32)
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(ids))))
    return 2 * counts + (counts == highest)


def align_tokens(docs: DataFrame, definition: str, model: bytes, id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token groups and links of every document; see the columns in ``RESULT``.

    ``definition`` is the JSON definition of a byte-level tokenizer, ``model`` the file content of
    a piece tokenizer. ``n_best`` counts the links whose pair is the most common one of its A id,
    ``count_sum`` adds up how common the pairs of all links are.
    """
    blocks = align_blocks(docs, definition, model, id, text)
    groups = (blocks.agg(F.sum("n_pairs")).first()[0] or 0) // GROUP_KEYS + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in rows_of(batch)):
            pairs = np.cumsum(unpack(row["pairs"], np.uint64), dtype=np.uint64)
            yield request(row["block"], pairs, unpack(row["holders"], np.int64), groups)

    def add_up(row: dict, answers: np.ndarray) -> Iterator[pa.RecordBatch]:
        read = partial(unpack, kind=np.int64)
        links, own = read(row["links"]), answers[unpack(row["which"], np.uint32)]
        first = np.append(0, np.cumsum(read(row["n_different"])))
        sums = [np.diff(np.append(0, np.cumsum(values))[first])
                for values in (links, links * (own & 1), links * (own >> 1))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["doc_ids"], pa.int64()),
             *(pa.array(read(row[name])) for name in ("n_a", "n_b", "n_groups")),
             *map(pa.array, sums), pa.array(row["digests"], pa.string())],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
             "groups_sha256"])

    asked = blocks.select("block", "pairs", "holders").mapInArrow(ask, REQUEST_SCHEMA)
    return with_answers(blocks.drop("n_pairs", "pairs", "holders"),
                        answer_requests(asked, mark_best, np.int64), add_up, RESULT, np.int64)


def document_alignment(spark: SparkSession, tables: str, tokenizer_folder: str | None = None
                       ) -> DataFrame:
    """How the tokens of two tokenizers line up in every stored document."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokens(documents(spark, tables), read_tokenizer("byte_bpe_50k.json", folder), model)

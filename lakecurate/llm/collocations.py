"""Phrases whose words stand together much more often than their parts would suggest.

Everything is counted per language. Texts are lower-cased (A-Z only), cut into pieces at
punctuation and line breaks, and the pieces into words at spaces and tabs. Every run of one to
``LONGEST`` words within a piece gets a Rabin-Karp fingerprint, taken from prefix sums of a
polynomial over the words' hashes. Blocks of texts exchange only counts of fingerprints. Where a
fingerprint is frequent over all blocks, each block looks up the words at one place where the
phrase occurs and sends their text with its own count. The final counts are grouped by that text,
so fingerprints that collide never mix two phrases.

A phrase of two or more words that occurs at least ``least`` times is scored at its weakest cut:
``1,000,000 * a * a / (l * r)``, rounded down, where ``a`` counts the phrase and ``l`` and ``r``
its two parts. Phrases that mostly occur inside a longer frequent phrase are left out.

A NULL text counts as empty, a NULL language as ``und``. Repeated rows count each time. Texts
without words give nothing, and neither does an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.exchange import (GROUP_KEYS, REQUEST_SCHEMA, answer_requests, new_block,
                                     request, with_answers)
from lakecurate.llm.text import (LOWER, Block, bound_batches, documents, find_words, mix, pack,
                                 rows_of, span_hashes, text_blocks, unpack, word_hashes)
from lakecurate.session import materialize

BLOCK_BYTES = 8 << 20
# Words in the longest phrase.
LONGEST = 3
LEAST = 10
TOP = 2000
# Parts of a language whose best phrases are ranked separately first.
RANKED_PARTS = 64
# A phrase is left out when a longer one holds at least this many percent of its occurrences.
HELD_PERCENT = 50
# Bits of a fingerprint. Fewer make smaller lists and more phrases to look up, never wrong counts.
FINGERPRINT_BITS = 48

PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORD = ~PIECE_END & ~np.isin(np.arange(256), [0x20, 0x09])


def read_block(block: Block) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The different words of a block, their hashes, which one stands where, and whether each
    place goes on with the next one in the same piece."""
    data = LOWER[block.data]
    words = find_words(data, block.offsets, WORD)
    ends = np.append(0, np.cumsum(words.ends - words.starts))
    spelled = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words.starts),
        [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data[WORD[data]]))])
    coded = spelled.dictionary_encode()
    codes = coded.indices.to_numpy()
    _, first = np.unique(codes, return_index=True)
    breaks = np.append(0, np.cumsum(PIECE_END[data]))
    piece = breaks[words.starts] + np.repeat(np.arange(len(block.offsets) - 1),
                                             np.diff(words.first))
    hashes = word_hashes(data, words)[first]
    return coded.dictionary, hashes, codes, np.append(piece[1:] == piece[:-1], False)[:len(codes)]


def find_phrases(codes: np.ndarray, joined: np.ndarray, longest: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size, first place and number of occurrences of every different phrase."""
    found, names, going = [], codes.astype(np.int64), np.ones(len(codes), bool)
    for size in range(1, longest + 1):
        places = np.flatnonzero(going)
        known, first, which, counts = np.unique(
            names[places], return_index=True, return_inverse=True, return_counts=True)
        found.append((np.full(len(known), size), places[first], counts))
        # A longer phrase is known by the number of its first words' phrase and its last word.
        next_word = places + size
        going = np.zeros(len(codes), bool)
        more = joined[np.minimum(next_word - 1, len(codes) - 1)]
        going[places[more]] = True
        names = np.zeros(len(codes), np.int64)
        names[places[more]] = which[more] << 32 | codes[next_word[more]]
    return tuple(map(np.concatenate, zip(*found)))


def fingerprints(hashes: np.ndarray, sizes: np.ndarray, places: np.ndarray, salt: int,
                 bits: int) -> np.ndarray:
    """Fingerprints of the phrases at ``places``, from the hashes of all words in order."""
    own = span_hashes(hashes, places, places + sizes)
    return mix(own ^ np.uint64(salt)) >> np.uint64(64 - bits)


def phrase_blocks(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Blocks of words in one language: the different words, and which one stands where."""
    bound_batches(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch.column(1)):
                own = batch.column(0).filter(pc.equal(batch.column(1), name))
                for block in text_blocks(own, BLOCK_BYTES):
                    words, hashes, codes, joined = read_block(block)
                    if not len(codes):
                        continue
                    spelled = pa.compress(b"".join(words.to_pylist()), codec="zstd", asbytes=True)
                    sizes = pc.binary_length(words).to_numpy()
                    values = [new_block(), name.as_py(), len(codes), pack(sizes), spelled,
                              pack(hashes), pack(codes.astype(np.uint32)), pack(joined)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v]) for v in values],
                        ["block", "lang", "n", "sizes", "words", "hashes", "codes", "joined"])

    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    return materialize(rows.mapInArrow(
        read, "block long, lang string, n long, sizes binary, words binary, hashes binary, "
              "codes binary, joined binary"), "phrase-blocks")


def count_phrases(blocks: DataFrame, least: int, longest: int = LONGEST,
                  bits: int = FINGERPRINT_BITS) -> DataFrame:
    """(lang, size, phrase, times) of all phrases that occur at least ``least`` times."""
    words = blocks.agg(F.sum("n")).first()[0] or 0
    groups = longest * words // GROUP_KEYS + 1

    def phrases_of(row: dict) -> tuple[np.ndarray, ...]:
        """The phrases of a block in the order of their fingerprints."""
        codes = unpack(row["codes"], np.uint32)
        sizes, places, counts = find_phrases(codes, unpack(row["joined"], bool), longest)
        salt = int.from_bytes(row["lang"].encode()[:7], "little") + len(row["lang"])
        prints = fingerprints(unpack(row["hashes"], np.uint64)[codes], sizes, places,
                              salt, bits)
        order = np.argsort(prints)
        return codes, prints[order], sizes[order], places[order], counts[order]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in rows_of(batch)):
            _, prints, _, _, counts = phrases_of(row)
            yield request(row["block"], prints, counts, groups, bits)

    def spell(row: dict, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
        codes, _, sizes, places, counts = phrases_of(row)
        ends = np.append(0, np.cumsum(unpack(row["sizes"], np.int64)))
        spelled = pa.decompress(row["words"], int(ends[-1]), codec="zstd", asbytes=True)
        words = pa.LargeStringArray.from_buffers(
            len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(spelled))
        for size in range(1, longest + 1):
            own = np.flatnonzero(frequent.astype(bool) & (sizes == size))
            parts = [words.take(pa.array(codes[places[own] + i])) for i in range(size)]
            phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["lang"]] * len(own), pa.string()), pa.array(sizes[own], pa.int32()),
                 phrases.cast(pa.string()), pa.array(counts[own], pa.int64())],
                ["lang", "size", "phrase", "times"])

    answers = answer_requests(blocks.mapInArrow(ask, REQUEST_SCHEMA),
                              lambda _, counts: counts >= least, np.uint8)
    found = with_answers(blocks, answers, spell,
                         "lang string, size int, phrase string, times long", np.uint8)
    return found.groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times")).where(
        F.col("times") >= least)


def cut_score(a: Column, l: Column, r: Column) -> Column:
    """``1,000,000 * a * a / (l * r)`` rounded down, exact for counts below a trillion."""
    a, l, r = (c.cast("decimal(12,0)") for c in (a, l, r))
    million = F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", a * a * million, l * r)


def score_phrases(counted: DataFrame, longest: int = LONGEST, held_percent: int = HELD_PERCENT
                  ) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of two or more words, at their weakest cuts.

    ``counted`` must hold every part of its phrases, as :func:`count_phrases` returns them.
    """
    whole = counted.where("size > 1").withColumn("words", F.split("phrase", " "))
    longer = whole.where("size > 2").select("lang", "times", F.explode(F.expr("""
        flatten(transform(sequence(2, size - 1), n ->
            transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))
        """)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("times").alias("held"))
    free = whole.join(longer, ["lang", "phrase"], "left").where(
        f"held IS NULL OR 100 * held < {held_percent} * times")
    cuts = free.select("lang", "phrase", F.col("times").alias("a"), F.explode(F.expr("""
        transform(sequence(1, size - 1), k -> struct(
            k, array_join(slice(words, 1, k), ' ') AS head,
            array_join(slice(words, k + 1, size - k), ' ') AS tail))""")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut.*")
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counted.select(
            "lang", F.col("phrase").alias(part), F.col("times").alias(name)), ["lang", part])
    weakest = cuts.withColumn("score", cut_score(F.col("a"), F.col("l"), F.col("r"))).groupBy(
        "lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                      top: int = TOP, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``n`` counts all words of the language. Ties go to the more frequent phrase, then to the one
    whose bytes come first.
    """
    blocks = phrase_blocks(docs, text, lang)
    scored = score_phrases(materialize(count_phrases(blocks, least, bits=bits), "phrase-counts"))
    # Ranked in parts first, so that no task gets all phrases of a large language.
    best = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"),
                                           "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language in the stored documents."""
    return find_collocations(documents(spark, tables))

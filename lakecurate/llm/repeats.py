"""A Bloom filter of hashes that may occur more than once, built and read with SQL functions.

The filter is a table of 64-bit blocks. Every hash sets a few bits of one block, and a bit is kept
only where at least two rows set it. A hash whose bits are not all kept is certainly unique; the
others may be repeated and need an exact look. The table has at most ``blocks`` rows whatever the
input size, so it can be broadcast. A fuller filter lets more unique rows through to the exact
step, which costs time and never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About 32 MB when broadcast; lets one unique hash in 200 through at 15 million rows and 3 bits.
BLOCKS = 1 << 20


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks)).cast("int")


def _bits(key: Column, bits: int) -> list[Column]:
    return [F.shiftrightunsigned(key, 58 - 6 * i).bitwiseAND(F.lit(63)).cast("int")
            for i in range(bits)]


def repeat_filter(keys: DataFrame, key: str, bits: int = 3, blocks: int = BLOCKS) -> DataFrame:
    """The filter table (block, kept) of the 64-bit hashes in column ``key``."""
    hits = keys.select(_block(F.col(key), blocks).alias("block"),
                       F.explode(F.array_distinct(F.array(*_bits(F.col(key), bits)))).alias("bit"))
    twice = hits.groupBy("block", "bit").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return twice.groupBy("block").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("kept"))


def mark_possible_repeats(df: DataFrame, key: str, filter_table: DataFrame, flag: str,
                          bits: int = 3, blocks: int = BLOCKS) -> DataFrame:
    """Add boolean ``flag``: false only for rows whose hash ``key`` occurs once."""
    wanted = F.lit(0).cast("long")
    for bit in _bits(F.col(key), bits):
        wanted = wanted.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    found = filter_table.select(F.col("block").alias("__block"), F.col("kept").alias("__kept"))
    marked = df.join(F.broadcast(found), _block(F.col(key), blocks) == F.col("__block"), "left")
    return marked.withColumn(flag, F.coalesce(
        F.col("__kept").bitwiseAND(wanted) == wanted, F.lit(False))).drop("__block", "__kept")

"""Every corpus operator on empty tables, NULL ids and texts, repeated rows and clashing names."""

import pytest

from lakecurate.llm import (byte_model, decontaminate, exact_dedup, line_dedup, near_dedup, packing,
                            quality, substring_dedup, token_counts, token_store)
from lakecurate.llm.text import read_tokenizer

SCHEMA = ("doc_id long, text string, row string, key long, digest string, block string, "
          "again boolean, id long, gone string")
# Made up for the test: a NULL id, NULL and empty texts, and one row three times.
ROWS = [(i, t, "r", 1, None, "b", True, 5, "g") for i, t in [
    (None, "no id"), (1, None), (2, ""), (3, "same\ntext\nhere"), (3, "same\ntext\nhere"),
    (3, "same\ntext\nhere"), (4, "x" * 50_000)]]


def benchmark(docs):
    return docs.sparkSession.createDataFrame([(1, "some item")], "item_id long, text string")


def labels(docs):
    return docs.sparkSession.createDataFrame([], "doc_id long, quality int")


OPERATORS = {
    "exact": (exact_dedup.find_copies, 7),
    "exact rows": (exact_dedup.drop_copies, 4),
    "lines": (line_dedup.drop_repeated_lines, 7),
    "near": (near_dedup.near_components, 7),
    "quality": (lambda d: quality.keep_accepted(d, quality.learn_quality(d, labels(d))), 7),
    "clean": (lambda d: decontaminate.drop_contaminated(d, benchmark(d)), 7),
    "passages": (substring_dedup.drop_repeated_passages, 7),
    "packing": (lambda d: packing.pack_documents(d, read_tokenizer("word_bpe_49k.json"),
                                                 capacity=65_536), 7),
    "counts": (lambda d: token_counts.count_tokens(token_counts.write_token_blocks(
        d, read_tokenizer("byte_bpe_50k.json"), 50256), 50256), 7),
    "store": (lambda d: token_store.read_token_store(token_store.write_token_store(
        d, read_tokenizer("byte_bpe_50k.json"), 0)), 7),
    "model": (lambda d: byte_model.score_documents(d.selectExpr("*", "true AS trained"),
                                                   "trained"), 7),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    operator, count = OPERATORS[name]
    assert operator(spark.createDataFrame(ROWS, SCHEMA)).count() == count
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0

"""Removal of repeated byte strings against a plain search, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from lakecurate.llm import maximal_repeats


def plain(texts, length):
    data = [(text or "").encode() for text in texts]
    starts = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    for i, t in enumerate(data):
        removed = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - length + 1):
            if starts[t[at:at + length]] > 1:
                removed[at:at + length] = True
        spans = int(np.count_nonzero(removed[:-1] & ~np.append(False, removed[:-2]))) if t else 0
        yield (i, len(t), int(removed.sum()), spans,
               bytes(b for b, gone in zip(t, removed) if not gone))


@pytest.fixture(scope="module")
def made():
    """Made-up texts with copies, passages in changing surroundings, and long runs of one letter."""
    rng = random.Random(8)

    def noise(size):
        return "".join(rng.choice("abcé \n") for _ in range(size))

    texts = [noise(rng.randrange(150)) for _ in range(60)]
    for passage in (noise(45), noise(31), noise(29), "x" * 40, "xyz" * 30, noise(30)):
        texts += [noise(rng.randrange(30)) + passage + noise(rng.randrange(30)) for _ in range(12)]
        texts += [passage[rng.randrange(9):] + noise(3) for _ in range(4)]
    long = noise(600)
    for _ in range(25):
        changed = list(long)
        for _ in range(12):
            changed[rng.randrange(600)] = rng.choice("abc")
        texts.append("".join(changed))
    return texts + texts[:20] + [None, "", "a", "a" * 30, "b" * 29, "c" * 500, long * 2]


@pytest.mark.parametrize("length, seed, most", [(30, 16, 100_000), (30, 16, 3), (30, 30, 100_000),
                                                (57, 20, 100_000), (57, 20, 10)])
def test_removed_bytes_match_a_plain_search(spark, made, length, seed, most):
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    found = maximal_repeats.remove_repeats(docs, length=length, seed=seed, group_places=most)
    assert sorted((*r[:4], bytes(r[4])) for r in found.collect()) == [*plain(made, length)]


def test_intervals_of_a_suffix_array():
    found = list(maximal_repeats.prefix_intervals([-1, 2, 2, 5, 0, -1, -1, 1]))
    assert found == [(2, 4, 5), (0, 4, 2), (0, 5, 0), (6, 8, 1)]


def test_no_rows_give_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert not maximal_repeats.remove_repeats(docs).collect()

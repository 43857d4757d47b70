"""Token alignment against a plain loop over both token lists, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakecurate.llm import alignment
from lakecurate.llm.text import read_tokenizer


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_lists(model, texts):
    """(ids of A, their bytes, ids of B, their bytes) per text; empty lists without tokens."""
    a = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=model)
    a_bytes = alignment.byte_tokens(read_tokenizer("byte_bpe_50k.json"))
    for text in texts:
        if not text:
            yield [], [], [], []
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spelled = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i in ids_b for p in [b.id_to_piece(i)]]
        lists = ids_a, [a_bytes[i] for i in ids_a], ids_b, spelled
        whole = (" " + text).encode()
        yield lists if b"".join(lists[1]) == b"".join(spelled) == whole else ([], [], [], [])


def plain(model, texts):
    linked, results, counts = [], [], Counter()
    for ids_a, bytes_a, ids_b, bytes_b in token_lists(model, texts):
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]), np.cumsum([*map(len, bytes_b)])
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            i_end, j_end = list(ends_a).index(end) + 1, list(ends_b).index(end) + 1
            groups.append((ids_a[i:i_end], ids_b[j:j_end]))
            i, j = i_end, j_end
        pairs = Counter((a, b) for left, right in groups for a in left for b in right)
        counts.update(pairs.keys())
        linked.append(pairs)
        line = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right))
                        for left, right in groups)
        results.append([len(ids_a), len(ids_b), len(groups), sum(pairs.values()),
                        hashlib.sha256(line.encode()).hexdigest() if groups else ""])
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(i, *row[:4], sum(n for p, n in pairs.items() if counts[p] == highest[p[0]]),
             sum(n * counts[p] for p, n in pairs.items()), row[4])
            for i, (row, pairs) in enumerate(zip(results, linked))]


def test_alignment_matches_a_plain_loop(spark, model):
    rng = random.Random(6)
    words = ["Hello", "wörld", "日本語の", "don't", "x=1;", "<|endoftext|>", "<s>", "<0x41>", "🙂🙂",
             "antidisestablishmentarianism", "\n\n", "\t", "  ", "ﬁ", "é", "1234567"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "", "  ", "\n", "\xa0"])
                     for _ in range(rng.randrange(40))) for _ in range(120)]
    texts += [None, "", " ", "  ", "a", "▁a", "b ▁ c", "\x00", "a" * 3000, " lead", "trail "]
    texts += texts[:9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = alignment.align_tokens(docs, read_tokenizer("byte_bpe_50k.json"), model)
    assert sorted(map(tuple, found.collect())) == plain(model, texts)


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_merge_pieces_find_every_equal_end(piece):
    rng = np.random.default_rng(3)
    for low, high, size in ((0, 60, 30), (0, 9, 9), (100, 5000, 70)):
        a = np.unique(rng.integers(0, 60, 30))
        b = np.unique(rng.integers(low, high, size))
        in_a, in_b = alignment.merge_cuts(a, b, piece)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_no_rows_give_no_alignment(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert not alignment.align_tokens(docs, read_tokenizer("byte_bpe_50k.json"), model).collect()

"""Phrase mining against a plain count of every phrase, on made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakecurate.llm import collocations
from tests.llm.test_operators import lower


def plain(rows, least, top, held=50):
    times, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    times[lang, tuple(words[i:i + size])] += 1
    phrases = {p: a for p, a in times.items() if len(p[1]) > 1 and a >= least}
    out = {}
    for (lang, words), a in phrases.items():
        if len(words) == 2 and any(
                lang == other and words in (longer[:2], longer[1:]) and 100 * b >= held * a
                for (other, longer), b in phrases.items() if len(longer) == 3):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = times[lang, words[:k]], times[lang, words[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for lang, found in out.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def made():
    """Made-up texts in several languages, with odd white space and marks between the words."""
    rng = random.Random(5)
    words = ["New", "york", "été", "city", "日本", "a-b", "of", "the", "\x00", "big"]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", " "]
    rows = [("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60))),
             rng.choice(["en", "fr", "und", "", None])) for _ in range(150)]
    return rows + [(None, "en"), ("", None), (" ., ", "xx"), ("word " * 5000, "en")] + rows[:20]


@pytest.mark.parametrize("least, top, bits", [(10, 2000, 48), (3, 7, 48), (4, 50, 6)])
def test_phrases_match_a_plain_count(spark, made, least, top, bits):
    # With 6 bits nearly all fingerprints collide, and the counts must still be those of the texts.
    docs = spark.createDataFrame(made, "text string, lang string").repartition(3)
    found = collocations.find_collocations(docs.withColumn("score", F.lit(1)), least=least, top=top,
                                           bits=bits)
    assert sorted(map(tuple, found.collect())) == plain(made, least, top)


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(999_999_999_999, 999_999_999_999, 1_000_000_000_000 - 1),
              (123_456_789_012, 987_654_321_098, 123_456_789_013), (10, 10, 10)]
    df = spark.createDataFrame(counts, "a long, l long, r long")
    found = df.select(collocations.cut_score(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert [r[0] for r in found] == [1_000_000 * a * a // (left * r) for a, left, r in counts]


def test_no_rows_give_no_phrases(spark):
    assert not collocations.find_collocations(
        spark.createDataFrame([], "text string, lang string")).collect()

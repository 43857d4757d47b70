"""Corpus operators against brute-force versions on small made-up texts."""

import hashlib
import math
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from lakecurate.llm import (byte_model, decontaminate, exact_dedup, line_dedup, near_dedup, packing,
                            quality, substring_dedup, token_counts, token_store)
from lakecurate.llm.text import read_tokenizer

DOCS = "doc_id long, text string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, shared passages, odd white space, NULL and one very long text."""
    rng = random.Random(4)
    words = ["Alpha", "beta", "gämma", "delta,", "eps", "日本", "zeta!", "eta", "12", "it's"]
    made = [rng.choice([" ", "\n", " \t"]).join(rng.choice(words) for _ in range(rng.randrange(90)))
            for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(45))
    made += [f"{t} {passage} {t[:9]}" for t in made[:8]] + made[:6] + [made[7].upper()]
    made += ["one\ntwo\nthree\nfour", "zero\none\ntwo\nthree", "a a a a a a", None, "", " ",
             " ".join(rng.choice(words) for _ in range(30_000))]
    return list(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3).cache()


@pytest.mark.parametrize("find, sql", [
    (exact_dedup.document_copies, exact_dedup.EQUAL_TEXTS_SQL),
    (line_dedup.document_lines, line_dedup.REPEATED_LINES_SQL)])
def test_native_dedup_matches_its_sql(spark, docs, tmp_path, find, sql):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'")
    assert rows(find(spark, str(tmp_path)), "*") == sorted(con.execute(sql).fetchall(), key=repr)


def test_drop_copies_keeps_one_row_per_text(docs, texts):
    kept = exact_dedup.drop_copies(docs).collect()
    latest = {lower(t): i for i, t in texts}
    assert sorted(r["doc_id"] for r in kept) == sorted(latest.values())


def test_near_links_match_all_pairs(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(4):
        prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in list(prints)[:60]}
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    df = spark.createDataFrame(signed, "rep long, fingerprint long")
    for block_rows in (1024, 5):
        links = near_dedup.near_links(df, block_rows=block_rows)
        found = {r["node"]: r["component"] for r in near_dedup.connected_components(
            links, "a", "b").collect()}
        label = list(range(len(prints)))
        for a in range(len(prints)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 2 and label[a] != label[b]:
                    low, high = sorted((label[a], label[b]))
                    label = [low if x == high else x for x in label]
        assert [found.get(i, i) for i in range(len(prints))] == label


def test_contamination_matches_all_windows(spark, docs, texts):
    items = [(7, texts[3][1]), (8, "beta eps"), (9, None), (10, "..."), (7, texts[5][1])]
    table = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for item, text in items:
        own = words(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(str(item))
    expected = []
    for doc, text in texts:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if match := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= match
        expected.append((doc, len(own), len(hit), sorted(found),
                         bool(hit) and 20 * len(hit) >= len(own)))
    for part_words in (200_000, 20):
        judged = decontaminate.judge_documents(docs, table, part_words=part_words)
        assert rows(judged, "doc_id", "n_words", "n_hit", "items", "contaminated") == sorted(
            expected, key=repr)


def test_repeated_passages_match_all_windows(docs, texts, monkeypatch):
    seen, expected = set(), []
    for doc, text in texts:
        own, gone = split(text), set()
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected.append((doc, len(own), len(gone), " ".join(
            w for i, w in enumerate(own) if i not in gone)))
    for size in (8 << 20, 500):
        monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", size)
        monkeypatch.setattr(substring_dedup, "GROUP_WORDS", 10 * size)
        assert rows(substring_dedup.drop_repeated_passages(docs), "*") == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def encoded(texts):
    def encode(name, end):
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        tokenizer.encode_special_tokens = True
        return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end]
                for i, t in texts}
    return encode


def test_token_store_round_trip(docs, encoded):
    expected, start = [], 0
    for doc, ids in encoded("byte_bpe_50k.json", 0).items():
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    store = token_store.write_token_store(docs, read_tokenizer("byte_bpe_50k.json"), 0,
                                          shard_ids=500)
    assert rows(token_store.read_token_store(store), "*") == sorted(expected, key=repr)


def test_wavelet_matrix_answers_rank_and_select():
    ids = np.random.default_rng(1).integers(0, 300, 3000)
    matrix = token_store.WaveletMatrix.build(ids)
    assert (matrix.access(np.arange(3000)) == ids).all()
    for id in (0, 5, 299, 70_000):
        places = np.flatnonzero(ids == id)
        assert matrix.rank(id) == len(places)
        assert matrix.rank(id, 1500) == np.count_nonzero(places < 1500)
        assert [matrix.select(id, n) for n in range(len(places))] == places.tolist()


def test_token_counts_cross_blocks_and_plain_files(spark, docs, encoded, tmp_path):
    sizes = {i: len(ids) for i, ids in encoded("byte_bpe_50k.json", 50256).items()}
    blocks = token_counts.write_token_blocks(docs, read_tokenizer("byte_bpe_50k.json"), 50256,
                                             block_ids=7)
    assert dict(rows(token_counts.count_tokens(blocks, 50256), "doc_id", "n_tokens")) == sizes
    np.array([5, 6, 9, 9, 1, 2, 3, 4, 5, 9, 8], "<u2").tofile(tmp_path / "tokens.bin")
    plain = token_counts.read_token_files(spark, str(tmp_path), block_ids=3)
    assert rows(token_counts.count_tokens(plain, 9), "start", "n_tokens") == [(0, 3), (3, 1), (4, 6)]


def test_packing_places_every_token_once(docs, encoded):
    ids = encoded("word_bpe_49k.json", 1)
    pieces = packing.pack_documents(docs, read_tokenizer("word_bpe_49k.json"), capacity=256).collect()
    at, filled = dict.fromkeys(ids, 0), {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert p["start"] == at[p["doc_id"]] and p["doc_tokens"] == len(ids[p["doc_id"]])
        assert p["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        at[p["doc_id"]] += p["length"]
    assert at == {i: len(own) for i, own in ids.items()}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 256
    assert sum(filled.values()) > 0.95 * 256 * len(filled)


def test_quality_learns_what_labels_mark(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(300)]
    made = [(i, " ".join(rng.choice(words) + ("%%" if i % 3 == 0 else "") for _ in range(40)))
            for i in range(600)]
    docs = spark.createDataFrame(made, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i, _ in made[:500]] + [(None, 1)],
                                   "doc_id long, quality int")
    scores = dict(rows(quality.score_texts(docs, quality.learn_quality(docs, labels)), "*"))
    assert all((scores[i] >= quality.THRESHOLD) == (i % 3 != 0) for i in range(500, 600))


def test_byte_model_base_and_distribution(docs, texts):
    trained = docs.selectExpr("*", "doc_id % 4 != 0 AS trained")
    got = {r["doc_id"]: r for r in byte_model.score_documents(trained, "trained").collect()}
    counts = {}
    for doc, text in texts:
        if doc % 4:
            for word in [*split(lower(text)), None]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for doc, text in texts:
        own = [*split(lower(text)), None]
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1)))
                   for w in own)
        assert got[doc]["base_score"] == pytest.approx(base)
        assert (got[doc]["n_tokens"], got[doc]["n_known"], got[doc]["train_tokens"]) == (
            len(own), sum(w in counts for w in own), total)
        assert got[doc]["score"] < 0


def test_byte_model_matches_a_plain_trie(docs, texts):
    trained = docs.selectExpr("*", "doc_id % 4 != 0 AS trained")
    got = {r["doc_id"]: r["score"] for r in byte_model.score_documents(trained, "trained").collect()}
    spelled = {i: b"\n" * 6 + b" " + b"".join(w.encode() + b" " for w in split(lower(t))) + b"\n"
               for i, t in texts}
    trie = {}
    for doc, data in spelled.items():
        for end in range(7, len(data) if doc % 4 else 0):
            for size in range(8):
                followers = trie.setdefault(data[end - size:end], {})
                followers[data[end]] = followers.get(data[end], 0) + 1

    def cost(context, byte):
        total, excluded = 0, {}
        for size in range(7, -1, -1):
            followers = trie.get(context[7 - size:], {})
            left = {b: n for b, n in followers.items() if b not in excluded}
            if byte in left:
                return total + math.log10((left[byte] - 0.35) / sum(left.values()))
            if left:
                total += math.log10(0.35 * len(left) / sum(left.values()))
            excluded = followers
        return total - math.log10(256 - len(excluded))

    for doc, data in spelled.items():
        if len(data) < 5_000:
            assert got[doc] == pytest.approx(
                sum(cost(data[end - 7:end], data[end]) for end in range(7, len(data))), rel=1e-5)


def test_byte_model_hears_the_order_of_words(spark):
    made = [(i, "the old cat sat on the warm mat", True) for i in range(20)] + [
        (20, "the old cat sat on the warm mat", False), (21, "mat the on warm cat the sat old", False)]
    scores = dict(rows(byte_model.score_documents(spark.createDataFrame(
        made, f"{DOCS}, trained boolean"), "trained"), "doc_id", "score"))
    assert scores[20] > scores[21] + 1


def test_digest_of_text_is_sha256(docs, texts):
    found = dict(rows(exact_dedup.find_copies(docs), "doc_id", "text_sha256"))
    assert found == {i: hashlib.sha256(lower(t).encode()).hexdigest() for i, t in texts}

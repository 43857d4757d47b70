"""Special tokens in texts, searching a token store, and documents that share or lack an id."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakecurate.llm import decontaminate, packing, token_store
from lakecurate.llm.text import TextEncoder, read_tokenizer, text_blocks

# Made-up texts that spell special tokens.
SPECIAL = ["a<|endoftext|>b", "<|endoftext|>", " x <|endoftext|> <|endoftext|><|startoftext|>\n y",
           "<|endof", "text|> z", "it's  <|endoftext|>  ok", "<|ENDOFTEXT|>", "", "é<|endoftext|>é"]


def test_special_tokens_are_read_as_the_tokenizer_does():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_str(read_tokenizer(name))
        for as_text in (False, True):
            plain.encode_special_tokens = as_text
            encoder = TextEncoder(read_tokenizer(name), as_text)
            for block in text_blocks(pa.array(SPECIAL)):
                ids, ends = encoder.encode(block)
                assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [
                    plain.encode(t, add_special_tokens=False).ids for t in SPECIAL]


def test_packed_and_stored_tokens_include_special_ones(spark):
    docs = spark.createDataFrame(list(enumerate(SPECIAL)), "doc_id long, text string")
    for name, sizes in (
            ("word_bpe_49k.json", {r["doc_id"]: r["doc_tokens"] for r in packing.pack_documents(
                docs, read_tokenizer("word_bpe_49k.json")).collect()}),
            ("byte_bpe_50k.json", {r["doc_id"]: r["n_tokens"] for r in token_store.read_token_store(
                token_store.write_token_store(
                    docs, read_tokenizer("byte_bpe_50k.json"), 0)).collect()})):
        plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        assert sizes == {i: len(plain.encode(t, add_special_tokens=False).ids) + 1
                         for i, t in enumerate(SPECIAL)}


def test_repeated_ids_fill_several_shards_once(spark):
    docs = spark.createDataFrame([(7, "one two three"), (7, "four five"), (7, "six"), (8, "seven"),
                                  (None, "eight")], "doc_id long, text string").coalesce(1)
    store = token_store.write_token_store(docs, read_tokenizer("byte_bpe_50k.json"), 0, shard_ids=1)
    found = token_store.read_token_store(store).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["7", "7", "7", "8", "None"]
    starts = np.array(sorted((r["start"], r["n_tokens"]) for r in found))
    assert starts[:, 0].tolist() == [0, *np.cumsum(starts[:-1, 1])]


def test_a_token_is_found_across_the_store(spark):
    texts = [" the cat and the dog", None, "the", " the the", "dog"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    definition = read_tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    lists = [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    store = token_store.write_token_store(docs, definition, 0, shard_ids=20)
    for token in (0, lists[0][0], 50_000):
        found = sorted(map(tuple, token_store.find_token(store, token).collect()))
        assert found == [(i, at) for i, ids in enumerate(lists) for at, id in enumerate(ids)
                         if id == token]


ITEM = " ".join(f"w{i}" for i in range(60))


def test_rows_without_an_id_are_judged_one_by_one(spark):
    items = spark.createDataFrame([("q", ITEM)], "item_id string, text string")
    docs = spark.createDataFrame([(None, ITEM), (None, "clean text"), (None, None), (3, "other"),
                                  (3, ITEM)], "doc_id long, text string")
    kept = decontaminate.drop_contaminated(docs, items).collect()
    assert sorted(map(str, (r["text"] for r in kept))) == ["None", "clean text", "other"]


def test_passages_are_cut_and_the_rest_stays(spark):
    long = " ".join(f"own{i}" for i in range(3000))
    short = " ".join(ITEM.split()[:20])
    texts = [f"Start, {ITEM.upper()}! End", f"{long}\n{ITEM}\n{long}", f"{long} {short}.", "é", None]
    items = spark.createDataFrame([("q", ITEM)], "item_id string, text string")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string")
    found = {r["doc_id"]: r["text"] for r in decontaminate.cut_passages(docs, items).collect()}
    assert found == {0: "Start, ! End", 1: f"{long}\n\n{long}", 2: texts[2], 3: "é", 4: None}

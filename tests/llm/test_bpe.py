import random
import tracemalloc

import pytest

from stationlab.llm.bpe import FragmentCoder, encode_documents, read_tokenizer

PIECES = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", " ", "　", " ", "'s", "'ll", "'", "!", "...", "a", "the",
          "Ünï", "é", "日本", "123", "٣", "🙂", "é", "<|endoftext|>", "<|endo", "_", "\x00", "﻿", "A" * 50]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(read_tokenizer())
    made.no_truncation()
    made.no_padding()
    return made


def test_fragments_encode_as_whole_texts_do(tokenizer):
    coder, rng = FragmentCoder(read_tokenizer()), random.Random(5)
    assert coder.pattern.findall("two words") == ["two", " words"]
    for _ in range(6000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 14)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert coder(text) == (ids, tokenizer.decode(ids, skip_special_tokens=False)), repr(text)


def test_known_fragments_take_little_memory():
    coder = FragmentCoder(read_tokenizer())
    text = " ".join(f"word{i}" for i in range(100_000))
    tracemalloc.start()
    coder(text)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 250 * 100_000


def test_every_row_is_encoded(spark, tokenizer):
    texts = [None, "", "same text", "same text", "word " * 60_000, "x" * 20_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    got = {r.doc_id: r for r in encode_documents(docs.repartition(2), read_tokenizer()).collect()}
    for i, t in enumerate(texts):
        assert got[i].token_ids == tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i].decoded == (t or "")
    assert encode_documents(docs.limit(0), read_tokenizer()).count() == 0

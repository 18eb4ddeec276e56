"""Fingerprints of texts with many different words, and of odd tables."""

import random
import tracemalloc

import numpy as np

from stationlab.llm.fingerprints import compare_neighbours, fingerprints


def test_words_in_parts_give_the_same_picks():
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(n)) for n in (3000, 10, 0, 900, 900, 1)]
    texts.append(texts[0])
    whole = fingerprints(texts)
    for words_at_once in (1, 7, 100, 1000):
        assert np.array_equal(fingerprints(texts, words_at_once=words_at_once), whole)
    assert np.array_equal(whole[0], whole[-1]) and not whole[2].any()


def test_memory_does_not_grow_with_the_different_words():
    text = " ".join(f"w{i}" for i in range(200_000))
    tracemalloc.start()
    fingerprints([text])
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 200_000_000


def test_odd_tables(spark):
    rows = [(None, "a b c", 1), (None, "a b c", 2), (1, None, 3), (1, "a b c", 4), (2, "", 5), (2, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(3)
    got = compare_neighbours(docs).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted((i or 0, len(t or "")) for i, t, _ in rows)
    assert len({r.fingerprint for r in got if r.n_chars}) == 1
    assert compare_neighbours(docs.limit(0)).count() == 0

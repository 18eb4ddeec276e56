import collections
import random

import numpy as np
import pytest

from stationlab.llm import repeats
from stationlab.llm.repeats import remove_repeats, repeated_starts, without_repeats


def brute_force(texts, length):
    """Kept bytes and number of removed stretches, by counting every string."""
    raws = [(t or "").encode() for t in texts]
    counts = collections.Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    result = []
    for r in raws:
        gone = np.zeros(len(r) + 2, bool)
        for i in range(len(r) - length + 1):
            if counts[r[i:i + length]] > 1:
                gone[i + 1:i + 1 + length] = True
        result.append((bytes(b for b, g in zip(r, gone[1:]) if not g), int((gone[1:] & ~gone[:-1]).sum())))
    return result


def corpus(seed, length):
    rng = random.Random(seed)
    make = lambda n: "".join(rng.choices("ab é", k=n))
    passages = [make(rng.randint(length - 3, length * 3)) for _ in range(8)]
    texts = [make(rng.randint(0, 60)) + rng.choice(passages) + make(rng.randint(0, 60)) + rng.choice([*passages, ""]) for _ in range(70)]
    return texts + [None, "", "a" * (length - 1), "a" * (length + 1), "xy" * 3000, texts[0], texts[0]]


@pytest.mark.parametrize("shard_bytes", [10_000, 60])
def test_merged_transforms_find_all_repeated_strings(shard_bytes):
    rng = random.Random(2)
    segments = sorted({bytes(rng.choices(b"ab", k=rng.randint(12, 40))) for _ in range(60)})
    counts = collections.Counter(s[i:i + 12] for s in segments for i in range(len(s) - 11))
    for segment, flags in zip(segments, repeated_starts(segments, 12, shard_bytes)):
        assert flags.tolist() == [counts[segment[i:i + 12]] > 1 for i in range(len(segment) - 11)]


@pytest.mark.parametrize("together", [20_000, 2])
def test_matches_counting_every_string(spark, together):
    texts = corpus(together, 40)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, cut string").repartition(3)
    got = {r.doc_id: (bytes(r["cut"].kept), len(r["cut"].spans)) for r in remove_repeats(docs, 40, together).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 40)


def test_repeated_rows_empty_table_and_columns(spark):
    docs = spark.createDataFrame([(1, "é" * 150, 150), (1, "é" * 150, 150), (2, "short", 5)], "doc_id int, text string, n_chars long")
    got = without_repeats(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "", 0), (1, "", 0), (2, "short", 5)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_texts_longer_than_a_slice(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 97)
    texts = corpus(5, 40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (bytes(r["cut"].kept), len(r["cut"].spans)) for r in remove_repeats(docs, 40).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 40)


def test_texts_are_cut_in_one_python_step(spark, capsys):
    docs = spark.createDataFrame([(1, "é" * 150, 150), (2, "short", 5)], "doc_id int, text string, n_chars long")
    without_repeats(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1

"""The corpus jobs and the pipeline on a small folder of tables with odd rows.

All texts are made up for the test; "grob" marks those that are labelled toxic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from stationlab.llm import bpe, fingerprints, license_scan, ngram_join, repeats, topk_search, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    some = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    texts = {i: some(120) for i in range(120)}
    toxic = {i: some(30) + " grob" * 5 + some(30) for i in range(200, 260)}
    long = some(150)
    copies = {300: long, 301: long, 302: long + " end", 303: "start " + long}
    passage = some(40)
    shared = {i: f"{some(150)} {passage} {some(150)}" for i in (400, 401)}
    odd = {500: None, 501: "", 502: "MIT License, mit license", 503: "é🙂 \x00 x"}
    return {"clean": texts, "toxic": toxic, "copies": copies, "shared": shared, "odd": odd, "passage": {0: passage}}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for kind, own in texts.items() if kind != "passage" for i, t in own.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in (*texts["clean"], *texts["toxic"])] + [(999, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(150)]
    vectors += [(200, None), (201, [1.0, None, 0.0, 0.0]), (300, [float("nan")] * 4), (202, [float("inf"), 0.0, 0.0, 0.0]), (400, [0.0] * 4)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def documents(texts):
    return {i: t or "" for kind, own in texts.items() if kind != "passage" for i, t in own.items()}


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeats(spark, folder, documents):
    got = by_id(repeats.document_repeats(spark, folder))
    raw = {i: t.encode() for i, t in documents.items()}
    starts = {}
    for i, data in raw.items():
        for at in range(len(data) - 199):
            starts.setdefault(data[at:at + 200], []).append((i, at))
    gone = {i: np.zeros(len(data), bool) for i, data in raw.items()}
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            gone[i][at:at + 200] = True
    assert got.keys() == raw.keys() and gone[400].any()
    for i, data in raw.items():
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[i]])
        spans = int((np.diff(np.concatenate([[0], gone[i].astype(int)])) == 1).sum())
        assert tuple(got[i])[1:5] == (len(data), gone[i].sum(), spans, sha256(kept).hexdigest())


def test_licenses(spark, folder, documents):
    got = by_id(license_scan.document_licenses(spark, folder))
    assert got.keys() == documents.keys()
    for i, t in documents.items():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.encode().lower())
        found = [at for at in range(len(words)) if words[at:at + 2] == [b"mit", b"license"]]
        expected = (len(words), len(found), min(found, default=None), max(found, default=None), "mit" if found else "")
        assert tuple(got[i])[1:6] == expected and 0 <= got[i].score <= 1


def test_toxicity(spark, folder, texts, documents):
    got = by_id(toxicity.document_toxicity(spark, folder))
    assert {i for i, r in got.items() if r.toxic} == set(texts["toxic"]) and got.keys() == documents.keys()


def test_near_duplicates(spark, folder, documents):
    got = by_id(ngram_join.document_near_duplicates(spark, folder))
    assert got.keys() == documents.keys()
    assert {i: (r.class_id, r.n_links) for i, r in got.items() if r.n_links} == {
        **{i: (300, 3) for i in (300, 301, 302, 303)}, 500: (500, 1), 501: (500, 1)}


def test_top_k(spark, folder):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    got = topk_search.embedding_neighbours(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_fingerprints_and_tokens(spark, folder, documents):
    got = by_id(fingerprints.document_fingerprints(spark, folder))
    assert {i: r.n_chars for i, r in got.items()} == {i: len(t) for i, t in documents.items()}
    assert got[300].fingerprint == got[301].fingerprint and got[300].near_next == 1 > got[0].near_next
    tokens = by_id(bpe.document_tokens(spark, folder))
    assert {i: r.decoded_sha256 for i, r in tokens.items()} == {i: sha256(t.encode()).hexdigest() for i, t in documents.items()}


def test_pipeline(spark, folder, texts):
    result = corpus_pipeline.run(spark, folder)
    got = {r.doc_id: r for r in result.collect()}
    # Toxic texts go, one text of each class stays, and what two texts share is cut from both.
    assert got.keys() == {*texts["clean"], 300, *texts["shared"], 500, 502, 503} == {r.doc_id for r in result.collect()}
    for i, t in texts["clean"].items():
        assert got[i].decoded == t
    for i, t in texts["shared"].items():
        before, after = t.split(texts["passage"][0])
        assert got[i].decoded == before.strip() + after.strip()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_passages", "source_mixture", "tokens"]

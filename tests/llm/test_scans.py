import random
from collections import Counter

from stationlab.llm.fingerprints import compare_neighbours, edited
from stationlab.llm.license_scan import scan_licenses
from stationlab.llm.topk_search import exact_top_k
from stationlab.llm.toxicity import fit_severity, sample_entries
from pyspark.sql import functions as F


def test_top_k_matches_scoring_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randint(-2, 2) for _ in range(5)]) for i in range(120)] + [(200, None), (300, [0] * 5)]
    got = exact_top_k(spark.createDataFrame(rows, "vec_id long, terms array<long>"), F.col("vec_id") % 100 == 0, 7, 30, 2)
    expected = []
    for q, x in rows:
        if q % 100 == 0 and x:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if y and i != q)[:7]
            expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_license_phrases_and_notices(spark):
    texts = ["x " * 31 + "MIT\nLicense, mit-license", "license mit", None, "Licensed under CC BY-NC 4.0.", "a general public license"]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    found = lambda i: [(m.label, m.phrase, m.start) for m in got[i].matches]
    assert found(0) == [("mit", True, 31), ("mit", True, 33)] and got[0].n_words == 35
    assert found(1) == found(2) == [] and found(3) == [("cc-by-nc", False, 0)] and found(4) == [("gpl", True, 1)]


def test_creative_commons_licenses_are_told_apart(spark):
    texts = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by-sa", "licensed under CC-BY-ND 4.0": "cc-by-nd",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY-NC-SA 3.0": "cc-by-nc-sa",
        "Licensed under CC BY-NC-ND 4.0 by Acme SA": "cc-by-nc-nd",
        "Licensed under a Creative Commons Attribution license": "cc-by",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 license": "cc-by-nc-sa",
        "Licensed under a Creative Commons Attribution-Non Commercial license": "cc-by-nc",
        "Licensed under CC BY 4.0, pictures under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "x " * 21 + "licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "Licensed under 4.0 cc rules by us": "",
    }
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [",".join(sorted({m.label for m in r.matches})) for r in sorted(got, key=lambda r: r.doc_id)] == list(texts.values())


def test_severity_finds_marked_texts(spark):
    # Invented texts: "grob" marks the graded ones.
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=20)) + (" grob" if i % 4 == 0 else ""), i % 4 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    model = fit_severity(docs, docs.select("doc_id", F.col("toxic").cast("int").alias("grade")), 3)
    assert model.severity("a b grob") > 0.5 > 0.3 > model.severity("a b c") and model.severity(None) < 0.3
    assert fit_severity(docs, docs.limit(0).select("doc_id", F.lit(1).alias("grade")), 3).severity("grob") == 0


def test_severity_finds_stems_with_changing_endings(spark):
    # Invented texts: words that begin with "grobi" mark the graded ones, each with an ending of its own.
    rng = random.Random(7)
    ending = lambda: "".join(rng.choices("klmnop", k=6))
    rows = [(i, " ".join(rng.choices("abcdefgh", k=60) + [("grobi" if i % 4 == 0 else "") + ending() for _ in range(2)]), i % 4 == 0)
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    model = fit_severity(docs, docs.select("doc_id", F.col("toxic").cast("int").alias("grade")), 3)
    assert model.severity("a b c grobixyz d") > 0.5 > 0.3 > model.severity("a b c xyzgrobi d")
    assert model.severity("a b " * 500 + "grobixyz") < 0.3  # one word of a long text


def test_sample_reaches_the_driver_as_numbers(spark):
    texts = spark.createDataFrame([(3, 1, ["b", "c"]), (1, 0, ["a", "x"]), (2, 2, []), (4, 0, ["x"])], "doc_id long, grade int, words array<string>")
    rows, words, grades = sample_entries(texts.repartition(3), ["a", "b", "c"])
    assert (rows.tolist(), words.tolist(), grades.tolist()) == ([0, 2, 2], [0, 1, 2], [0, 2, 1, 0])


def test_neighbours_wrap_around_and_equal_texts_agree(spark):
    from hashlib import sha256

    texts = ["one two three four five six", None, "same words here", "same words here", "last of them all"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in compare_neighbours(docs).collect()}
    for i, t in enumerate(texts):
        changed = edited(t or "", texts[(i + 1) % 5] or "")
        assert got[i].edited_sha256 == sha256(changed.encode()).hexdigest()
    assert got[2].fingerprint == got[3].fingerprint and got[2].near_next == 1.0


def test_likeness_estimates_the_weighted_jaccard_similarity(spark):
    rng = random.Random(8)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(10) for j in range(10)]
    texts = [" ".join(rng.choices(words[:60 + 8 * i], k=400)) for i in range(5)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string")
    got = {r.doc_id: r for r in compare_neighbours(docs).collect()}

    def similarity(a, b):
        a, b = Counter(a.split()), Counter(b.split())
        return sum((a & b).values()) / sum((a | b).values())

    assert {len(r.fingerprint) for r in got.values()} == {len(r.edited_fingerprint) for r in got.values()} == {512}
    for i, text in enumerate(texts):
        # With 128 samples, the standard deviation is 0.044 at most.
        assert abs(got[i].near_next - similarity(text, texts[(i + 1) % 5])) < 0.18

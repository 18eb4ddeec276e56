import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from stationlab.llm import source_terms
from stationlab.llm.source_terms import source_divergence


def expected(rows, least, top):
    """The same result, from counts of all terms in memory."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()

    def ranked(lang, source, part, items, most):
        for rank, (value, _, item) in enumerate(sorted((-v, i.encode(), i) for i, v in items.items())[:most]):
            out.add((lang, source, part, item, -value, rank + 1))

    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= least}
        groups = {s: {t: c[t] for t in kept} for (of, s), c in counts.items() if of == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}

        def shares(group):
            total = sum(group.values()) + 5 * len(kept)
            return {t: 1 + 10**9 * (n + 5) // total for t, n in group.items()}

        p, q = {s: shares(g) for s, g in groups.items()}, shares(whole)
        for s in groups:
            ranked(lang, s, "pair", {o: sum(abs(p[s][t] - p[o][t]) for t in kept) for o in groups if o != s}, None)
            ranked(lang, s, "term", {t: p[s][t] - q[t] for t in kept if groups[s][t] and p[s][t] > q[t]}, top)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    terms = ["The", "the", "ÄRGER", "Ärger", "élan", "x", "日本", "a1b", "it's", "C"] + [f"t{chr(97 + i)}" for i in range(26)]
    made = [(lang, source, " ".join(rng.choices(terms, k=rng.randint(0, 30)))) for lang, source in
            rng.choices(list(product(["en", "de", None], ["news", "web", "Web", "", None])), k=150)]
    return made + [("fr", "alone", None), ("es", "one", "rare"), ("es", "two", "123"), ("en", "void", "")] + made[:20]


@pytest.mark.parametrize("bits", [64, 3])  # with 3 bits, many terms share a digest
def test_matches_counting_all_terms(spark, rows, bits):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, digest string").repartition(3)
    got = [tuple(r) for r in source_divergence(docs, 12, 7, bits).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 12, 7)


def test_long_texts_in_pieces(spark, rows, monkeypatch):
    monkeypatch.setattr(source_terms, "PIECE", 10)
    text = "ab cde ÄÖ  fghijklmnopqrstuvwxyz " * 5
    assert sum(source_terms.pieces(text.encode()), []) == [w.encode() for w in text.split()]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    got = source_divergence(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"] and got.count() == 0

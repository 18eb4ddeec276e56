import itertools
import random

from stationlab.llm.components import connected_components
from stationlab.llm.ngram_join import near_duplicates, one_of_each, word_lists


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, threshold=0.8):
    """Class and links of each id, by comparing all pairs."""
    sets, root, links = {i: runs(t) for i, t in rows}, {i: i for i, _ in rows}, {i: 0 for i, _ in rows}
    for i, j in itertools.combinations(sorted(sets), 2):
        union = len(sets[i] | sets[j])
        if not union or len(sets[i] & sets[j]) / union >= threshold:
            links[i], links[j] = links[i] + 1, links[j] + 1
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


def texts(seed):
    """Random texts with copies, near copies, chains of edits, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    made = [rng.choices(words, k=rng.randint(6, 150)) for _ in range(60)]
    for _ in range(160):
        copy = list(rng.choice(made))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        made.append(copy)
    return [" ".join(m) for m in made] + [None, "", "  ", "one", "One", "two words", "a b c d e", "long " * 5000]


def test_matches_comparing_all_pairs(spark):
    rows = list(enumerate(texts(3)))
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, node string").repartition(3)
    expected = brute_force(rows)
    for block in (1000, 7):  # the small one cuts groups into blocks
        got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs, block=block).collect()}
        assert got == expected
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in expected.values()})


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "x y z")], "doc_id int, text string")
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in near_duplicates(docs).collect()) == [(1, 1, 1), (1, 1, 1), (2, 2, 0)]
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == [1, 2]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_null_and_repeated_ids_stay(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (None, "u v w x y z"), ("1", "g h i j k l"), ("1", "m n o p q r"),
            ("2", "m n o p q r"), ("3", "u v w x y z"), ("same", None), (None, "same")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {tuple(r) for r in kept} == {rows[0], rows[3], rows[4], rows[6], rows[7], rows[8]} and len(kept) == 6


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(1, 2), (3, 2), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {2: 1, 3: 1}


def test_words_of_slices_are_those_of_the_text():
    text = "\u2003ΑΣ b\x1cC\u00a0" + "d" * 30 + "\n\n eΣ  F "
    for size in (1, 2, 7, 100):
        assert [w for words in word_lists(text, size) for w in words] == text.lower().split()

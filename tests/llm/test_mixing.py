import collections
import random
import re

import pytest

from stationlab.llm.mixing import mixed_documents, source_mixture, source_targets


def settle(sizes, weights, most):
    """Targets by handing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return {s: share.get(s, most * sizes[s]) for s in names}
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 1, 10, 100, 5000]) * rng.randint(1, 9) for i in range(9)} | {None: 40}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, [5, 2, 1], 3.0).collect()}
    assert got == pytest.approx(settle(sizes, [5, 2, 1], 3.0))


def test_taken_words_come_near_their_targets_and_reruns_agree(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(-1, None, "a"), (-2, "  x\ty", "b"), (-2, "  x\ty", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = source_mixture(spark, str(tmp_path)).collect()
    assert sorted(got) == sorted(source_mixture(spark, str(tmp_path)).collect())
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    sources = {i: s for i, _, s in rows}
    taken, target = collections.Counter(), {}
    for r in got:
        assert r.size == words[r.doc_id] and 0 <= r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    for source, aim in target.items():
        assert taken[source] == pytest.approx(aim, rel=0.02)


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "a b", "s", 1, "x") for i in range(10)],
                                 "doc_id long, text string, source string, size int, copies string")
    got = mixed_documents(docs)
    assert got.columns == docs.columns and got.count() == 10
    assert mixed_documents(docs.limit(0)).count() == 0

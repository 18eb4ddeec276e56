import numpy as np
import pytest

from stationlab.llm.whitening import Spectrum, rank_one_update, whitened_components


def scatter(x):
    centred = x - x.mean(axis=0)
    return centred.T @ centred


@pytest.mark.parametrize("kind", ["normal", "flat", "copies", "scaled"])
def test_rank_one_updates_give_the_spectrum(kind):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(150, 12))
    if kind == "flat":
        x[:, 5:] = 0
    elif kind == "copies":
        x[20:] = x[rng.integers(0, 4, 130)]
    elif kind == "scaled":
        x *= 10.0 ** np.arange(-6, 6)
    left, right = Spectrum.empty(12), Spectrum.empty(12)
    for i, row in enumerate(x):
        (left if i < 70 else right).add(row)
    left.join(right)
    values, vectors = left.values, left.vectors
    largest = np.linalg.eigvalsh(scatter(x))[-1]
    assert left.n == 150 and np.allclose(left.mean, x.mean(axis=0), atol=1e-9 * np.sqrt(largest))
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-11)
    assert np.allclose(vectors * values @ vectors.T, scatter(x), atol=1e-11 * largest)


def test_update_of_equal_eigenvalues():
    values, vectors = rank_one_update(np.ones(4), np.eye(4), np.array([1.0, -2.0, 0.0, 2.0]))
    assert np.allclose(values, [1, 1, 1, 10]) and np.allclose(np.abs(vectors[:, -1]), [1 / 3, 2 / 3, 0, 2 / 3])


def test_matches_the_covariance_in_memory(spark):
    rng = np.random.default_rng(7)
    x = (rng.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1] * 20).astype(int)
    x[250:] = x[0]  # copies count once
    rows = [(i, v.tolist(), i) for i, v in enumerate(x)] + [(900, None, 1), (901, [5], 1), (901, [5, 0, 0, 0, 0, 0], 1)]
    got = whitened_components(spark.createDataFrame(rows, "vec_id long, terms array<long>, n int").repartition(5))
    full = {i: np.array(v + [0] * (6 - len(v))) for i, v, _ in rows if v}
    fit = np.unique(np.array(list(full.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(scatter(fit) / n)
    seen = {}
    for r in got.collect():
        axis, value = vectors[:, -r.component], values[-r.component]
        assert r.n == n and r.deviation == ((n * full[r.vec_id] - sums) ** 2).sum() and r.identity_error < 1e-9
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9)
        expected = (full[r.vec_id] - sums / n) @ axis / np.sqrt(value)
        sign = seen.setdefault(r.component, np.sign(expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
    assert got.count() == 302 * 4


def test_odd_tables(spark):
    schema = "vec_id string, terms array<long>"
    assert whitened_components(spark.createDataFrame([], schema)).count() == 0
    assert whitened_components(spark.createDataFrame([("a", None)], schema)).count() == 0
    same = whitened_components(spark.createDataFrame([("a", [3, 4]), (None, [3, 4])], schema)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 1, 0, None, None), (2, 1, 0, None, None)] * 2
    large = whitened_components(spark.createDataFrame([("a", [2**40]), ("b", [0])], schema)).collect()
    assert [(r.vec_id, r.deviation, abs(r.whitened)) for r in large] == [("a", None, 1.0), ("b", None, 1.0)]

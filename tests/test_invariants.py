"""Properties: results do not depend on partitioning or batching, and the
scalable fills equal brute-force definitions."""

import datetime as dt
import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationlab.operators import impute, prepare
from stationlab.operators.model import fit_logistic

SCHEMA = "row_id long, region string, Date date, x double"
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", None]), st.integers(1, 5), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=25,
)


def _frame(spark, raw):
    rows = [(i + 1, r, dt.date(2020, 1, d), None if x is None else float(x)) for i, (r, d, x) in enumerate(raw)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def _series(rows, forward):
    """Nearest earlier (or later) non-NULL value per region, by (Date, row_id)."""
    out = {}
    for rid, reg, d, x in rows:
        if x is not None or reg is None:
            out[rid] = x
            continue
        same = [r for r in rows if r[1] == reg and r[3] is not None]
        key = (d, rid)
        cand = [r for r in same if ((r[2], r[0]) < key if forward else (r[2], r[0]) > key)]
        cand.sort(key=lambda r: (r[2], r[0]))
        out[rid] = (cand[-1][3] if forward else cand[0][3]) if cand else None
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=rows_strategy)
def test_directional_fills_match_brute_force(spark, raw):
    rows, df = _frame(spark, raw)
    for forward in (True, False):
        fill = impute.forward_fill if forward else impute.backward_fill
        got = dict(fill(df.repartition(3), ["x"], ["region"], "Date", "row_id").select("row_id", "x").collect())
        assert got == _series(rows, forward)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=rows_strategy)
def test_series_fill_matches_brute_force(spark, raw):
    rows, df = _frame(spark, raw)
    step1 = []
    for rid, reg, d, x in rows:
        vals = [r[3] for r in rows if r[1] == reg and r[2] == d and r[3] is not None]
        step1.append((rid, reg, d, x if x is not None or reg is None or not vals else sum(vals) / len(vals)))
    f = _series(step1, True)
    step2 = [(rid, reg, d, f[rid]) for rid, reg, d, _ in step1]
    expected = _series(step2, False)
    got = dict(impute.series_fill(df.repartition(2), ["x"], ["region"]).select("row_id", "x").collect())
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None and v is None) or math.isclose(got[k], v, rel_tol=1e-12, abs_tol=1e-12)


def test_exact_split_is_deterministic_and_minimal(spark):
    ids = random.Random(7).sample(range(1, 10**9), 997)
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    a = dict(prepare.exact_split(df, prefix_digits=2).collect())
    b = dict(prepare.exact_split(df.repartition(7), prefix_digits=3).collect())
    assert a == b
    by_hash = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    k = math.ceil(0.2 * len(ids))
    assert {i for i, s in a.items() if s == "test"} == set(by_hash[:k])


def test_exact_split_counts_in_integers(spark):
    df = spark.createDataFrame([(i,) for i in range(35)], "row_id long")
    assert prepare.exact_split(df).where("split = 'test'").count() == 7


def test_threshold_split_depends_only_on_key(spark):
    df = spark.createDataFrame([(i,) for i in range(200)], "row_id long")
    a = dict(prepare.threshold_split(df).collect())
    b = dict(prepare.threshold_split(df.repartition(5)).collect())
    assert a == b
    for i, s in a.items():
        h = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        assert (s == "test") == (h < 858993459)


def _newton_logistic(X, y, w, iters=50):
    n, p = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(p + 1)
    pen = np.eye(p + 1)
    pen[0, 0] = 0.0
    s = np.where(y > 0.5, 1.0, -1.0)
    for _ in range(iters):
        m = A @ beta
        sig = 1.0 / (1.0 + np.exp(s * m))
        grad = pen @ beta - A.T @ (w * s * sig)
        hess = pen + (A * (w * sig * (1 - sig))[:, None]).T @ A
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_fit_matches_newton_solve(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(400, 3))
    y = (X @ np.array([1.5, -2.0, 0.3]) + rng.normal(size=400) > 0.8).astype(float)
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    rows = [(float(a), float(b), float(c), float(t), float(u)) for (a, b, c), t, u in zip(X, y, w)]
    df = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, label double, weight double")
    model = fit_logistic(df, ["f0", "f1", "f2"], "label", "weight")
    expected = _newton_logistic(X, y, w)
    assert model.intercept == pytest.approx(expected[0], abs=1e-5)
    assert list(model.coefficients) == pytest.approx(list(expected[1:]), abs=1e-5)

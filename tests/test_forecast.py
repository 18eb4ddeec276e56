"""Saved state, fits by group, positions and the label audit, against results worked out in memory."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.operators import impute
from stationlab.plans import forecast
from stationlab.plans.features import impute_measure_series
from stationlab.plans.tables import StationTables
from tests.test_invariants import SCHEMA


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def test_fitted_series_fill_equals_joining_alone(spark):
    rng = random.Random(5)
    fitted = [(i, rng.choice("AB"), day(rng.randint(3, 12)), rng.choice([None, float(rng.randint(0, 9))])) for i in range(30)]
    new = [(100 + i, region, day(i % 16), None) for i, region in enumerate("A" * 16 + "B" * 16 + "C")] + [(200, None, day(5), None), (201, "A", day(5), 7.0)]
    model = impute.SeriesFillModel.fit(spark.createDataFrame(fitted, SCHEMA), ["x"], ["region"])
    got = dict(model.transform(spark.createDataFrame(new, SCHEMA)).select("row_id", "x").collect())
    for row in new:
        region, date, value = row[1:]
        series = sorted((r[2], r[0], r[3]) for r in fitted if r[1] == region)
        means = {d: sum(v) / len(v) for d in {s[0] for s in series} if (v := [s[2] for s in series if s[0] == d and s[2] is not None])}
        known = [(d, i, means[d] if v is None else v) for d, i, v in series if d in means]
        before, after = [k for k in known if k[0] < date], [k for k in known if k[0] > date]
        expected = value if value is not None else means[date] if date in means else before[-1][2] if before else after[0][2] if after else None
        assert got[row[0]] == pytest.approx(expected) if expected is not None else got[row[0]] is None


def test_forecast_is_the_same_alone_and_in_company(spark, small_dir):
    t = StationTables(spark, small_dir)
    forecaster = forecast.saved_forecaster(spark, small_dir)
    latest = forecast.latest_records(t)
    together = {r.row_id: r for r in forecast.forecast_rows(forecaster, t, latest).collect()}
    assert len({r.station for r in together.values()}) == len(together) > 10
    for key in sorted(together)[:3]:
        alone = forecast.forecast_rows(forecaster, t, latest.where(F.col("row_id") == key)).first()
        assert alone.probability == pytest.approx(together[key].probability, abs=1e-12)
        assert (alone.prediction == "Yes") == (alone.probability > 0.5)


def newton(x, y, w):
    x, b = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    ridge = np.append(np.ones(x.shape[1] - 1), 0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + np.diag(ridge), (w * (p - y)) @ x + ridge * b)
    return b


def test_groups_are_fitted_on_their_own_rows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group, slope, n in (("a", 5.0, 200), ("b", -1.0, 90), (None, 0.0, 40)):
        x = rng.normal(size=(n, 2))
        y = (slope * x[:, 0] + rng.normal(size=n) > 1).astype(float)
        rows += [(group, float(label), *map(float, v)) for v, label in zip(x, y)]
    rows += [("one class", 1.0, 0.5, 0.5)] * 3
    df = spark.createDataFrame(rows, "region string, label double, f0 double, f1 double").repartition(5)
    got = {}
    for r in forecast.fit_by_group(df, "region", ["f0", "f1"]).collect():
        got.setdefault(r.region, {})[r.feature] = r.coefficient
        assert r.rows == sum(1 for row in rows if row[0] == r.region)
    assert got.pop("one class") == {"f0": None, "f1": None, "intercept": None}
    for group, coefficients in got.items():
        y, x = np.array([r[1] for r in rows if r[0] == group]), np.array([r[2:] for r in rows if r[0] == group])
        expected = newton(x, y, np.where(y > 0, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum()))))
        assert [coefficients[f] for f in ("f0", "f1", "intercept")] == pytest.approx(expected, abs=1e-6)


def test_calibration_bands(spark):
    rows = [(i, (i * 7 % 23) / 23, float(i % 3 == 0)) for i in range(23)]
    got = {r.band: r for r in forecast.calibration(spark.createDataFrame(rows, "row_id long, probability double, label double")).collect()}
    ranked = sorted(rows, key=lambda r: (r[1], r[0]))
    for band in range(10):
        own = [r for i, r in enumerate(ranked) if 10 * i // 23 == band]
        assert got[band].rows == len(own) and math.isclose(got[band].rain_share, sum(r[2] for r in own) / len(own))
        assert math.isclose(got[band].mean_probability, sum(r[1] for r in own) / len(own))
    assert forecast.calibration(spark.createDataFrame([], "row_id long, probability double, label double")).count() == 0


def test_test_rows_filled_from_training_rows_alone(spark, small_dir):
    own = {r.row_id: r for r in impute_measure_series(spark, small_dir).collect()}
    shared = {r.row_id: r for r in impute_measure_series(spark, small_dir, stats_from="train").collect()}
    assert own.keys() == shared.keys()
    train = [k for k, r in own.items() if r.split == "train"]
    assert all(own[k].Sunshine == pytest.approx(shared[k].Sunshine) if own[k].Sunshine is not None else shared[k].Sunshine is None for k in train)
    assert any(own[k].Sunshine != shared[k].Sunshine for k in own.keys() - set(train))
    with pytest.raises(ValueError, match="stats_from"):
        impute_measure_series(spark, small_dir, stats_from="test")

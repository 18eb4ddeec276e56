"""The yearly backtest against preparing and fitting a single year the plain way."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.plans.backtest import yearly_backtest
from stationlab.plans.features import RainFeatures, enriched_rows, model_inputs
from stationlab.plans.tables import StationTables
from tests.test_forecast import newton


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    t = StationTables(spark, small_dir)
    return enriched_rows(t), t.compass_points()


@pytest.fixture(scope="module")
def scores(tables):
    return {r.year: r for r in yearly_backtest(*tables).collect()}


@pytest.mark.parametrize("year", [2011, 2016])
def test_matches_a_fit_of_one_year(tables, scores, year):
    enriched, compass = tables
    by_year = lambda df: df.withColumn("split", F.when(F.year("Date") < year, "train").otherwise("test"))
    # Rows of later years only add their categories, without a day of their own.
    pipe, rows = RainFeatures.fit_transform(enriched.where(F.year("Date") <= year), compass, split=by_year)
    table = model_inputs(rows).toPandas()
    x, y, train = table[pipe.feature_columns()].to_numpy(), table["label"].to_numpy(), (table["split"] == "train").to_numpy()
    rain = y[train].sum()
    c = newton(x[train], y[train], np.where(y[train] > 0, train.sum() / (2 * rain), train.sum() / (2 * (train.sum() - rain))))
    predicted, actual = x[~train] @ c[:-1] + c[-1] > 0, y[~train] > 0
    got = scores[year]
    assert (got.train_rows, got.test_rows) == (train.sum(), (~train).sum())
    assert got.accuracy == pytest.approx((predicted == actual).mean(), abs=0.005)
    assert got.precision == pytest.approx((predicted & actual).sum() / predicted.sum(), abs=0.01)
    assert got.recall == pytest.approx((predicted & actual).sum() / actual.sum(), abs=0.01)
    assert got.f1 == pytest.approx(2 * got.precision * got.recall / (got.precision + got.recall))


def test_later_years_change_nothing(tables, scores):
    enriched, compass = tables
    changed = enriched.withColumns({
        "MaxTemp": F.when(F.year("Date") >= 2015, F.lit(99.0)).otherwise(F.col("MaxTemp")),
        "RainTomorrow": F.when(F.year("Date") >= 2015, F.lit("Yes")).otherwise(F.col("RainTomorrow")),
    })
    again = {r.year: r for r in yearly_backtest(changed, compass).collect()}
    assert {y: r for y, r in again.items() if y < 2015} == {y: r for y, r in scores.items() if y < 2015}


def test_one_class_and_one_year(tables):
    enriched, compass = tables
    dry = enriched.where((F.year("Date") > 2010) | (F.col("RainTomorrow") == "No")).where(F.year("Date") < 2012)
    got = {r.year: r for r in yearly_backtest(dry, compass).collect()}
    first = min(got)
    assert (got[first].accuracy, got[first].precision, got[first].recall, got[first].f1) == (None,) * 4 and got[first].test_rows > 0
    assert yearly_backtest(enriched.where(F.year("Date") == 2012), compass).count() == 0

"""The rain model tested as it would be used: trained on all earlier years, then asked about the next.

No year is prepared again for each later one. Whatever depends on the training
years (means and deviations, most frequent values, class sizes) is kept per year and
added up. Rows are written once, with gaps where the value depends on the training
years, and all years' models are fitted in the same passes over them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions import compass_degrees, compass_map, cyclic_components, encode_binary
from stationlab.operators import impute
from stationlab.operators.newton import Share, fit_logistic_models
from stationlab.operators.prepare import OneHotModel
from stationlab.plans.features import enriched_rows
from stationlab.plans.tables import StationTables
from stationlab.runtime import collect_bounded, cut_lineage
from stationlab.schema import CLOUD_MEASURES, MEASURES, MODE_FILLED, SERIES_MEASURES, TARGET, WIND_DIRECTIONS

# Bounds of what is collected: years, regions, and values of a column filled with its most frequent one.
MAX_YEARS, MAX_REGIONS, MAX_VALUES = 500, 1000, 100_000


@dataclass
class YearModel:
    """What the years before ``year`` say about its features."""

    year: int
    train_rows: int
    weights: np.ndarray  # of a row without and with rain
    shift: np.ndarray  # per feature: mean and deviation, or 0 and 1
    scale: np.ndarray
    gap: np.ndarray  # per feature: what a gap takes
    opening: dict  # per region: what gaps before a measure's first value take in training

    def features(self, x: np.ndarray, regions: np.ndarray | None = None) -> np.ndarray:
        """Scaled features of rows with gaps (NaN); training rows come with their regions."""
        filled = np.where(np.isnan(x), self.gap, x)
        if regions is not None:
            for region in set(regions) & self.opening.keys():
                own = regions == region
                filled[own] = np.where(np.isnan(x[own]), self.opening[region], x[own])
        return (filled - self.shift) / self.scale


def wind_features(direction: Column, compass: Column) -> list[Column]:
    """Sine and cosine; 0 for what is no compass point, and a gap for a missing direction."""
    return [F.when(direction.isNotNull(), F.coalesce(part, F.lit(0.0))) for part in cyclic_components(compass_degrees(direction, compass))]


def feature_table(rows: DataFrame, onehot: OneHotModel, compass: Column) -> DataFrame:
    """year, region, label and x: the features in order, with gaps."""
    wind = [part for c in WIND_DIRECTIONS for part in wind_features(F.col(c), compass)]
    x = [F.col(c) for c in [*MEASURES, "rain_today", *onehot.output_columns()]] + wind
    gaps = F.array(*[F.coalesce(c.cast("double"), F.lit(float("nan"))) for c in x])
    return onehot.transform(rows).select("year", "region", encode_binary(TARGET).alias("label"), gaps.alias("x"))


def yearly_moments(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per year, for each measure: count, mean and sum of squared distances from the mean."""
    wanted = [F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), (F.var_pop(c) * F.count(c)).alias("squares")) for c in MEASURES]
    found = collect_bounded(rows.groupBy("year").agg(F.array(*wanted).alias("m")), MAX_YEARS, "years")
    return {r["year"]: np.array([[m["n"], m["mean"] or 0.0, m["squares"] or 0.0] for m in r["m"]]) for r in found}


def add_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together."""
    n = a[:, 0] + b[:, 0]
    part, apart = b[:, 0] / np.maximum(n, 1), b[:, 1] - a[:, 1]
    return np.column_stack([n, a[:, 1] + apart * part, a[:, 2] + b[:, 2] + apart**2 * part * a[:, 0]])


def yearly_values(rows: DataFrame) -> dict[int, list[Counter]]:
    """Per year, how often each column filled with its most frequent value has which value."""
    held = [F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("value")) for i, c in enumerate(MODE_FILLED)]
    found = rows.select("year", F.explode(F.array(*held)).alias("v")).where("v.value is not null").groupBy("year", "v.i", "v.value").count()
    counts: dict[int, list[Counter]] = {}
    for year, i, value, n in collect_bounded(found, MAX_VALUES, "values to choose the most frequent from"):
        kind = str if MODE_FILLED[i] in WIND_DIRECTIONS else float
        counts.setdefault(year, [Counter() for _ in MODE_FILLED])[i][kind(value)] += n
    return counts


def opening_values(buckets: DataFrame) -> dict[str, list[tuple[int, float] | None]]:
    """Per region and measure: the year of the first day with a value, and the value that earlier gaps take from it."""
    first = [F.min_by(F.struct(F.year("Date").alias("year"), F.coalesce(f"_first_{i}", f"_mean_{i}").alias("value")),
                      F.when(F.col(f"_mean_{i}").isNotNull(), F.col("Date"))) for i in range(len(SERIES_MEASURES))]
    rows = collect_bounded(buckets.groupBy("region").agg(F.array(*first).alias("first")), MAX_REGIONS, "regions")
    return {r["region"]: [None if f is None else (f["year"], f["value"]) for f in r["first"]] for r in rows}


def year_models(onehot: OneHotModel, moments: dict, values: dict, labels: dict, opening: dict, directions: dict) -> list[YearModel]:
    """One for each year but the first, from sums over the years before it."""
    years, models = sorted(labels), []
    others = ["rain_today", *onehot.output_columns()]
    total, counts, classes = np.zeros((len(MEASURES), 3)), [Counter() for _ in MODE_FILLED], np.zeros(2)
    for before, year in zip(years, years[1:]):
        total = add_moments(total, moments[before])
        for have, more in zip(counts, values.get(before, counts)):
            if have is not more:
                have.update(more)
        classes = classes + labels[before]
        mean, deviation = total[:, 1], np.sqrt(total[:, 2] / np.maximum(total[:, 0], 1))
        # The most frequent value, ties to the smallest.
        top = {c: min(have, key=lambda v: (-have[v], v.encode() if isinstance(v, str) else v)) if have else None
               for c, have in zip(MODE_FILLED, counts)}
        wind = [part for c in WIND_DIRECTIONS for part in directions.get(top[c], (0.0, 0.0))]
        gap = [top[c] if c in CLOUD_MEASURES and top[c] is not None else m for c, m in zip(MEASURES, mean)]
        gap = np.array([*gap, top["rain_today"] or 0.0, *[0.0] * (len(others) - 1), *wind])
        at = {}
        for region, first in opening.items():
            at[region] = gap.copy()
            for c, f in zip(SERIES_MEASURES, first):
                if f is not None and f[0] < year:
                    at[region][MEASURES.index(c)] = f[1]
        rest = len(gap) - len(MEASURES)
        with np.errstate(divide="ignore"):
            weights = classes.sum() / (2 * classes)
        models.append(YearModel(year, int(classes.sum()), weights, np.append(mean, np.zeros(rest)),
                                np.append(np.where(deviation > 0, deviation, 1.0), np.ones(rest)), gap, at))
    return models


def fit_years(train: DataFrame, models: list[YearModel], features: int) -> np.ndarray:
    """Coefficients of each year's model, all fitted in the same passes; NaN without two classes."""

    def shares(batch: pa.RecordBatch) -> Iterator[Share]:
        years, y = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
        regions = np.array(batch.column(1).to_pylist(), object)
        x = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
        for i, m in enumerate(models):
            used = years < m.year
            if used.any() and np.isfinite(m.weights).all():
                yield i, m.features(x[used], regions[used]), y[used], m.weights[y[used].astype(int)]

    return fit_logistic_models(train, shares, len(models), features)


def predicted_counts(test: DataFrame, models: list[YearModel], coefficients: np.ndarray) -> DataFrame:
    """year, rain, predicted and rows: how many rows of each year have which label and prediction (null without a model)."""
    by_year = {m.year: (m, c) for m, c in zip(models, coefficients)}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            years, y = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            x = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
            for year in set(years) & by_year.keys():
                m, c = by_year[year]
                own = years == year
                if np.isnan(c).any():
                    counts.update((int(year), rain, None) for rain in y[own] > 0)
                else:
                    counts.update((int(year), rain, rained) for rain, rained in zip(y[own] > 0, m.features(x[own]) @ c[:-1] + c[-1] > 0))
        if counts:
            year, rain, predicted = zip(*counts)
            yield pa.RecordBatch.from_pydict({
                "year": pa.array(year, pa.int32()), "rain": pa.array(map(bool, rain)),
                "predicted": pa.array([None if p is None else bool(p) for p in predicted], pa.bool_()), "rows": pa.array(counts.values(), pa.int64())})

    return test.mapInArrow(predict, "year int, rain boolean, predicted boolean, rows long")


def yearly_backtest(enriched: DataFrame, compass_points: DataFrame) -> DataFrame:
    """Scores of each year but the first, by the model of the years before it: accuracy, and precision, recall and F1 of rain.

    ``enriched`` holds enriched labelled rows; those without a date take no part.
    Preparation and fit are those of the rain model with the years as its split,
    except that indicators cover the categories of all rows. Later years don't
    affect a year's result. If the years before hold one class, the scores are null.
    """
    rows = enriched.where(F.col("Date").isNotNull()).withColumn("year", F.year("Date"))
    onehot, compass = OneHotModel.fit(rows, ["season", "region"]), compass_map(compass_points)
    points = compass_points.select("direction", *wind_features(F.col("direction"), compass))
    directions = {r[0]: (r[1], r[2]) for r in collect_bounded(points, 1024, "compass points")}

    # A day lies in one year, so its most frequent values are the same whatever the training years.
    modes = impute.group_modes(rows, MODE_FILLED, ["region", "Date"])
    voted = cut_lineage(
        rows.join(modes, ["region", "Date"], "left").withColumns({c: F.coalesce(c, f"_mode_{i}") for i, c in enumerate(MODE_FILLED)})
        .select(*rows.columns), "filled-by-day")
    # In training, a gap takes its day's mean or the last value before; only gaps before the first value depend on the years.
    series = impute.SeriesFillModel.fit(rows, SERIES_MEASURES, ["region"])
    train = cut_lineage(feature_table(series.transform(voted, backward=False), onehot, compass), "backtest-train")
    own_year = impute.series_fill(rows, SERIES_MEASURES, ["region", "year"])
    test = cut_lineage(feature_table(own_year, onehot, compass), "backtest-test")

    labels = {r[0]: np.array([r[1] - r[2], r[2]], float) for r in collect_bounded(
        train.groupBy("year").agg(F.count(F.lit(1)), F.sum("label")), MAX_YEARS, "years")}
    models = year_models(onehot, yearly_moments(rows), yearly_values(voted), labels, opening_values(series.buckets), directions)
    schema = "year int, train_rows long, test_rows long, accuracy double, precision double, recall double, f1 double"
    if not models:
        return rows.sparkSession.createDataFrame([], schema)
    coefficients = fit_years(train, models, len(models[0].gap))

    hits = lambda rain, predicted: F.coalesce(F.sum(F.when((F.col("rain") == rain) & (F.col("predicted") == predicted), F.col("rows"))), F.lit(0))
    sizes = F.create_map(*[F.lit(v) for m in models for v in (m.year, m.train_rows)])
    scored = predicted_counts(test, models, coefficients).groupBy("year").agg(
        F.sum("rows").alias("test_rows"), F.count("predicted").alias("_scored"),
        hits(True, True).alias("_tp"), hits(False, True).alias("_fp"), hits(True, False).alias("_fn"), hits(False, False).alias("_tn"))
    ratio = lambda part, whole: F.when(F.col("_scored") > 0, F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0)))
    tp, fp, fn, tn = (F.col(c) for c in ("_tp", "_fp", "_fn", "_tn"))
    return scored.select(
        "year", F.element_at(sizes, F.col("year")).cast("long").alias("train_rows"), "test_rows",
        ratio(tp + tn, F.col("test_rows")).alias("accuracy"), ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def rain_model_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year but the first, how well the rain model of all earlier years predicts it."""
    t = StationTables(spark, data_dir)
    return yearly_backtest(enriched_rows(t), t.compass_points())

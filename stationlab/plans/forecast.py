"""Using the fitted rain model: forecasts from saved state, its calibration, and fits per region."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import clean, model
from stationlab.operators.newton import Share, fit_logistic_models
from stationlab.operators.prepare import SPLIT_TRAIN
from stationlab.operators.ranking import number_rows
from stationlab.operators.upsert import latest_per_key
from stationlab.plans.enrich import enrich_rows, station_region_table
from stationlab.plans.features import RainFeatures, fit_rain_model, model_inputs, prepared_features, scored_test_rows
from stationlab.plans.tables import StationTables
from stationlab.runtime import collect_bounded, cut_lineage, new_output_dir

# Regions that are fitted together; their sums pass through the driver.
MAX_REGIONS = 1000


class RainForecaster:
    """The fitted preparation and the fitted model, kept in one folder."""

    def __init__(self, features: RainFeatures, fitted: LogisticRegressionModel):
        self.features, self.fitted = features, fitted

    @classmethod
    def fit(cls, spark: SparkSession, data_dir: str) -> "RainForecaster":
        features, _, _, fitted = fit_rain_model(spark, data_dir)
        return cls(features, fitted)

    def save(self, spark: SparkSession, path: str) -> None:
        self.features.save(spark, f"{path}/features")
        self.fitted.write().save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RainForecaster":
        return cls(RainFeatures.load(spark, f"{path}/features"), LogisticRegressionModel.load(f"{path}/model"))

    def score(self, enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """row_id, ``keep``, probability and prediction of enriched rows, labelled or not."""
        rows = model_inputs(self.features.transform(enriched, keep))
        scored = model.predict(self.fitted, rows, self.features.feature_columns(), ["row_id", *keep])
        return scored.select("row_id", *keep, "probability", "prediction")


def saved_forecaster(spark: SparkSession, data_dir: str) -> RainForecaster:
    """Fit and save a forecaster, and return it as loaded from its folder."""
    path = new_output_dir(spark, "rain_forecaster")
    RainForecaster.fit(spark, data_dir).save(spark, path)
    return RainForecaster.load(spark, path)


def latest_records(t: StationTables) -> DataFrame:
    """Each canonical station's row with the latest date, ties to the latest arrival, then to the larger key."""
    rows = clean.canonicalize(t.observations(), t.station_aliases(), "Location", "station")
    return latest_per_key(rows, ["station"], ["Date", "ingested_at", "row_id"])


def forecast_rows(forecaster: RainForecaster, t: StationTables, rows: DataFrame) -> DataFrame:
    """Forecasts for feed rows that have a canonical ``station``."""
    rows = cut_lineage(rows, "rows-to-forecast")
    lookup = station_region_table(t, rows.select("station").distinct())
    return forecaster.score(enrich_rows(rows, t, lookup), ("station", "Date"))


def station_rain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day rain for every station from its latest record, by preparation and model as saved."""
    t = StationTables(spark, data_dir)
    scored = forecast_rows(saved_forecaster(spark, data_dir), t, latest_records(t))
    return scored.select("station", "Date", "row_id", "probability", "prediction")


def batch_rain_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain probability for every row without a usable RainTomorrow label, by preparation and model as saved."""
    t = StationTables(spark, data_dir)
    rows = clean.canonicalize(clean.unlabelled_rows(t.observations()), t.station_aliases(), "Location", "station")
    return forecast_rows(saved_forecaster(spark, data_dir), t, rows).select("row_id", "probability", "prediction")


def rain_probability_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Mean predicted probability and share of rain in bands of equally many test rows, from the least likely on."""
    scored = scored_test_rows(spark, data_dir).select("row_id", "probability", "label")
    return calibration(scored, bands)


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """band, rows, mean_probability and rain_share of rows with row_id, probability and label (0 or 1)."""
    ranked = number_rows(scored, [F.col("probability").asc(), F.col("row_id").asc()], "_rank")
    band = F.expr(f"cast({bands} * _rank div {max(1, ranked.count())} as int)")
    return ranked.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"), F.avg("label").alias("rain_share"))


def fit_by_group(rows: DataFrame, group: str, features: list[str], label: str = "label", max_groups: int = MAX_REGIONS) -> DataFrame:
    """Class-balanced logistic regressions of each group: group, feature, rows and coefficient.

    All groups are fitted in the same passes. A null group is one of its own. A
    group whose rows have a single class gets null coefficients.
    """
    counts = collect_bounded(rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.sum(label).alias("rain")), max_groups, f"groups of {group}")
    number = {r[group]: i for i, r in enumerate(counts)}
    size, rain = (np.array([float(r[c]) for r in counts]) for c in ("rows", "rain"))
    with np.errstate(divide="ignore"):
        weights = np.column_stack([size / (2 * (size - rain)), size / (2 * rain)])
    fits = np.isfinite(weights).all(axis=1)

    def shares(batch: pa.RecordBatch) -> Iterator[Share]:
        groups = np.array([number[g] for g in batch.column(0).to_pylist()])
        y, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
        x = np.column_stack(x)
        for g in np.unique(groups):
            if fits[g]:
                own = groups == g
                yield int(g), x[own], y[own], weights[g][y[own].astype(int)]

    found = fit_logistic_models(rows.select(group, label, *features), shares, len(counts), len(features))
    table = [(r[group], f, r["rows"], float(c) if fits[i] else None)
             for i, r in enumerate(counts) for f, c in zip([*features, "intercept"], found[i])]
    schema = f"{group} {rows.schema[group].dataType.simpleString()}, feature string, rows long, coefficient double"
    return rows.sparkSession.createDataFrame(table, schema)


def rain_model_coefficients_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rain model fitted separately in each region, on the shared preparation."""
    pipe, feats = prepared_features(spark, data_dir, keep=("region",))
    regional = set(pipe.onehot.output_columns("region"))
    features = [c for c in pipe.feature_columns() if c not in regional]
    train = model_inputs(feats).where(F.col("split") == SPLIT_TRAIN).select("region", "label", *features)
    return fit_by_group(cut_lineage(train, "regional-features"), "region", features)

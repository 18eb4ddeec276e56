"""Model preparation, training and evaluation on enriched observations.

The enriched rows are written once to the checkpoint folder; the split is a
pure comparison on a seeded hash (no join), scaling and modes are fitted on
train rows, and the series fill works on per-(split, region, day) tables, so
the feed is shuffled only by fine-grained keys.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions import compass_map, encode_binary
from stationlab.operators import clean, impute, metrics, model, prepare, profile
from stationlab.operators.prepare import SPLIT_TEST, SPLIT_TRAIN, OneHotModel, StandardScalerModel
from stationlab.operators.ranking import number_rows
from stationlab.plans.enrich import ENRICHED_COLUMNS, enrich, wind_cyclic_frame
from stationlab.plans.tables import StationTables
from stationlab.runtime import cut_lineage, new_output_dir, spread, stored_in_parts, write_parquet
from stationlab.schema import MEASURES, MODE_FILLED, SERIES_MEASURES, TARGET, WIND_DIRECTIONS

log = logging.getLogger("stationlab")

SEED = 42
TEST_FRACTION = 0.2
WIND_COMPONENTS = [f"{c}_{k}" for c in WIND_DIRECTIONS for k in ("sin", "cos")]


def enriched_rows(t: StationTables, *columns: str) -> DataFrame:
    """``columns`` (by default all) of the enriched labelled rows, materialised once for the multi-pass jobs.

    Only the bare scan is spread over the cluster: to count the partitions of a
    plan with shuffles, Spark would have to run them.
    """
    rows = enrich(t, obs=spread(t.observations()))
    return cut_lineage(rows.select("row_id", *columns) if columns else rows)


def split_rows(enriched: DataFrame) -> DataFrame:
    return prepare.exact_split(enriched, "row_id", SEED, TEST_FRACTION)


def _split_enriched(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return split_rows(enriched_rows(StationTables(spark, data_dir), *columns))


# --------------------------------------------------------------- splits


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, repeatable 80/20 split by seeded MD5 (seed 42)."""
    t = StationTables(spark, data_dir)
    # Enrichment keeps exactly the labelled rows (its lookups never add or drop
    # a row), so the split only needs their keys.
    rows = cut_lineage(clean.drop_unlabelled(t.observations()).select("row_id"), "labelled-keys", scan=True)
    return split_rows(rows).select("row_id", "split")


def hash_threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate-size 80/20 split decided per row by a hash threshold."""
    t = StationTables(spark, data_dir)
    labelled = clean.drop_unlabelled(t.observations()).select("row_id")
    return prepare.threshold_split(labelled, "row_id", SEED, TEST_FRACTION).select(
        "row_id", "split"
    )


# --------------------------------------------------------------- fitted statistics


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == SPLIT_TRAIN)


def standard_scale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _split_enriched(spark, data_dir, *MEASURES)
    scaler = StandardScalerModel.fit(_train(df), MEASURES)
    return scaler.transform(df).select("row_id", "split", *MEASURES)


def scaler_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population deviation per measure, persisted as a table."""
    df = _split_enriched(spark, data_dir, *MEASURES)
    scaler = StandardScalerModel.fit(_train(df), MEASURES)
    path = new_output_dir(spark, "scaler_fit_statistics")
    scaler.save(spark, path)
    return spark.read.parquet(path)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.class_weights(_train(_split_enriched(spark, data_dir, TARGET)), TARGET)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(_train(_split_enriched(spark, data_dir, *MEASURES)), MEASURES)


# --------------------------------------------------------------- imputation


def impute_categorical_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _split_enriched(spark, data_dir, "region", "Date", *MODE_FILLED)
    filled = impute.mode_fill(df, _train(df), MODE_FILLED, ["region", "Date"])
    return filled.select("row_id", "split", *MODE_FILLED)


def impute_measure_series(spark: SparkSession, data_dir: str, stats_from: str = "split") -> DataFrame:
    """The 14 non-cloud measures without gaps where their region has values.

    By default each split is filled from its own rows. With ``stats_from="train"``
    both are filled from the training rows, so test rows don't affect each other.
    """
    df = _split_enriched(spark, data_dir, "region", "Date", *SERIES_MEASURES)
    filled = cut_lineage(fill_series_by_split(df, stats_from, observed="observed"), "series-filled")
    impute.check_observed_kept(df, filled, SERIES_MEASURES)
    return filled.select("row_id", "split", *SERIES_MEASURES)


def fill_series_by_split(df: DataFrame, stats_from: str = "split", fallback: float | None = None,
                         observed: str | None = None) -> DataFrame:
    """The series fill of rows with a ``split``, from their own split or from the training rows."""
    if stats_from == "split":
        return impute.series_fill(df, SERIES_MEASURES, ["split", "region"], "Date", "row_id", fallback, observed)
    if stats_from != SPLIT_TRAIN:
        raise ValueError(f"stats_from must be 'split' or 'train', not {stats_from!r}")
    return impute.SeriesFillModel.fit(_train(df), SERIES_MEASURES, ["region"]).transform(df, fallback, observed)


def imputation_distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the 14 series-filled measures on training rows, before and
    after the fill, in the bins of the values before it."""
    df = _split_enriched(spark, data_dir, "region", "Date", *SERIES_MEASURES)
    after = impute.series_fill(df, SERIES_MEASURES, ["split", "region"], "Date", "row_id")
    return profile.histogram_shift(_train(df), _train(after), SERIES_MEASURES)


def _sunshine(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(StationTables(spark, data_dir)).select("row_id", "region", "Date", "Sunshine")


def region_day_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sunshine(spark, data_dir)
    return impute.group_mean_fill(df, ["Sunshine"], ["region", "Date"]).select("row_id", "Sunshine")


def region_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sunshine(spark, data_dir)
    return impute.forward_fill(df, ["Sunshine"], ["region"], "Date", "row_id").select("row_id", "Sunshine")


def region_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sunshine(spark, data_dir)
    return impute.backward_fill(df, ["Sunshine"], ["region"], "Date", "row_id").select("row_id", "Sunshine")


def region_season_rain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (region, season): rows, share followed by rain, and mean afternoon
    temperature after the three-step series fill within each region."""
    df = enrich(StationTables(spark, data_dir)).where(F.col("region").isNotNull()).select(
        "row_id", "region", "Date", "season", TARGET, "Temp3pm"
    )
    filled = impute.series_fill(df, ["Temp3pm"], ["region"], "Date", "row_id")
    return filled.groupBy("region", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(TARGET) == "Yes").cast("double")).alias("rain_share"),
        F.avg("Temp3pm").alias("mean_temp3pm"),
    )


def wind_dir_mode_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    df = enrich(StationTables(spark, data_dir)).where(F.col("region").isNotNull())
    return df.groupBy("region", "Date").agg(F.mode("WindGustDir", True).alias("mode"))


def wind_dir_global_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(StationTables(spark, data_dir)).agg(F.mode("WindGustDir", True).alias("mode"))


def region_series_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position in (region nulls last, Date, row_id) order."""
    df = enrich(StationTables(spark, data_dir)).select("row_id", "region", "Date")
    order = [F.col("region").asc_nulls_last(), F.col("Date").asc_nulls_last(), F.col("row_id").asc()]
    return number_rows(df, order).select("row_id", "region", "Date", (F.col("position") + 1).alias("seq"))


def season_region_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    df = enriched_rows(StationTables(spark, data_dir), "season", "region")
    enc = OneHotModel.fit(df, ["season", "region"])
    return enc.transform(df).select("row_id", *enc.output_columns())


def prepared_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of all enriched rows and of the training rows, before scaling and imputation.

    Both datasets are counted in the same pass.
    """
    df = _split_enriched(spark, data_dir).select(*ENRICHED_COLUMNS, "split")
    datasets = {"enriched": F.lit(True), "train": F.col("split") == SPLIT_TRAIN}
    counts, entries = [], []
    for d, (dataset, member) in enumerate(datasets.items()):
        counts.append(F.count_if(member).alias(f"_rows_{d}"))
        for i, c in enumerate(ENRICHED_COLUMNS):
            counts.append(F.count_if(member & F.col(c).isNull()).alias(f"_nulls_{d}_{i}"))
            entries.append(F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                                    F.col(f"_rows_{d}").alias("rows"), F.col(f"_nulls_{d}_{i}").alias("nulls")))
    return df.agg(*counts).select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").withColumn(
        "null_percent", F.try_divide(F.lit(100.0) * F.col("nulls"), F.col("rows")))


def remaining_gaps_after_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the feature columns that still have gaps after the mode fill
    and the series fill (no fallback), with wind components from the filled
    directions. An empty result means no gap remains."""
    t = StationTables(spark, data_dir)
    df = _split_enriched(spark, data_dir)
    df = impute.mode_fill(df, _train(df), MODE_FILLED, ["region", "Date"])
    df = impute.series_fill(df, SERIES_MEASURES, ["split", "region"], "Date", "row_id")
    df = wind_cyclic_frame(df, compass_map(t.compass_points()))
    checked = MEASURES + ["rain_today"] + WIND_COMPONENTS
    counts = df.groupBy("split").agg(*[F.count_if(F.col(c).isNull()).alias(f"_g{i}") for i, c in enumerate(checked)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_g{i}").cast("long").alias("nulls"))
                      for i, c in enumerate(checked)])
    return counts.select("split", F.explode(pairs).alias("_p")).select("split", "_p.*").where(F.col("nulls") > 0)


# --------------------------------------------------------------- full preparation


class RainFeatures:
    """Fits the preparation on labelled enriched rows and applies it.

    Order: one-hot fitted on all rows; exact split; scaler fitted on train;
    mode fill (train modes, scaled clouds); wind sine/cosine from the filled
    directions; series fill of the 14 non-cloud measures within each split (or,
    with ``stats_from="train"``, from the training rows alone); leftover measure
    gaps set to 0 (the scaled train mean).

    :meth:`save` writes all that was fitted; :meth:`load` gives a preparation
    for new rows that reads nothing else.
    """

    def __init__(self, onehot: OneHotModel, scaler: StandardScalerModel, modes: impute.ModeFillModel,
                 compass_points: DataFrame, scaled_train: DataFrame | None = None):
        self.onehot, self.scaler, self.modes = onehot, scaler, modes
        self.scaled_train, self.compass_points = scaled_train, compass_points
        self.compass = compass_map(compass_points)

    @classmethod
    def fit_transform(cls, enriched: DataFrame, compass_points: DataFrame, keep: tuple[str, ...] = (),
                      stats_from: str = "split", split: Callable[[DataFrame], DataFrame] = split_rows) -> tuple["RainFeatures", DataFrame]:
        """The fitted preparation, and all rows prepared: row_id, split, label, ``keep`` and the features."""
        onehot = OneHotModel.fit(enriched, ["season", "region"])
        df = split(onehot.transform(enriched))
        scaler = StandardScalerModel.fit(_train(df), MEASURES)
        df = scaler.transform(df)
        modes = impute.ModeFillModel.fit(_train(df), MODE_FILLED, ["region", "Date"])
        fitted = cls(onehot, scaler, modes, compass_points, _train(df))
        df = fill_series_by_split(modes.transform(df), stats_from, fallback=0.0)
        return fitted, fitted._finish(df, ["row_id", "split", "label", *keep])

    @cached_property
    def series(self) -> impute.SeriesFillModel:
        """The training rows' series; only new rows need it."""
        return impute.SeriesFillModel.fit(self.scaled_train, SERIES_MEASURES, ["region"])

    def transform(self, enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Prepare new rows with the fitted state alone: a row comes out the same alone or among others."""
        df = self.modes.transform(self.scaler.transform(self.onehot.transform(enriched)))
        return self._finish(self.series.transform(df, fallback=0.0), ["row_id", *keep])

    def _finish(self, df: DataFrame, keep: list[str]) -> DataFrame:
        df = wind_cyclic_frame(df, self.compass)
        # Observed values are kept by construction (coalesce); the check that
        # matters here is that no gap reaches the model.
        checks = {
            c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"missing value of {c} reaches the model")))
            .otherwise(F.col(c))
            for c in MEASURES
        }
        df = df.withColumns(checks).withColumn("label", encode_binary(TARGET))
        return df.select(*keep, *self.feature_columns())

    def feature_columns(self) -> list[str]:
        return MEASURES + ["rain_today"] + self.onehot.output_columns() + WIND_COMPONENTS

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state as tables under ``path``."""
        state = json.dumps({"onehot": self.onehot.state(), "scaler": self.scaler.stats, "modes": self.modes.top})
        spark.createDataFrame([(state,)], "state string").coalesce(1).write.parquet(f"{path}/state")
        self.modes.group_table.write.parquet(f"{path}/group-modes")
        self.series.buckets.write.parquet(f"{path}/series")
        self.compass_points.write.parquet(f"{path}/compass-points")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RainFeatures":
        state = json.loads(spark.read.parquet(f"{path}/state").first()["state"])
        modes = impute.ModeFillModel(MODE_FILLED, ["region", "Date"], spark.read.parquet(f"{path}/group-modes"), state["modes"])
        fitted = cls(OneHotModel(**state["onehot"]), StandardScalerModel(state["scaler"]), modes,
                     spark.read.parquet(f"{path}/compass-points"))
        fitted.series = impute.SeriesFillModel(SERIES_MEASURES, ["region"], "Date", spark.read.parquet(f"{path}/series"))
        return fitted


def prepared_features(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> tuple[RainFeatures, DataFrame]:
    t = StationTables(spark, data_dir)
    return RainFeatures.fit_transform(enriched_rows(t), t.compass_points(), keep)


def prepare_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test feature rows, written partitioned by split."""
    _, feats = prepared_features(spark, data_dir)
    return write_parquet(feats, new_output_dir(spark, "prepare_model_features"), ["split"]).select(*feats.columns)


def model_inputs(feats: DataFrame) -> DataFrame:
    """The model takes a wind component that is NULL (a direction that is not
    a compass point) as 0."""
    return feats.fillna(0.0, subset=WIND_COMPONENTS)


def fit_rain_model(spark: SparkSession, data_dir: str):
    """Prepared features (written once) and the model fitted on their train rows."""
    pipe, feats = prepared_features(spark, data_dir)
    feats, in_parts = stored_in_parts(model_inputs(feats), "model-features")
    features = pipe.feature_columns()
    weighted, _ = model.with_class_weights(_train(in_parts), "label")
    fitted = model.fit_logistic(weighted, features, "label", "weight")
    return pipe, feats, features, fitted


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (and intercept) of the class-balanced L2 logistic model;
    the fitted model is saved under the output root."""
    _, _, features, fitted = fit_rain_model(spark, data_dir)
    fitted.write().save(new_output_dir(spark, "logistic_fit"))
    return model.coefficient_table(fitted, features)


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, features, fitted = fit_rain_model(spark, data_dir)
    test = feats.where(F.col("split") == SPLIT_TEST)
    return model.predict(fitted, test, features, ["row_id"]).select("row_id", "probability", "prediction")


def scored_test_rows(spark: SparkSession, data_dir: str, save_model_as: str | None = None) -> DataFrame:
    _, feats, features, fitted = fit_rain_model(spark, data_dir)
    if save_model_as:
        fitted.write().save(new_output_dir(spark, save_model_as))
    test = feats.where(F.col("split") == SPLIT_TEST)
    return model.predict(fitted, test, features, ["row_id", "label"]).withColumn(
        "actual", F.when(F.col("label") == 1.0, "Yes").otherwise("No")
    )


def rain_model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row counts of the rain model by actual and predicted class."""
    return metrics.confusion_counts(scored_test_rows(spark, data_dir), "actual", "prediction")


def rain_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored and unweighted accuracy of the rain model on the test rows."""
    return metrics.accuracy(scored_test_rows(spark, data_dir), "actual", "prediction")


def rain_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set classification report of the fitted model; the model and the
    metrics table are written under the output root."""
    scored = scored_test_rows(spark, data_dir, save_model_as="rain_model")
    report = metrics.classification_report(scored, "actual", "prediction")
    return write_parquet(report, new_output_dir(spark, "rain_model_evaluation"))

"""Profiling jobs over the raw feed and the enriched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions import is_label
from stationlab.operators import metrics, profile
from stationlab.plans.enrich import enrich
from stationlab.plans.tables import StationTables
from stationlab.runtime import cut_lineage, spread
from stationlab.schema import MEASURES, OBSERVATION_COLUMNS, TARGET

# Content columns for duplicate detection: everything but the ingest key and
# arrival time, so a re-sent copy counts as a duplicate.
CONTENT_COLUMNS = [c for c in OBSERVATION_COLUMNS if c not in ("row_id", "ingested_at")]


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return StationTables(spark, data_dir).observations()


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_profile(_obs(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(_obs(spark, data_dir))


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.columns_with_nulls(_obs(spark, data_dir))


def null_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_percent(_obs(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_count(_obs(spark, data_dir), CONTENT_COLUMNS)


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(_obs(spark, data_dir), "Location")


def distinct_location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_count(_obs(spark, data_dir), "Location").select(F.col("n").alias("locations"))


def approx_location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct spellings (about 1% relative error)."""
    obs = _obs(spark, data_dir)
    return obs.agg(F.approx_count_distinct("Location", 0.01).cast("long").alias("locations"))


def rain_tomorrow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(_obs(spark, data_dir), TARGET)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(_obs(spark, data_dir), MEASURES)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(_obs(spark, data_dir), MEASURES, accuracy=1000)


def observation_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ingest key (a top-n, not a scan-and-sort)."""
    return StationTables(spark, data_dir).raw_observations().orderBy("row_id").limit(n)


def _enriched_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows' measures, written once: the statistics below take two passes."""
    t = StationTables(spark, data_dir)
    return cut_lineage(enrich(t, obs=spread(t.observations())).select(*MEASURES), "enriched-measures")


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(_enriched_measures(spark, data_dir), MEASURES)


def measure_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.boxplot_stats(_enriched_measures(spark, data_dir), MEASURES)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long report: row count, gaps per column, duplicate rows, distinct
    spellings and target classes (stray tokens as their own class).

    Rows, every column's gaps and the distinct spellings come from a single
    aggregate pass; duplicates and classes add their own passes.
    """
    obs = _obs(spark, data_dir)
    cols = obs.columns
    wide = obs.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("Location").alias("_locations"),
        *[F.count_if(profile.missing(obs, c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    text = F.lit(None).cast("string")

    def entry(check, subject, value):
        return F.struct(F.lit(check).alias("check"), subject.alias("subject"), value.cast("long").alias("value"))

    entries = (
        [entry("rows", text, F.col("_rows"))]
        + [entry("nulls", F.lit(c), F.col(f"_n{i}")) for i, c in enumerate(cols)]
        + [entry("distinct_locations", text, F.col("_locations"))]
    )
    one_pass = wide.select(F.explode(F.array(*entries)).alias("_r")).select("_r.*")
    dups = profile.duplicate_count(obs, CONTENT_COLUMNS).select(
        F.lit("duplicates").alias("check"), text.alias("subject"), F.col("duplicates").alias("value")
    )
    classes = profile.value_counts(obs, TARGET).select(
        F.lit("class").alias("check"), F.col("value").alias("subject"), F.col("rows").alias("value")
    )
    return one_pass.unionByName(dups).unionByName(classes)


def persistence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where both RainToday and RainTomorrow are exact labels, with the
    persistence forecast (tomorrow repeats today)."""
    obs = _obs(spark, data_dir)
    both = obs.where(is_label("RainToday") & is_label(TARGET))
    return both.select(F.col(TARGET).alias("actual"), F.col("RainToday").alias("predicted"))


def persistence_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(persistence_rows(spark, data_dir), "actual", "predicted")


def persistence_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(persistence_rows(spark, data_dir), "actual", "predicted")


def persistence_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(persistence_rows(spark, data_dir), "actual", "predicted")


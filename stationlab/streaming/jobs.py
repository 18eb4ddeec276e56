"""Streaming ingest and running aggregates over the arriving feed.

Each ``start_*`` function starts a query and returns it; each ``read_*``
function reads the job's current result from its output folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlab.functions import is_label, nan_to_null, season_of
from stationlab.operators import clean
from stationlab.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, TARGET
from stationlab.sources.validation import validate
from stationlab.streaming.feed import _trigger, read_delta_log, start_delta_log


# ------------------------------------------------------------------ ingest


def start_stream_ingest(feed: DataFrame, compass: Column, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Validate arriving rows exactly as the batch ingest does and append them
    to ``out_dir`` partitioned by ``status`` (accepted / rejected, the latter
    with the first failing column). Spark's file sink commits each micro-batch
    through its metadata log, so the output is exactly-once across restarts."""
    checked = validate(feed, compass).withColumn(
        "status", F.when(F.col("reject_column").isNull(), "accepted").otherwise("rejected")
    )
    writer = (
        checked.writeStream.queryName("observation_stream_ingest").format("parquet")
        .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
        .partitionBy("status").outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def read_stream_ingest(spark: SparkSession, out_dir: str, status: str = "accepted") -> DataFrame:
    """Committed rows of the streaming ingest with the given status."""
    rows = spark.read.parquet(out_dir).where(F.col("status") == status)
    if status == "accepted":
        return rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])
    return rows.drop("status")


# ------------------------------------------------------------------ running aggregates


def _missing(c: str, dtype) -> Column:
    v = F.col(c)
    return (v.isNull() | F.isnan(v)) if isinstance(dtype, T.DoubleType) else v.isNull()


NULL_COUNT_SCHEMA = T.StructType([T.StructField(f"n_{c}", T.LongType()) for c in OBSERVATION_COLUMNS])


def start_null_counts(feed: DataFrame, out_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Running missing-value counts of every column (one state row)."""
    counts = feed.agg(*[F.count_if(_missing(f.name, f.dataType)).alias(f"n_{f.name}")
                        for f in OBSERVATION_SCHEMA.fields])
    return start_delta_log(counts, out_dir, checkpoint_dir, "streaming_null_counts", **trigger)


def read_null_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    wide = read_delta_log(spark, out_dir, [], NULL_COUNT_SCHEMA)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls")) for c in OBSERVATION_COLUMNS]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def with_regions(feed: DataFrame, aliases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stream-static joins: canonical station, then its region from the lookup
    (a static, size-checked broadcast side)."""
    canon = clean.canonicalize(feed, aliases, "Location", "station")
    return clean.attach_region(canon, lookup.select("station", "region"))


REGION_DAY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("Date", T.DateType()),
    T.StructField("rows", T.LongType()), T.StructField("mean_max_temp", T.DoubleType()),
])


def start_region_day_means(feed: DataFrame, aliases: DataFrame, lookup: DataFrame, out_dir: str,
                           checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Per (region, day): rows and mean MaxTemp, kept up to date however late a
    row arrives (no watermark: the state is bounded by regions x days)."""
    rows = with_regions(feed, aliases, lookup).where(F.col("region").isNotNull())
    agg = rows.groupBy("region", "Date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(nan_to_null("MaxTemp")).alias("mean_max_temp")
    )
    return start_delta_log(agg, out_dir, checkpoint_dir, "streaming_region_day_means", **trigger)


def read_region_day_means(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_delta_log(spark, out_dir, ["region", "Date"], REGION_DAY_SCHEMA)


RAIN_SHARE_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("rain_share", T.DoubleType()),
])


def start_rain_share(feed: DataFrame, aliases: DataFrame, lookup: DataFrame, out_dir: str,
                     checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Per (region, season): labelled rows and the share followed by rain."""
    rows = with_regions(feed.where(is_label(TARGET)), aliases, lookup).where(F.col("region").isNotNull())
    agg = rows.groupBy("region", season_of("Date").alias("season")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(TARGET) == "Yes").cast("double")).alias("rain_share"),
    )
    return start_delta_log(agg, out_dir, checkpoint_dir, "streaming_rain_share_by_region_season", **trigger)


def read_rain_share(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_delta_log(spark, out_dir, ["region", "season"], RAIN_SHARE_SCHEMA)

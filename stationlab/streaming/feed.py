"""Reading the arriving feed and the exactly-once sinks the jobs use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlab.operators.upsert import latest_per_key
from stationlab.schema import OBSERVATION_SCHEMA


def observation_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream: files are taken oldest first, with the declared schema."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def start_delta_log(updates: DataFrame, out_dir: str, checkpoint_dir: str, name: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run an update-mode aggregation, appending each micro-batch's changed rows
    to ``out_dir`` as ``batch_id=<n>/attempt=<id>`` folders.

    Nothing is ever overwritten or deleted. A batch re-run after a failure
    produces the same rows for the same keys, so :func:`read_delta_log`, which
    keeps the newest batch per key, gives the same table either way.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (
        updates.writeStream.queryName(name).outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_delta_log(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current table of a delta log: the newest row per key."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                               T.StructField("attempt", T.StringType())])
    deltas = spark.read.schema(full).option("basePath", out_dir).parquet(out_dir)
    if not keys:
        # A global aggregate: one key shared by every delta row.
        deltas = deltas.withColumn("_all", F.lit(0))
        keys = ["_all"]
    current = latest_per_key(deltas, keys, ["batch_id", "attempt"])
    return current.select(*[f.name for f in schema.fields])

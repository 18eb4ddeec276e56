"""Rendezvous hashing of records over weighted shards, in DataFrame functions only.

Each shard draws a score from the record's key; the highest score takes the
record. A shard's scores depend on no other shard, so adding one moves only the
records that the new shard wins, and removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.tables import rank_in_groups
from stationlab.runtime import load_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of each ``key``; shard i gets a share of weights[i] / sum(weights).

    The key is hashed as text, so 7 as an int and as a bigint go together. Null
    keys all go to one shard. Every weight must be above 0.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    text = key.cast("string")
    scores = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        scores.append(F.struct((F.lit(-float(weight)) / F.log(draw)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], rows_per_block: int = 10_000) -> DataFrame:
    """``df`` with ``shard`` and ``slot``, the record's place in its shard (from 0, without gaps).

    Rows with the same key share a shard. Columns of ``df`` named shard or slot
    are replaced. An empty table gives an empty table.
    """
    placed = df.withColumn("shard", rendezvous_shard(F.col(key), weights))
    others = [F.col(c) for c, kind in df.dtypes if c not in (key, "shard", "slot") and not kind.startswith(("map", "variant"))]
    return rank_in_groups(placed, "shard", F.col(key).cast("string"), [F.col(key), *others], "slot",
                          rows_per_block).withColumn("slot", F.col("slot") - 1)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over eight equal shards, and where each goes once there is a ninth.

    A null text counts as empty. ``size`` is the text's bytes plus one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", [1.0] * 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous_shard(F.col("doc_id"), [1.0] * 9).alias("grown_shard"))

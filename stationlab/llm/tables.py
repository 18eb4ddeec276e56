"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlab.runtime import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    The result no longer depends on the plan that made it, so it survives lost
    executors and is not computed twice by two readers.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """16 bytes that tell rows apart by doc_id and text: two hashes with different seeds.

    Hashes skip nulls, so which of the two columns is null counts as well. One hash
    of 64 bits would give some of a few billion rows the same key.
    """
    half = lambda seed: F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col("doc_id").isNull(), "doc_id", "text")), 16, "0")
    return F.unhex(F.concat(half(1), half(2)))


def rank_in_groups(df: DataFrame, group: str, key: Column, order: list[Column],
                   out: str, rows_per_block: int = 10_000) -> DataFrame:
    """Number the rows of each ``group`` (a column without nulls) from 1, without gaps.

    A group is dealt over blocks by the hash of ``key``; rows are numbered inside
    their block by ``order`` and shifted by the rows of the blocks before it. No
    task holds a whole group, however large the group is.
    """
    blocks = max(1, math.ceil(df.count() / rows_per_block))
    dealt = df.withColumn("__block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    sizes = dealt.groupBy(group, "__block").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group, "__block", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy(group, "__block").orderBy(*order))
    return (dealt.withColumn("__inside", inside)
            .join(offsets, [group, "__block"])
            .withColumn(out, F.col("__before") + F.col("__inside"))
            .drop("__block", "__inside", "__before"))


def table_of(column: pa.Array, size: int) -> np.ndarray:
    """A row for each list of numbers (none of them null), filled up with zeros."""
    lengths, values = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), size), values.dtype)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows

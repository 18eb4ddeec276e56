"""Mixing sources to target weights by systematic sampling, in DataFrame functions only.

Every document of a source is expected to appear target / size times. These
expected copies are summed along the source's documents, one random offset is
added, and a document is emitted once for each whole number its stretch of the
sum crosses. Documents run from short to long within each block, so the words
taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlab.llm.tables import rank_in_groups
from stationlab.runtime import load_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in ``text``, parted by ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to a table (source, source_size) with one row for each source.

    Sources in code-point order, null last, take ``weights`` in turn and share the
    sum of all sizes by them. No target exceeds ``most`` times its source's size;
    what is above goes to the others by weight. The share per unit of weight at
    which this settles is the highest that any ordering prefix of full sources
    leaves for the rest, so one window over the sources finds it. The table has a
    row for each source, not for each document.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    limits = (sizes.withColumn("__weight", F.get(listed, turn % len(weights)))
              .withColumn("__cap", F.col("source_size") * F.lit(float(most))))
    order = [F.col("__cap") / F.col("__weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))
    levels = limits.withColumn("__level", left / F.sum("__weight").over(rest))
    level = F.max("__level").over(everything)
    return (levels.withColumn("target", F.least(F.col("__cap"), level * F.col("__weight")))
            .drop("__weight", "__cap", "__level"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
                seed: int = 17, rows_per_block: int = 10_000) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times each row is taken.

    ``docs`` needs doc_id and source; columns with the four names are replaced.
    Null sources form a source of their own. Rows with equal columns are drawn
    separately. A source without words has target 0 and no copies. The same rows
    and seed give the same copies however the table is partitioned.
    """
    source_key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = docs.withColumns({"size": size, "__source": source_key})
    totals = sized.groupBy("__source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, most).select("__source", "source_size", "target")
    tie = F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if c != "size" and not kind.startswith(("map", "variant"))])
    ranked = rank_in_groups(sized.drop("source_size", "target", "copies"), "__source", F.col("doc_id"),
                            [F.col("size"), F.col("doc_id"), tie], "__rank", rows_per_block)
    # The offset has 20 binary digits, so adding it to a whole number is exact.
    offset = F.shiftrightunsigned(F.xxhash64(F.col("__source"), F.lit(seed)), 44) / F.lit(2.0**20)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    crossed = F.floor(F.col("__rank") * rate + offset) - F.floor((F.col("__rank") - 1) * rate + offset)
    return ranked.join(targets, "__source").withColumn("copies", crossed).drop("__source", "__rank")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as it is taken, with its own columns."""
    row = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    mixed = mix_sources(row, word_count(F.col("row.text")), **options)
    return (mixed.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("row.*"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mixture of the sources takes from each document, repeats counted."""
    docs = load_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(sized, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

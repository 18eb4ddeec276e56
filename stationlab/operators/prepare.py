"""Repeatable splits, standard scaling and one-hot indicator columns.

Fitted state (cut point, means and deviations, vocabularies) is small and is
the only thing that reaches the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.functions import hex_prefix_value, nan_to_null, split_hash
from stationlab.operators.clean import sanitize_mapping

SPLIT_TEST, SPLIT_TRAIN = "test", "train"


def threshold_split(df: DataFrame, key: str = "row_id", seed: int = 42, test_fraction: float = 0.2,
                    out: str = "split") -> DataFrame:
    """Fast split: a row is test when the first 8 hex digits of its seeded MD5,
    read as an unsigned integer, fall below ``floor(test_fraction * 2^32)``.

    Membership depends only on the key; the test share is approximate.
    """
    cut = math.floor(test_fraction * 2**32)
    h = hex_prefix_value(split_hash(key, seed), 8)
    return df.withColumn(out, F.when(h < F.lit(cut), SPLIT_TEST).otherwise(SPLIT_TRAIN))


def exact_split(df: DataFrame, key: str = "row_id", seed: int = 42, test_fraction: float = 0.2,
                out: str = "split", prefix_digits: int = 5) -> DataFrame:
    """Exact split: the ``ceil(test_fraction * n)`` rows with the smallest seeded
    MD5 (ties by key) are test, the rest train.

    Rows are counted per hash prefix (at most 16^prefix_digits buckets, with
    map-side partial counts). A window over that small table finds the bucket
    holding the cut; only that bucket's rows are ranked, to find the last test
    row. The split itself is then a comparison against that one (hash, key)
    pair: the feed is not joined, sorted or shuffled.
    """
    h = split_hash(key, seed)
    keyed = df.select(F.col(key).alias("_k"), h.alias("_h")).withColumn(
        "_b", hex_prefix_value(F.col("_h"), prefix_digits)
    )
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        "_b",
        "_n",
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    # ceil(test_fraction * n) in exact integer arithmetic (0.2 * 35 is not 7 in doubles).
    frac = Fraction(str(test_fraction))
    cum = cum.withColumn(
        "_k_test", F.expr(f"(_total * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")
    )
    cut_row = (
        cum.where((F.col("_cum") >= F.col("_k_test")) & (F.col("_cum") - F.col("_n") < F.col("_k_test")))
        .select("_b", (F.col("_k_test") - (F.col("_cum") - F.col("_n"))).alias("_rank"))
        .first()
    )
    if cut_row is None:
        # No row, or a test share of zero: everything is train.
        return df.withColumn(out, F.lit(SPLIT_TRAIN))
    bucket, rank = cut_row["_b"], cut_row["_rank"]
    last_test = (
        keyed.where(F.col("_b") == F.lit(bucket))
        .orderBy("_h", "_k")
        .select("_h", "_k")
        .limit(rank)
        .orderBy(F.col("_h").desc(), F.col("_k").desc())
        .first()
    )
    lh, lk = last_test["_h"], last_test["_k"]
    is_test = (h < F.lit(lh)) | ((h == F.lit(lh)) & (F.col(key) <= F.lit(lk)))
    return df.withColumn(out, F.when(is_test, SPLIT_TEST).otherwise(SPLIT_TRAIN))


class StandardScalerModel:
    """Per-column mean and population deviation fitted on training rows.

    A deviation of 0 scales by 1. Missing values (NULL or NaN) are skipped by
    the fit and stay NULL when transformed.
    """

    def __init__(self, stats: dict[str, dict]):
        self.stats = stats

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "StandardScalerModel":
        aggs = []
        for i, c in enumerate(columns):
            v = nan_to_null(c)
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        stats = {}
        for i, c in enumerate(columns):
            n, m, s = row[f"n{i}"], row[f"m{i}"], row[f"s{i}"]
            stats[c] = {
                "n": int(n),
                "mean": m,
                "std": s,
                "scale": None if s is None else (1.0 if s == 0 else s),
            }
        return cls(stats)

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, st in self.stats.items():
            if st["mean"] is None:
                exprs[c] = F.lit(None).cast("double")
            else:
                exprs[c] = (nan_to_null(c) - F.lit(st["mean"])) / F.lit(st["scale"])
        return df.withColumns(exprs)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "column_name string, n bigint, mean double, std double, scale double"
        rows = [(c, st["n"], st["mean"], st["std"], st["scale"]) for c, st in self.stats.items()]
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)


class OneHotModel:
    """Dense 0/1 indicator columns, one per category except the first.

    Categories are the distinct non-NULL values in binary string order, with a
    NULL value as one more category placed last and named ``null_name``.
    Column names are ``<column>_<category>`` with spaces and hyphens turned to
    underscores; colliding names fail the fit. A category not seen at fit time
    gives all zeros.
    """

    def __init__(self, categories: dict[str, list], null_name: str = "null"):
        self.categories = categories
        self.null_name = null_name
        names = []
        for c, cats in categories.items():
            names += [self._raw_name(c, v) for v in cats[1:]]
        self.names = sanitize_mapping(names)

    def _raw_name(self, column: str, value) -> str:
        return f"{column}_{self.null_name if value is None else value}"

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str], max_categories: int = 1000,
            null_name: str = "null") -> "OneHotModel":
        """One aggregate collects every column's vocabulary; a vocabulary
        larger than ``max_categories`` fails instead of reaching the driver."""
        aggs = []
        for i, c in enumerate(columns):
            aggs += [
                F.count_distinct(F.col(c)).alias(f"n{i}"),
                F.max(F.col(c).isNull().cast("int")).alias(f"z{i}"),
            ]
        sizes = df.agg(*aggs).first()
        for i, c in enumerate(columns):
            if (sizes[f"n{i}"] or 0) > max_categories:
                raise ValueError(f"categories of {c}: more than {max_categories}")
        vocab = df.agg(*[F.collect_set(F.col(c)).alias(f"v{i}") for i, c in enumerate(columns)]).first()
        cats = {}
        for i, c in enumerate(columns):
            present = sorted(vocab[f"v{i}"], key=lambda s: str(s).encode("utf-8"))
            if sizes[f"z{i}"]:
                present.append(None)
            cats[c] = present
        return cls(cats, null_name)

    def output_columns(self, *columns: str) -> list[str]:
        """Indicator names of ``columns``, by default of all encoded ones."""
        return [self.names[self._raw_name(c, v)] for c in columns or self.categories for v in self.categories[c][1:]]

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, cats in self.categories.items():
            for v in cats[1:]:
                hit = F.col(c).isNull() if v is None else F.coalesce(F.col(c) == F.lit(v), F.lit(False))
                exprs[self.names[self._raw_name(c, v)]] = hit.cast("double")
        return df.withColumns(exprs)

    def state(self) -> dict:
        """What the constructor takes, ready for JSON."""
        return {"categories": self.categories, "null_name": self.null_name}


def class_weights(df: DataFrame, label: str, n_classes: int = 2) -> DataFrame:
    """Balanced class weights: ``n / (n_classes * rows_of_class)`` per class present."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(
        F.col(label).alias("label"),
        "rows",
        (F.sum("rows").over(total) / (F.lit(float(n_classes)) * F.col("rows"))).cast(T.DoubleType()).alias("weight"),
    )

"""Classification metrics as small long-format DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, actual: str, predicted: str, labels=("No", "Yes")) -> DataFrame:
    """Counts by (actual, predicted) over the label grid, zero cells included."""
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    return grid.join(F.broadcast(counts), ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def accuracy(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: rows used and the unweighted share of correct predictions."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"),
    )


def classification_report(df: DataFrame, actual: str, predicted: str, labels=("No", "Yes")) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and
    weighted averages. 0/0 gives 0. All from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum((F.col(actual) == F.col(predicted)).cast("long")).alias("correct")]
    for i, lab in enumerate(labels):
        a, p = F.col(actual) == F.lit(lab), F.col(predicted) == F.lit(lab)
        aggs += [
            F.sum((a & p).cast("long")).alias(f"tp{i}"),
            F.sum(a.cast("long")).alias(f"act{i}"),
            F.sum(p.cast("long")).alias(f"pred{i}"),
        ]
    s = df.agg(*aggs)

    def ratio(num, den):
        return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")), F.lit(0.0))

    per = []
    for i, lab in enumerate(labels):
        prec, rec = ratio(f"tp{i}", f"pred{i}"), ratio(f"tp{i}", f"act{i}")
        f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
        per.append((lab, prec, rec, f1, F.coalesce(F.col(f"act{i}"), F.lit(0)).cast("long")))
    cols = s.select(
        *[e.alias(f"{k}{i}") for i, (_, pr, rc, f1, sup) in enumerate(per)
          for k, e in (("prec", pr), ("rec", rc), ("f1", f1), ("sup", sup))],
        F.col("n").alias("n"),
        F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")).alias("acc"),
    )
    k = len(labels)
    rows = []
    for i, lab in enumerate(labels):
        rows.append(F.struct(F.lit(lab).alias("row_label"), F.col(f"prec{i}").alias("precision"),
                             F.col(f"rec{i}").alias("recall"), F.col(f"f1{i}").alias("f1"),
                             F.col(f"sup{i}").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                         F.col("n").cast("long").alias("support")))

    def mean_of(prefix):
        return sum((F.col(f"{prefix}{i}") for i in range(k)), F.lit(0.0)) / F.lit(float(k))

    def weighted(prefix):
        num = sum((F.col(f"{prefix}{i}") * F.col(f"sup{i}") for i in range(k)), F.lit(0.0))
        return F.coalesce(F.try_divide(num, F.col("n").cast("double")), F.lit(0.0))

    rows.append(F.struct(F.lit("macro avg").alias("row_label"), mean_of("prec").alias("precision"),
                         mean_of("rec").alias("recall"), mean_of("f1").alias("f1"),
                         F.col("n").cast("long").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("row_label"), weighted("prec").alias("precision"),
                         weighted("rec").alias("recall"), weighted("f1").alias("f1"),
                         F.col("n").cast("long").alias("support")))
    return cols.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

"""Class-balanced, L2-penalised binary logistic regression on MLlib.

Objective: ``0.5 * |beta|^2 + sum_i w_i * log(1 + exp(-s_i * (b0 + beta . x_i)))``
with an unpenalised intercept. MLlib minimises
``(1 / sum_w) * sum_i w_i * loss_i + regParam * 0.5 * |beta|^2``, so
``regParam = 1 / (C * sum_w)`` with ``standardization=False`` gives the same
optimum (C = 1 is the regularisation strength).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators.prepare import class_weights
from stationlab.runtime import spread


def with_class_weights(df: DataFrame, label: str, weight: str = "weight") -> tuple[DataFrame, DataFrame]:
    """Attach balanced weights per row; returns (rows with weights, weight table)."""
    w = class_weights(df, label)
    joined = df.join(F.broadcast(w.select(F.col("label").alias("_wl"), F.col("weight").alias(weight))),
                     F.col(label) == F.col("_wl"), "left").drop("_wl")
    return joined, w


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def fit_logistic(train: DataFrame, features: list[str], label: str = "label", weight: str = "weight",
                 C: float = 1.0, max_iter: int = 500, tol: float = 1e-10) -> LogisticRegressionModel:
    """Fit on rows holding ``features`` (no NULLs), a 0/1 ``label`` and ``weight``."""
    sum_w = train.agg(F.sum(weight)).first()[0]
    if not sum_w:
        raise ValueError("no training rows")
    # MLlib caches the rows itself, in blocks; cached here as well, they would take twice the memory.
    data = assemble(spread(train.select(*features, label, weight)), features).select("features", label, weight)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        weightCol=weight,
        regParam=1.0 / (C * sum_w),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(data)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the fit did not converge in {max_iter} iterations")
    return model


def coefficient_table(model: LogisticRegressionModel, features: list[str]) -> DataFrame:
    spark = SparkSession.getActiveSession()
    coefs = model.coefficients.toArray().tolist()
    rows = [(f, float(c)) for f, c in zip(features, coefs)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def predict(model: LogisticRegressionModel, df: DataFrame, features: list[str], keep: list[str],
            positive: str = "Yes", negative: str = "No") -> DataFrame:
    """Rows of ``keep`` plus ``margin``, ``probability`` and the predicted class
    (``positive`` when the margin is above 0)."""
    scored = model.transform(assemble(df, features))
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return scored.select(
        *keep,
        margin.alias("margin"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"),
        F.when(margin > 0, F.lit(positive)).otherwise(F.lit(negative)).alias("prediction"),
    )

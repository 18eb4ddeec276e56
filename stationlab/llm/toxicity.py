"""Toxicity grades by a cumulative-link ordinal regression over the words of a text.

A text is marked by its words and by the beginnings that many of its words share,
so a stem counts whatever its endings. One weight per mark serves all grades; ordered thresholds part the grades on the
same scale. The model gives the expected severity, the sum over thresholds of the
probability of lying above them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.tables import stored
from stationlab.runtime import load_table

REJECT_FROM = 0.3
WORDS = re.compile(r"\w+")
#: Letters of the word beginnings that can be marks.
STEMS = range(4, 8)
#: A beginning is a mark for each of these if at least one in so many words has it.
ONE_IN = (256, 128, 64)


def marks_of(text: str | None, beginnings: set[str] | None = None) -> set[str]:
    """Distinct words, and marks such as "grob*64" if one in 64 words or more begins with "grob".

    With ``beginnings``, only words that start with one of these four letters are
    looked at for the second kind.
    """
    counts = Counter(WORDS.findall((text or "").lower()))
    stems: Counter = Counter()
    for word, n in counts.items():
        if beginnings is None or word[:STEMS[0]] in beginnings:
            for length in range(STEMS[0], min(len(word), STEMS[-1]) + 1):
                stems[word[:length]] += n
    total = counts.total()
    return counts.keys() | {f"{stem}*{share}" for stem, n in stems.items() for share in ONE_IN if n * share >= total}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class SeverityModel:
    """Weights of marks and ascending thresholds; without thresholds every severity is 0."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.beginnings = {mark[:STEMS[0]] for mark in self.weights if "*" in mark}

    def severity(self, text: str | None) -> float:
        """Expected grade of ``text``; a null counts as empty."""
        score = sum(self.weights[m] for m in sorted(self.weights.keys() & marks_of(text, self.beginnings)))
        return float(sigmoid(score - np.array(self.thresholds)).sum())

    def column(self, text: Column) -> Column:
        def severities(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield batch.map(self.severity).astype("float64")

        return F.pandas_udf(severities, "double")(text)


def fit_ordinal(rows: np.ndarray, words: np.ndarray, grades: np.ndarray, n_words: int, n_grades: int,
                ridge: float = 0.02, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the proportional-odds model, by Adam on the whole sample.

    ``rows`` and ``words`` name the entries of a sparse 0/1 matrix with a row for
    each of ``grades``.
    """
    n = len(grades)
    above = np.array([((grades > j).sum() + 0.5) / (n + 1.0) for j in range(n_grades - 1)])
    start = np.maximum.accumulate(np.log((1 - above) / above))
    # Thresholds are a first one and the logarithms of the gaps after it, so they stay in order.
    x = np.concatenate([np.zeros(n_words), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, gaps = x[:n_words], np.exp(x[n_words + 1:])
        thresholds = x[n_words] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[words], n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = sigmoid(edges[grades + 1] - score), sigmoid(edges[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.array([(low[grades == j + 1].sum() - up[grades == j].sum()) for j in range(n_grades - 1)])
        slope = np.concatenate([
            np.bincount(words, (up - low)[rows], n_words) + ridge * weights,
            [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * gaps,
        ])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x[:n_words], x[n_words] + np.concatenate([[0.0], np.cumsum(np.exp(x[n_words + 1:]))])


def sample_entries(texts: DataFrame, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and words of the 0/1 matrix of ``texts`` (doc_id, grade, words), and the grades, in the order of the ids.

    Words reach the driver as their places in ``vocabulary``: as strings, the sample
    would take many times the memory.
    """
    index = {w: i for i, w in enumerate(vocabulary)}
    places = F.udf(lambda words: [index[w] for w in words if w in index], "array<int>", useArrow=True)
    table = texts.select("doc_id", "grade", places("words").alias("places")).orderBy("doc_id").select("grade", "places").toArrow()
    lengths = pc.list_value_length(table["places"]).to_numpy()
    words = pc.list_flatten(table["places"]).to_numpy()
    return np.repeat(np.arange(len(lengths)), lengths), words.astype(int), table["grade"].to_numpy().astype(int)


def fit_severity(docs: DataFrame, labels: DataFrame, n_grades: int, max_labelled: int = 40_000,
                 max_words: int = 2_000, ridge: float = 0.02) -> SeverityModel:
    """Fit on ``labels`` (doc_id, grade from 0 to n_grades - 1) joined to the texts of ``docs``.

    At most about ``max_labelled`` labelled rows are used, chosen by a hash of the
    id. The model's marks are those whose texts have grades above 0 so much more
    or less often than all texts that no mark should by chance, at most
    ``max_words``. Rows without a grade are left out. Without labelled texts the
    model gives 0 for everything.
    """
    graded = labels.where(F.col("grade").isNotNull()).select("doc_id", F.col("grade").cast("int").alias("grade"))
    share = min(1.0, max_labelled / max(1, graded.count()))
    sample = graded.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    listed = F.udf(lambda text: sorted(marks_of(text)), "array<string>", useArrow=True)
    # The sample is bounded by max_labelled, whatever the corpus.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                   .select("doc_id", "grade", listed("text").alias("words")), "labelled-words")
    n, n_above = texts.agg(F.count("*"), F.count_if(F.col("grade") > 0)).first()
    if not n:
        return SeverityModel()
    base = (n_above + 0.5) / (n + 1.0)
    counts = (texts.select((F.col("grade") > 0).cast("int").alias("above"), F.explode("words").alias("word"))
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("above").alias("above")))
    part = lambda k, expected: F.when(k > 0, k * F.log(k / (F.col("n") * F.lit(expected)))).otherwise(F.lit(0.0))
    deviance = 2 * (part(F.col("above"), base) + part(F.col("n") - F.col("above"), 1 - base))
    chosen = (counts.withColumn("deviance", deviance)
              .where(F.col("deviance") > 2 * math.log(counts.count() + 1))
              .orderBy(F.col("deviance").desc(), "word").limit(max_words))
    vocabulary = sorted(r.word for r in chosen.select("word").collect())
    weights, thresholds = fit_ordinal(*sample_entries(texts, vocabulary), len(vocabulary), n_grades, ridge)
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), thresholds.tolist())


def document_severity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> SeverityModel:
    """The model of the corpus's own labels: 0 clean, 1 toxic, 2 toxic in a text that is poor otherwise."""
    labels = load_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).when(F.col("toxic") == 0, 0)
    return fit_severity(docs, labels.select("doc_id", grade.alias("grade")), 3)


def document_toxicity(spark: SparkSession, data_dir: str, reject_from: float = REJECT_FROM) -> DataFrame:
    """Expected severity (0 to 2) of every document, and whether it reaches ``reject_from``."""
    docs = load_table(spark, data_dir, "documents")
    severity = document_severity_model(spark, data_dir, docs).column(F.col("text"))
    return docs.select("doc_id", severity.alias("severity")).withColumn("toxic", F.col("severity") >= reject_from)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str, reject_from: float = REJECT_FROM) -> DataFrame:
    """``docs`` without the rows whose expected severity reaches ``reject_from``."""
    severity = document_severity_model(spark, data_dir, docs).column(F.col("text"))
    return docs.where(severity < reject_from)

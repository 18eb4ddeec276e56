"""Observation feeds delivered as CSV files with a header row.

The declared schema is applied, never inferred. Every column is read as text
first, so that the missing-value tokens (``NA``, ``NaN`` and the empty field)
become NULL in every column, text columns included; the values are then cast
to their declared types under ANSI rules, so a malformed number fails the job
instead of turning silently into NULL. Files are read line by line (no
multi-line records), which keeps large files splittable across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.schema import OBSERVATION_SCHEMA

# Text that a feed writes for a missing value.
MISSING_TOKENS = ("NA", "NaN", "")


def read_csv_typed(spark: SparkSession, paths, schema: T.StructType = OBSERVATION_SCHEMA,
                   missing_tokens=MISSING_TOKENS) -> DataFrame:
    """Read CSV ``paths`` (files, folders or globs) into ``schema``.

    The header must name the schema's columns; quoted values keep their
    leading and trailing spaces, and a doubled quote stands for one.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(text_schema)
        .csv(paths)
    )
    cols = []
    for f in schema.fields:
        v = F.col(f.name)
        v = F.when(~v.isin(*missing_tokens), v)
        if not isinstance(f.dataType, T.StringType):
            v = v.cast(f.dataType)
        cols.append(v.alias(f.name))
    return raw.select(*cols)


def csv_observation_scan(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Every observation CSV file under ``csv_dir`` in the declared 25-column schema."""
    return read_csv_typed(spark, csv_dir)

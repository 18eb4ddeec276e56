"""Table profiling as Spark aggregates.

Every per-column statistic is computed for all columns in one aggregate pass
(partial aggregation on each partition, one small final merge) and reshaped to
long form afterwards, so the number of scans does not grow with the number of
columns.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.functions import nan_to_null
from stationlab.operators import kernels
from stationlab.runtime import collect_bounded


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, c: str) -> Column:
    """True where ``c`` is NULL, or NaN in a double column."""
    x = F.col(c)
    return (x.isNull() | F.isnan(x)) if _is_double(df, c) else x.isNull()


def _long_form(wide: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct in ``rows``."""
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type name, non-missing count,
    and the table's row count. NaN counts as missing in double columns."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(~missing(df, c)).alias(f"_nn{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").cast("long").alias("non_null"),
            F.col("_total").cast("long").alias("total_rows"),
        )
        for i, c in enumerate(cols)
    ]
    return _long_form(wide, rows)


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where the value is NULL (or NaN in a double column)."""
    cols = df.columns
    wide = df.agg(*[F.count_if(missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("nulls"))
            for i, c in enumerate(cols)]
    return _long_form(wide, rows)


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """:func:`null_counts` keeping only columns with at least one gap."""
    return null_counts(df).where(F.col("nulls") > 0)


def null_percent(df: DataFrame) -> DataFrame:
    """Per column: 100 * missing rows / all rows (NULL for an empty table)."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.try_divide(F.col(f"_n{i}") * F.lit(100.0), F.col("_total").cast("double")).alias("null_percent"),
        )
        for i, c in enumerate(cols)
    ]
    return _long_form(wide, rows)


def content_key(df: DataFrame, columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that tell the contents of ``columns`` apart.

    Hashes skip nulls, so which columns are null counts as well.
    """
    gaps = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    content = [_hash_ready(df, c) for c in columns]
    return [F.xxhash64(F.lit(seed), gaps, *content).alias(f"_key_{seed}") for seed in (1, 2)]


def _hash_ready(df: DataFrame, c: str) -> Column:
    """A column as grouping sees it: one NaN, and -0.0 equal to 0.0."""
    x = F.col(c)
    if _is_double(df, c):
        return F.when(F.isnan(x), F.lit(float("nan"))).otherwise(x + F.lit(0.0))
    return x


def duplicate_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows minus distinct rows over ``columns``; NULL equals NULL and NaN equals NaN.

    Rows are counted by a 128-bit key of their content (see :func:`content_key`), so
    only keys are shuffled, however many rows repeat. Among a billion different
    contents, the chance that any two share a key is below 1 in 10^20.
    """
    groups = df.select(*content_key(df, columns or df.columns)).groupBy("_key_1", "_key_2").agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("duplicates"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included, compared exactly."""
    return df.select(column).distinct()


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Number of distinct values, a NULL counting as one value if present."""
    return df.agg(
        (F.count_distinct(F.col(column)) + F.max(F.col(column).isNull().cast("int"))).cast("long").alias("n")
    ).select(F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("value"))
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per
    column, NaN counted as missing.

    Quartiles are exact (position p * (n - 1), linear interpolation). Spark's
    exact percentile keeps one counter per distinct value, so its memory grows
    with the number of distinct readings, not with rows.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(c)
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.percentile(v, [0.25, 0.5, 0.75]).alias(f"q{i}"), F.max(v).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"),
            F.col(f"q{i}")[1].alias("q50"),
            F.col(f"q{i}")[2].alias("q75"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _long_form(wide, rows)


def approx_quantiles(df: DataFrame, columns: list[str], probabilities=(0.25, 0.5, 0.75),
                     accuracy: int = 1000) -> DataFrame:
    """Quantiles from Spark's streaming quantile sketch, with exact counts.

    Each returned value is an observed value whose rank lies within
    ``n / accuracy`` of the target rank; memory per column is bounded by the
    accuracy, not by the data.
    """
    probs = list(probabilities)
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, probs, accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    names = [f"q{int(round(p * 100))}" for p in probs]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("n"),
            *[F.col(f"q{i}")[j].alias(names[j]) for j in range(len(probs))],
        )
        for i, c in enumerate(columns)
    ]
    return _long_form(wide, rows)


_MOMENT_SCHEMA = (
    "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double, "
    "amin double, amax double, bmin double, bmax double"
)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, each pair over the rows where both
    values are present (NaN missing). NULL with fewer than two such rows or a
    side that is constant over them.

    Columns are centred by their means first (one aggregate), so the moment
    sums do not lose precision to large offsets. Each partition then reduces
    its rows to k x k co-moments with NumPy (Arrow batches in, k^2 rows out)
    and Spark sums those per pair: the shuffle carries k^2 rows per partition
    whatever the row count.
    """
    k = len(columns)
    means = df.agg(*[F.avg(nan_to_null(c)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    centred = df.select(
        *[(nan_to_null(c) - F.lit(means[f"m{i}"] if means[f"m{i}"] is not None else 0.0)).alias(f"c{i}")
          for i, c in enumerate(columns)]
    )
    parts = centred.mapInPandas(functools.partial(kernels.pairwise_moments, k=k), _MOMENT_SCHEMA)
    s = parts.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        F.min("amin").alias("amin"), F.max("amax").alias("amax"),
        F.min("bmin").alias("bmin"), F.max("bmax").alias("bmax"),
    )
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    cov = n * F.col("sab") - sa * sb
    va = n * F.col("saa") - sa * sa
    vb = n * F.col("sbb") - sb * sb
    varying = (n >= 2) & (F.col("amax") > F.col("amin")) & (F.col("bmax") > F.col("bmin"))
    r = F.when(varying & (F.col("a") == F.col("b")), F.lit(1.0)).when(
        varying & (va > 0) & (vb > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb)))
    )
    names = F.array(*[F.lit(c) for c in columns])
    return s.select(
        F.element_at(names, F.col("a") + 1).alias("col_a"),
        F.element_at(names, F.col("b") + 1).alias("col_b"),
        r.alias("r"),
    )


def _stack_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows for the non-missing values of ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(c).alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("value").isNotNull())


def histogram_params(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column with values: n, min, range and the automatic bin count.

    Width ``w = min(max(FD, SQ / 2), ST)`` with ``FD = 2 * IQR / n^(1/3)``,
    ``SQ = range / sqrt(n)`` and ``ST = range / (log2(n) + 1)``;
    ``k = ceil(range / w)``, or 1 when the range or width is 0.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.percentile(v, [0.25, 0.75]).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("n"),
            F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"),
            (F.col(f"q{i}")[1] - F.col(f"q{i}")[0]).alias("iqr"),
        )
        for i, c in enumerate(columns)
    ]
    p = _long_form(wide, rows).where(F.col("n") > 0).withColumn("rng", F.col("hi") - F.col("lo"))
    n = F.col("n").cast("double")
    fd = F.lit(2.0) * F.col("iqr") / F.pow(n, F.lit(1.0 / 3.0))
    sq = F.col("rng") / F.sqrt(n)
    st = F.col("rng") / (F.log2(n) + F.lit(1.0))
    w = F.least(F.greatest(fd, sq / F.lit(2.0)), st)
    k = F.when((F.col("rng") == 0) | (w == 0), F.lit(1)).otherwise(F.ceil(F.col("rng") / w)).cast("int")
    return p.withColumn("k", k).select("column_name", "n", "lo", "rng", "k")


def bin_lower(lo: Column, rng: Column, k: Column, i: Column) -> Column:
    """Lower edge of bin ``i``: ``lo + i * rng / k``."""
    return lo + (i.cast("double") * rng) / k.cast("double")


def assign_bin(value: Column, lo: Column, rng: Column, k: Column) -> Column:
    """0-based bin whose edges hold ``value``; the last bin also holds the maximum."""
    guess = F.when(rng == 0, F.lit(0)).otherwise(
        F.floor((value - lo) * k.cast("double") / rng).cast("int")
    )
    guess = F.least(F.greatest(guess, F.lit(0)), k - 1)
    down = F.when((guess > 0) & (value < bin_lower(lo, rng, k, guess)), guess - 1).otherwise(guess)
    return F.when((down < k - 1) & (value >= bin_lower(lo, rng, k, down + 1)), down + 1).otherwise(down)


def histogram_counts(values: DataFrame, params: DataFrame, count_name: str = "count") -> DataFrame:
    """Counts per (column_name, bin) of stacked ``values`` under ``params``.

    ``params`` has one row per column (bounded by the column count) and is
    broadcast; empty bins are not listed here.
    """
    j = values.join(F.broadcast(params), "column_name")
    return j.select(
        "column_name", assign_bin(F.col("value"), F.col("lo"), F.col("rng"), F.col("k")).alias("bin")
    ).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias(count_name))


def bin_grid(params: DataFrame) -> DataFrame:
    """Every bin of every column with its edges, empty bins included."""
    g = params.select("column_name", "lo", "rng", "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    return g.select(
        "column_name",
        "bin",
        bin_lower(F.col("lo"), F.col("rng"), F.col("k"), F.col("bin")).alias("lower"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("lo") + F.col("rng"))
        .otherwise(bin_lower(F.col("lo"), F.col("rng"), F.col("k"), F.col("bin") + 1)).alias("upper"),
    )


def fixed_histogram_params(df: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`histogram_params` computed once (one row per column) and kept as
    a small literal table, so later passes do not recompute quantiles."""
    params = histogram_params(df, columns)
    return df.sparkSession.createDataFrame(collect_bounded(params, 10_000, "histogram parameters"), params.schema)


def histogram(df: DataFrame, columns: list[str]) -> DataFrame:
    """Equal-width histogram per column with the automatic bin count."""
    params = fixed_histogram_params(df, columns)
    counts = histogram_counts(_stack_values(df, columns), params)
    return bin_grid(params).join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def histogram_shift(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Bins from ``before`` (automatic width), with counts of ``before`` and of
    ``after`` in those same bins; values of ``after`` outside the range are
    clamped into the end bins."""
    params = fixed_histogram_params(before, columns)
    cb = histogram_counts(_stack_values(before, columns), params, "count_before")
    ca = histogram_counts(_stack_values(after, columns), params, "count_after")
    return (
        bin_grid(params)
        .join(cb, ["column_name", "bin"], "left")
        .join(ca, ["column_name", "bin"], "left")
        .select(
            "column_name", "bin", "lower", "upper",
            F.coalesce("count_before", F.lit(0)).cast("long").alias("count_before"),
            F.coalesce("count_after", F.lit(0)).cast("long").alias("count_after"),
        )
    )


def boxplot_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR fences, whiskers and outlier counts per column.

    A whisker is the most extreme value inside its fence, but never inside the
    box. Two passes: exact quartiles, then conditional min / max / counts
    against the fences (16 numbers per column reach the driver in between).
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(nan_to_null(c)).alias(f"n{i}"), F.percentile(nan_to_null(c), [0.25, 0.5, 0.75]).alias(f"q{i}")]
    first = df.agg(*aggs).first()
    present = [(i, c) for i, c in enumerate(columns) if first[f"n{i}"] > 0]
    if not present:
        return df.sparkSession.createDataFrame(
            [], "column_name string, q1 double, median double, q3 double, lower_fence double, "
            "upper_fence double, lower_whisker double, upper_whisker double, outliers bigint")
    fences = {}
    aggs = []
    for i, c in present:
        q1, q2, q3 = first[f"q{i}"]
        lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        fences[c] = (q1, q2, q3, lf, uf)
        v = nan_to_null(c)
        aggs += [
            F.min(F.when(v >= F.lit(lf), v)).alias(f"lw{i}"),
            F.max(F.when(v <= F.lit(uf), v)).alias(f"uw{i}"),
            F.count_if((v < F.lit(lf)) | (v > F.lit(uf))).alias(f"o{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, c in present:
        q1, q2, q3, lf, uf = fences[c]
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"), F.lit(q1).alias("q1"), F.lit(q2).alias("median"),
                F.lit(q3).alias("q3"), F.lit(lf).alias("lower_fence"), F.lit(uf).alias("upper_fence"),
                F.least(F.col(f"lw{i}"), F.lit(q1)).alias("lower_whisker"),
                F.greatest(F.col(f"uw{i}"), F.lit(q3)).alias("upper_whisker"),
                F.col(f"o{i}").cast("long").alias("outliers"),
            )
        )
    return _long_form(wide, rows)

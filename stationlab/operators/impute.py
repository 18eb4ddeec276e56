"""Gap filling along region time series and from group modes.

Scalable shape: the feed is never windowed by region alone (that would give
one task per region and put a hot region in a single task). Instead each fill
works at two levels:

* a per-(region, day) aggregate, which Spark computes with map-side partial
  aggregation and which is bounded by regions x days, not by rows; fills that
  carry a value from one day to the next run as windows over this small table;
* row-level work, where needed, is windowed by (region, day) only.

The small per-day table is joined back on (region, day); AQE turns that join
into a broadcast once it has measured the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.runtime import bounded_broadcast, cut_lineage


def _keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _restore(df_joined: DataFrame, columns: list[str]) -> DataFrame:
    return df_joined.select(*columns)


def group_mean_fill(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """A NULL takes the mean of the non-NULL values with the same ``keys``.

    Rows with a NULL key, and all non-NULL values, are unchanged.
    """
    stats = (
        df.where(_keys_present(keys))
        .groupBy(*keys)
        .agg(*[F.avg(c).alias(f"_mean_{i}") for i, c in enumerate(columns)])
    )
    joined = df.join(stats, keys, "left")
    filled = joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_mean_{i}")) for i, c in enumerate(columns)}
    )
    return _restore(filled, df.columns)


def _directional_fill(df: DataFrame, columns: list[str], partition: list[str], date: str,
                      tiebreak: str, forward: bool) -> DataFrame:
    bucket = partition + [date]
    order = F.col(tiebreak).asc() if forward else F.col(tiebreak).desc()
    # Nearest non-NULL value inside the same (partition, date) bucket.
    in_bucket = Window.partitionBy(*bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    present = _keys_present(bucket)
    inner = df.withColumns(
        {
            f"_near_{i}": F.when(present, F.last(F.col(c), ignorenulls=True).over(in_bucket))
            for i, c in enumerate(columns)
        }
    )
    # The value a bucket hands on to the next one: its last (or first) non-NULL.
    pick = F.max_by if forward else F.min_by
    edge = (
        df.where(present)
        .groupBy(*bucket)
        .agg(*[pick(F.col(c), F.when(F.col(c).isNotNull(), F.col(tiebreak))).alias(f"_edge_{i}")
               for i, c in enumerate(columns)])
    )
    date_order = F.col(date).asc() if forward else F.col(date).desc()
    between = Window.partitionBy(*partition).orderBy(date_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = edge.select(
        *bucket,
        *[F.last(F.col(f"_edge_{i}"), ignorenulls=True).over(between).alias(f"_carry_{i}")
          for i in range(len(columns))],
    )
    joined = inner.join(carry, bucket, "left")
    filled = joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_near_{i}"), F.col(f"_carry_{i}")) for i, c in enumerate(columns)}
    )
    return _restore(filled, df.columns)


def forward_fill(df: DataFrame, columns: list[str], partition: list[str], date: str,
                 tiebreak: str) -> DataFrame:
    """A NULL takes the nearest earlier non-NULL value of its partition,
    ordered by (``date``, ``tiebreak``), however far back. Same-day rows with a
    smaller tiebreak count as earlier. Rows with NULL keys are unchanged."""
    return _directional_fill(df, columns, partition, date, tiebreak, forward=True)


def backward_fill(df: DataFrame, columns: list[str], partition: list[str], date: str,
                  tiebreak: str) -> DataFrame:
    """A NULL takes the nearest later non-NULL value of its partition."""
    return _directional_fill(df, columns, partition, date, tiebreak, forward=False)


def series_buckets(df: DataFrame, columns: list[str], partition: list[str], date: str, tiebreak: str) -> DataFrame:
    """Per (partition, date) and column: the mean, and the values of the first and the last row (by tiebreak)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.avg(x).alias(f"_mean_{i}"),
            F.min_by(x, F.col(tiebreak)).alias(f"_first_{i}"),
            F.max_by(x, F.col(tiebreak)).alias(f"_last_{i}"),
        ]
    bucket = partition + [date]
    return df.where(_keys_present(bucket)).groupBy(*bucket).agg(*aggs)


def bucket_fills(buckets: DataFrame, columns: list[str], partition: list[str], date: str, backward: bool = True,
                 steps: bool = False) -> DataFrame:
    """Per bucket and column, the value that fills a gap there (see :func:`series_fill`), without step 3 unless ``backward``.

    With ``steps``, ``_step_i`` names the one that gives it: 'mean', 'forward' or 'backward'.

    After the mean fill a bucket is either complete or entirely empty, so an
    empty bucket's forward value is the last row of the latest earlier
    non-empty bucket, with that row's gap already taken by its bucket mean; the
    backward value mirrors it.
    """
    fwd = Window.partitionBy(*partition).orderBy(F.col(date).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*partition).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, 0)
    fills = []
    for i in range(len(columns)):
        m = F.col(f"_mean_{i}")
        found = {"mean": m, "forward": F.last(F.coalesce(F.col(f"_last_{i}"), m), ignorenulls=True).over(fwd)}
        if backward:
            found["backward"] = F.last(F.coalesce(F.col(f"_first_{i}"), m), ignorenulls=True).over(bwd)
        fills.append(F.coalesce(*found.values()).alias(f"_fill_{i}"))
        if steps:
            fills.append(F.coalesce(*[F.when(v.isNotNull(), step) for step, v in found.items()]).alias(f"_step_{i}"))
    return buckets.select(*partition, date, *fills)


# Broadcast budget for a per-day fill table (bytes); above it the join shuffles.
FILL_TABLE_BROADCAST_BYTES = 64 * 1024 * 1024


def series_fill(df: DataFrame, columns: list[str], partition: list[str], date: str = "Date",
                tiebreak: str = "row_id", fallback: float | None = None,
                observed: str | None = None) -> DataFrame:
    """Fill each column along its partition's time series, in three steps:

    1. the mean of the same (partition, date) bucket;
    2. else the nearest earlier non-NULL value of step 1, ordered by
       (``date``, ``tiebreak``);
    3. else the nearest later one.

    Values never cross partitions; rows with a NULL key are unchanged. Leftover
    gaps take ``fallback`` when one is given. A column named
    ``observed``, if asked for, tells which of ``columns`` had a value before.

    The three steps collapse into one fill value per bucket and column, held
    in a small written table (bounded by partitions x days); it is broadcast
    when a count proves it fits the budget, else joined by shuffle.
    """
    fills = bucket_fills(series_buckets(df, columns, partition, date, tiebreak), columns, partition, date)
    return _take_fills(df, fills, columns, partition + [date], fallback, observed)


def _take_fills(df: DataFrame, fills: DataFrame, columns: list[str], bucket: list[str], fallback: float | None,
                observed: str | None = None) -> DataFrame:
    """Join a table of fill values by ``bucket`` and take them where ``df`` has gaps."""
    fills = cut_lineage(fills, "series-fills")
    max_rows = FILL_TABLE_BROADCAST_BYTES // (8 * (len(columns) + len(bucket)) + 32)
    joined = df.join(bounded_broadcast(fills, max_rows), bucket, "left")
    exprs = {}
    for i, c in enumerate(columns):
        v = F.coalesce(F.col(c), F.col(f"_fill_{i}"))
        if fallback is not None:
            v = F.coalesce(v, F.lit(float(fallback)))
        exprs[c] = v
    if observed:
        exprs[observed] = F.array(*[F.col(c).isNotNull() for c in columns])
    return _restore(joined.withColumns(exprs), [*df.columns, *([observed] if observed else [])])


class SeriesFillModel:
    """The series fill of :func:`series_fill`, fitted on one set of rows for filling others.

    A gap takes the value it would have if its row alone joined the fitted rows,
    so rows that are filled together don't affect each other. Days without
    fitted rows join the fitted series as empty buckets and find the nearest
    value there.
    """

    def __init__(self, columns: list[str], partition: list[str], date: str, buckets: DataFrame):
        self.columns, self.partition, self.date, self.buckets = columns, partition, date, buckets

    @classmethod
    def fit(cls, rows: DataFrame, columns: list[str], partition: list[str], date: str = "Date",
            tiebreak: str = "row_id") -> "SeriesFillModel":
        buckets = series_buckets(rows, columns, partition, date, tiebreak)
        return cls(columns, partition, date, cut_lineage(buckets, "series-buckets"))

    def fills_for(self, df: DataFrame, backward: bool = True, steps: bool = False) -> DataFrame:
        """The fill values of all fitted buckets and those of ``df`` (see :func:`bucket_fills`)."""
        bucket = self.partition + [self.date]
        empty = df.where(_keys_present(bucket)).select(*bucket).distinct().join(self.buckets, bucket, "left_anti")
        series = self.buckets.unionByName(empty, allowMissingColumns=True)
        return bucket_fills(series, self.columns, self.partition, self.date, backward, steps)

    def transform(self, df: DataFrame, fallback: float | None = None, observed: str | None = None,
                  backward: bool = True) -> DataFrame:
        return _take_fills(df, self.fills_for(df, backward), self.columns, self.partition + [self.date], fallback, observed)


def check_observed_kept(before: DataFrame, filled: DataFrame, columns: list[str], observed: str = "observed") -> None:
    """Fail unless ``filled`` has as many rows as ``before``, and the same observed values by count and sum."""
    def totals(df: DataFrame, values: list[Column]) -> list:
        return list(df.agg(F.count("*"), *[f(v) for v in values for f in (F.count, F.sum)]).first())

    old = totals(before, [F.col(c) for c in columns])
    new = totals(filled, [F.when(F.col(observed)[i], F.col(c)) for i, c in enumerate(columns)])
    names = ["rows", *[f"{what} of {c}" for c in columns for what in ("count", "sum")]]
    changed = [n for n, a, b in zip(names, old, new) if not math.isclose(a or 0, b or 0, rel_tol=1e-9, abs_tol=1e-6)]
    if changed:
        raise ValueError(f"the series fill changed observed values: {', '.join(changed)}")


def group_modes(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Per group: the most frequent non-NULL value of each column, ties to the
    smallest; an all-NULL group gives NULL. One aggregate for all columns."""
    return (
        df.where(_keys_present(keys))
        .groupBy(*keys)
        .agg(*[F.mode(F.col(c), True).alias(f"_mode_{i}") for i, c in enumerate(columns)])
    )


def global_modes(df: DataFrame, columns: list[str]) -> dict:
    """The most frequent non-NULL value of each column (ties to the smallest)."""
    row = df.agg(*[F.mode(F.col(c), True).alias(f"_m{i}") for i, c in enumerate(columns)]).first()
    return {c: row[i] for i, c in enumerate(columns)}


class ModeFillModel:
    """Group modes and global modes fitted on training rows.

    Step 1: a NULL on a row with non-NULL keys takes the fitted mode of its
    group, if the group was seen. Step 2: the fitted rows' global mode, taken
    after step 1 (so group-filled values vote), fills what remains, NULL-key
    rows included. Non-NULL values never change; rows being filled never
    affect the modes.
    """

    def __init__(self, columns: list[str], keys: list[str], group_table: DataFrame, top: dict):
        self.columns = columns
        self.keys = keys
        self.group_table = group_table
        self.top = top

    @classmethod
    def fit(cls, fit_rows: DataFrame, columns: list[str], keys: list[str]) -> "ModeFillModel":
        table = cut_lineage(group_modes(fit_rows, columns, keys), "group-modes")
        step1 = cls._group_step(fit_rows, table, columns, keys)
        return cls(columns, keys, table, global_modes(step1, columns))

    @staticmethod
    def _group_step(df: DataFrame, table: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
        joined = df.join(table, keys, "left")
        filled = joined.withColumns(
            {c: F.coalesce(F.col(c), F.col(f"_mode_{i}")) for i, c in enumerate(columns)}
        )
        return _restore(filled, df.columns)

    def transform(self, df: DataFrame) -> DataFrame:
        step1 = self._group_step(df, self.group_table, self.columns, self.keys)
        return step1.withColumns(
            {c: F.coalesce(F.col(c), F.lit(self.top[c]).cast(df.schema[c].dataType)) for c in self.columns}
        )


def mode_fill(df: DataFrame, fit_rows: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Fill gaps in ``df`` from modes fitted on ``fit_rows`` (see :class:`ModeFillModel`)."""
    return ModeFillModel.fit(fit_rows, columns, keys).transform(df)

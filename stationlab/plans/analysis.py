"""Questions about the feed: its climate, its corrections, how well gaps are filled, and what drifts or goes together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.operators import clean, impute
from stationlab.operators.prepare import SPLIT_TEST, SPLIT_TRAIN
from stationlab.plans.features import enriched_rows, split_rows
from stationlab.plans.ingest import CURRENT_KEY, CURRENT_VERSION, observation_upsert, validated_observations
from stationlab.plans.tables import StationTables
from stationlab.runtime import bounded_broadcast, collect_bounded, cut_lineage
from stationlab.schema import MEASURES, OBSERVATION_COLUMNS, SERIES_MEASURES

# Bounds of what passes through the driver.
MAX_YEARS, MAX_STATIONS, MAX_RANGES = 500, 2_000, 1_000_000


# --------------------------------------------------------------- climate


def month_climate(rows: DataFrame) -> DataFrame:
    """Per station and month: days, mean MaxTemp and Rainfall of daily means, and what the calendar month usually brings.

    A day that is reported more than once, or by two spellings of a station, counts once.
    """
    daily = rows.groupBy("station", "Date").agg(F.avg("MaxTemp").alias("max_temp"), F.avg("Rainfall").alias("rainfall"))
    monthly = daily.groupBy("station", F.trunc("Date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("max_temp").alias("mean_max_temp"), F.avg("rainfall").alias("mean_rainfall"))
    # One row per year, added up in order, so that reruns agree to the last digit.
    every_year = (Window.partitionBy("station", F.month("month")).orderBy("month")
                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return monthly.withColumns({"normal_max_temp": F.avg("mean_max_temp").over(every_year),
                                "normal_rainfall": F.avg("mean_rainfall").over(every_year)})


def station_month_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How warm and wet each station's months were, beside the normal of their calendar month."""
    current = observation_upsert(spark, data_dir).select("Location", "Date", "MaxTemp", "Rainfall")
    return month_climate(clean.canonicalize(current, StationTables(spark, data_dir).station_aliases(), "Location", "station"))


# --------------------------------------------------------------- corrections


def version_changes(rows: DataFrame, key: list[str], version: list[str], columns: list[str]) -> DataFrame:
    """Per column: what changed from each version of a record to the next.

    Returns column_name, comparisons, filled, cleared, changed and
    mean_abs_change (NULL for text and where nothing changed).
    """
    before = F.lag(F.struct(*columns)).over(Window.partitionBy(*key).orderBy(*version))
    pairs = rows.select(*columns, before.alias("_before")).where(F.col("_before").isNotNull())
    counts, entries = [F.count(F.lit(1)).alias("comparisons")], []
    for i, c in enumerate(columns):
        old, new = F.col(f"_before.{c}"), F.col(c)
        changed = old.isNotNull() & new.isNotNull() & (old != new)
        numeric = rows.schema[c].dataType.simpleString() == "double"
        counts += [F.count_if(old.isNull() & new.isNotNull()).alias(f"_f{i}"), F.count_if(old.isNotNull() & new.isNull()).alias(f"_c{i}"),
                   F.count_if(changed).alias(f"_d{i}"), (F.avg(F.when(changed, F.abs(new - old))) if numeric else F.lit(None).cast("double")).alias(f"_m{i}")]
        entries.append(F.struct(F.lit(c).alias("column_name"), "comparisons", F.col(f"_f{i}").alias("filled"), F.col(f"_c{i}").alias("cleared"),
                                F.col(f"_d{i}").alias("changed"), F.col(f"_m{i}").alias("mean_abs_change")))
    return pairs.agg(*counts).select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What later records of the same station and day change in each column."""
    accepted = validated_observations(spark, data_dir).where(F.col("reject_column").isNull())
    columns = [c for c in OBSERVATION_COLUMNS if c not in (*CURRENT_KEY, *CURRENT_VERSION)]
    return version_changes(accepted, CURRENT_KEY, CURRENT_VERSION, columns)


# --------------------------------------------------------------- gap filling


def series_fill_error(train: DataFrame, test: DataFrame, columns: list[str] = SERIES_MEASURES) -> DataFrame:
    """Hide every known value of ``test`` and fill it from ``train`` alone.

    Returns, per column and step that filled it ('mean', 'forward', 'backward' or
    'none'): rows, mean_abs_error, and baseline_error, the error of always taking the mean of ``train``.
    """
    fills = impute.SeriesFillModel.fit(train, columns, ["region"]).fills_for(test, steps=True)
    means = train.agg(*[F.avg(c) for c in columns]).first()
    joined = test.join(bounded_broadcast(cut_lineage(fills, "series-fills")), ["region", "Date"], "left")
    cells = [F.struct(F.lit(c).alias("column_name"), F.coalesce(f"_step_{i}", F.lit("none")).alias("step"), F.col(c).alias("value"),
                      F.col(f"_fill_{i}").alias("fill"), F.lit(means[i]).cast("double").alias("mean")) for i, c in enumerate(columns)]
    hidden = joined.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*").where(F.col("value").isNotNull())
    return hidden.groupBy("column_name", "step").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("fill") - F.col("value"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("mean") - F.col("value"))).alias("baseline_error"))


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the series fill misses known test readings."""
    rows = split_rows(enriched_rows(StationTables(spark, data_dir), "region", "Date", *SERIES_MEASURES))
    return series_fill_error(*(rows.where(F.col("split") == s).drop("split") for s in (SPLIT_TRAIN, SPLIT_TEST)))


# --------------------------------------------------------------- drift


def yearly_drift(rows: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Per year but the first and per column: the largest distance between its distribution and that of all earlier years.

    ``rows`` has a ``year``. Different values are counted by year and dealt over
    tasks by ranges; the counts below a range are added to it, so no task sees a whole column.
    """
    years = sorted(r[0] for r in collect_bounded(rows.select("year").where("year is not null").distinct(), MAX_YEARS, "years"))
    schema = "year int, column_name string, earlier_values long, year_values long, distance double"
    if len(years) < 2:
        return rows.sparkSession.createDataFrame([], schema)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = (rows.select("year", cells.alias("_c")).select("year", "_c.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
              .groupBy("column_name", "value").agg(F.array(*[F.count_if(F.col("year") == y) for y in years]).alias("n")))
    ranges = cut_lineage(counts.repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id()), "value-counts")
    sums = ranges.groupBy("column_name", "range").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(len(years))]).alias("n"))
    below, totals = {}, {c: np.zeros(len(years), np.int64) for c in columns}
    for r in sorted(collect_bounded(sums, MAX_RANGES, "ranges of values"), key=lambda r: r["range"]):
        below[r["column_name"], r["range"]] = totals[r["column_name"]].copy()
        totals[r["column_name"]] += r["n"]

    def distances(table: pa.Table) -> pa.Table:
        column, part = table["column_name"][0].as_py(), table["range"][0].as_py()
        table = table.sort_by("value")
        upto = below[column, part] + np.cumsum(np.array(table["n"].to_pylist()), axis=0)
        # From just below the range on, since its first value may be where two distributions are farthest apart.
        upto = np.vstack([below[column, part], upto])
        earlier, total = np.cumsum(upto, axis=1)[:, :-1], np.cumsum(totals[column])[:-1]
        with np.errstate(invalid="ignore"):
            apart = np.abs(earlier / total - upto[:, 1:] / totals[column][1:]).max(axis=0)
        return pa.table({"year": pa.array(years[1:], pa.int32()), "column_name": [column] * len(apart), "distance": pa.array(apart, from_pandas=True)})

    farthest = (ranges.groupBy("column_name", "range").applyInArrow(distances, "year int, column_name string, distance double")
                .groupBy("year", "column_name").agg(F.max("distance").alias("distance")))
    grid = [(y, c, int(totals[c][:i].sum()), int(totals[c][i])) for c in columns for i, y in enumerate(years) if i]
    grid = rows.sparkSession.createDataFrame(grid, "year int, column_name string, earlier_values long, year_values long")
    return grid.join(farthest, ["year", "column_name"], "left").select("year", "column_name", "earlier_values", "year_values", "distance")


def measure_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each year's labelled measures have moved from those of all earlier years."""
    obs = clean.drop_unlabelled(StationTables(spark, data_dir).observations())
    return yearly_drift(obs.select(F.year("Date").alias("year"), *MEASURES))


# --------------------------------------------------------------- stations that go together


def pair_sums(stations: list[str], centres: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the days of a task for each measure and pair of stations that share a day.

    A row of a batch is a day: the numbers of its stations and their measures, with gaps.
    """
    s, k = len(stations), centres.shape[1]
    names = ("days", "difference", "a", "b", "aa", "bb", "ab")
    sums = {n: np.zeros((k, s, s)) for n in names}
    ends = {n: np.full((k, s, s), np.inf) for n in ("a_low", "a_high", "b_low", "b_high")}
    for batch in batches:
        for numbers, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            at = np.ix_(range(k), numbers, numbers)
            x = np.array(values, float).T
            a, b = np.broadcast_arrays(x[:, :, None], x[:, None, :])
            both = ~np.isnan(a) & ~np.isnan(b)
            centre = centres[numbers].T
            ca, cb = np.where(both, a - centre[:, :, None], 0), np.where(both, b - centre[:, None, :], 0)
            for name, part in zip(names, (both, np.where(both, np.abs(a - b), 0), ca, cb, ca * ca, cb * cb, ca * cb)):
                sums[name][at] += part
            for name, part in (("a_low", a), ("a_high", -a), ("b_low", b), ("b_high", -b)):
                ends[name][at] = np.minimum(ends[name][at], np.where(both, part, np.inf))
    upper = np.triu(np.ones((s, s), bool), 1)
    for m in range(k):
        first, second = np.nonzero(upper & (sums["days"][m] > 0))
        yield pa.RecordBatch.from_pydict({
            "first": first.astype(np.int32), "second": second.astype(np.int32), "measure": np.full(len(first), m, np.int32),
            **{n: v[m, first, second] for n, v in (sums | ends).items()}})


def pair_similarity(rows: DataFrame, columns: list[str] = SERIES_MEASURES) -> DataFrame:
    """Per measure and pair of stations with values on a common day: days, mean difference and correlation.

    ``rows`` has station, region, Date and ``columns``. A station's values of a day
    are averaged first. Days are dealt over tasks, and only sums per pair leave a task.
    """
    daily = cut_lineage(rows.where(F.col("station").isNotNull() & F.col("Date").isNotNull()).groupBy("station", "Date")
                        .agg(F.min("region").alias("region"), *[F.avg(c).alias(c) for c in columns]), "station-days")
    known = collect_bounded(daily.groupBy("station").agg(F.min("region").alias("region"), *[F.avg(c).alias(c) for c in columns]), MAX_STATIONS, "stations")
    known = sorted(known, key=lambda r: r["station"].encode())
    stations, regions = [r["station"] for r in known], [r["region"] for r in known]
    centres = np.array([[r[c] or 0.0 for c in columns] for r in known]).reshape(len(known), len(columns))
    numbers = bounded_broadcast(rows.sparkSession.createDataFrame(list(enumerate(stations)), "_number int, station string"))
    values = F.array(*[F.coalesce(c, F.lit(float("nan"))) for c in columns])
    days = (daily.join(numbers, "station").groupBy("Date").agg(F.collect_list(F.struct("_number", values.alias("v"))).alias("_s"))
            .select(F.col("_s._number").alias("numbers"), F.col("_s.v").alias("values")))
    sums = ("days", "difference", "a", "b", "aa", "bb", "ab")
    ends = ("a_low", "a_high", "b_low", "b_high")
    parts = days.mapInArrow(lambda batches: pair_sums(stations, centres, batches),
                            "first int, second int, measure int, " + ", ".join(f"{c} double" for c in sums + ends))
    total = parts.groupBy("first", "second", "measure").agg(*[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in ends])
    n, a, b = F.col("days"), F.col("a"), F.col("b")
    varied = (n > 1) & (F.col("a_low") < -F.col("a_high")) & (F.col("b_low") < -F.col("b_high"))
    r = (F.col("ab") - a * b / n) / F.sqrt((F.col("aa") - a * a / n) * (F.col("bb") - b * b / n))
    names = F.array(*[F.lit(c) for c in columns])
    described = rows.sparkSession.createDataFrame(list(zip(range(len(stations)), stations, regions)), "i int, station string, region string")
    one = bounded_broadcast(described.toDF("first", "station_a", "region_a"))
    other = bounded_broadcast(described.toDF("second", "station_b", "region_b"))
    return total.join(one, "first").join(other, "second").select(
        "station_a", "station_b", names[F.col("measure")].alias("column_name"),
        F.coalesce(F.col("region_a") == F.col("region_b"), F.lit(False)).alias("same_region"), n.cast("long").alias("days"),
        (F.col("difference") / n).alias("mean_abs_difference"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def station_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the daily readings of every two stations are, within regions and across them."""
    return pair_similarity(enriched_rows(StationTables(spark, data_dir), "station", "region", "Date", *SERIES_MEASURES))

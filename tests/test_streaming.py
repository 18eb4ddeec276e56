"""Streaming jobs survive a stop and restart without losing or repeating rows."""

import datetime as dt
import os

from pyspark.sql import functions as F
from stationlab.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stationlab.streaming import jobs
from stationlab.streaming.feed import observation_stream

COMPASS = [("N", 0.0), ("E", 90.0), ("S", 180.0), ("W", 270.0)]


def _row(i, loc, day, gust, humidity, today, tomorrow, max_temp):
    # Invented station readings for the test.
    r = {c: None for c in OBSERVATION_COLUMNS}
    date = dt.date(2020, 1, 1) + dt.timedelta(days=day - 1)
    r.update(row_id=i, Date=date, Location=loc, WindGustDir=gust, Humidity9am=humidity,
             RainToday=today, RainTomorrow=tomorrow, MaxTemp=max_temp,
             ingested_at=dt.datetime(2020, 3, 1, 6, 0, i))
    return tuple(r[c] for c in OBSERVATION_COLUMNS)


def _rows():
    nan = float("nan")
    return [
        _row(1, "Alpha", 1, "N", 50.0, "Yes", "No", 20.0),
        _row(2, "Alpha", 1, "N", 50.0, "Yes", "No", 20.0),      # re-sent copy
        _row(3, "Beta", 2, "nne", 40.0, "No", "Yes", nan),      # stray direction: rejected
        _row(4, "Beta", 2, "E", 120.0, "No", "Yes", 25.0),      # humidity out of range: rejected
        _row(5, "Gamma", 3, None, None, None, None, None),
        _row(6, "Alpha", 3, "S", nan, "No", "yes", 22.0),       # stray label: rejected
        _row(7, "Gamma", 4, "W", 10.0, "Yes", "Yes", 30.0),
        _row(8, "Alpha", 60, "W", 10.0, "Yes", "No", 31.0),     # arrives long after the others' dates
    ]


def _landing(spark, base, rows, files=4):
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    step = max(1, len(rows) // files)
    for i in range(0, len(rows), step):
        ids = [r[0] for r in rows[i:i + step]]
        df.where(F.col("row_id").isin(ids)).coalesce(1).write.parquet(os.path.join(base, f"chunk_{i:03d}"))
    return os.path.join(base, "chunk_*", "*.parquet"), df


def test_running_aggregates_restart(spark, tmp_path):
    glob, table = _landing(spark, str(tmp_path / "landing"), _rows())
    aliases = spark.createDataFrame([("Gamma", "Alpha")], "raw string, canonical string")
    lookup = spark.createDataFrame([("Alpha", "North"), ("Beta", None)], "station string, region string")
    out, ck = str(tmp_path / "means"), str(tmp_path / "ck_means")
    for _ in range(2):
        jobs.start_region_day_means(observation_stream(spark, glob, 1), aliases, lookup, out, ck).awaitTermination()
    got = {(r.region, r.Date.timetuple().tm_yday): (r.rows, r.mean_max_temp)
           for r in jobs.read_region_day_means(spark, out).collect()}
    assert got == {("North", 1): (2, 20.0), ("North", 3): (2, 22.0), ("North", 4): (1, 30.0), ("North", 60): (1, 31.0)}
    nout, nck = str(tmp_path / "nulls"), str(tmp_path / "ck_nulls")
    jobs.start_null_counts(observation_stream(spark, glob, 2), nout, nck).awaitTermination()
    nulls = dict(jobs.read_null_counts(spark, nout).collect())
    assert nulls["MaxTemp"] == 2 and nulls["RainTomorrow"] == 1 and nulls["row_id"] == 0
    sout, sck = str(tmp_path / "share"), str(tmp_path / "ck_share")
    jobs.start_rain_share(observation_stream(spark, glob, 3), aliases, lookup, sout, sck).awaitTermination()
    share = {(r.region, r.season): (r.rows, r.rain_share) for r in jobs.read_rain_share(spark, sout).collect()}
    assert share == {("North", "summer"): (4, 0.25)}

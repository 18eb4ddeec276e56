"""Region lookups that must fail rather than multiply observations, and plans that must not run early."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlab.operators.clean import attach_region
from stationlab.plans.enrich import station_region_table
from stationlab.plans.features import enriched_rows
from stationlab.plans.tables import StationTables
from stationlab.runtime import spread

ZONE = "zone_id long, label string, crs string, rings array<array<struct<x: double, y: double>>>"


def square(x, y, size):
    return [[(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]]


@pytest.fixture
def overlapping(spark, small_dir, monkeypatch):
    """Two zones that overlap around the place of one station."""
    zones = spark.createDataFrame([(1, "West", "EPSG:4326", square(0.0, 0.0, 4.0)), (2, "East", "EPSG:4326", square(3.0, 0.0, 4.0))], ZONE)
    coords = spark.createDataFrame([("both", 1.0, 3.5), ("west", 1.0, 1.0)], "station string, lat double, lon double")
    t = StationTables(spark, small_dir)
    monkeypatch.setattr(t, "zone_polygons", lambda: zones)
    monkeypatch.setattr(t, "station_coords", lambda: coords)
    return t


def regions(t, overrides, stations=("both", "west")):
    t.region_overrides = lambda: t.spark.createDataFrame(overrides, "station string, region string")
    table = station_region_table(t, t.spark.createDataFrame([(s,) for s in stations], "station string"))
    return {r.station: r.region for r in table.collect()}


def test_a_station_in_several_zones_fails_without_an_override(overlapping):
    assert regions(overlapping, [], ["west"]) == {"west": "West"}
    assert regions(overlapping, [("both", "East")]) == {"both": "East", "west": "West"}
    with pytest.raises(Exception, match="several zones: both"):
        regions(overlapping, [])


def test_a_lookup_with_a_station_twice_fails(spark):
    rows = spark.createDataFrame([("a", dt.date(2020, 1, 1)), ("b", dt.date(2020, 1, 1))], "station string, Date date")
    lookup = [("a", "North"), ("b", "South")]
    frame = lambda table: spark.createDataFrame(table, "station string, region string")
    assert {tuple(r) for r in attach_region(rows, frame(lookup)).select("station", "region").collect()} == set(lookup)
    with pytest.raises(Exception, match="station twice: b"):
        attach_region(rows, frame([*lookup, ("b", "North")])).collect()


def test_spreading_a_scan_runs_no_job(spark, small_dir):
    """Counting the partitions of a plan with shuffles would run them; a bare scan is only planned."""
    spark.sparkContext.setJobGroup("spread-scan", "spread a bare scan")
    try:
        rows = spread(StationTables(spark, small_dir).observations()).where(F.col("RainTomorrow") == "Yes")
        seen = len(spark.sparkContext.statusTracker().getJobIdsForGroup("spread-scan"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Spark may read the file's footer for the schema.
    assert seen <= 1 and rows.count() > 0


def test_enriched_rows_keep_the_needed_columns_only(spark, small_dir):
    assert enriched_rows(StationTables(spark, small_dir), "region", "Date").columns == ["row_id", "region", "Date"]

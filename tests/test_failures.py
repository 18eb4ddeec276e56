"""Odd feeds and broken rules: what must be reported in full, and what must fail."""

import pytest
from pyspark.sql import functions as F

from stationlab.operators.clean import report_missing_coordinates
from stationlab.operators.impute import check_observed_kept, series_fill
from stationlab.operators.model import fit_logistic
from stationlab.schema import OBSERVATION_COLUMNS
from stationlab.sources.csv_scan import read_csv_typed


def test_all_stations_without_coordinates_are_listed(spark):
    stations = spark.createDataFrame([(f"s{i}",) for i in range(25)] + [("known",)], "station string")
    coords = spark.createDataFrame([("known", 1.0, 2.0)], "station string, lat double, lon double")
    assert {r.station for r in report_missing_coordinates(stations, coords).collect()} == {f"s{i}" for i in range(25)}


def test_unconverged_fit_fails(spark):
    rows = spark.createDataFrame([(float(i % 7), float(i % 2), 1.0) for i in range(50)], "x double, label double, weight double")
    with pytest.raises(RuntimeError):
        fit_logistic(rows, ["x"], max_iter=1)


def test_a_changed_observed_value_fails(spark):
    df = spark.createDataFrame([(1, "r", 1, 2.0), (2, "r", 1, None), (3, "r", 2, 5.0)], "row_id long, region string, Date int, x double")
    filled = series_fill(df, ["x"], ["region"], observed="observed")
    check_observed_kept(df, filled, ["x"])
    with pytest.raises(ValueError):
        check_observed_kept(df, filled.withColumn("x", F.when(F.col("row_id") == 3, 6.0).otherwise(F.col("x"))), ["x"])


def test_quotes_commas_and_backslashes_survive_csv(spark, tmp_path):
    # Invented station names that need quoting.
    names = ['a "b" c', 'a, "b", c', "back\\slash", 'end"']
    lines = [",".join(OBSERVATION_COLUMNS)]
    for i, name in enumerate(names):
        quoted = name.replace('"', '""')
        lines.append(",".join(str(i) if c == "row_id" else f'"{quoted}"' if c == "Location" else "NA" for c in OBSERVATION_COLUMNS))
    (tmp_path / "feed.csv").write_text("\n".join(lines) + "\n")
    assert [r.Location for r in read_csv_typed(spark, str(tmp_path)).orderBy("row_id").collect()] == names

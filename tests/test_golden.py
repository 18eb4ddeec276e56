"""Hand-computed cases for the operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlab.functions import compass_degrees, cyclic_components, season_of
from stationlab.operators import geo, impute, metrics, prepare, profile
from stationlab.operators.prepare import OneHotModel, StandardScalerModel
from tests.helpers import as_rows, norm


def day(n):
    return dt.date(2020, 1, n)


def test_series_fill_steps(spark):
    rows = [(1, "A", day(1), None), (2, "A", day(2), 10.0), (3, "A", day(2), None), (4, "A", day(2), 20.0),
            (5, "A", day(3), None), (6, "B", day(1), None), (7, "C", day(1), 7.0)]
    df = spark.createDataFrame(rows, "row_id long, region string, Date date, x double")
    got = dict(impute.series_fill(df, ["x"], ["region"]).select("row_id", "x").collect())
    # backward fill, observed, group mean, observed, forward fill takes the last row, no borrowing, observed
    assert got == {1: 10.0, 2: 10.0, 3: 15.0, 4: 20.0, 5: 20.0, 6: None, 7: 7.0}


def test_mode_fill_train_then_global(spark):
    rows = [
        (1, "train", "A", day(1), "W"), (2, "train", "A", day(1), "E"), (3, "train", "A", day(1), None),
        (4, "train", "A", day(1), None), (5, "train", "B", day(1), "W"), (6, "train", "B", day(2), None),
        (7, "test", "B", day(1), None), (8, "test", "C", day(1), None),
    ]
    df = spark.createDataFrame(rows, "row_id long, split string, region string, Date date, d string")
    got = dict(impute.mode_fill(df, df.where("split = 'train'"), ["d"], ["region", "Date"]).select("row_id", "d").collect())
    assert got == {1: "W", 2: "E", 3: "E", 4: "E", 5: "W", 6: "E", 7: "W", 8: "E"}


def ring(*pts):
    pts = list(pts)
    return [{"x": float(x), "y": float(y)} for x, y in pts + [pts[0]]]


@pytest.fixture()
def zones(spark):
    rows = [
        (1, "A", "EPSG:4326", [ring((0, 0), (10, 0), (10, 10), (0, 10)), ring((4, 4), (6, 4), (6, 6), (4, 6))]),
        (2, "B", "EPSG:4326", [ring((10, 0), (20, 0), (20, 4), (14, 4), (14, 10), (10, 10)),
                               ring((30, 0), (32, 0), (32, 2), (30, 2))]),
        (3, "C", "EPSG:4326", [ring((8, 8), (9.5, 8), (9.5, 12), (8, 12))]),
    ]
    return spark.createDataFrame(rows, "zone_id long, label string, crs string, rings array<array<struct<x: double, y: double>>>")


def test_point_in_polygon_cases(spark, zones):
    pts = [("interior", 2, 2), ("hole", 5, 5), ("shared edge", 10, 5), ("vertex", 0, 0), ("ray on edge", 12, 4),
           ("bbox only", 18, 8), ("island", 31, 1), ("overlap", 9, 9), ("outside", 50, 50)]
    df = spark.createDataFrame([(n, float(x), float(y)) for n, x, y in pts], "name string, lon double, lat double")
    for band in (0.5, 3.0, 100.0):
        got = as_rows(geo.spatial_join_within(df, zones, "name", band=band).select("name", "label").collect())
        assert got == as_rows([("interior", "A"), ("hole", None), ("shared edge", None), ("vertex", None),
                               ("ray on edge", "B"), ("bbox only", None), ("island", "B"), ("overlap", "A"),
                               ("overlap", "C"), ("outside", None)])


def test_align_crs_rejects_unknown_system(spark, zones):
    assert {r.crs for r in geo.align_crs(zones).collect()} == {"EPSG:4326"}
    bad = zones.withColumn("crs", F.lit("EPSG:3577"))
    with pytest.raises(Exception, match="unsupported zone coordinate system"):
        geo.align_crs(bad).collect()


def test_quartiles_and_box(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (float("nan"),), (None,)], "v double")
    d = profile.describe_numeric(df, ["v"]).first()
    assert (d["count"], d["q25"], d["q50"], d["q75"]) == (4, 1.75, 2.5, 4.75)
    b = profile.boxplot_stats(df, ["v"]).first()
    assert norm(tuple(b)[1:]) == norm((1.75, 2.5, 4.75, -2.75, 9.25, 1.0, 4.75, 1))


def test_pairwise_correlation(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (None, 100.0, 5.0), (9.0, None, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] == pytest.approx(1.0) and got[("b", "a")] == pytest.approx(1.0)
    assert got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_fixed_bins(spark):
    params = spark.createDataFrame([("v", 4, 0.0, 10.0, 5)], "column_name string, n long, lo double, rng double, k int")
    vals = spark.createDataFrame([("v", 0.0), ("v", 1.0), ("v", 2.0), ("v", 10.0)], "column_name string, value double")
    counts = dict((r.bin, r["count"]) for r in profile.histogram_counts(vals, params).collect())
    assert [counts.get(i, 0) for i in range(5)] == [2, 1, 0, 0, 1]


def test_automatic_histogram_covers_all_values(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 10]] + [(None,)], "v double")
    h = profile.histogram(df, ["v"]).orderBy("bin").collect()
    assert sum(r["count"] for r in h) == 4
    assert h[0].lower == 0.0 and h[-1].upper == 10.0


def test_seasons(spark):
    rows = [(dt.date(2020, m, 1),) for m in (12, 2, 3, 6, 9)] + [(None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d date").select(season_of("d")).collect()]
    assert got == ["summer", "summer", "autumn", "winter", "spring", None]


def test_cyclic_wind(spark):
    compass = F.create_map(F.lit("N"), F.lit(0.0), F.lit("E"), F.lit(90.0), F.lit("SW"), F.lit(225.0))
    df = spark.createDataFrame([("N",), ("E",), ("SW",), ("nne",), (None,)], "d string")
    s, c = cyclic_components(compass_degrees("d", compass))
    got = [norm(tuple(r)) for r in df.select(s, c).collect()]
    assert got == [(0.0, 1.0), (1.0, 0.0), (-0.707107, -0.707107), (None, None), (None, None)]


def test_one_hot_drops_first(spark):
    df = spark.createDataFrame([("autumn", "X Y"), ("spring", "a-b"), ("summer", None), ("winter", "X Y")],
                               "season string, region string")
    enc = OneHotModel.fit(df, ["season", "region"])
    assert enc.output_columns() == ["season_spring", "season_summer", "season_winter", "region_a_b", "region_null"]
    rows = enc.transform(df).select(*enc.output_columns()).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 0, 0), (1, 0, 0, 1, 0), (0, 1, 0, 0, 1), (0, 0, 1, 0, 0)]


def test_sanitized_names_collide():
    from stationlab.operators.clean import sanitize_mapping

    with pytest.raises(ValueError):
        sanitize_mapping(["region_a b", "region_a-b"])


def test_scaler_uses_train_population_deviation(spark):
    rows = [(1, "train", 1.0), (2, "train", 2.0), (3, "train", 3.0), (4, "train", None), (5, "test", 4.0)]
    df = spark.createDataFrame(rows, "row_id long, split string, x double")
    model = StandardScalerModel.fit(df.where("split = 'train'"), ["x"])
    got = dict(model.transform(df).select("row_id", "x").collect())
    assert norm(got) == norm({1: -1.224745, 2: 0.0, 3: 1.224745, 4: None, 5: 2.449490})


def test_balanced_weights(spark):
    df = spark.createDataFrame([("No",)] * 7 + [("Yes",)] * 3, "y string")
    got = {r.label: (r.rows, round(r.weight, 6)) for r in prepare.class_weights(df, "y").collect()}
    assert got == {"No": (7, 0.714286), "Yes": (3, 1.666667)}


def test_classification_report(spark):
    pairs = [("No", "No")] * 5 + [("No", "Yes")] * 2 + [("Yes", "No")] + [("Yes", "Yes")] * 2
    df = spark.createDataFrame(pairs, "actual string, predicted string")
    rep = {r.row_label: norm(tuple(r)[1:]) for r in metrics.classification_report(df, "actual", "predicted").collect()}
    assert rep["No"] == (0.833333, 0.714286, 0.769231, 7)
    assert rep["Yes"] == (0.5, 0.666667, 0.571429, 3)
    assert rep["accuracy"] == (None, None, 0.7, 10)
    assert rep["macro avg"] == (0.666667, 0.690476, 0.67033, 10)
    assert rep["weighted avg"] == (0.733333, 0.7, 0.70989, 10)
    cm = {(r.actual, r.predicted): r.rows for r in metrics.confusion_counts(df, "actual", "predicted").collect()}
    assert cm == {("No", "No"): 5, ("No", "Yes"): 2, ("Yes", "No"): 1, ("Yes", "Yes"): 2}


def test_empty_report_gives_zeros(spark):
    df = spark.createDataFrame([("No", "No")], "actual string, predicted string")
    rep = {r.row_label: tuple(r)[1:] for r in metrics.classification_report(df, "actual", "predicted").collect()}
    assert rep["Yes"] == (0.0, 0.0, 0.0, 0)


def test_duplicate_count_content_equality(spark):
    rows = [(1, "a", float("nan")), (2, "a", float("nan")), (3, "a", 0.0), (4, "a", -0.0), (5, None, None),
            (6, None, None), (7, "b", 1.0), (8, "a ", 1.0)]
    df = spark.createDataFrame(rows, "id long, s string, x double")
    assert profile.duplicate_count(df, ["s", "x"]).first()[0] == 3
    assert profile.duplicate_count(df, ["id", "s", "x"]).first()[0] == 0


def test_duplicate_count_moves_keys_only(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("", "a"), ("", None), (None, None)], "s string, t string")
    counted = profile.duplicate_count(df)
    assert counted.first()[0] == 1
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate") == 2


def test_one_hot_job_matches_sql_from_its_vocabulary(spark, small_dir):
    import glob
    import os

    import duckdb

    from stationlab.plans.enrich import enrich
    from stationlab.plans.features import season_region_one_hot
    from stationlab.plans.oracles import season_region_one_hot_sql
    from stationlab.plans.tables import StationTables

    enc = OneHotModel.fit(enrich(StationTables(spark, small_dir)), ["season", "region"])
    triples = [(enc.names[enc._raw_name(c, v)], c, v) for c, cats in enc.categories.items() for v in cats[1:]]
    con = duckdb.connect()
    for path in glob.glob(os.path.join(small_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    expected = con.sql(season_region_one_hot_sql(triples))
    got = season_region_one_hot(spark, small_dir)
    assert got.columns == expected.columns
    assert as_rows(got.collect()) == as_rows(expected.fetchall())


def test_override_values_replaces_null_or_not(spark):
    from stationlab.operators.clean import override_values

    df = spark.createDataFrame([("a", "X"), ("b", None), ("c", "Y")], "station string, region string")
    ov = spark.createDataFrame([("b", "Z"), ("c", "W")], "station string, region string")
    assert dict(override_values(df, ov, "station", "region").collect()) == {"a": "X", "b": "Z", "c": "W"}


def test_command_line_runs_a_job(spark, small_dir, tmp_path):
    from stationlab.__main__ import find_job

    assert find_job("null_counts")(spark, small_dir).count() == 25
    with pytest.raises(SystemExit):
        find_job("no_such_job")

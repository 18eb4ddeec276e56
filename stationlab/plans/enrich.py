"""From the raw feed to enriched observations: canonical stations,
coordinates, regions by point-in-polygon, season and numeric RainToday.

The feed only passes through projections and broadcast joins against small,
size-checked lookups; the only shuffles are over distinct station spellings.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.functions import (
    compass_degrees,
    compass_map,
    cyclic_components,
    encode_binary,
    nan_to_null,
    season_of,
)
from stationlab.operators import clean, geo
from stationlab.plans.tables import StationTables
from stationlab.runtime import bounded_broadcast, cut_lineage, new_output_dir, write_parquet
from stationlab.schema import MEASURES, TARGET, WIND_DIRECTIONS

log = logging.getLogger("stationlab")

ENRICHED_COLUMNS = (
    ["row_id", "Date", "station", "lat", "lon", "region", "season", "rain_today"]
    + MEASURES + WIND_DIRECTIONS + [TARGET]
)

# Zone edges are bucketed into horizontal bands of this height (degrees).
ZONE_BAND_DEGREES = 0.5


def canonical_stations(t: StationTables) -> DataFrame:
    """row_id, Location as stored, and the canonical station."""
    obs = t.observations().select("row_id", "Location")
    return clean.canonicalize(obs, t.station_aliases(), "Location", "station")


def labelled_stations(t: StationTables) -> DataFrame:
    """Distinct canonical stations of labelled rows (spellings are folded after
    a distinct, so the alias join only sees distinct spellings)."""
    spellings = clean.drop_unlabelled(t.observations().select("Location", TARGET)).select("Location").distinct()
    return clean.canonicalize(spellings, t.station_aliases(), "Location", "station").select("station").distinct()


def station_region_table(t: StationTables, stations: DataFrame | None = None) -> DataFrame:
    """station, lat, lon, region for every labelled station with coordinates.

    region: the override if listed, else the label of the zone containing the
    point; a station (without override) inside several zones fails the job.
    """
    stations = labelled_stations(t) if stations is None else stations
    coords = t.station_coords().select("station", "lat", "lon")
    located = stations.join(bounded_broadcast(coords), "station", "inner")
    zones = geo.align_crs(t.zone_polygons())
    matches = geo.points_in_zones(located, zones, key="station", band=ZONE_BAND_DEGREES)
    per_station = matches.groupBy("station").agg(
        F.count(F.lit(1)).alias("_zones"), F.min("label").alias("_label")
    )
    ov = t.region_overrides().select(F.col("station").alias("_ov_station"), F.col("region").alias("_ov_region"))
    j = located.join(per_station, "station", "left").join(
        bounded_broadcast(ov), F.col("station") == F.col("_ov_station"), "left"
    )
    region = (
        F.when(F.col("_ov_station").isNotNull(), F.col("_ov_region"))
        .when(F.col("_zones") > 1, F.raise_error(F.concat(F.lit("station lies within several zones: "), F.col("station"))))
        .otherwise(F.col("_label"))
    )
    return j.select("station", "lat", "lon", region.alias("region"))


def station_region_lookup(t: StationTables, materialise: bool = False) -> DataFrame:
    """The station -> region lookup.

    It holds at most one row per station of ``station_coords`` (an inner join
    on that table's unique key), which is the size bound its broadcasts are
    checked against. Lazy by default; ``materialise`` writes it once to the
    checkpoint folder for consumers that read it many times.
    """
    table = station_region_table(t)
    return cut_lineage(table, "station-regions") if materialise else table


def attach_station_regions(rows: DataFrame, t: StationTables, lookup: DataFrame | None = None) -> DataFrame:
    """Left join of each row's region by canonical ``station``."""
    lookup = station_region_lookup(t) if lookup is None else lookup
    return clean.attach_region(rows, lookup.select("station", "region"), bound_by=t.station_coords())


def enrich(t: StationTables, lookup: DataFrame | None = None, labelled: bool = True,
           obs: DataFrame | None = None) -> DataFrame:
    """Labelled (or, with ``labelled=False``, unlabelled) rows of the feed, or of ``obs``, as :func:`enrich_rows` gives them."""
    obs = t.observations() if obs is None else obs
    rows = clean.drop_unlabelled(obs) if labelled else clean.unlabelled_rows(obs)
    return enrich_rows(clean.canonicalize(rows, t.station_aliases(), "Location", "station"), t, lookup)


def enrich_rows(rows: DataFrame, t: StationTables, lookup: DataFrame | None = None) -> DataFrame:
    """Rows with a canonical ``station``, plus coordinates, region, season, numeric RainToday and NaN-free measures."""
    rows = clean.lookup_coordinates(rows, t.station_coords())
    rows = attach_station_regions(rows, t, lookup)
    return rows.select(
        "row_id", "Date", "station", "lat", "lon", "region",
        season_of("Date").alias("season"),
        encode_binary("RainToday").alias("rain_today"),
        *[nan_to_null(c).alias(c) for c in MEASURES],
        *WIND_DIRECTIONS, TARGET,
    )


# ---------------------------------------------------------------- named jobs


def canonicalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's raw spelling and its canonical station (aliases applied once)."""
    return canonical_stations(StationTables(spark, data_dir))


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose RainTomorrow is exactly 'Yes' or 'No'."""
    obs = StationTables(spark, data_dir).observations()
    return clean.drop_unlabelled(obs).select("row_id", TARGET)


def unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking a usable target (NULL or a stray token), for review."""
    obs = StationTables(spark, data_dir).observations()
    return clean.unlabelled_rows(obs).select("row_id", "Location", "Date", TARGET)


def encode_rain_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """RainToday as 1.0 / 0.0, NULL for anything but an exact Yes / No."""
    obs = StationTables(spark, data_dir).observations()
    return obs.select("row_id", encode_binary("RainToday").alias("rain_today"))


def observation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = StationTables(spark, data_dir).observations()
    return obs.select("row_id", F.month("Date").alias("month"))


def observation_season(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = StationTables(spark, data_dir).observations()
    return obs.select("row_id", season_of("Date").alias("season"))


def wind_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees clockwise from north for the three wind-direction columns."""
    t = StationTables(spark, data_dir)
    m = compass_map(t.compass_points())
    return t.observations().select(
        "row_id", *[compass_degrees(c, m).alias(f"{c}_deg") for c in WIND_DIRECTIONS]
    )


def wind_cyclic_frame(df: DataFrame, mapping, columns=WIND_DIRECTIONS) -> DataFrame:
    """Adds ``<c>_sin`` and ``<c>_cos`` for each direction column."""
    exprs = {}
    for c in columns:
        s, co = cyclic_components(compass_degrees(c, mapping))
        exprs[f"{c}_sin"] = s
        exprs[f"{c}_cos"] = co
    return df.withColumns(exprs)


def wind_cyclic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of each wind direction's angle."""
    t = StationTables(spark, data_dir)
    out = wind_cyclic_frame(t.observations(), compass_map(t.compass_points()))
    return out.select("row_id", *[f"{c}_{k}" for c in WIND_DIRECTIONS for k in ("sin", "cos")])


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's canonical station with its latitude and longitude (NULL when
    unknown); stations without coordinates are reported in the log."""
    t = StationTables(spark, data_dir)
    canon = canonical_stations(t)
    clean.report_missing_coordinates(canon, t.station_coords())
    return clean.lookup_coordinates(canon, t.station_coords()).select("row_id", "station", "lat", "lon")


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings whose canonical station has no coordinates, with row counts."""
    t = StationTables(spark, data_dir)
    per_spelling = t.observations().groupBy("Location").agg(F.count(F.lit(1)).alias("rows"))
    canon = clean.canonicalize(per_spelling, t.station_aliases(), "Location", "station")
    known = t.station_coords().select("station")
    return canon.join(bounded_broadcast(known), "station", "left_anti").select("Location", "station", "rows")


def align_zone_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone layer tagged EPSG:4326 (GDA94 degrees kept as given)."""
    zones = geo.align_crs(StationTables(spark, data_dir).zone_polygons())
    return zones.select("zone_id", "label", "crs", "rings")


def station_zone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station with coordinates against every zone, left point-in-polygon."""
    t = StationTables(spark, data_dir)
    pts = t.station_coords().select("station", "lon", "lat")
    return geo.spatial_join_within(pts, t.zone_polygons(), key="station", band=ZONE_BAND_DEGREES).select(
        "station", "lon", "lat", "zone_id", "label"
    )


def station_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station -> region lookup, written as a table and read back."""
    t = StationTables(spark, data_dir)
    table = station_region_table(t)
    return write_parquet(table, new_output_dir(spark, "station_regions"))


def observation_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its canonical station and region (NULL when unknown)."""
    t = StationTables(spark, data_dir)
    return attach_station_regions(canonical_stations(t), t).select("row_id", "station", "region")


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows enriched and written as the curated enriched table."""
    t = StationTables(spark, data_dir)
    clean.report_missing_coordinates(labelled_stations(t), t.station_coords())
    out = enrich(t).select(*ENRICHED_COLUMNS)
    return write_parquet(out, new_output_dir(spark, "enrich_observations"))


def distinct_station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (station, lat, lon) among enriched rows."""
    t = StationTables(spark, data_dir)
    return clean.lookup_coordinates(labelled_stations(t), t.station_coords()).select("station", "lat", "lon")


def station_point_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stations of labelled rows as points tagged with their coordinate system, written as a table.

    Stations without coordinates can't be placed and are left out.
    """
    t = StationTables(spark, data_dir)
    placed = labelled_stations(t).join(bounded_broadcast(t.station_coords()), "station")
    layer = geo.make_points(placed).select("station", "point", "crs")
    return write_parquet(layer, new_output_dir(spark, "station_point_layer"))


def station_day_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical station-days held by two or more rows, with the number of spellings."""
    t = StationTables(spark, data_dir)
    obs = clean.canonicalize(t.observations().select("Location", "Date"), t.station_aliases())
    return (
        obs.groupBy("station", "Date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Location").alias("spellings"))
        .where(F.col("rows") >= 2)
    )


def region_code_table(lookup: DataFrame) -> DataFrame:
    """0-based codes for distinct regions in binary order; NULL region gets -1.

    The distinct regions are bounded by the zone layer, so the global window
    runs over a handful of rows.
    """
    regions = lookup.select("region").distinct()
    named = regions.where(F.col("region").isNotNull()).select(
        "region", (F.row_number().over(Window.orderBy("region")) - 1).cast("int").alias("code")
    )
    missing = regions.where(F.col("region").isNull()).select("region", F.lit(-1).alias("code"))
    return named.unionByName(missing)


def region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_code_table(station_region_lookup(StationTables(spark, data_dir)))


# Map viewport: longitude 110 to 175, latitude -45 to -5 (inclusive).
VIEWPORT = (110.0, 175.0, -45.0, -5.0)


def region_map_layer(spark: SparkSession, data_dir: str, viewport=VIEWPORT) -> DataFrame:
    """Map data: station points with region codes and zone outline vertices,
    limited to the viewport (outline rings with at least one vertex inside)."""
    x0, x1, y0, y1 = viewport
    t = StationTables(spark, data_dir)
    lookup = station_region_lookup(t, materialise=True)
    codes = region_code_table(lookup)
    named_codes = codes.where(F.col("region").isNotNull())
    st = lookup.join(F.broadcast(codes), lookup["region"].eqNullSafe(codes["region"]), "left").where(
        F.col("lon").between(x0, x1) & F.col("lat").between(y0, y1)
    ).select(
        F.lit("station").alias("layer"), F.col("station").alias("name"), F.col("code"),
        F.lit(None).cast("int").alias("ring"), F.lit(None).cast("int").alias("seq"),
        F.col("lon").alias("x"), F.col("lat").alias("y"),
    )
    zones = geo.align_crs(t.zone_polygons())
    rings = zones.select("label", F.posexplode("rings").alias("ring", "pts"))
    inside = F.exists("pts", lambda p: p["x"].between(x0, x1) & p["y"].between(y0, y1))
    verts = rings.where(inside).select("label", "ring", F.posexplode("pts").alias("seq", "p"))
    outline = verts.join(F.broadcast(named_codes), verts["label"] == named_codes["region"], "left").select(
        F.lit("outline").alias("layer"), F.col("label").alias("name"),
        F.coalesce(F.col("code"), F.lit(-1)).alias("code"),
        F.col("ring").cast("int"), F.col("seq").cast("int"),
        F.col("p.x").alias("x"), F.col("p.y").alias("y"),
    )
    return st.unionByName(outline)


def sanitize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region indicator names made safe (spaces and hyphens to underscores).

    The names are the distinct zone labels and override regions (a small
    vocabulary); a collision between two different names fails the job.
    """
    t = StationTables(spark, data_dir)
    labels = t.zone_polygons().select(F.col("label").alias("v")).unionByName(
        t.region_overrides().select(F.col("region").alias("v"))
    ).distinct().where(F.col("v").isNotNull())
    names = labels.select(F.concat(F.lit("region_"), F.col("v")).alias("original_name"))
    sanitized = F.regexp_replace(F.col("original_name"), "[ -]", "_")
    out = names.select("original_name", sanitized.alias("sanitized_name"))
    clash = Window.partitionBy("sanitized_name")
    return out.select(
        "original_name",
        F.when(F.count(F.lit(1)).over(clash) > 1,
               F.raise_error(F.concat(F.lit("sanitized feature names collide: "), F.col("sanitized_name"))))
        .otherwise(F.col("sanitized_name")).alias("sanitized_name"),
    )


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical station: first and last day reported, the days between
    them, the distinct days reported and the days missing, to find stations
    whose series have holes before gaps are imputed."""
    t = StationTables(spark, data_dir)
    obs = clean.canonicalize(t.observations().select("Location", "Date"), t.station_aliases())
    per = obs.where(F.col("Date").isNotNull()).groupBy("station").agg(
        F.min("Date").alias("first_day"),
        F.max("Date").alias("last_day"),
        F.count_distinct("Date").alias("days_reported"),
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("long")
    return per.select(
        "station", "first_day", "last_day", span.alias("days_spanned"),
        F.col("days_reported").cast("long").alias("days_reported"),
        (span - F.col("days_reported")).cast("long").alias("days_missing"),
    )


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw spelling: rows, rows arriving more than a day after their date,
    and the longest delay in days."""
    obs = StationTables(spark, data_dir).observations()
    delay = F.datediff(F.to_date("ingested_at"), F.col("Date"))
    return obs.groupBy("Location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 1).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )

"""Reference SQL for the jobs, written for DuckDB over the same tables
registered as views under their names. Tests run each statement and compare
its rows with the Spark job's. Each constant states, in plain SQL, what the
job of the same name returns; the Spark jobs compute the same thing with
scalable plans (broadcast lookups, banded spatial join, per-day fill tables).
"""

from __future__ import annotations

from stationlab.schema import MEASURES, OBSERVATION_SCHEMA, SERIES_MEASURES

_DOUBLE_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields if f.dataType.simpleString() == "double"]


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLE_COLUMNS else f"({c} IS NULL)"


def _nn(c: str) -> str:
    """NaN to NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


_SEASON = """CASE WHEN month(o.Date) IN (12, 1, 2) THEN 'summer'
            WHEN month(o.Date) IN (3, 4, 5) THEN 'autumn'
            WHEN month(o.Date) IN (6, 7, 8) THEN 'winter'
            WHEN month(o.Date) IN (9, 10, 11) THEN 'spring' END"""

# Canonical station per row, zone edges, point-in-polygon matches of the
# labelled stations, and the station -> region lookup.
LOOKUP_CTES = """
canon AS (
  SELECT o.*, coalesce(a.canonical, o.Location) AS station
  FROM observations o LEFT JOIN station_aliases a ON o.Location = a.raw
),
zone_rings AS (
  SELECT zone_id, label, unnest(rings) AS ring FROM zone_polygons
),
zone_vertex AS (
  SELECT zone_id, label, ring, unnest(range(1, len(ring) + 1)) AS i FROM zone_rings
),
edges AS (
  SELECT zone_id, label,
         ring[i].x AS x1, ring[i].y AS y1,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].x AS x2,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].y AS y2
  FROM zone_vertex
),
labelled_stations AS (
  SELECT DISTINCT station FROM canon WHERE RainTomorrow IN ('Yes', 'No')
),
located AS (
  SELECT s.station, c.lat, c.lon FROM labelled_stations s JOIN station_coords c ON s.station = c.station
),
located_matches AS (
  SELECT p.station, e.zone_id, min(e.label) AS label
  FROM located p JOIN edges e
    ON least(e.y1, e.y2) <= p.lat AND p.lat <= greatest(e.y1, e.y2)
  GROUP BY p.station, e.zone_id
  HAVING sum(CASE WHEN ((e.y1 > p.lat) <> (e.y2 > p.lat))
                   AND (((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) > 0) = (e.y2 > e.y1))
                  THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
                     AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2))
),
lookup AS (
  SELECT l.station, l.lat, l.lon, coalesce(ov.region, m.label) AS region
  FROM located l
  LEFT JOIN (SELECT station, min(label) AS label FROM located_matches GROUP BY station) m ON l.station = m.station
  LEFT JOIN region_overrides ov ON l.station = ov.station
)"""

ENRICHED_CTES = LOOKUP_CTES + """,
enriched AS (
  SELECT o.row_id, o.Date, o.station, c.lat, c.lon, lk.region,
         """ + _SEASON + """ AS season,
         CASE WHEN o.RainToday = 'Yes' THEN 1e0 WHEN o.RainToday = 'No' THEN 0e0 END AS rain_today,
         """ + ",\n         ".join(f"{_nn('o.' + c)} AS {c}" for c in MEASURES) + """,
         o.WindGustDir, o.WindDir9am, o.WindDir3pm, o.RainTomorrow
  FROM canon o
  LEFT JOIN station_coords c ON o.station = c.station
  LEFT JOIN lookup lk ON o.station = lk.station
  WHERE o.RainTomorrow IN ('Yes', 'No')
)"""

SPLIT_CTES = ENRICHED_CTES + """,
hashed AS (
  SELECT row_id, md5('42:' || CAST(row_id AS VARCHAR)) AS h FROM enriched
),
ranked AS (
  SELECT row_id, row_number() OVER (ORDER BY h, row_id) AS rn, count(*) OVER () AS n FROM hashed
),
splits AS (
  SELECT row_id, CASE WHEN rn <= (n * 2 + 9) // 10 THEN 'test' ELSE 'train' END AS split FROM ranked
),
with_split AS (
  SELECT e.*, s.split FROM enriched e JOIN splits s ON e.row_id = s.row_id
)"""

REGION_SEASON_RAIN_SUMMARY = "WITH " + ENRICHED_CTES + """,
base AS (SELECT * FROM enriched WHERE region IS NOT NULL),
s1 AS (SELECT *, coalesce(Temp3pm, avg(Temp3pm) OVER (PARTITION BY region, Date)) AS t1 FROM base),
s2 AS (SELECT *, coalesce(t1, last_value(t1 IGNORE NULLS) OVER (PARTITION BY region ORDER BY Date, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS t2 FROM s1),
s3 AS (SELECT *, coalesce(t2, first_value(t2 IGNORE NULLS) OVER (PARTITION BY region ORDER BY Date, row_id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS t3 FROM s2)
SELECT region, season, count(*) AS rows,
       avg(CASE WHEN RainTomorrow = 'Yes' THEN 1e0 ELSE 0e0 END) AS rain_share,
       avg(t3) AS mean_temp3pm
FROM s3 GROUP BY region, season
"""

_OBS_TYPES = {f.name: f.dataType.simpleString() for f in OBSERVATION_SCHEMA.fields}

SCHEMA_PROFILE = _union([
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_OBS_TYPES[c]}' AS data_type, "
    f"count(*) FILTER (WHERE NOT {_missing(c)}) AS non_null, count(*) AS total_rows FROM observations"
    for i, c in enumerate(_OBS_TYPES)
])

NULL_COUNTS = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS nulls FROM observations"
    for c in _OBS_TYPES
])

COLUMNS_WITH_NULLS = f"SELECT * FROM ({NULL_COUNTS}) WHERE nulls > 0"

NULL_PERCENT = _union([
    f"SELECT '{c}' AS column_name, 100e0 * count(*) FILTER (WHERE {_missing(c)}) / count(*) AS null_percent "
    f"FROM observations"
    for c in _OBS_TYPES
])

_CONTENT = [c for c in _OBS_TYPES if c not in ("row_id", "ingested_at")]

DUPLICATE_ROW_COUNT = (
    "SELECT (SELECT count(*) FROM observations) - (SELECT count(*) FROM (SELECT DISTINCT "
    + ", ".join(_CONTENT) + " FROM observations)) AS duplicates"
)

DISTINCT_LOCATIONS = "SELECT DISTINCT Location FROM observations"

DISTINCT_LOCATION_COUNT = (
    "SELECT count(DISTINCT Location) + max(CASE WHEN Location IS NULL THEN 1 ELSE 0 END) AS locations "
    "FROM observations"
)

RAIN_TOMORROW_COUNTS = (
    "SELECT RainTomorrow AS value, count(*) AS rows FROM observations "
    "WHERE RainTomorrow IS NOT NULL GROUP BY RainTomorrow"
)

NUMERIC_SUMMARY = _union([
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT {_nn(c)} AS v FROM observations)"
    for c in MEASURES
])

OBSERVATION_PREVIEW = "SELECT * FROM observations ORDER BY row_id LIMIT 5"

DATA_QUALITY_REPORT = _union(
    ["SELECT 'rows' AS \"check\", NULL AS subject, count(*) AS value FROM observations"]
    + [f"SELECT 'nulls', '{c}', count(*) FILTER (WHERE {_missing(c)}) FROM observations" for c in _OBS_TYPES]
    + [
        "SELECT 'duplicates', NULL, (SELECT count(*) FROM observations) - (SELECT count(*) FROM (SELECT DISTINCT "
        + ", ".join(_CONTENT) + " FROM observations))",
        "SELECT 'distinct_locations', NULL, count(DISTINCT Location) FROM observations",
        "SELECT 'class', RainTomorrow, count(*) FROM observations WHERE RainTomorrow IS NOT NULL GROUP BY RainTomorrow",
    ]
)

_PERSIST = ("(SELECT RainTomorrow AS actual, RainToday AS predicted FROM observations "
            "WHERE RainToday IN ('Yes', 'No') AND RainTomorrow IN ('Yes', 'No'))")

PERSISTENCE_ACCURACY = (
    f"SELECT count(*) AS rows, avg(CASE WHEN actual = predicted THEN 1e0 ELSE 0e0 END) AS accuracy FROM {_PERSIST}"
)

PERSISTENCE_CONFUSION_MATRIX = f"""
SELECT g.actual, g.predicted, count(p.actual) AS rows
FROM (SELECT a.v AS actual, b.v AS predicted FROM (VALUES ('No'), ('Yes')) a(v), (VALUES ('No'), ('Yes')) b(v)) g
LEFT JOIN {_PERSIST} p ON p.actual = g.actual AND p.predicted = g.predicted
GROUP BY g.actual, g.predicted
"""


def _report(source: str) -> str:
    return f"""
WITH src AS {source},
c AS (
  SELECT l.v AS row_label,
         count(*) FILTER (WHERE s.actual = l.v AND s.predicted = l.v) AS tp,
         count(*) FILTER (WHERE s.predicted = l.v) AS pred,
         count(*) FILTER (WHERE s.actual = l.v) AS act
  FROM (VALUES ('No'), ('Yes')) l(v) LEFT JOIN src s ON TRUE
  GROUP BY l.v
),
m AS (
  SELECT row_label,
         CASE WHEN pred = 0 THEN 0e0 ELSE tp * 1e0 / pred END AS precision,
         CASE WHEN act = 0 THEN 0e0 ELSE tp * 1e0 / act END AS recall,
         act AS support
  FROM c
),
f AS (
  SELECT row_label, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0e0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         support
  FROM m
),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS ok FROM src)
SELECT row_label, precision, recall, f1, support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN NULL ELSE ok * 1e0 / n END, n FROM tot
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL
SELECT 'weighted avg',
       coalesce(sum(precision * support) / nullif(sum(support), 0), 0e0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0e0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0e0),
       (SELECT n FROM tot) FROM f
"""


PERSISTENCE_CLASSIFICATION_REPORT = _report(_PERSIST)

CANONICALIZE_LOCATIONS = "WITH " + LOOKUP_CTES + " SELECT row_id, Location, station FROM canon"

DROP_UNLABELLED = "SELECT row_id, RainTomorrow FROM observations WHERE RainTomorrow IN ('Yes', 'No')"

UNLABELLED_ROWS = (
    "SELECT row_id, Location, Date, RainTomorrow FROM observations "
    "WHERE RainTomorrow IS NULL OR RainTomorrow NOT IN ('Yes', 'No')"
)

ENCODE_RAIN_TODAY = (
    "SELECT row_id, CASE WHEN RainToday = 'Yes' THEN 1e0 WHEN RainToday = 'No' THEN 0e0 END AS rain_today "
    "FROM observations"
)

OBSERVATION_MONTH = "SELECT row_id, CAST(month(Date) AS INTEGER) AS month FROM observations"

OBSERVATION_SEASON = "SELECT row_id, " + _SEASON + " AS season FROM observations o"

WIND_DEGREES = """
SELECT o.row_id, g.degrees AS WindGustDir_deg, a.degrees AS WindDir9am_deg, p.degrees AS WindDir3pm_deg
FROM observations o
LEFT JOIN compass_points g ON o.WindGustDir = g.direction
LEFT JOIN compass_points a ON o.WindDir9am = a.direction
LEFT JOIN compass_points p ON o.WindDir3pm = p.direction
"""

WIND_CYCLIC_FEATURES = """
SELECT o.row_id,
       sin(radians(g.degrees)) AS WindGustDir_sin, cos(radians(g.degrees)) AS WindGustDir_cos,
       sin(radians(a.degrees)) AS WindDir9am_sin, cos(radians(a.degrees)) AS WindDir9am_cos,
       sin(radians(p.degrees)) AS WindDir3pm_sin, cos(radians(p.degrees)) AS WindDir3pm_cos
FROM observations o
LEFT JOIN compass_points g ON o.WindGustDir = g.direction
LEFT JOIN compass_points a ON o.WindDir9am = a.direction
LEFT JOIN compass_points p ON o.WindDir3pm = p.direction
"""

STATION_COORDINATES = "WITH " + LOOKUP_CTES + """
SELECT o.row_id, o.station, c.lat, c.lon FROM canon o LEFT JOIN station_coords c ON o.station = c.station
"""

UNKNOWN_STATIONS = "WITH " + LOOKUP_CTES + """
SELECT Location, station, count(*) AS rows FROM canon
WHERE station NOT IN (SELECT station FROM station_coords)
GROUP BY Location, station
"""

ALIGN_ZONE_CRS = """
SELECT zone_id, label, CASE WHEN crs IN ('EPSG:4283', 'EPSG:4326') THEN 'EPSG:4326' END AS crs, rings
FROM zone_polygons
"""

STATION_ZONE_MATCHES = "WITH " + LOOKUP_CTES + """,
all_matches AS (
  SELECT p.station, e.zone_id, min(e.label) AS label
  FROM station_coords p JOIN edges e
    ON least(e.y1, e.y2) <= p.lat AND p.lat <= greatest(e.y1, e.y2)
  GROUP BY p.station, e.zone_id
  HAVING sum(CASE WHEN ((e.y1 > p.lat) <> (e.y2 > p.lat))
                   AND (((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) > 0) = (e.y2 > e.y1))
                  THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
                     AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2))
)
SELECT c.station, c.lon, c.lat, m.zone_id, m.label
FROM station_coords c LEFT JOIN all_matches m ON c.station = m.station
"""

STATION_REGIONS = "WITH " + LOOKUP_CTES + " SELECT station, lat, lon, region FROM lookup"

OBSERVATION_REGIONS = "WITH " + LOOKUP_CTES + """
SELECT o.row_id, o.station, lk.region FROM canon o LEFT JOIN lookup lk ON o.station = lk.station
"""

ENRICH_OBSERVATIONS = "WITH " + ENRICHED_CTES + " SELECT * FROM enriched"

DISTINCT_STATION_POINTS = "WITH " + ENRICHED_CTES + " SELECT DISTINCT station, lat, lon FROM enriched"

STATION_DAY_COLLISIONS = "WITH " + LOOKUP_CTES + """
SELECT station, Date, count(*) AS rows, count(DISTINCT Location) AS spellings
FROM canon GROUP BY station, Date HAVING count(*) >= 2
"""

REGION_CODES = "WITH " + LOOKUP_CTES + """
SELECT region, CAST(row_number() OVER (ORDER BY region) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT region FROM lookup WHERE region IS NOT NULL)
UNION ALL
SELECT DISTINCT NULL, -1 FROM lookup WHERE region IS NULL
"""

SANITIZE_FEATURE_NAMES = """
SELECT 'region_' || v AS original_name, replace(replace('region_' || v, ' ', '_'), '-', '_') AS sanitized_name
FROM (SELECT label AS v FROM zone_polygons UNION SELECT region FROM region_overrides)
"""

LATE_ARRIVAL_SUMMARY = """
SELECT Location, count(*) AS rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - Date > 1) AS late_rows,
       CAST(max(CAST(ingested_at AS DATE) - Date) AS INTEGER) AS max_delay_days
FROM observations GROUP BY Location
"""

# Domain rules per checked column, in schema order (see stationlab.sources.validation).
STATION_COMPLETENESS = "WITH " + LOOKUP_CTES + """
SELECT station, min(Date) AS first_day, max(Date) AS last_day,
       CAST(max(Date) - min(Date) + 1 AS BIGINT) AS days_spanned,
       count(DISTINCT Date) AS days_reported,
       CAST(max(Date) - min(Date) + 1 AS BIGINT) - count(DISTINCT Date) AS days_missing
FROM canon WHERE Date IS NOT NULL GROUP BY station
"""

# Viewport of the map layer: longitude 110 to 175, latitude -45 to -5.
REGION_MAP_LAYER = "WITH " + LOOKUP_CTES + """,
codes AS (
  SELECT region, CAST(row_number() OVER (ORDER BY region) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT region FROM lookup WHERE region IS NOT NULL)
),
st AS (
  SELECT 'station' AS layer, l.station AS name, coalesce(c.code, -1) AS code,
         CAST(NULL AS INTEGER) AS ring, CAST(NULL AS INTEGER) AS seq, l.lon AS x, l.lat AS y
  FROM lookup l LEFT JOIN codes c ON l.region = c.region
  WHERE l.lon BETWEEN 110 AND 175 AND l.lat BETWEEN -45 AND -5
),
r AS (SELECT label, unnest(rings) AS pts, generate_subscripts(rings, 1) - 1 AS ring FROM zone_polygons),
rv AS (
  SELECT label, ring, pts FROM r
  WHERE len(list_filter(pts, lambda p: p.x BETWEEN 110 AND 175 AND p.y BETWEEN -45 AND -5)) > 0
),
v AS (SELECT label, ring, unnest(pts) AS p, generate_subscripts(pts, 1) - 1 AS seq FROM rv)
SELECT * FROM st
UNION ALL
SELECT 'outline', v.label, coalesce(c.code, -1), CAST(v.ring AS INTEGER), CAST(v.seq AS INTEGER), v.p.x, v.p.y
FROM v LEFT JOIN codes c ON v.label = c.region
"""

_REJECT_RULES = [
    ("Rainfall", "NOT isnan(Rainfall) AND Rainfall < 0"),
    ("Evaporation", "NOT isnan(Evaporation) AND Evaporation < 0"),
    ("Sunshine", "NOT isnan(Sunshine) AND Sunshine < 0"),
    ("WindGustDir", "WindGustDir IS NOT NULL AND WindGustDir NOT IN (SELECT direction FROM compass_points)"),
    ("WindGustSpeed", "NOT isnan(WindGustSpeed) AND WindGustSpeed < 0"),
    ("WindDir9am", "WindDir9am IS NOT NULL AND WindDir9am NOT IN (SELECT direction FROM compass_points)"),
    ("WindDir3pm", "WindDir3pm IS NOT NULL AND WindDir3pm NOT IN (SELECT direction FROM compass_points)"),
    ("WindSpeed9am", "NOT isnan(WindSpeed9am) AND WindSpeed9am < 0"),
    ("WindSpeed3pm", "NOT isnan(WindSpeed3pm) AND WindSpeed3pm < 0"),
    ("Humidity9am", "NOT isnan(Humidity9am) AND (Humidity9am < 0 OR Humidity9am > 100)"),
    ("Humidity3pm", "NOT isnan(Humidity3pm) AND (Humidity3pm < 0 OR Humidity3pm > 100)"),
    ("Pressure9am", "NOT isnan(Pressure9am) AND Pressure9am <= 0"),
    ("Pressure3pm", "NOT isnan(Pressure3pm) AND Pressure3pm <= 0"),
    ("Cloud9am", "NOT isnan(Cloud9am) AND (Cloud9am < 0 OR Cloud9am > 8)"),
    ("Cloud3pm", "NOT isnan(Cloud3pm) AND (Cloud3pm < 0 OR Cloud3pm > 8)"),
    ("RainToday", "RainToday IS NOT NULL AND RainToday NOT IN ('Yes', 'No')"),
    ("RainTomorrow", "RainTomorrow IS NOT NULL AND RainTomorrow NOT IN ('Yes', 'No')"),
]

DOMAIN_VIOLATIONS = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE coalesce({rule}, FALSE)) AS violations FROM observations"
    for c, rule in _REJECT_RULES
])

_ACCEPTED = (
    "SELECT row_id, Date, Location, "
    + ", ".join(f"{_nn(c)} AS {c}" if c in MEASURES else c for c in list(_OBS_TYPES)[3:])
    + " FROM observations WHERE NOT ("
    + " OR ".join(f"coalesce({rule}, FALSE)" for _, rule in _REJECT_RULES)
    + ")"
)

OBSERVATION_INGEST = _ACCEPTED

OBSERVATION_UPSERT = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Location, Date ORDER BY ingested_at DESC, row_id DESC) AS rn
  FROM ({_ACCEPTED})
) WHERE rn = 1
"""

TRAIN_TEST_SPLIT = "WITH " + SPLIT_CTES + " SELECT row_id, split FROM splits"

HASH_THRESHOLD_SPLIT = "WITH " + ENRICHED_CTES + """
SELECT row_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::UBIGINT < 858993459
            THEN 'test' ELSE 'train' END AS split
FROM enriched
"""

_STATS = ",\n".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, count({c}) AS n_{c}" for c in MEASURES
)

SCALER_FIT_STATISTICS = "WITH " + SPLIT_CTES + ",\nst AS (SELECT " + _STATS + " FROM with_split WHERE split = 'train')\n" + _union([
    f"SELECT '{c}' AS column_name, n_{c} AS n, m_{c} AS mean, s_{c} AS std, "
    f"CASE WHEN s_{c} = 0 THEN 1e0 ELSE s_{c} END AS scale FROM st"
    for c in MEASURES
])

STANDARD_SCALE_MEASURES = "WITH " + SPLIT_CTES + ",\nst AS (SELECT " + _STATS + """ FROM with_split WHERE split = 'train')
SELECT row_id, split, """ + ", ".join(
    f"({c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1e0 ELSE s_{c} END AS {c}" for c in MEASURES
) + " FROM with_split, st"

BALANCED_CLASS_WEIGHTS = "WITH " + SPLIT_CTES + """
SELECT RainTomorrow AS label, count(*) AS rows,
       (SELECT count(*) FROM with_split WHERE split = 'train') / (2e0 * count(*)) AS weight
FROM with_split WHERE split = 'train' GROUP BY RainTomorrow
"""

MEASURE_CORRELATIONS = "WITH " + SPLIT_CTES + ",\ntr AS (SELECT * FROM with_split WHERE split = 'train')\n" + _union([
    (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        + (
            f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1e0 END AS r FROM tr"
            if a == b
            else f"CASE WHEN sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) > 0 "
                 f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM tr"
        )
    )
    for a in MEASURES for b in MEASURES
])


def _mode_of(col: str, source: str, keys: list[str]) -> str:
    """Most frequent non-NULL value per key group, ties to the smallest."""
    k = ", ".join(keys)
    part = f"PARTITION BY {k} " if keys else ""
    return f"""(SELECT {k + ', ' if keys else ''}v AS mode FROM (
      SELECT {k + ', ' if keys else ''}v, row_number() OVER ({part}ORDER BY cnt DESC, v) AS rn FROM (
        SELECT {k + ', ' if keys else ''}{col} AS v, count(*) AS cnt FROM (SELECT * FROM {source}) _src
        WHERE {col} IS NOT NULL GROUP BY {k + ', ' if keys else ''}{col})) WHERE rn = 1)"""


WIND_DIR_MODE_BY_REGION_DAY = "WITH " + ENRICHED_CTES + """,
groups AS (SELECT DISTINCT region, Date FROM enriched WHERE region IS NOT NULL)
SELECT g.region, g.Date, m.mode FROM groups g
LEFT JOIN """ + _mode_of("WindGustDir", "enriched", ["region", "Date"]) + """ m
  ON g.region = m.region AND g.Date = m.Date
"""

WIND_DIR_GLOBAL_MODE = "WITH " + ENRICHED_CTES + """
SELECT (SELECT mode FROM """ + _mode_of("WindGustDir", "enriched", []) + """) AS mode
"""

_MODE_COLS = ["WindGustDir", "WindDir9am", "WindDir3pm", "rain_today", "Cloud9am", "Cloud3pm"]


def _mode_fill_sql(source_cte: str) -> str:
    """Group-mode fill from train rows, then the train global mode after it."""
    parts = []
    for c in _MODE_COLS:
        parts.append(f"""
g_{c} AS {_mode_of(c, f"{source_cte} WHERE split = 'train' AND region IS NOT NULL", ["region", "Date"])},
f1_{c} AS (
  SELECT s.row_id, s.split, coalesce(s.{c}, g.mode) AS v
  FROM {source_cte} s LEFT JOIN g_{c} g ON s.region = g.region AND s.Date = g.Date
),
top_{c} AS {_mode_of("v", f"f1_{c} WHERE split = 'train'", [])}""")
    return ",".join(parts)


IMPUTE_CATEGORICAL_MODES = "WITH " + SPLIT_CTES + "," + _mode_fill_sql("with_split") + """
SELECT s.row_id, s.split, """ + ", ".join(
    f"coalesce(f1_{c}.v, (SELECT mode FROM top_{c})) AS {c}" for c in _MODE_COLS
) + " FROM with_split s " + " ".join(
    f"JOIN f1_{c} ON f1_{c}.row_id = s.row_id" for c in _MODE_COLS
)


def _series_fill_sql(source: str, columns: list[str], partition: str) -> str:
    """The three-step series fill as plain windows over each partition."""
    s1 = ", ".join(f"coalesce({c}, avg({c}) OVER (PARTITION BY {partition}, Date)) AS {c}" for c in columns)
    s2 = ", ".join(
        f"coalesce({c}, last_value({c} IGNORE NULLS) OVER (PARTITION BY {partition} ORDER BY Date, row_id "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS {c}" for c in columns
    )
    s3 = ", ".join(
        f"coalesce({c}, first_value({c} IGNORE NULLS) OVER (PARTITION BY {partition} ORDER BY Date, row_id "
        f"ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS {c}" for c in columns
    )
    return f"""
sf1 AS (SELECT * REPLACE ({s1}) FROM {source} WHERE region IS NOT NULL),
sf2 AS (SELECT * REPLACE ({s2}) FROM sf1),
sf3 AS (SELECT * REPLACE ({s3}) FROM sf2),
series_filled AS (SELECT * FROM sf3 UNION ALL SELECT * FROM {source} WHERE region IS NULL)"""


IMPUTE_MEASURE_SERIES = "WITH " + SPLIT_CTES + "," + _series_fill_sql(
    "with_split", SERIES_MEASURES, "split, region"
) + "\nSELECT row_id, split, " + ", ".join(SERIES_MEASURES) + " FROM series_filled"

REGION_DAY_MEAN_FILL = "WITH " + ENRICHED_CTES + """
SELECT row_id, CASE WHEN region IS NULL THEN Sunshine
                    ELSE coalesce(Sunshine, avg(Sunshine) OVER (PARTITION BY region, Date)) END AS Sunshine
FROM enriched
"""

REGION_FORWARD_FILL = "WITH " + ENRICHED_CTES + """
SELECT row_id, CASE WHEN region IS NULL THEN Sunshine
                    ELSE coalesce(Sunshine, last_value(Sunshine IGNORE NULLS) OVER (PARTITION BY region
                         ORDER BY Date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) END AS Sunshine
FROM enriched
"""

REGION_BACKWARD_FILL = "WITH " + ENRICHED_CTES + """
SELECT row_id, CASE WHEN region IS NULL THEN Sunshine
                    ELSE coalesce(Sunshine, first_value(Sunshine IGNORE NULLS) OVER (PARTITION BY region
                         ORDER BY Date, row_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) END AS Sunshine
FROM enriched
"""

REGION_SERIES_SORT = "WITH " + ENRICHED_CTES + """
SELECT row_id, region, Date, row_number() OVER (ORDER BY region ASC NULLS LAST, Date, row_id) AS seq
FROM enriched
"""

SEASON_REGION_ONE_HOT_TEMPLATE = "WITH " + ENRICHED_CTES + """
SELECT row_id, {columns} FROM enriched
"""

REMAINING_GAPS_AFTER_IMPUTATION = "WITH " + SPLIT_CTES + "," + _mode_fill_sql("with_split") + """,
modes_filled AS (
  SELECT s.* REPLACE (""" + ", ".join(
    f"coalesce(f1_{c}.v, (SELECT mode FROM top_{c})) AS {c}" for c in _MODE_COLS
) + ") FROM with_split s " + " ".join(f"JOIN f1_{c} ON f1_{c}.row_id = s.row_id" for c in _MODE_COLS) + "),"\
    + _series_fill_sql("modes_filled", SERIES_MEASURES, "split, region") + """,
checked AS (
  SELECT f.*, g.degrees AS gd, a.degrees AS ad, p.degrees AS pd FROM series_filled f
  LEFT JOIN compass_points g ON f.WindGustDir = g.direction
  LEFT JOIN compass_points a ON f.WindDir9am = a.direction
  LEFT JOIN compass_points p ON f.WindDir3pm = p.direction
)
SELECT * FROM (""" + _union(
    [f"SELECT split, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM checked GROUP BY split"
     for c in MEASURES + ["rain_today"]]
    + [f"SELECT split, '{d}_{k}', count(*) FILTER (WHERE {alias} IS NULL) FROM checked GROUP BY split"
       for d, alias in (("WindGustDir", "gd"), ("WindDir9am", "ad"), ("WindDir3pm", "pd")) for k in ("sin", "cos")]
) + ") WHERE nulls > 0"


def _stacked(source: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS c, {c} AS x FROM {source}" for c in columns)


MEASURE_BOXPLOT_STATS = "WITH " + ENRICHED_CTES + """,
v AS (""" + _stacked("enriched", MEASURES) + """),
q AS (SELECT c, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
      FROM v WHERE x IS NOT NULL GROUP BY c),
f AS (SELECT c, q1, med, q3, q1 - 1.5e0 * (q3 - q1) AS lf, q3 + 1.5e0 * (q3 - q1) AS uf FROM q)
SELECT f.c AS column_name, f.q1, f.med AS median, f.q3, f.lf AS lower_fence, f.uf AS upper_fence,
       least(min(v.x) FILTER (WHERE v.x >= f.lf), f.q1) AS lower_whisker,
       greatest(max(v.x) FILTER (WHERE v.x <= f.uf), f.q3) AS upper_whisker,
       count(*) FILTER (WHERE v.x < f.lf OR v.x > f.uf) AS outliers
FROM f JOIN v ON f.c = v.c AND v.x IS NOT NULL
GROUP BY f.c, f.q1, f.med, f.q3, f.lf, f.uf
"""


def _histogram_sql(params_source: str, counted: list[tuple[str, str]]) -> str:
    """Automatic-width bins from ``params_source`` (stacked c, x), with one
    count column per (name, stacked source) in ``counted``."""
    parts = [f"""
hp AS (
  SELECT c, count(x) AS n, min(x) AS lo, max(x) - min(x) AS rng,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
  FROM {params_source} WHERE x IS NOT NULL GROUP BY c
),
hw AS (
  SELECT *, least(greatest(2e0 * iqr / pow(n, 1e0 / 3e0), rng / sqrt(n) / 2e0), rng / (log2(n) + 1e0)) AS w FROM hp
),
hk AS (
  SELECT c, n, lo, rng, CAST(CASE WHEN rng = 0 OR w = 0 THEN 1 ELSE ceil(rng / w) END AS INTEGER) AS k FROM hw
),
grid AS (
  SELECT c, CAST(i AS INTEGER) AS bin, lo + (i * rng) / k AS lower,
         CASE WHEN i = k - 1 THEN lo + rng ELSE lo + ((i + 1) * rng) / k END AS upper
  FROM hk, LATERAL (SELECT unnest(range(0, k)) AS i)
)"""]
    for name, source in counted:
        parts.append(f"""
g_{name} AS (
  SELECT s.c, least(greatest(CASE WHEN h.rng = 0 THEN 0 ELSE CAST(floor((s.x - h.lo) * h.k / h.rng) AS INTEGER) END, 0), h.k - 1) AS g,
         s.x, h.lo, h.rng, h.k
  FROM {source} s JOIN hk h ON s.c = h.c WHERE s.x IS NOT NULL
),
d_{name} AS (
  SELECT c, x, lo, rng, k, CASE WHEN g > 0 AND x < lo + (g * rng) / k THEN g - 1 ELSE g END AS g FROM g_{name}
),
b_{name} AS (
  SELECT c, CASE WHEN g < k - 1 AND x >= lo + ((g + 1) * rng) / k THEN g + 1 ELSE g END AS bin, count(*) AS {name}
  FROM d_{name} GROUP BY 1, 2
)""")
    return ",".join(parts)


MEASURE_HISTOGRAMS = "WITH " + ENRICHED_CTES + """,
v AS (""" + _stacked("enriched", MEASURES) + """),""" + _histogram_sql("v", [("count", "v")]) + """
SELECT grid.c AS column_name, grid.bin, grid.lower, grid.upper, coalesce(b_count.count, 0) AS count
FROM grid LEFT JOIN b_count ON grid.c = b_count.c AND grid.bin = b_count.bin
"""

IMPUTATION_DISTRIBUTION_CHECK = "WITH " + SPLIT_CTES + "," + _series_fill_sql(
    "with_split", SERIES_MEASURES, "split, region"
) + """,
before_v AS (""" + _stacked("(SELECT * FROM with_split WHERE split = 'train')", SERIES_MEASURES) + """),
after_v AS (""" + _stacked("(SELECT * FROM series_filled WHERE split = 'train')", SERIES_MEASURES) + """),""" + _histogram_sql(
    "before_v", [("count_before", "before_v"), ("count_after", "after_v")]
) + """
SELECT grid.c AS column_name, grid.bin, grid.lower, grid.upper,
       coalesce(b_count_before.count_before, 0) AS count_before, coalesce(b_count_after.count_after, 0) AS count_after
FROM grid
LEFT JOIN b_count_before ON grid.c = b_count_before.c AND grid.bin = b_count_before.bin
LEFT JOIN b_count_after ON grid.c = b_count_after.c AND grid.bin = b_count_after.bin
"""


def season_region_one_hot_sql(columns: list[tuple[str, str, str | None]]) -> str:
    """Indicator SQL for (output name, source column, value) triples; a value of
    None means the NULL category."""
    exprs = []
    for name, col, value in columns:
        if value is None:
            exprs.append(f"CASE WHEN {col} IS NULL THEN 1e0 ELSE 0e0 END AS {name}")
        else:
            exprs.append(f"CASE WHEN {col} = '{value}' THEN 1e0 ELSE 0e0 END AS {name}")
    return SEASON_REGION_ONE_HOT_TEMPLATE.format(columns=", ".join(exprs))


STATION_POINT_LAYER = "WITH " + LOOKUP_CTES + """
SELECT station, {'x': lon, 'y': lat} AS point, 'EPSG:4326' AS crs FROM located
"""

_GAP_COLUMNS = ["row_id", "Date", "station", "lat", "lon", "region", "season", "rain_today", *MEASURES,
                "WindGustDir", "WindDir9am", "WindDir3pm", "RainTomorrow"]

PREPARED_DATA_GAPS = "WITH " + SPLIT_CTES + """,
cells AS (
  SELECT split, unnest([""" + ", ".join(f"{{'name': '{c}', 'gap': {c} IS NULL}}" for c in _GAP_COLUMNS) + """]) AS cell
  FROM with_split
),
datasets AS (
  SELECT 'enriched' AS dataset, cell FROM cells UNION ALL SELECT 'train', cell FROM cells WHERE split = 'train'
)
SELECT dataset, cell.name AS column_name, count(*) AS rows, count(*) FILTER (WHERE cell.gap) AS nulls,
       100e0 * count(*) FILTER (WHERE cell.gap) / count(*) AS null_percent
FROM datasets GROUP BY dataset, cell.name
"""

NEXT_DAY_LABEL_AUDIT = "WITH current AS (" + OBSERVATION_UPSERT + """),
matched AS (
  SELECT a.Location, a.Date, a.RainTomorrow AS reported, b.RainToday AS next_day
  FROM current a LEFT JOIN current b ON a.Location = b.Location AND b.Date = a.Date + 1
)
SELECT Location, Date, reported, next_day,
       CASE WHEN reported = next_day THEN 'confirmed' WHEN reported <> next_day THEN 'contradicted'
            WHEN next_day IS NOT NULL THEN 'recovered' WHEN reported IS NOT NULL THEN 'unchecked' ELSE 'missing' END AS status,
       coalesce(reported, next_day) AS label
FROM matched
"""

ORACLES = {
    "station_point_layer": STATION_POINT_LAYER,
    "prepared_data_gaps": PREPARED_DATA_GAPS,
    "region_season_rain_summary": REGION_SEASON_RAIN_SUMMARY,
    "schema_profile": SCHEMA_PROFILE,
    "null_counts": NULL_COUNTS,
    "columns_with_nulls": COLUMNS_WITH_NULLS,
    "null_percent": NULL_PERCENT,
    "duplicate_row_count": DUPLICATE_ROW_COUNT,
    "distinct_locations": DISTINCT_LOCATIONS,
    "distinct_location_count": DISTINCT_LOCATION_COUNT,
    "rain_tomorrow_counts": RAIN_TOMORROW_COUNTS,
    "numeric_summary": NUMERIC_SUMMARY,
    "observation_preview": OBSERVATION_PREVIEW,
    "data_quality_report": DATA_QUALITY_REPORT,
    "persistence_accuracy": PERSISTENCE_ACCURACY,
    "persistence_confusion_matrix": PERSISTENCE_CONFUSION_MATRIX,
    "persistence_classification_report": PERSISTENCE_CLASSIFICATION_REPORT,
    "canonicalize_locations": CANONICALIZE_LOCATIONS,
    "drop_unlabelled": DROP_UNLABELLED,
    "unlabelled_rows": UNLABELLED_ROWS,
    "encode_rain_today": ENCODE_RAIN_TODAY,
    "observation_month": OBSERVATION_MONTH,
    "observation_season": OBSERVATION_SEASON,
    "wind_degrees": WIND_DEGREES,
    "wind_cyclic_features": WIND_CYCLIC_FEATURES,
    "station_coordinates": STATION_COORDINATES,
    "unknown_stations": UNKNOWN_STATIONS,
    "align_zone_crs": ALIGN_ZONE_CRS,
    "station_zone_matches": STATION_ZONE_MATCHES,
    "station_regions": STATION_REGIONS,
    "observation_regions": OBSERVATION_REGIONS,
    "enrich_observations": ENRICH_OBSERVATIONS,
    "distinct_station_points": DISTINCT_STATION_POINTS,
    "station_day_collisions": STATION_DAY_COLLISIONS,
    "region_codes": REGION_CODES,
    "sanitize_feature_names": SANITIZE_FEATURE_NAMES,
    "late_arrival_summary": LATE_ARRIVAL_SUMMARY,
    "train_test_split": TRAIN_TEST_SPLIT,
    "hash_threshold_split": HASH_THRESHOLD_SPLIT,
    "scaler_fit_statistics": SCALER_FIT_STATISTICS,
    "standard_scale_measures": STANDARD_SCALE_MEASURES,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS,
    "measure_correlations": MEASURE_CORRELATIONS,
    "wind_dir_mode_by_region_day": WIND_DIR_MODE_BY_REGION_DAY,
    "wind_dir_global_mode": WIND_DIR_GLOBAL_MODE,
    "impute_categorical_modes": IMPUTE_CATEGORICAL_MODES,
    "impute_measure_series": IMPUTE_MEASURE_SERIES,
    "region_day_mean_fill": REGION_DAY_MEAN_FILL,
    "region_forward_fill": REGION_FORWARD_FILL,
    "region_backward_fill": REGION_BACKWARD_FILL,
    "region_series_sort": REGION_SERIES_SORT,
    "remaining_gaps_after_imputation": REMAINING_GAPS_AFTER_IMPUTATION,
    "measure_boxplot_stats": MEASURE_BOXPLOT_STATS,
    "measure_histograms": MEASURE_HISTOGRAMS,
    "station_completeness": STATION_COMPLETENESS,
    "region_map_layer": REGION_MAP_LAYER,
}

# Reference SQL whose results depend on the last bit of a floating mean (a
# filled value can sit exactly on a bin edge), so two engines may count it in
# neighbouring bins; checked in tests on small tables only.
EDGE_SENSITIVE = {
    "imputation_distribution_check": IMPUTATION_DISTRIBUTION_CHECK,
}


def load_oracles() -> dict[str, str]:
    return dict(ORACLES)

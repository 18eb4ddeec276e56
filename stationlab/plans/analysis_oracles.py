"""Reference SQL of the jobs in ``analysis``, for DuckDB over the same tables (see ``oracles``)."""

from __future__ import annotations

from stationlab.plans.oracles import ENRICHED_CTES, OBSERVATION_INGEST, OBSERVATION_UPSERT, SPLIT_CTES
from stationlab.schema import MEASURES, OBSERVATION_SCHEMA, SERIES_MEASURES


def _cells(columns: list[str]) -> str:
    """One row per column: ``cell.name`` and ``cell.value``."""
    return "unnest([" + ", ".join(f"{{'name': '{c}', 'value': {c}}}" for c in columns) + "]) AS cell"


STATION_MONTH_CLIMATE = "WITH current AS (" + OBSERVATION_UPSERT + """),
daily AS (
  SELECT coalesce(a.canonical, o.Location) AS station, o.Date, avg(MaxTemp) AS max_temp, avg(Rainfall) AS rainfall
  FROM current o LEFT JOIN station_aliases a ON o.Location = a.raw GROUP BY 1, 2
),
monthly AS (
  SELECT station, CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS days,
         avg(max_temp) AS mean_max_temp, avg(rainfall) AS mean_rainfall
  FROM daily GROUP BY 1, 2
)
SELECT *, avg(mean_max_temp) OVER every_year AS normal_max_temp, avg(mean_rainfall) OVER every_year AS normal_rainfall
FROM monthly
WINDOW every_year AS (PARTITION BY station, month(month) ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

_COMPARED = {f.name: f.dataType.simpleString() == "double" for f in OBSERVATION_SCHEMA.fields
             if f.name not in ("row_id", "Date", "Location", "ingested_at")}

CORRECTION_IMPACT = "WITH accepted AS (" + OBSERVATION_INGEST + """),
versions AS (
  SELECT *, row_number() OVER w AS version, """ + ", ".join(f"lag({c}) OVER w AS old_{c}" for c in _COMPARED) + """
  FROM accepted WINDOW w AS (PARTITION BY Location, Date ORDER BY ingested_at, row_id)
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS comparisons, count(*) FILTER (WHERE old_{c} IS NULL AND {c} IS NOT NULL) AS filled, "
    f"count(*) FILTER (WHERE old_{c} IS NOT NULL AND {c} IS NULL) AS cleared, count(*) FILTER (WHERE old_{c} <> {c}) AS changed, "
    + (f"avg(abs({c} - old_{c})) FILTER (WHERE old_{c} <> {c})" if numeric else "CAST(NULL AS DOUBLE)")
    + " AS mean_abs_change FROM versions WHERE version > 1" for c, numeric in _COMPARED.items())

IMPUTATION_ERROR = "WITH " + SPLIT_CTES + """,
cells AS (SELECT row_id, Date, region, split, """ + _cells(SERIES_MEASURES) + """ FROM with_split),
train AS (
  SELECT region, Date, row_id, cell.name AS name, cell.value AS value,
         coalesce(cell.value, avg(cell.value) OVER (PARTITION BY cell.name, region, Date)) AS filled
  FROM cells WHERE split = 'train'
),
known AS (
  SELECT name, region, Date, avg(value) AS mean, arg_min(filled, row_id) AS first, arg_max(filled, row_id) AS last
  FROM train WHERE region IS NOT NULL GROUP BY name, region, Date HAVING count(value) > 0
),
baseline AS (SELECT name, avg(value) AS mean FROM train GROUP BY name),
hidden AS (SELECT row_id, Date, region, cell.name AS name, cell.value AS value FROM cells WHERE split = 'test' AND cell.value IS NOT NULL),
before AS (
  SELECT h.*, k.Date AS before_date, k.mean AS before_mean, k.last FROM hidden h
  ASOF LEFT JOIN known k ON h.name = k.name AND h.region = k.region AND h.Date >= k.Date
),
around AS (
  SELECT b.*, k.first FROM before b ASOF LEFT JOIN known k ON b.name = k.name AND b.region = k.region AND b.Date <= k.Date
),
done AS (
  SELECT name, value, CASE WHEN before_date = Date THEN 'mean' WHEN before_date IS NOT NULL THEN 'forward'
                           WHEN first IS NOT NULL THEN 'backward' ELSE 'none' END AS step,
         CASE WHEN before_date = Date THEN before_mean ELSE coalesce(last, first) END AS fill
  FROM around
)
SELECT d.name AS column_name, step, count(*) AS rows, avg(abs(fill - value)) AS mean_abs_error, avg(abs(b.mean - value)) AS baseline_error
FROM done d LEFT JOIN baseline b ON d.name = b.name GROUP BY d.name, step
"""

MEASURE_DRIFT_BY_YEAR = "WITH labelled AS (SELECT year(Date) AS year, * FROM observations WHERE RainTomorrow IN ('Yes', 'No')), cells AS (SELECT year, " \
    + _cells(MEASURES) + """ FROM labelled),
known AS (SELECT year, cell.name AS name, cell.value AS value FROM cells WHERE cell.value IS NOT NULL AND NOT isnan(cell.value)),
years AS (SELECT DISTINCT year FROM labelled WHERE year > (SELECT min(year) FROM labelled)),
grid AS (SELECT y.year, n.name FROM years y, (SELECT DISTINCT cell.name AS name FROM cells) n),
steps AS (
  SELECT y.year, k.name, k.value, count(*) FILTER (WHERE k.year < y.year) AS earlier, count(*) FILTER (WHERE k.year = y.year) AS own
  FROM years y JOIN known k ON k.year <= y.year GROUP BY ALL
),
shares AS (
  SELECT year, name, sum(earlier) OVER w AS below_earlier, sum(own) OVER w AS below_own,
         sum(earlier) OVER (PARTITION BY year, name) AS all_earlier, sum(own) OVER (PARTITION BY year, name) AS all_own
  FROM steps WINDOW w AS (PARTITION BY year, name ORDER BY value)
),
distances AS (
  SELECT year, name, max(all_earlier) AS earlier_values, max(all_own) AS year_values,
         max(CASE WHEN all_earlier > 0 AND all_own > 0 THEN abs(below_earlier / all_earlier - below_own / all_own) END) AS distance
  FROM shares GROUP BY year, name
)
SELECT CAST(g.year AS INT) AS year, g.name AS column_name, CAST(coalesce(earlier_values, 0) AS BIGINT) AS earlier_values,
       CAST(coalesce(year_values, 0) AS BIGINT) AS year_values, distance
FROM grid g LEFT JOIN distances d ON g.year = d.year AND g.name = d.name
"""

STATION_PAIR_SIMILARITY = "WITH " + ENRICHED_CTES + """,
daily AS (SELECT station, min(region) AS region, Date, """ + ", ".join(f"avg({c}) AS {c}" for c in SERIES_MEASURES) + """
          FROM enriched GROUP BY station, Date),
known AS (SELECT * FROM (SELECT station, region, Date, """ + _cells(SERIES_MEASURES) + """ FROM daily) WHERE cell.value IS NOT NULL)
SELECT a.station AS station_a, b.station AS station_b, a.cell.name AS column_name, coalesce(min(a.region) = min(b.region), false) AS same_region,
       count(*) AS days, avg(abs(a.cell.value - b.cell.value)) AS mean_abs_difference,
       CASE WHEN count(*) > 1 AND min(a.cell.value) < max(a.cell.value) AND min(b.cell.value) < max(b.cell.value)
            THEN corr(a.cell.value, b.cell.value) END AS r
FROM known a JOIN known b ON a.Date = b.Date AND a.cell.name = b.cell.name AND a.station < b.station
GROUP BY a.station, b.station, a.cell.name
"""

ANALYSIS_ORACLES = {
    "station_month_climate": STATION_MONTH_CLIMATE,
    "correction_impact": CORRECTION_IMPACT,
    "imputation_error": IMPUTATION_ERROR,
    "measure_drift_by_year": MEASURE_DRIFT_BY_YEAR,
    "station_pair_similarity": STATION_PAIR_SIMILARITY,
}

"""Column roles and the declared schema of the observation feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The daily station feed: 23 weather columns plus an ingest key and arrival time.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Location", T.StringType()),
        T.StructField("MinTemp", T.DoubleType()),
        T.StructField("MaxTemp", T.DoubleType()),
        T.StructField("Rainfall", T.DoubleType()),
        T.StructField("Evaporation", T.DoubleType()),
        T.StructField("Sunshine", T.DoubleType()),
        T.StructField("WindGustDir", T.StringType()),
        T.StructField("WindGustSpeed", T.DoubleType()),
        T.StructField("WindDir9am", T.StringType()),
        T.StructField("WindDir3pm", T.StringType()),
        T.StructField("WindSpeed9am", T.DoubleType()),
        T.StructField("WindSpeed3pm", T.DoubleType()),
        T.StructField("Humidity9am", T.DoubleType()),
        T.StructField("Humidity3pm", T.DoubleType()),
        T.StructField("Pressure9am", T.DoubleType()),
        T.StructField("Pressure3pm", T.DoubleType()),
        T.StructField("Cloud9am", T.DoubleType()),
        T.StructField("Cloud3pm", T.DoubleType()),
        T.StructField("Temp9am", T.DoubleType()),
        T.StructField("Temp3pm", T.DoubleType()),
        T.StructField("RainToday", T.StringType()),
        T.StructField("RainTomorrow", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]

# The 16 numeric measures, in the order the feature tables carry them.
MEASURES = [
    "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine",
    "WindGustSpeed", "WindSpeed9am", "WindSpeed3pm",
    "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm",
    "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm",
]

# Cloud cover is in oktas (0-8): scaled as a number but imputed as a category.
CLOUD_MEASURES = ["Cloud9am", "Cloud3pm"]

# The 14 measures that are filled along each region's time series.
SERIES_MEASURES = [c for c in MEASURES if c not in CLOUD_MEASURES]

WIND_DIRECTIONS = ["WindGustDir", "WindDir9am", "WindDir3pm"]

# Columns filled from the training mode of their region and day.
MODE_FILLED = WIND_DIRECTIONS + ["rain_today"] + CLOUD_MEASURES

TARGET = "RainTomorrow"
LABELS = ("No", "Yes")

# Names of the lookup tables that sit next to the observation feed.
TABLES = (
    "observations",
    "station_coords",
    "station_aliases",
    "compass_points",
    "region_overrides",
    "zone_polygons",
)

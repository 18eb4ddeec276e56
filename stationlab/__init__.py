"""stationlab: Spark jobs that turn daily weather-station records into
model-ready tables and an evaluated next-day rain classifier.

Subpackages
-----------
sources    readers and loaders: Parquet tables, CSV feeds, shapefile layers,
           validated ingest with quarantine.
functions  column expressions (NaN handling, seasons, compass degrees, hashes).
operators  DataFrame -> DataFrame building blocks (cleaning, spatial join,
           profiling, imputation, scaling, encoding, model, metrics, upsert).
plans      the named jobs: each takes ``(spark, data_dir)`` and returns a
           DataFrame built from the tables in ``data_dir``.
streaming  Structured Streaming ingest and running aggregates.
"""

__version__ = "0.1.0"

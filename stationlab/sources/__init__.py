"""Readers: Parquet tables, observation CSV feeds, shapefile zone layers, and
the validated ingest that quarantines bad rows."""

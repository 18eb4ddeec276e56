"""Structured Streaming jobs over an arriving observation feed.

The feed is a folder where new Parquet files land in arrival order. Every job
keeps its progress (and aggregation state) in a checkpoint folder, so a
stopped or failed query resumes where it left off: no row is lost or counted
twice.
"""

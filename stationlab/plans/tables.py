"""Access to the station tables in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.runtime import load_table
from stationlab.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA


class StationTables:
    """Lazy readers for the observation feed and its lookup tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def observations(self) -> DataFrame:
        """The feed with the declared column types (a mismatch fails the read)."""
        df = load_table(self.spark, self.data_dir, "observations")
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])

    def raw_observations(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "observations").select(*OBSERVATION_COLUMNS)

    def station_coords(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "station_coords")

    def station_aliases(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "station_aliases")

    def compass_points(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "compass_points")

    def region_overrides(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "region_overrides")

    def zone_polygons(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "zone_polygons")

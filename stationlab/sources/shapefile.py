"""Polygon layers in the shapefile format, loaded into the zone table.

A layer is the group of sibling files sharing a stem: ``.shp`` (geometry),
``.dbf`` (attributes), optionally ``.prj`` (coordinate system) and ``.cpg``
(attribute text encoding). Spark lists and reads the files (``binaryFile``),
groups them by layer, and each layer is decoded inside a task by a small
kernel (:func:`stationlab.operators.kernels.decode_polygon_layer`), so layers
are decoded in parallel. Only polygon records are kept; other shape types and
null shapes are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import kernels

ZONE_SCHEMA = "zone_id bigint, label string, crs string, rings array<array<struct<x: double, y: double>>>"


def crs_from_prj(prj_text: str | None) -> str | None:
    """EPSG code for the geographic definitions the jobs know, else the text itself."""
    return kernels.crs_from_prj(prj_text)


def read_zone_layers(spark: SparkSession, paths, id_field: str = "zone_id",
                     label_field: str = "label") -> DataFrame:
    """Zone rows from every polygon layer found (recursively) under ``paths``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.{shp,dbf,prj,cpg,SHP,DBF,PRJ,CPG}")
        .load(paths)
        .select("path", "content")
    )
    ext = F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1))
    layers = files.select(F.regexp_replace("path", r"\.[A-Za-z]+$", "").alias("layer"), ext.alias("ext"), "content")
    grouped = layers.groupBy("layer").agg(
        *[F.max(F.when(F.col("ext") == e, F.col("content"))).alias(e) for e in ("shp", "dbf", "prj", "cpg")]
    ).where(F.col("shp").isNotNull())
    decode = kernels.layer_decoder(id_field, label_field)
    return grouped.mapInPandas(decode, ZONE_SCHEMA)


def zone_shapefile_ingest(spark: SparkSession, layer_dir: str) -> DataFrame:
    """The zone table from the shapefile layers under ``layer_dir``."""
    return read_zone_layers(spark, layer_dir)

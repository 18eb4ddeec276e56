"""Points, zone layers and the point-in-polygon join.

Zones are rows of ``zone_id, label, crs, rings`` where ``rings`` is an array of
closed rings of ``struct<x, y>``. A point is within a zone when a ray from it
crosses an odd number of the zone's edges (over all rings, so holes and islands
follow) and the point lies on no edge or vertex.

The join is a grid equi-join: each edge is assigned to the horizontal bands its
y-range covers, each point to the band holding its y. Only edges in a point's
band can be crossed by its horizontal ray, so the pairs grow with points x
(edges per band), never with points x all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Coordinate systems treated as the same geographic degrees (GDA94 and WGS84
# agree to about a metre, below the precision of station coordinates).
GEOGRAPHIC_DEGREES = ("EPSG:4283", "EPSG:4326")


def make_points(df: DataFrame, x: str = "lon", y: str = "lat", crs: str = "EPSG:4326") -> DataFrame:
    """Add a ``point`` struct (x = longitude, y = latitude) and a ``crs`` tag."""
    return df.withColumn("point", F.struct(F.col(x).alias("x"), F.col(y).alias("y"))).withColumn(
        "crs", F.lit(crs)
    )


def align_crs(zones: DataFrame, target: str = "EPSG:4326",
              equivalent=GEOGRAPHIC_DEGREES) -> DataFrame:
    """Bring a zone layer into ``target``.

    Systems listed in ``equivalent`` share the target's degrees: rings are kept
    exactly and the tag is rewritten. Any other system fails the job.
    """
    if target not in equivalent:
        raise ValueError(f"no transformation into {target} is available")
    crs = F.col("crs")
    return zones.withColumn(
        "crs",
        F.when(crs.isin(*equivalent), F.lit(target)).otherwise(
            F.raise_error(F.concat(F.lit("unsupported zone coordinate system: "), F.coalesce(crs, F.lit("NULL"))))
        ),
    )


def zone_edges(zones: DataFrame, band: float) -> DataFrame:
    """One row per (zone edge, band) with the edge's end points.

    Each ring is closed explicitly (last vertex back to the first); on an
    already closed ring that extra edge has zero length and changes nothing.
    """
    rings = zones.select("zone_id", "label", F.posexplode("rings").alias("ring_idx", "ring"))
    edges = rings.select(
        "zone_id",
        "label",
        F.explode(
            F.expr(
                "CASE WHEN size(ring) < 2 THEN array() ELSE transform(sequence(0, size(ring) - 1), "
                "i -> named_struct('x1', ring[i].x, 'y1', ring[i].y, "
                "'x2', ring[(i + 1) % size(ring)].x, 'y2', ring[(i + 1) % size(ring)].y)) END"
            )
        ).alias("e"),
    ).select("zone_id", "label", "e.*")
    b = F.lit(float(band))
    return edges.withColumn(
        "band",
        F.explode(
            F.sequence(
                F.floor(F.least("y1", "y2") / b).cast("long"),
                F.floor(F.greatest("y1", "y2") / b).cast("long"),
            )
        ),
    )


def points_in_zones(points: DataFrame, zones: DataFrame, key: str, x: str = "lon", y: str = "lat",
                    band: float = 0.5) -> DataFrame:
    """Inner matches ``(key, zone_id, label)`` of points strictly within zones.

    ``key`` must identify a point. Overlapping zones give one row each.
    """
    b = F.lit(float(band))
    pts = points.select(
        F.col(key).alias("_pk"), F.col(x).cast("double").alias("_px"), F.col(y).cast("double").alias("_py")
    ).where(F.col("_px").isNotNull() & F.col("_py").isNotNull()).withColumn(
        "band", F.floor(F.col("_py") / b).cast("long")
    )
    edges = zone_edges(zones, band)
    px, py = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    # Only edges reaching the point's x or beyond can be crossed by (or hold) the point.
    cand = pts.join(edges, (pts["band"] == edges["band"]) & (F.greatest(x1, x2) >= px))
    cr = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    crosses = ((y1 > py) != (y2 > py)) & ((cr > 0) == (y2 > y1))
    on_edge = (
        (cr == 0)
        & px.between(F.least(x1, x2), F.greatest(x1, x2))
        & py.between(F.least(y1, y2), F.greatest(y1, y2))
    )
    # A band holds each edge once, so counting per (point, zone) over the
    # point's band counts every crossing exactly once.
    per_zone = cand.groupBy("_pk", "zone_id", "label").agg(
        F.sum(crosses.cast("int")).alias("_crossings"),
        F.max(on_edge).alias("_on_edge"),
    )
    return per_zone.where(((F.col("_crossings") % 2) == 1) & ~F.col("_on_edge")).select(
        F.col("_pk").alias(key), "zone_id", "label"
    )


def spatial_join_within(points: DataFrame, zones: DataFrame, key: str, x: str = "lon", y: str = "lat",
                        band: float = 0.5) -> DataFrame:
    """Left point-in-polygon join: every point row with each zone containing it.

    Points within no zone keep one row with NULL ``zone_id`` and ``label``.
    """
    matches = points_in_zones(points, zones, key, x, y, band).withColumnRenamed(key, "_match_key")
    joined = points.join(matches, points[key] == matches["_match_key"], "left")
    return joined.drop("_match_key")

"""Value clean-up: label filters, alias folding, lookups, overrides, names."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationlab.runtime import bounded_broadcast, new_output_dir, write_parquet

log = logging.getLogger("stationlab")


def drop_unlabelled(df: DataFrame, target: str = "RainTomorrow",
                    labels=("Yes", "No")) -> DataFrame:
    """Keep rows whose target is exactly one of ``labels`` (case and spaces count).

    A plain IN predicate (NULL drops the row) so the scan can push it down.
    """
    return df.where(F.col(target).isin(*labels))


def unlabelled_rows(df: DataFrame, target: str = "RainTomorrow",
                    labels=("Yes", "No")) -> DataFrame:
    """The complement of :func:`drop_unlabelled`: NULL or stray target values."""
    return df.where(F.col(target).isNull() | ~F.col(target).isin(*labels))


def canonicalize(df: DataFrame, aliases: DataFrame, column: str = "Location",
                 out: str = "station", raw: str = "raw", canonical: str = "canonical") -> DataFrame:
    """Fold spellings through an alias table, once, never chained.

    A value equal to an alias ``raw`` (exactly) becomes its ``canonical``; any
    other value passes through unchanged. The alias table is broadcast after a
    size check, so the feed itself is never shuffled.
    """
    a = aliases.select(F.col(raw).alias("_alias_raw"), F.col(canonical).alias("_alias_canonical"))
    joined = df.join(bounded_broadcast(a), F.col(column) == F.col("_alias_raw"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_alias_canonical"), F.col(column))).drop(
        "_alias_raw", "_alias_canonical"
    )


def lookup_coordinates(df: DataFrame, coords: DataFrame, key: str = "station",
                       coord_key: str = "station", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Left join of latitude and longitude by station; unknown stations get NULLs."""
    c = coords.select(F.col(coord_key).alias("_coord_key"), F.col(lat).alias(lat), F.col(lon).alias(lon))
    return df.join(bounded_broadcast(c), F.col(key) == F.col("_coord_key"), "left").drop("_coord_key")


def stations_without_coordinates(df: DataFrame, coords: DataFrame, key: str = "station",
                                 coord_key: str = "station") -> DataFrame:
    """Distinct values of ``key`` that have no row in the coordinate table."""
    known = coords.select(F.col(coord_key).alias(key))
    return df.select(key).distinct().join(bounded_broadcast(known), key, "left_anti")


def report_missing_coordinates(df: DataFrame, coords: DataFrame, key: str = "station") -> DataFrame:
    """Write the full list of stations without coordinates as a table; log its size and path."""
    path = new_output_dir(df.sparkSession, "stations_without_coordinates")
    missing = write_parquet(stations_without_coordinates(df, coords, key), path)
    if total := missing.count():
        log.warning("%d station(s) without coordinates, listed in %s", total, path)
    return missing


def attach_region(df: DataFrame, lookup: DataFrame, key: str = "station",
                  region: str = "region", max_rows: int = 200_000,
                  bound_by: DataFrame | None = None) -> DataFrame:
    """Left many-to-one join of a station -> region lookup onto the rows.

    Fails (at execution) if the lookup holds a station twice, since that would
    multiply the observations. ``bound_by`` is a table whose row count bounds
    the lookup's (see ``bounded_broadcast``).
    """
    lk = lookup.select(F.col(key).alias("_lk_key"), F.col(region).alias("_lk_region"))
    checked = lk.withColumn(
        "_lk_n", F.count(F.lit(1)).over(Window.partitionBy("_lk_key"))
    ).select(
        "_lk_key",
        F.when(F.col("_lk_n") > 1, F.raise_error(F.concat(F.lit("region lookup holds station twice: "), F.col("_lk_key"))))
        .otherwise(F.col("_lk_region")).alias("_lk_region"),
    )
    joined = df.join(bounded_broadcast(checked, max_rows, bound_by), F.col(key) == F.col("_lk_key"), "left")
    return joined.withColumn(region, F.col("_lk_region")).drop("_lk_key", "_lk_region")


def override_values(df: DataFrame, overrides: DataFrame, key: str, column: str,
                    override_key: str | None = None, override_value: str | None = None) -> DataFrame:
    """Overwrite ``column`` on rows whose ``key`` is listed, NULL or not."""
    ok = override_key or key
    ov = override_value or column
    o = overrides.select(F.col(ok).alias("_ov_key"), F.col(ov).alias("_ov_value"))
    joined = df.join(bounded_broadcast(o), F.col(key) == F.col("_ov_key"), "left")
    return joined.withColumn(
        column, F.when(F.col("_ov_key").isNotNull(), F.col("_ov_value")).otherwise(F.col(column))
    ).drop("_ov_key", "_ov_value")


def sanitize_name(name: str) -> str:
    """Spaces and hyphens become underscores; nothing else changes."""
    return name.replace(" ", "_").replace("-", "_")


def sanitize_mapping(names) -> dict[str, str]:
    """Original -> sanitized names; raises when two originals collide."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for n in names:
        s = sanitize_name(n)
        if s in seen and seen[s] != n:
            raise ValueError(f"feature names {seen[s]!r} and {n!r} both sanitize to {s!r}")
        seen[s] = n
        out[n] = s
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`sanitize_name`, failing on collisions."""
    mapping = sanitize_mapping(df.columns)
    if len(set(mapping.values())) != len(df.columns):
        raise ValueError("sanitized column names collide")
    return df.toDF(*[mapping[c] for c in df.columns])

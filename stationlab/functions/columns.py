"""Column expressions: missing values, recodings, seasons, compass angles, hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.runtime import collect_bounded


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, is_double: bool = True) -> Column:
    """True when the value is NULL, or NaN for a double column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def is_label(c: str | Column, labels=("Yes", "No")) -> Column:
    """True only for an exact label; NULL and stray tokens give False."""
    return F.coalesce(_col(c).isin(*labels), F.lit(False))


def encode_binary(c: str | Column, positive: str = "Yes", negative: str = "No") -> Column:
    """Exact ``positive`` -> 1.0, exact ``negative`` -> 0.0, anything else NULL."""
    c = _col(c)
    return F.when(c == positive, F.lit(1.0)).when(c == negative, F.lit(0.0))


def season_of(date_col: str | Column) -> Column:
    """Southern-hemisphere season from the month of a date; NULL date gives NULL."""
    m = F.month(_col(date_col))
    return (
        F.when(m.isin(12, 1, 2), "summer")
        .when(m.isin(3, 4, 5), "autumn")
        .when(m.isin(6, 7, 8), "winter")
        .when(m.isin(9, 10, 11), "spring")
    )


def compass_map(compass_points: DataFrame, direction: str = "direction",
                degrees: str = "degrees", max_points: int = 1024) -> Column:
    """A map literal from a compass table (direction -> degrees clockwise from north).

    The table is a small vocabulary; its size is checked before it is collected.
    """
    rows = collect_bounded(compass_points.select(direction, degrees), max_points, "compass points")
    if not rows:
        return F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))
    pairs = []
    for r in rows:
        pairs += [F.lit(r[0]), F.lit(float(r[1]))]
    return F.create_map(*pairs)


def compass_degrees(c: str | Column, mapping: Column) -> Column:
    """Degrees of an exactly matching compass point, else NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.try_element_at(mapping, c))


def cyclic_components(degrees: str | Column) -> tuple[Column, Column]:
    """(sin, cos) of an angle in degrees; NULL stays NULL."""
    r = F.radians(_col(degrees))
    return F.sin(r), F.cos(r)


def split_hash(row_id: str | Column, seed: int) -> Column:
    """Lower-case hex MD5 of '<seed>:<row_id>': a row's place in a seeded shuffle.

    It depends only on the key, never on order or partitioning.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(row_id).cast("string")))


def hex_prefix_value(h: str | Column, digits: int) -> Column:
    """The first ``digits`` hex digits of ``h`` read as an unsigned integer."""
    return F.conv(F.substring(_col(h), 1, digits), 16, 10).cast("long")

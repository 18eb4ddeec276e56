"""Column expressions used across the operators; all run JVM-side."""

from stationlab.functions.columns import (
    compass_degrees,
    compass_map,
    cyclic_components,
    encode_binary,
    hex_prefix_value,
    is_label,
    is_missing,
    nan_to_null,
    season_of,
    split_hash,
)

__all__ = [
    "compass_degrees",
    "compass_map",
    "cyclic_components",
    "encode_binary",
    "hex_prefix_value",
    "is_label",
    "is_missing",
    "nan_to_null",
    "season_of",
    "split_hash",
]

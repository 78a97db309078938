"""Column-level functions: tolerant parsing and small value helpers."""

from feedworks.functions.parse import (
    DECIMAL_PATTERN,
    FLOAT_PATTERN,
    is_decimal,
    is_float_text,
    lower_text,
    parse_date,
    parse_time,
    scale_to_int,
    to_double,
    to_float,
    to_int,
    zero_if_missing,
)
from feedworks.functions.geo import dms_to_degrees, haversine_km

__all__ = [
    "DECIMAL_PATTERN",
    "FLOAT_PATTERN",
    "dms_to_degrees",
    "haversine_km",
    "is_decimal",
    "is_float_text",
    "lower_text",
    "parse_date",
    "parse_time",
    "scale_to_int",
    "to_double",
    "to_float",
    "to_int",
    "zero_if_missing",
]

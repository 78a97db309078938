"""Geographic helpers: degrees-minutes-seconds text and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

_NUM = r"(\d+(?:\.\d+)?)"
# One coordinate part: D°M'S" H, white space allowed around each piece.
_DMS_PART = rf"\s*{_NUM}\s*°\s*{_NUM}\s*'\s*{_NUM}\s*\"\s*([NSEW])\s*"
DMS_PAIR_PATTERN = f"^{_DMS_PART}{_DMS_PART}$"


def _part_value(text: Column, first_group: int) -> tuple[Column, Column]:
    deg, mins, secs, hemi = (
        F.regexp_extract(text, DMS_PAIR_PATTERN, first_group + i) for i in range(4)
    )
    magnitude = (
        deg.try_cast("double")
        + mins.try_cast("double") / F.lit(60.0)
        + secs.try_cast("double") / F.lit(3600.0)
    )
    signed = F.when(hemi.isin("S", "W"), -magnitude).otherwise(magnitude)
    return signed, hemi


def dms_to_degrees(c: Column | str) -> tuple[Column, Column]:
    """Parse 'D°M'S" H  D°M'S" H' text into (latitude, longitude) in decimal degrees.

    The part whose hemisphere is N or S is the latitude, the E or W part the
    longitude; south and west are negative. Text that does not have exactly one
    part of each kind gives NULL for both.
    """
    text = F.col(c) if isinstance(c, str) else c
    matched = text.rlike(DMS_PAIR_PATTERN)
    v1, h1 = _part_value(text, 1)
    v2, h2 = _part_value(text, 5)
    first_is_lat = h1.isin("N", "S") & h2.isin("E", "W")
    second_is_lat = h2.isin("N", "S") & h1.isin("E", "W")
    lat = F.when(matched & first_is_lat, v1).when(matched & second_is_lat, v2)
    lon = F.when(matched & first_is_lat, v2).when(matched & second_is_lat, v1)
    return lat, lon


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km (haversine formula)."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))

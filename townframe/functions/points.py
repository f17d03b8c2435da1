"""WKT point parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"
POINT_PATTERN = r"^\s*POINT\s*\(\s*" + _NUM + r"\s+" + _NUM + r"\s*\)\s*$"


def parse_point(c, lat_first: bool = False) -> Column:
    """``POINT (x y)`` to ``struct<lon: double, lat: double>``; signs kept.

    Null, ``POINT EMPTY`` and malformed text give a null struct. With
    ``lat_first`` the first number is the latitude (some tables write it so).
    """
    text = F.col(c) if isinstance(c, str) else c
    ok = text.rlike(POINT_PATTERN)
    first = F.regexp_extract(text, POINT_PATTERN, 1).try_cast("double")
    second = F.regexp_extract(text, POINT_PATTERN, 2).try_cast("double")
    lon, lat = (second, first) if lat_first else (first, second)
    return F.when(ok, F.struct(lon.alias("lon"), lat.alias("lat")))

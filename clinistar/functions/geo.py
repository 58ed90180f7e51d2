"""Geographic points as well-known text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fixed8(c: Column) -> Column:
    return c.cast("decimal(12,8)").cast("string")


def point_wkt(lon, lat) -> Column:
    """'POINT(lon lat)' with exactly eight decimals each.

    NULL when either coordinate is missing or out of range (longitude within
    [-180, 180], latitude within [-90, 90]).
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    ok = lon.between(-180, 180) & lat.between(-90, 90)
    return F.when(ok, F.concat(F.lit("POINT("), _fixed8(lon), F.lit(" "),
                               _fixed8(lat), F.lit(")")))

"""Geography expressions over place boxes and post coordinates.

A place box is ``[west, south, east, north]``. Element access uses ``get``,
which gives NULL past the end of a short box instead of failing under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def place_id(geo_place_id) -> Column:
    """The post's place id when it is longer than one character."""
    p = _col(geo_place_id)
    return F.when(F.length(p) > 1, p)


def bbox_edge(bbox, index: int) -> Column:
    return F.get(_col(bbox), index)


def bbox_west(bbox) -> Column:
    return bbox_edge(bbox, 0)


def bbox_south(bbox) -> Column:
    return bbox_edge(bbox, 1)


def bbox_east(bbox) -> Column:
    return bbox_edge(bbox, 2)


def bbox_north(bbox) -> Column:
    return bbox_edge(bbox, 3)


def _full_box(bbox) -> Column:
    return F.coalesce(F.size(_col(bbox)) == 4, F.lit(False))


def centroid_lon(bbox) -> Column:
    """(west + east) / 2 for a four-value box, a plain average even across
    the antimeridian."""
    b = _col(bbox)
    return F.when(_full_box(b), (F.get(b, 0) + F.get(b, 2)) / 2)


def centroid_lat(bbox) -> Column:
    b = _col(bbox)
    return F.when(_full_box(b), (F.get(b, 1) + F.get(b, 3)) / 2)


def geo_type(bbox) -> Column:
    """'LatLon' when the box is flat (south equals north), else 'Place';
    NULL without a four-value box."""
    b = _col(bbox)
    return F.when(_full_box(b), F.when(F.get(b, 1) == F.get(b, 3), F.lit("LatLon")).otherwise(F.lit("Place")))


def point_lon(coordinates) -> Column:
    """Longitude of an exact point [longitude, latitude]."""
    c = _col(coordinates)
    return F.when(F.coalesce(F.size(c) == 2, F.lit(False)), F.get(c, 0))


def point_lat(coordinates) -> Column:
    c = _col(coordinates)
    return F.when(F.coalesce(F.size(c) == 2, F.lit(False)), F.get(c, 1))

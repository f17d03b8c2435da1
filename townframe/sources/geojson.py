"""Geometries of GeoJSON text, of every type and nested to any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LINE = "array<array<double>>"
_COLLECTION = "GeometryCollection"


def _kind(geometry: Column) -> Column:
    return F.get_json_object(geometry, "$.type")


def _shapes(geometry: Column) -> Column:
    """The points, lines and polygons of one geometry that is no collection."""
    kind, text = _kind(geometry), F.get_json_object(geometry, "$.coordinates")
    rings = (
        F.when(kind == "Point", F.array(F.array(F.array(F.from_json(text, "array<double>")))))
        .when(kind == "MultiPoint", F.transform(F.from_json(text, _LINE), lambda p: F.array(F.array(p))))
        .when(kind == "LineString", F.array(F.array(F.from_json(text, _LINE))))
        .when(kind == "MultiLineString", F.transform(F.from_json(text, f"array<{_LINE}>"), lambda line: F.array(line)))
        .when(kind == "Polygon", F.array(F.from_json(text, f"array<{_LINE}>")))
        .when(kind == "MultiPolygon", F.from_json(text, f"array<array<{_LINE}>>"))
    )
    single = F.regexp_replace(kind, "^Multi", "")
    found = F.transform(rings, lambda r: F.struct(single.alias("kind"), r.alias("rings")))
    return F.coalesce(found, F.array().cast("array<struct<kind:string,rings:array<array<array<double>>>>>"))


def with_shapes(df: DataFrame, geometry: str, name: str = "shapes") -> DataFrame:
    """Add ``name``: every point, line and polygon of the GeoJSON text in ``geometry``, in its order.

    Each is a ``struct<kind, rings>``: ``kind`` is Point, LineString or Polygon, and ``rings`` holds
    the rings of a polygon, the one line, or a line of one position. Collections are opened level
    by level, as deep as the data go. A missing or unreadable geometry gives an empty array.
    """
    def opened(g: Column) -> Column:
        members = F.from_json(F.get_json_object(g, "$.geometries"), "array<string>")
        return F.when(_kind(g) == _COLLECTION, F.coalesce(members, F.array().cast("array<string>"))).otherwise(F.array(g))

    out = df.withColumn(name, F.array(geometry))
    while not out.where(F.exists(name, lambda g: _kind(g) == _COLLECTION)).isEmpty():
        out = out.withColumn(name, F.flatten(F.transform(name, opened)))
    return out.withColumn(name, F.flatten(F.transform(name, _shapes)))


def lines_of(shapes: str) -> Column:
    """All lines of ``with_shapes``: lines themselves and the outlines of polygons; points have none."""
    return F.flatten(F.transform(F.filter(shapes, lambda s: s["kind"] != "Point"), lambda s: s["rings"]))


def wkt_of(shape: Column) -> Column:
    """Well-known text of one shape of ``with_shapes``, with two coordinates a position."""
    places = F.transform(shape["rings"], lambda ring: F.array_join(
        F.transform(ring, lambda p: F.concat_ws(" ", p[0].cast("string"), p[1].cast("string"))), ", "))
    rings = F.when(shape["kind"] == "Polygon", F.array_join(F.transform(places, lambda r: F.concat(F.lit("("), r, F.lit(")"))), ", "))
    return F.concat(F.upper(shape["kind"]), F.lit(" ("), F.coalesce(rings, places[0]), F.lit(")"))

"""The road layer as single lines on a metric grid, and road miles by county."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.projection import METRES_PER_MILE, UTM15N, TransverseMercator
from townframe.operators.polygons import containing_shapes, cut_at_borders
from townframe.plans.areas import layer_edges
from townframe.session import checkpoint_dir
from townframe.sources.geojson import lines_of, with_shapes
from townframe.sources.readers import read_snapshot, write_snapshot
from townframe.sources.tables import read_table

_FEATURE = "properties struct<route:string,surface:string,lanes:bigint>, geometry string"
# Side of the cells in which roads meet county borders.
CELL_MILES = 2.0
# Miles within which a road runs along a border: far above rounding, far below any survey.
TOUCHING = 1e-8


def _road_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment with its properties and ``lines``, the outlines of roundabouts included."""
    roads = read_table(spark, folder, "road_segments").select("segment_id", F.from_json("feature", _FEATURE).alias("f"))
    return with_shapes(roads.select("segment_id", "f.properties.*", "f.geometry"), "geometry").withColumn("lines", lines_of("shapes"))


def road_segments_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One row per single line, in metres (transverse Mercator), stored in the shared folder and read again.

    Rings of roundabouts are lines too. Heights and measures are dropped. A segment
    without a geometry keeps one row.
    """
    grid = TransverseMercator()

    def place(p: Column) -> Column:
        return F.concat_ws(" ", *(c.cast("string") for c in grid.forward(p[0], p[1])))

    kind = F.get_json_object("geometry", "$.type").alias("geometry_type")
    parts = _road_lines(spark, folder).select("segment_id", "route", "surface", "lanes", kind, F.posexplode_outer("lines").alias("part", "line"))
    wkt = F.concat(F.lit("LINESTRING ("), F.array_join(F.transform("line", place), ", "), F.lit(")"))
    path = f"{checkpoint_dir(spark)}/roads-{uuid.uuid4().hex}"
    write_snapshot({"road_segments": parts.select("segment_id", "part", "route", "surface", "lanes", "geometry_type", wkt.alias("wkt"))}, path)
    return read_snapshot(spark, path, ["road_segments"])["road_segments"]


def miles_inside(roads: DataFrame, borders: DataFrame) -> DataFrame:
    """Miles per ``county_fips`` and ``surface`` of straight road steps, and how many segments contribute.

    ``roads`` has ``segment_id, surface, part, step, x1, y1, x2, y2``; ``borders`` the same ends
    of county edges with ``shape_id`` and ``area_code``.
    """
    keys = ["segment_id", "surface", "part", "step"]
    step = F.struct(*keys).alias("road")  # a struct joins where a surface is null
    pieces = cut_at_borders(roads.select(step, "x1", "y1", "x2", "y2"), ["road"], borders, CELL_MILES)
    shapes = borders.withColumn("shape", F.struct("area_code", "shape_id"))
    inside = containing_shapes(pieces, ["road", "piece"], shapes, "shape", tolerance=TOUCHING).select(
        "road", "piece", F.col("shape.area_code").alias("county_fips")).distinct()
    by_segment = pieces.join(inside, ["road", "piece"], "left").groupBy("county_fips", "road.surface", "road.segment_id").agg(F.sum("length").alias("miles"))
    return by_segment.groupBy("county_fips", "surface").agg(F.sum("miles").alias("miles"), F.count(F.lit(1)).alias("segments"))


def road_miles_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Miles of road per county and surface, with the number of segments that have a part there.

    Roads are cut where they meet a county border; a stretch along a border counts for each
    county it borders, and roads outside all counties have no county. Polygons with one code
    are one county.
    """
    steps = F.transform(F.sequence(F.lit(1), F.size("line") - 1), lambda i: F.struct(
        F.element_at("line", i).alias("a"), F.element_at("line", i + 1).alias("b")))
    lines = _road_lines(spark, folder).select("segment_id", "surface", F.posexplode("lines").alias("part", "line")).where(F.size("line") > 1)
    ends = lines.select("segment_id", "surface", "part", F.posexplode(steps).alias("step", "s"))
    (x1, y1), (x2, y2) = (UTM15N.forward(F.col(f"s.{end}")[0], F.col(f"s.{end}")[1]) for end in "ab")
    grid = {"x1": x1, "y1": y1, "x2": x2, "y2": y2}
    return miles_inside(ends.select("segment_id", "surface", "part", "step", *[(c / METRES_PER_MILE).alias(n) for n, c in grid.items()]),
                        layer_edges(spark, folder, "county"))

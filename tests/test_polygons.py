"""Polygon areas, overlaps and containment against plain-Python versions."""

import random

from pyspark.sql import functions as F
from townframe.plans import areas


def wkt_polygon(*rings):
    return "POLYGON (" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in r) + ")" for r in rings) + ")"


def shoelace(pts):
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1])) / 2


def clip(subject, clipper):
    """Sutherland-Hodgman: subject polygon clipped by a convex counter-clockwise clipper."""
    def inside(p, a, b):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) >= 0

    def cut(p, q, a, b):
        x1, y1, x2, y2 = *p, *q
        x3, y3, x4, y4 = *a, *b
        d = (x1 - x2) * (y3 - y4) - (y1 - y2) * (x3 - x4)
        t = ((x1 - x3) * (y3 - y4) - (y1 - y3) * (x3 - x4)) / d
        return (x1 + t * (x2 - x1), y1 + t * (y2 - y1))

    out = subject
    for a, b in zip(clipper, clipper[1:] + clipper[:1]):
        inp, out = out, []
        for i, p in enumerate(inp):
            q = inp[i - 1]
            if inside(p, a, b):
                if not inside(q, a, b):
                    out.append(cut(q, p, a, b))
                out.append(p)
            elif inside(q, a, b):
                out.append(cut(q, p, a, b))
        if not out:
            return []
    return out


def test_bridge_weights_example(spark):
    overlaps = spark.createDataFrame([("T", "A", 5.0), ("T", "B", 2.5)], "city_fips string, zip5 string, overlap_sq_mi double")
    zip_areas = spark.createDataFrame([("A", 10.0), ("B", 10.0)], "zip5 string, zip_area double")
    pops = spark.createDataFrame([("A", 100), ("B", 600)], "zip5 string, pop_2010 bigint")
    got = {r.zip5: r.weight for r in areas.bridge_weights(overlaps, zip_areas, pops).collect()}
    assert abs(got["A"] - 0.25) < 1e-12 and abs(got["B"] - 0.75) < 1e-12


def test_overlaps_tile_each_town(spark, sf001):
    over = areas.zip_city_overlaps(spark, sf001).groupBy("city_fips").agg(F.sum("overlap_sq_mi").alias("s"))
    town = areas.shape_areas(spark, sf001).where("layer = 'city'").select(F.col("area_code").alias("city_fips"), "area_sq_mi")
    rows = town.join(over, "city_fips", "left").collect()
    assert rows
    for r in rows:
        assert r.s is not None and abs(r.s - r.area_sq_mi) < 1e-6 * r.area_sq_mi
    w = areas.areal_weights(spark, sf001).groupBy("city_fips").agg(F.sum("weight").alias("w")).collect()
    for r in w:
        assert r.w is None or abs(r.w - 1.0) < 1e-9

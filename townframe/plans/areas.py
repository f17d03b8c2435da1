"""Polygon layers: areas, town-by-ZIP overlaps, bridge weights and ZIP-to-town rollups.

ZIP measures reach towns through a bridge of (town, ZIP) pairs weighted by the
ZIP population falling inside the town, estimated from overlap areas in the
working projected grid (UTM zone 15N, miles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.points import parse_point
from townframe.functions.projection import METRES_PER_MILE, UTM15N
from townframe.functions.text import parse_zip5
from townframe.operators import polygons
from townframe.plans.facilities import (
    child_care_by_zip,
    firefighters_by_zip,
    hospitals_by_zip,
    post_offices_by_zip,
)
from townframe.plans.liquor import liquor_stores_by_zip
from townframe.sources.tables import read_table


def layer_edges(spark: SparkSession, folder: str, layer: str | None = None, projected: bool = True) -> DataFrame:
    """Edges of the shapes of one layer (all layers when ``layer`` is None)."""
    shapes = read_table(spark, folder, "area_shapes")
    if layer is not None:
        shapes = shapes.where(F.col("layer") == layer)
    ring_df = polygons.rings(shapes, ["shape_id", "layer", "area_code"])
    return polygons.edges(ring_df, ["shape_id", "layer", "area_code"], UTM15N if projected else None)


def shape_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Area of every polygon in square miles on the UTM 15N grid; holes subtract."""
    areas = polygons.shape_areas(layer_edges(spark, folder), ["shape_id", "layer", "area_code"])
    return areas.select("shape_id", "layer", "area_code", F.col("area").alias("area_sq_mi"))


def zip_city_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap area in square miles of every town polygon with each ZIP polygon it meets."""
    city = layer_edges(spark, folder, "city").select(
        F.col("area_code").alias("city_fips"), "part", "ring", "x1", "y1", "x2", "y2", "orient")
    zips = layer_edges(spark, folder, "zip").select(
        F.col("area_code").alias("zip5"), "part", "ring", "x1", "y1", "x2", "y2", "orient")
    # a code held by two shapes is one area: its pieces' overlaps add
    return polygons.overlap_areas(city, zips, "city_fips", "zip5").select(
        "city_fips", "zip5", F.col("overlap").alias("overlap_sq_mi"))


def areal_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Town-by-ZIP weights: overlap share of each ZIP's 2010 population, normalised per town."""
    overlaps = zip_city_overlaps(spark, folder)
    zips = (
        shape_areas(spark, folder).where(F.col("layer") == "zip")
        .groupBy(F.col("area_code").alias("zip5")).agg(F.sum("area_sq_mi").alias("zip_area"))
    )
    pops = read_table(spark, folder, "area_shapes").where(F.col("layer") == "zip").groupBy(
        F.col("area_code").alias("zip5")).agg(F.max("pop_2010").alias("pop_2010"))
    return bridge_weights(overlaps, zips, pops)


def bridge_weights(overlaps: DataFrame, zip_areas: DataFrame, zip_pops: DataFrame) -> DataFrame:
    """``pop_part = overlap / zip_area * pop_2010`` and its share of the town's total.

    ``overlaps`` has ``city_fips, zip5, overlap_sq_mi``; ``zip_areas`` has
    ``zip5, zip_area``; ``zip_pops`` has ``zip5, pop_2010``. A null population
    gives a null part, left out of the total; a town whose total is 0 or null
    gets null weights.
    """
    parts = overlaps.join(zip_areas, "zip5").join(zip_pops, "zip5", "left").withColumn(
        "pop_part", F.try_divide(F.col("overlap_sq_mi"), F.col("zip_area")) * F.col("pop_2010"))
    totals = parts.groupBy("city_fips").agg(F.sum("pop_part").alias("_total"))
    return parts.join(totals, "city_fips").select(
        "city_fips", "zip5", "pop_part",
        F.when(F.col("_total") > 0, F.col("pop_part") / F.col("_total")).alias("weight"),
    )


def zip_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every per-ZIP measure side by side, one row per ZIP that has any."""
    parts = [
        hospitals_by_zip(spark, folder).select("zip5", "hospital_beds", "hospital_trauma_level"),
        firefighters_by_zip(spark, folder).select("zip5", "firefighters"),
        child_care_by_zip(spark, folder).select("zip5", "child_care_capacity", "median_rating"),
        post_offices_by_zip(spark, folder).select("zip5", "n_post_offices"),
        liquor_stores_by_zip(spark, folder).select("zip5", "liquor_stores"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "zip5", "full")
    return out


def _bridge(spark: SparkSession, folder: str) -> DataFrame:
    return areal_weights(spark, folder).join(zip_measures(spark, folder), "zip5", "left")


def roll_up(pairs: DataFrame, *more: str) -> DataFrame:
    """Per town of (city_fips, ZIP measures): unweighted means, summed post offices, best trauma level.

    ``more`` names further columns to take the mean of.
    """
    means = ("hospital_beds", "firefighters", "child_care_capacity", "median_rating", "liquor_stores", *more)
    return pairs.groupBy("city_fips").agg(
        F.min("hospital_trauma_level").cast("int").alias("hospital_trauma_level"), *[F.avg(m).alias(m) for m in means],
        F.coalesce(F.sum("n_post_offices"), F.lit(0)).cast("bigint").alias("n_post_offices"),
    )


def zip_to_city_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per town: unweighted means of ZIP measures, summed post offices, best trauma level."""
    return roll_up(_bridge(spark, folder)).select(
        "city_fips", "hospital_beds", "hospital_trauma_level", "firefighters", "child_care_capacity", "median_rating", "liquor_stores", "n_post_offices")


def _weighted_mean(value: str) -> F.Column:
    both = F.col(value).isNotNull() & F.col("weight").isNotNull()
    num = F.sum(F.when(both, F.col(value) * F.col("weight")))
    den = F.sum(F.when(both, F.col("weight")))
    return F.try_divide(num, den).alias(value)


def weighted_city_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per town: population-weighted means of ZIP measures over the bridge."""
    b = _bridge(spark, folder)
    return b.groupBy("city_fips").agg(
        *[_weighted_mean(v) for v in ("hospital_beds", "firefighters", "child_care_capacity", "liquor_stores")]
    )


def store_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct located store points of the sale lines."""
    s = read_table(spark, folder, "liquor_sales")
    pt = parse_point("store_location")
    return s.where(pt.isNotNull()).select("store", pt["lon"].alias("lon"), pt["lat"].alias("lat")).distinct()


def stores_in_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Each store point with every town polygon containing it (null when none)."""
    stores = store_points(spark, folder)
    towns = layer_edges(spark, folder, "city", projected=False).select(
        F.col("area_code").alias("city_fips"), "x1", "y1", "x2", "y2")
    inside = polygons.containing_shapes(stores, ["store", "lon", "lat"], towns, "city_fips", x="lon", y="lat")
    return stores.join(inside, ["store", "lon", "lat"], "left").select("store", "lon", "lat", "city_fips")


def located_facilities_with_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals, fire departments and schools with a point and their recorded ZIP text."""
    h = read_table(spark, folder, "hospitals").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    fd = read_table(spark, folder, "fire_departments")
    sc = read_table(spark, folder, "schools")
    fpt, spt = parse_point("hq_location"), parse_point("physical_location")
    parts = [
        h.select(F.lit("hospital").alias("kind"), F.col("hospital_id").cast("string").alias("facility_id"),
                 F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), F.col("zip").alias("zip_text")),
        fd.where(fpt.isNotNull()).select(F.lit("fire").alias("kind"), F.col("fdid").alias("facility_id"),
                                         fpt["lon"].alias("lon"), fpt["lat"].alias("lat"), F.col("hq_zip").alias("zip_text")),
        sc.where(spt.isNotNull()).select(F.lit("school").alias("kind"), F.col("district_school_id").cast("string").alias("facility_id"),
                                         spt["lon"].alias("lon"), spt["lat"].alias("lat"), F.col("mailing_zip_code").alias("zip_text")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def facility_zip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded ZIP of each located facility against the ZIP polygon holding its point."""
    fac = located_facilities_with_zip(spark, folder)
    zips = layer_edges(spark, folder, "zip", projected=False).select(
        F.col("area_code").alias("zip5"), "x1", "y1", "x2", "y2")
    inside = polygons.containing_shapes(fac, ["kind", "facility_id"], zips, "zip5", x="lon", y="lat")
    first = inside.groupBy("kind", "facility_id").agg(F.min("zip5").alias("polygon_zip5"))
    out = fac.select("kind", "facility_id", parse_zip5("zip_text").alias("recorded_zip5")).join(
        first, ["kind", "facility_id"], "left")
    agrees = F.coalesce(F.col("recorded_zip5") == F.col("polygon_zip5"), F.lit(False))
    return out.select("kind", "facility_id", "recorded_zip5", "polygon_zip5", agrees.alias("agrees"))


def reproject_points(spark: SparkSession, folder: str, central_meridian: float = -93.0) -> DataFrame:
    """Distinct town points on the transverse Mercator grid, in metres and miles."""
    from townframe.functions.projection import TransverseMercator

    tm = UTM15N if central_meridian == -93.0 else TransverseMercator(lon0=central_meridian)
    cp = read_table(spark, folder, "city_population")
    pt = parse_point("primary_point")
    pts = cp.where(pt.isNotNull()).select("fips", pt["lon"].alias("lon"), pt["lat"].alias("lat")).distinct()
    x, y = tm.forward("lon", "lat")
    return pts.select("fips", "lon", "lat", x.alias("x_m"), y.alias("y_m")).withColumns(
        {"x_mi": F.col("x_m") / METRES_PER_MILE, "y_mi": F.col("y_m") / METRES_PER_MILE})

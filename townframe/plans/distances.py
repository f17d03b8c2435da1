"""Nearest hospitals, post offices, fire departments and facilities of any kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townframe.functions.geodesy import METRES_TO_MILES
from townframe.functions.points import parse_point
from townframe.functions.text import normalize_place_name
from townframe.operators.nearest import nearest_join
from townframe.plans.facilities import post_offices_clean, trauma_level
from townframe.plans.places import latest_towns, town_county, towns_of_year
from townframe.sources.tables import read_table


def located_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    h = read_table(spark, folder, "hospitals")
    return h.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "hospital_id", trauma_level("trauma").alias("trauma_level"), F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"), "zip",
    )


def nearest_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest hospital of each trauma level per town; ``top_two`` marks the two farthest levels."""
    towns = latest_towns(spark, folder)
    near = nearest_join(towns, located_hospitals(spark, folder).drop("zip"), ["fips"], ["hospital_id"], ["trauma_level"])
    per_level = near.groupBy("fips", "trauma_level").agg(F.min("dist_m").alias("_d"))
    w = Window.partitionBy("fips").orderBy(F.desc("_d"))
    ranked = per_level.withColumn("top_two", F.rank().over(w) <= 2).drop("_d")
    return (
        near.join(ranked, ["fips", "trauma_level"])
        .join(towns.select("fips", "name"), "fips")
        .select("fips", "name", F.col("trauma_level").cast("int"), "hospital_id",
                (F.col("dist_m") * METRES_TO_MILES).alias("dist_mi"), "top_two")
    )


def placed_post_offices(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Active offices placed at the point of the town they are named after."""
    towns = towns_of_year(spark, folder, year)
    offices = post_offices_clean(spark, folder).where("active").select(
        "file_name", "line_no", normalize_place_name("post_office").alias("name")
    )
    return offices.join(towns.select("name", "lon", "lat"), "name").select("file_name", "line_no", "lon", "lat")


def nearest_post_office(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Nearest placed active post office per town (ties kept)."""
    towns = towns_of_year(spark, folder, year)
    offices = placed_post_offices(spark, folder, year)
    near = nearest_join(towns, offices, ["fips"], ["file_name", "line_no"])
    return near.join(towns.select("fips", "name").distinct(), "fips").select(
        "fips", "name", "file_name", "line_no", (F.col("dist_m") * METRES_TO_MILES).alias("dist_mi")
    )


def located_fire_departments(spark: SparkSession, folder: str) -> DataFrame:
    fd = read_table(spark, folder, "fire_departments")
    pt = parse_point("hq_location")
    return fd.where(pt.isNotNull()).select("fdid", "dept_type", pt["lon"].alias("lon"), pt["lat"].alias("lat"), "hq_zip")


def nearest_fire_department(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest fire department of each department type per town, with the town's county."""
    towns = latest_towns(spark, folder)
    near = nearest_join(towns, located_fire_departments(spark, folder).drop("hq_zip"), ["fips"], ["fdid"], ["dept_type"])
    counties = town_county(spark, folder).select("fips", "county")
    return (
        near.join(towns.select("fips", "name"), "fips")
        .join(counties, "fips", "left")
        .select("fips", "name", "county", "dept_type", "fdid", (F.col("dist_m") * METRES_TO_MILES).alias("dist_mi"))
    )


def store_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct located store points from the sale lines."""
    s = read_table(spark, folder, "liquor_sales")
    pt = parse_point("store_location")
    return s.where(pt.isNotNull()).select("store", pt["lon"].alias("lon"), pt["lat"].alias("lat")).distinct()


def located_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Every school with a point, whatever grades it serves."""
    pt = parse_point("physical_location")
    schools = read_table(spark, folder, "schools").where(pt.isNotNull())
    return schools.select("district_school_id", pt["lon"].alias("lon"), pt["lat"].alias("lat")).distinct()


def all_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals, fire departments, schools and stores as ``(kind, facility_id, lon, lat)``."""
    parts = [
        located_hospitals(spark, folder).select(F.lit("hospital").alias("kind"), F.col("hospital_id").cast("string").alias("facility_id"), "lon", "lat"),
        located_fire_departments(spark, folder).select(F.lit("fire").alias("kind"), F.col("fdid").alias("facility_id"), "lon", "lat"),
        located_schools(spark, folder).select(F.lit("school").alias("kind"), F.col("district_school_id").cast("string").alias("facility_id"), "lon", "lat"),
        store_points(spark, folder).select(F.lit("store").alias("kind"), F.col("store").cast("string").alias("facility_id"), "lon", "lat"),
    ]
    return reduce(DataFrame.unionByName, parts)


def nearest_facility_any(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest facility of each kind per town; equal to a brute-force comparison."""
    towns = latest_towns(spark, folder)
    near = nearest_join(towns, all_facilities(spark, folder), ["fips"], ["facility_id"], ["kind"])
    return near.select("fips", "kind", "facility_id", (F.col("dist_m") * METRES_TO_MILES).alias("dist_mi")).distinct()

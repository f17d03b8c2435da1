"""One directory of the service facilities of all lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.points import parse_point
from townframe.functions.text import normalize_place_name
from townframe.operators.joins import bind_rows
from townframe.operators.polygons import containing_shapes
from townframe.plans.areas import layer_edges
from townframe.sources.tables import read_table

LISTED = ("emergency_services", "retirement_homes", "assisted_living")


def _entries(df: DataFrame, kind: Column, key: str, name: str, town: str, zip_text: str, point: Column | None = None) -> DataFrame:
    """Rows of one list in the columns of the directory; ``point`` is a struct of lon and lat."""
    place = F.lit(None).cast("struct<lon:double,lat:double>") if point is None else point
    canonical = normalize_place_name(town)
    return df.select(
        kind.alias("kind"), F.col(key).cast("string").alias("facility_id"), F.col(name).alias("name"), F.when(F.trim(canonical) != "", canonical).alias("town"),
        F.nullif(F.regexp_extract(zip_text, "[0-9]{5}", 0), F.lit("")).alias("zip5"), place["lon"].alias("lon"), place["lat"].alias("lat"))


def facility_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every facility of every list with its town, point, ZIP and county.

    A ZIP that is not recorded, and every county, is that of the polygon around the point
    (the smallest code of several). Listings alike in all but their number appear once.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    located = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")))
    listings = table("place_listings").where(F.col("source").isin(*LISTED))
    once = listings.groupBy(*[c for c in listings.columns if c != "record_id"]).agg(F.min("record_id").alias("record_id"))
    found = bind_rows([
        _entries(table("hospitals"), F.lit("hospital"), "hospital_id", "name", "city", "zip", located),
        _entries(table("fire_departments"), F.lit("fire"), "fdid", "fd_name", "hq_city", "hq_zip", parse_point("hq_location")),
        _entries(table("schools"), F.lit("school"), "district_school_id", "school_name", "mailing_city", "mailing_zip_code", parse_point("physical_location")),
        _entries(table("child_care_providers"), F.lit("child_care"), "provider_id", "provider_name", "community", "provider_zip_code"),
        _entries(once, F.col("source"), "record_id", "name", "city", "zip", F.coalesce(located, parse_point("point"))),
    ])
    shapes = layer_edges(spark, folder, projected=False).where("layer IN ('zip', 'county')").withColumn("shape", F.struct("layer", "area_code", "shape_id"))
    points = found.where("lon IS NOT NULL").select("lon", "lat").distinct()
    codes = containing_shapes(points, ["lon", "lat"], shapes, "shape", x="lon", y="lat").groupBy("lon", "lat").agg(*[
        F.min(F.when(F.col("shape.layer") == layer, F.col("shape.area_code"))).alias(name) for layer, name in (("zip", "around"), ("county", "county_fips"))])
    return found.join(codes, ["lon", "lat"], "left").select(
        "kind", "facility_id", "name", "town", F.coalesce("zip5", "around").alias("zip5"), "county_fips", "lon", "lat")

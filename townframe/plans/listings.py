"""Places from listings: emergency services, homes for the elderly, and the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.points import parse_point
from townframe.functions.text import parse_zip5
from townframe.operators.tables import sum_skip_nulls
from townframe.plans.liquor import HOME_STATE
from townframe.sources.tables import read_table


def _listing(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return read_table(spark, folder, "place_listings").where(F.col("source") == source)


def geographic_features(spark: SparkSession, folder: str) -> DataFrame:
    """Named features with coordinates; ``located_post_office`` marks post offices that have them."""
    point = parse_point("point")
    return _listing(spark, folder, "gazetteer").select(
        "record_id", "name", "feature_class", "state", "county", point["lon"].alias("lon"), point["lat"].alias("lat"),
        (F.col("feature_class").eqNullSafe("Post Office") & point.isNotNull()).alias("located_post_office"))


def ems_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """In-state emergency services per ZIP."""
    units = _listing(spark, folder, "emergency_services").where(F.col("state") == HOME_STATE)
    return units.select(parse_zip5("zip").alias("zip5")).where("zip5 is not null").groupBy("zip5").agg(
        F.count("*").alias("ems_organizations"))


def retirement_homes_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """In-state retirement homes per ZIP. Rows alike in all but their number count once; coordinates may be missing."""
    homes = _listing(spark, folder, "retirement_homes").where(F.col("state") == HOME_STATE).drop("record_id").distinct()
    return homes.select(parse_zip5("zip").alias("zip5")).where("zip5 is not null").groupBy("zip5").agg(
        F.count("*").alias("retirement_homes"))


def assisted_living_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Total occupancy per ZIP, which is the first five digits in a row wherever they stand."""
    zip5 = F.nullif(F.regexp_extract("zip", "[0-9]{5}", 0), F.lit(""))
    return _listing(spark, folder, "assisted_living").select(zip5.alias("zip5"), "occupancy").where("zip5 is not null").groupBy("zip5").agg(
        sum_skip_nulls("occupancy").alias("assisted_living_occupancy"))

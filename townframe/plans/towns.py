"""Towns over the years, and the hospital beds within their reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.dates import parse_sale_date
from townframe.functions.geodesy import METRES_TO_MILES
from townframe.functions.text import normalize_place_name
from townframe.operators.joins import bind_rows
from townframe.operators.reach import pairs_within
from townframe.plans.finance import quarter_date
from townframe.plans.liquor import HOME_STATE, sales
from townframe.plans.places import city_population_clean
from townframe.sources.tables import read_table

REACH_MILES = 30.0


def town_bed_access(spark: SparkSession, folder: str, reach_miles: float = REACH_MILES) -> DataFrame:
    """Hospital beds per 1000 people that each town can count on, shared with all who can reach them.

    An open hospital offers its beds evenly to the people of all towns within reach, and a town
    adds up the offers it can reach. A town is placed at its point with the smallest longitude.
    """
    people = city_population_clean(spark, folder)
    point = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct("lon", "lat"))
    towns = people.join(people.agg(F.max("year").alias("year")), "year").groupBy("fips").agg(
        F.sum("population").alias("population"), F.min(point).alias("p")).where("p IS NOT NULL").select("fips", "population", "p.*")
    hospitals = read_table(spark, folder, "hospitals").where("status = 'OPEN' AND beds > 0").select(
        "hospital_id", "beds", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    # slightly wider than asked for, as miles are compared below
    near = pairs_within(towns, hospitals, ["fips", "population"], ["hospital_id", "beds"], reach_miles / METRES_TO_MILES * (1 + 1e-9)).where(
        F.col("dist_m") * METRES_TO_MILES <= reach_miles)
    rates = near.groupBy("hospital_id", "beds").agg(F.sum("population").alias("people")).where("people > 0").select(
        "hospital_id", (F.col("beds") / F.col("people")).alias("rate"))
    offers = near.select("fips", "hospital_id").join(rates, "hospital_id").groupBy("fips").agg(
        F.count(F.lit(1)).alias("hospitals"), (1000 * F.sum("rate")).alias("beds_per_1000"))
    return towns.join(offers, "fips", "left").select(
        "fips", "population", F.coalesce("hospitals", F.lit(0)).alias("hospitals"), F.coalesce("beds_per_1000", F.lit(0.0)).alias("beds_per_1000"))


def _number(c: str) -> Column:
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def town_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Population, assessed property, retail sales, liquor stores and liquor sales per town and year.

    Sources that name a town instead of giving its code are matched by canonical name; names
    that no town or several towns bear are left out. A value that no source gives is null.
    """
    people = city_population_clean(spark, folder)
    names = people.where(F.trim("name") != "").groupBy(F.col("name").alias("town")).agg(
        F.min("fips").alias("fips"), F.max("fips").alias("last")).where("fips = last").drop("last")
    finance = read_table(spark, folder, "public_finance")
    town = normalize_place_name("city").alias("town")

    assessed = finance.where("source = 'property_values'").select(
        F.col("city_fip").alias("fips"), F.col("assessment_year").cast("int").alias("year"),
        F.explode(F.array(*map(_number, ("residential", "commercial", "agricultural")))).alias("value"))
    taxed = finance.where("source = 'sales_tax_quarterly'").select(town, F.year(quarter_date("quarter_ending")).alias("year"), _number("taxable_sales").alias("value"))
    lines = sales(spark, folder).where(F.col("state") == HOME_STATE).select(
        "invoice_item", town, F.year(parse_sale_date("date")).alias("year"), "store", _number("sale_dollars").alias("dollars")).where("year IS NOT NULL").distinct()
    by_store = lines.groupBy("town", "year", "store").agg(F.sum("dollars").alias("dollars"))

    parts = [
        people.groupBy("fips", "year").agg(F.sum("population").alias("population")),
        assessed.groupBy("fips", "year").agg(F.sum("value").alias("assessed_value")),
        taxed.groupBy("town", "year").agg(F.sum("value").alias("value")).join(names, "town").groupBy("fips", "year").agg(F.sum("value").alias("taxable_sales")),
        by_store.join(names, "town").groupBy("fips", "year").agg(F.count_distinct("store").alias("stores"), F.sum("dollars").alias("liquor_dollars")),
    ]
    columns = ("population", "assessed_value", "taxable_sales", "stores", "liquor_dollars")
    # each source has one row per town and year, so the largest value is the only one
    return bind_rows([p.where("fips IS NOT NULL AND year IS NOT NULL") for p in parts]).groupBy("fips", "year").agg(*[F.max(c).alias(c) for c in columns])
